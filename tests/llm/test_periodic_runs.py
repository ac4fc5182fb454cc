import hashlib

import numpy as np
import pytest

from cohortlab.llm.jobs import periodic_run_report
from cohortlab.llm.periodic_runs import periodic_runs, word_runs

SCHEMA = "doc_id bigint, text string"


def every_lag(words):
    """All runs of a list of words, by trying each period at each place."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(12, 2 * q) and not any((start, length, p) in found for p in range(1, q)):
                found.add((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    """Made-up words from a small vocabulary, with stretches repeated and some words replaced by rare ones."""
    words = rng.integers(0, rng.integers(1, 8), rng.integers(0, 60)).tolist()
    for _ in range(rng.integers(0, 3)):
        at, period = rng.integers(0, len(words) + 1), rng.integers(1, 10)
        words = words[:at] + words[at : at + period] * rng.integers(1, 6) + words[at + period :]
    return [word if rng.random() > 0.03 else 100 + i for i, word in enumerate(words)]


def test_random_words_against_every_lag():
    rng = np.random.default_rng(5)
    for _ in range(1000):
        texts = [random_words(rng) for _ in range(rng.integers(1, 4))]
        sizes = [len(t) for t in texts]
        got = word_runs(np.array(sum(texts, []), dtype=np.int64), np.repeat(np.arange(len(texts)), sizes))
        starts = np.cumsum([0, *sizes])
        assert got.tolist() == [[s + at, n, q] for s, t in zip(starts, texts) for at, n, q in every_lag(t)]


def test_long_texts():
    words = np.random.default_rng(1).integers(0, 300, 300_000)
    words[100_000:250_000] = words[100_000:140_000][np.arange(150_000) % 40_000]
    start, length, period = max(word_runs(words, np.zeros(len(words), dtype=int)).tolist(), key=lambda r: r[1])
    assert period == 40_000 and start <= 100_000 and 150_000 <= length < 150_010


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(9)
    rows = {i: " ".join(f"w{w}" for w in random_words(rng)) for i in range(200)}
    return rows | {
        200: None,
        201: "",
        202: " \t\n",
        203: "no no no no no no no no no no no no",
        204: "été x " * 12,
        205: "A a " * 5 + "A",
    }


def test_report(spark, texts):
    docs = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], SCHEMA + ", n_runs int")
    got = {r.doc_id: tuple(r)[1:] for r in periodic_run_report(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = every_lag(words)
        dropped = {w for at, n, q in runs for w in range(at + q, at + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        listed = "".join(f"{at},{n},{q}\n" for at, n, q in runs)
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert got[i] == (len(runs), *figures, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_odd_rows(spark):
    line = "one two three " * 5
    rows = [(7, line), (7, line), (None, line), (8, None)]
    got = sorted((r.doc_id or 0, r.collapsed, len(r.runs)) for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, "one two three", 1), (7, "one two three", 1), (7, "one two three", 1), (8, "", 0)]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
