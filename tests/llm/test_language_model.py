import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from cohortlab.llm.language_model import DISCOUNT, RisingSequence, fit_language_model, score_texts

#: Largest step between stored log-probabilities that these small texts need.
STEP = 0.04
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def split(text):
    return [*WORD.findall((text or "").encode().translate(LOWER)), b"\n"]


def expected(train, texts):
    """Scores from plain counts of one, two and three tokens in a row."""
    seen, kinds, words = Counter(), Counter(), Counter()
    for text in train:
        tokens = split(text)
        words.update(tokens)
        padded = [b"\n", *tokens]
        seen.update(zip(padded, tokens, strict=False))
        seen.update(zip(padded, tokens, tokens[1:], strict=False))
    contexts = Counter()
    for gram, n in seen.items():
        kinds[gram[:-1]] += 1
        contexts[gram[:-1]] += n
    total, distinct = words.total(), len(words)

    def likely(*gram):
        if len(gram) == 1:
            return (words[gram[0]] + 1) / (total + distinct + 1)
        shorter, context = likely(*gram[1:]), gram[:-1]
        if not contexts[context]:
            return shorter
        return (max(seen[gram] - DISCOUNT, 0) + DISCOUNT * kinds[context] * shorter) / contexts[context]

    for i, text in texts:
        tokens = split(text)
        padded = [b"\n", *tokens]
        single = sum(log10(likely(w)) for w in tokens)
        score = sum(log10(likely(*padded[max(0, k - 1) : k + 2])) for k in range(len(tokens)))
        yield i, (len(tokens), sum(w in words for w in tokens), total, single, score)


def check(train, docs):
    want = dict(expected([r.text for r in train.collect()], [(r.doc_id, r.text) for r in docs.collect()]))
    rows = score_texts(docs, fit_language_model(train)).collect()
    assert len(rows) == len(want)
    for r in rows:
        n, known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert abs(r.score - score) <= n * STEP / 2 + 1e-6


@pytest.mark.parametrize("part_bytes", [10_000, 100_000, 1 << 24])
def test_documents_match_counts(spark, data_dir, monkeypatch, part_bytes):
    monkeypatch.setattr("cohortlab.llm.language_model.SHARD_BYTES", part_bytes)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    check(docs.where("doc_id % 7 != 2"), docs)


def test_odd_texts(spark):
    texts = [None, "", "a b a b", "A  b\tc", "never seen", "é É", "x " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    check(docs.where("doc_id != 4"), docs)
    check(docs.limit(0), docs)
    assert score_texts(docs.limit(0), fit_language_model(docs)).count() == 0


def test_each_possible_next_word(spark):
    train = spark.createDataFrame([("a b c a b d a c",), ("b a b c",)], "text string")
    texts = {i: f"a b {w}" for i, w in enumerate(["a", "b", "c", "d", "unseen"])} | {9: "a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = dict(expected([r.text for r in train.collect()], texts.items()))
    scores = {r.doc_id: r.score for r in score_texts(docs, fit_language_model(train)).collect()}
    assert scores == pytest.approx({i: w[-1] for i, w in want.items()}, abs=0.02)


@pytest.mark.parametrize("top", [3, 300, 10**5, 10**9, 10**13])
def test_rising_sequence(top):
    rng = np.random.default_rng(top)
    values = np.sort(rng.integers(0, top, 2000))
    sequence = RisingSequence.build(values)
    assert (sequence.at(np.arange(len(values))) == values).all()
    asked = np.concatenate([values, values + 1, rng.integers(0, 2 * top, 500), [0]])
    assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()
    assert (RisingSequence.build(values[:0]).successor(asked) == 0).all()
