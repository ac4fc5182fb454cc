import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import mixing
from cohortlab.llm.mixing import cycled_weights, mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id bigint, source string, text string"


def reshared(sizes, weights, share, most):
    """Targets by fixing those above their limit and sharing the rest out again."""
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        left = total - sum(fixed.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: float(most * sizes[s]) for s, t in targets.items() if t > most * sizes[s]}
        if not above:
            return fixed | targets
        fixed |= above


def test_targets(spark):
    rng = random.Random(4)
    for n in (1, 2, 5, 30):
        sizes = {f"s{i}": int(rng.paretovariate(0.5)) for i in range(n)}
        weights = {s: rng.choice([1.0, 2.0, 5.0]) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size bigint, weight double")
        got = {r.source: r.target for r in source_targets(rows, 1.5, 2).collect()}
        assert got == pytest.approx(reshared(sizes, weights, 1.5, 2))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: one source holds a third of them, and a few are hundreds of times longer than most."""
    rng = random.Random(2)
    rows = []
    for i in range(6000):
        source = rng.choice(["a", "b", "c", "d", None]) if i % 3 else "hot"
        rows.append((i, source, "wörd, " * min(3000, int(5 * rng.paretovariate(0.9)))))
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.mark.parametrize("block_docs", [4_000, 300])
def test_words_and_documents_come_near_their_targets(docs, monkeypatch, block_docs):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", block_docs)
    mix = mix_sources(docs, cycled_weights(docs, (5, 2, 1)), share=1.5).cache()
    assert mix.count() == docs.count() == mix.join(docs, "doc_id").where("size = regexp_count(text, 'wörd')").count()
    rows = mix.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("taken", "copies", "size")], F.count("*").alias("n"), F.first("target").alias("target"))
    by_source = {r.source: r for r in rows.collect()}
    weights = dict(zip(["a", "b", "c", "d", "hot", None], itertools.cycle((5, 2, 1))))
    targets = reshared({s: r["size"] for s, r in by_source.items()}, weights, 1.5, 2)
    for source, row in by_source.items():
        assert row.target == pytest.approx(targets[source])
        assert abs(row.taken - row.target) <= 0.001 * row.target
        assert abs(row.copies - row.n * row.target / row["size"]) <= 15
    assert mix.where("copies not in (0, 1, 2) or taken != size * copies").isEmpty()
    again = mix_sources(docs.repartition(7), cycled_weights(docs, (5, 2, 1)), share=1.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))


def test_every_document_has_its_chance(spark):
    """Over many draws, long and short documents are taken equally often."""
    rows = [(i, "a", "w " * (1 + i % 50)) for i in range(1500)] + [(9000 + i, "b", "w " * 1000) for i in range(38)]
    docs = spark.createDataFrame(rows, SCHEMA).cache()
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    taken = [mix_sources(docs, weights, share=0.5, seed=seed).where("source = 'a'").groupBy(F.col("size") > 25).agg(F.avg("copies")).collect() for seed in (1, 2, 3)]
    rates = [rate for draw in taken for _, rate in draw]
    assert max(rates) - min(rates) < 0.06


def test_odd_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (1, "a", "z"), (None, "a", "x y z"), (2, None, None), (3, None, ""), (4, "b", " \n\t"), (5, "c", "é\x0bé")]
    docs = spark.createDataFrame([(*r, 9, "n") for r in rows], SCHEMA + ", size int, text_hash string")
    mix = mix_sources(docs, cycled_weights(docs, (5, 2, 1)), share=1.5)
    got = mix.collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == sorted((i or 0, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, _, t in rows)
    assert len({r.copies for r in got if (r.doc_id, r["size"]) == (1, 2)}) == 1
    texts = mixed_documents(docs, mix)
    assert texts.columns == docs.columns and texts.count() == sum(r.copies for r in got) > 0
    empty = docs.limit(0)
    assert mix_sources(empty, cycled_weights(empty, (5, 2, 1))).count() == 0
