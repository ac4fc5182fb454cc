import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlab.llm import jobs, line_quality
from cohortlab.llm.line_quality import chain_bounds, fit, keep_good, line_features, marginals, score_quality, train_line_model
from cohortlab.llm.text import text_bytes


def test_held_out_accuracy(spark, data_dir):
    scored = jobs.line_quality(spark, f"{data_dir}/sf0.1")
    labels = jobs.table(spark, f"{data_dir}/sf0.1", "labels")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 300 and {r.quality for r in rows} == {0, 1}
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 3, 4, 9])
    scores, keep = rng.normal(size=9) * 2, np.array([0.7, -0.4])
    good, pairs = marginals(scores, bounds, keep)
    for a, b in zip(bounds, bounds[1:], strict=False):
        total, want, both = 0.0, np.zeros(b - a), np.zeros((b - a, 2))
        for labels in np.ndindex(*[2] * (b - a)):
            y = np.array(labels, dtype=int)
            same = [(y[k] == y[k - 1]) for k in range(1, len(y))]
            weight = np.exp(scores[a:b] @ y + sum(keep[y[k + 1]] for k, s in enumerate(same) if s))
            total += weight
            want += weight * y
            for k, s in enumerate(same):
                both[k + 1, y[k + 1]] += weight * s
        assert good[a:b] == pytest.approx(want / total)
        assert pairs[a:b] == pytest.approx(both / total)


def test_fit_learns_from_neighbours():
    """Lines look alike at random; only most of a text's lines together tell its label."""
    rng = np.random.default_rng(2)
    labels = np.arange(200) % 2
    x = np.stack([np.ones(2000), rng.normal(size=2000) + np.repeat(labels, 10)], axis=1)
    bounds = np.arange(0, 2001, 10)
    model = fit(x, bounds, labels)
    good, _ = marginals((x - model.mean) / model.scale @ model.weights, bounds, model.keep)
    assert ((good.reshape(-1, 10).mean(axis=1) > 0.5) == labels).mean() > 0.9
    assert model.keep.min() > 0


def test_training_sees_all_lines_in_order(spark, monkeypatch):
    texts = ["\n".join(f"Line {k}" + "!" * (k % 7) for k in range(n)) for n in (40, 25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int")
    monkeypatch.setattr(line_quality, "fit", lambda *given: given)
    features, bounds, quality = train_line_model(docs, labels)
    assert list(bounds) == [0, 40, 65] and list(quality) == [0, 1]
    assert features == pytest.approx(line_features(*text_bytes(pa.array(texts)))[0], rel=1e-6)


def test_long_texts_are_trained_on_in_chains(spark, monkeypatch):
    assert chain_bounds(np.array([0, 0, 5, 12, 13]), 3).tolist() == [0, 0, 3, 5, 8, 11, 12, 13]
    rng, n = np.random.default_rng(3), 100_000
    x, bounds = np.column_stack([np.ones(n + 400), rng.normal(size=n + 400)]), np.array([0, n, n + 200, n + 400])
    x[:, 1] += np.repeat([2, 0, 2], np.diff(bounds))
    start = time.monotonic()
    model = fit(x, bounds, np.array([1, 0, 1]))
    assert time.monotonic() - start < 60
    good, _ = marginals((x - model.mean) / model.scale @ model.weights, bounds, model.keep)
    assert good[:n].mean() > 0.9 and good[n : n + 200].mean() < 0.1

    texts = ["\n".join(f"Line {k}" for k in range(size)) for size in (40, 25, 30, 70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    monkeypatch.setattr(line_quality, "fit", lambda *given: given)
    sizes = np.diff(train_line_model(docs, labels, lines=66)[1]).tolist()
    assert len(sizes) == 2 and sum(sizes) <= 66


def test_odd_documents(spark, data_dir):
    texts = [None, "", " \n\n ", "a", "x" * 100_000, "\n".join(["The same line."] * 5000), "é\té"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    source = f"{data_dir}/sf0.001"
    model = train_line_model(jobs.table(spark, source, "documents"), jobs.table(spark, source, "labels"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] == 0
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i, s in scores.items() if s >= 0.3}
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        assert score_quality(docs, train_line_model(docs, known)).count() == len(texts)


def test_pipeline_keeps_document_columns(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = jobs.table(spark, source, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > 0.5 * counts[0]
    encoded = corpus_pipeline.run(spark, source)
    assert encoded.count() == counts[-1] and encoded.where("not restored").count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (None, one), (2, two), (2, three), (3, three), (None, four), (None, four), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (2, three), (None, four), (5, None)], key=str)
