import hashlib
import random

import pytest

from cohortlab.llm.repeated_text import KERNEL_BYTES, remove_repeated_text


def expected(rows, length):
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        cover, end = bytearray(len(data)), 0
        for start in range(len(data) - length + 1):
            if first.setdefault(data[start : start + length], i) < i:
                begin = max(start, end)
                end = start + length
                cover[begin:end] = b"\1" * (end - begin)
        kept = bytes(b for b, gone in zip(data, cover, strict=True) if not gone)
        spans = sum(gone and (k == 0 or not cover[k - 1]) for k, gone in enumerate(cover))
        out[i] = (len(data), sum(cover), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in df.collect()}


def test_documents_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found(remove_repeated_text(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()], 50)


@pytest.mark.parametrize("length", [44, 50, 83])
def test_odd_rows(spark, length):
    line = "".join(chr(97 + i * i % 23) for i in range(90))
    rows = [(1, None), (2, ""), (3, line), (4, line[: length - 1]), (5, line[:length]), (6, "é" + line + "é" + line)]
    rows += [(7, "a" * 3000), (8, "b" + "a" * 70 + "b"), (9, line * 40), (10, "x" + line[3:60] + "y" + line[20:] + "z")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, code int").repartition(5)
    assert found(remove_repeated_text(docs, length)) == expected(rows, length)
    assert remove_repeated_text(docs.limit(0), length).count() == 0


def test_rows_without_id_stay_whole(spark):
    text = "0123456789" * 8
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = remove_repeated_text(docs).select("doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 80)]


def letters(rng, n):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))


@pytest.mark.parametrize("ids", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_partners_in_another_batch(spark, ids):
    """The first document shares its start with one in its batch, and its end with one in another batch."""
    rng, together, apart = random.Random(5), [], []
    for k in range(0, 300, 3):
        start, middle, end = (letters(rng, n) for n in (40, 30, 40))
        together += [(k + ids[0], start + middle + end), (k + ids[1], start + middle + letters(rng, 40))]
        apart.append((k + ids[2], letters(rng, 40) + middle + end))
    rows = spark.sparkContext.parallelize([together, apart], 2).flatMap(list)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(remove_repeated_text(docs)) == expected(together + apart, 50)


@pytest.mark.parametrize("ids", [(1, 2), (2, 1)])
def test_passage_far_into_a_long_text(spark, ids):
    rng = random.Random(6)
    passage = letters(rng, 300)
    rows = [(ids[0], letters(rng, (1 << 21) + 1000) + passage + letters(rng, 100)), (ids[1], "é" + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2, "doc_id")
    result = {i: row[:3] for i, row in found(remove_repeated_text(docs)).items()}
    sizes = {i: len(text.encode()) for i, text in rows}
    assert result == {1: (sizes[1], 0, 0), 2: (sizes[2], 300, 1)}


def test_repeats_where_a_long_text_is_cut(spark):
    """A long text is judged in spans; passages and periods that cross their borders still match."""
    rng = random.Random(7)
    text = letters(rng, KERNEL_BYTES - 150) + "abcdefg" * 40 + letters(rng, KERNEL_BYTES - 200) + letters(rng, 300)
    rows = [(2, text), (1, text[KERNEL_BYTES - 90 : KERNEL_BYTES + 60]), (3, "x" + text[2 * KERNEL_BYTES - 120 :][:200])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(remove_repeated_text(docs)) == expected(rows, 50)
