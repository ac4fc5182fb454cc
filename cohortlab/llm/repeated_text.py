"""Removal of byte strings that an earlier document already holds.

Every string of ``length`` bytes belongs to a bucket of equal strings, named by a 64-bit id. Bucket
ids are built as in a bucket-pointer suffix sort: one-byte buckets are refined by the ids of later
offsets, and each refined id is reused for the next, longer one. Only equality of the first
``length`` bytes matters here, so refinement stops there instead of ordering whole suffixes.

To avoid moving a row per byte, neighbouring strings that share their smallest q-gram form a run:

1. runs are bucketed by that q-gram; a bucket that one document fills is final;
2. within a bucket, runs are sorted by the id of the whole run; equal runs of later documents go;
3. runs that differ as a whole but share a longer part around the q-gram are refined to single strings.

Equal runs and strings are combined within each batch before they are shuffled, so a passage in a
third of all documents sends one record per batch to its bucket. Where a batch has already refined runs
of a bucket, the other batches' runs there are refined too, as they may share strings with any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.linking import written
from cohortlab.llm.packing import PACKED, Arrays, outgoing, unpacked
from cohortlab.llm.text import chunks, mix, odd_constants, text_bytes, whole_groups

#: Bytes of the q-gram that names a bucket, and of the longer parts that two equal strings share around it.
GRAM, PART = 20, 32
#: Text per batch of records, text per kernel call (small arrays stay in cache), text per bucket task.
BATCH_BYTES, KERNEL_BYTES, TASK_BYTES = 1 << 23, 1 << 18, 1 << 23
#: Most tasks that share the parts; beyond them a task takes several, one after the other.
MOST_TASKS = 20_000
#: Bits of an offset within one kernel call.
PLACE = np.uint64((1 << 21) - 1)
VALUE = odd_constants(256, 21)
FACTORS = odd_constants(64, 22)

ArrowStage = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _refine(ids: np.ndarray, later: int, factor: np.uint64) -> np.ndarray:
    out = ids.copy()
    if later < len(ids):
        out[:-later] += ids[later:] * factor
    return out


def bucket_ids(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending ``lengths``, the id of the bucket that each offset's next bytes fall in."""
    ids, known, level, out = VALUE[data], 1, 0, []
    for length in lengths:
        while known * 2 <= length:
            ids, known, level = _refine(ids, known, FACTORS[level]), known * 2, level + 1
        out.append(mix(_refine(ids, length - known, FACTORS[-1 - level]) if known < length else ids))
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the next ``width`` values from each offset on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        out = values.copy()
        np.minimum(out[:-step], values[step:], out=out[:-step])
        values, reach = out, reach + step
    return values


def text_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Arrays:
    """Runs of strings that share their smallest q-gram.

    Per run: gram id, run id, ids of the part that ends with the gram and the part that begins with it,
    text index, first offset and number of strings. Every string of a run holds at least one of the two
    parts; the id is 0 where no string of the run holds it. ``data`` may have up to 2 MiB.
    """
    if len(data) < length:
        types = (np.uint32, np.uint64, np.uint16, np.uint16, np.int64, np.int64, np.int64)
        return tuple(np.zeros(0, dtype=t) for t in types)
    grams, parts, whole = bucket_ids(data, GRAM, PART, length)
    least = _lowest((grams & ~PLACE) | np.arange(len(data), dtype=np.uint64), length - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begin = np.flatnonzero(np.arange(len(data)) + length <= offsets[1:][text])
    anchor = (least[begin] & PLACE).astype(np.int64)
    cut = np.flatnonzero(np.diff(anchor, prepend=-1) | (text[begin] != np.roll(text[begin], 1)))
    first, last = begin[cut], begin[np.append(cut[1:], len(begin))[: len(cut)] - 1]
    run = mix(whole[first] + whole[last] * FACTORS[40] + (last - first).astype(np.uint64))
    anchor = anchor[cut]
    # The smallest of many ids are small numbers; mixed again, they spread over all parts.
    gram = (mix(grams[anchor]) >> np.uint64(32)).astype(np.uint32)
    reach = PART - GRAM
    left = np.where(first <= anchor - reach, parts[np.maximum(anchor - reach, 0)] >> np.uint64(48) | np.uint64(1), 0)
    right = np.where(last > anchor - reach, parts[anchor] >> np.uint64(48) | np.uint64(1), 0)
    left, right = left.astype(np.uint16), right.astype(np.uint16)
    return gram, run, left, right, text[first], first - offsets[:-1][text[first]], last - first + 1


def _code(place: np.ndarray, strings: np.ndarray | int, refine: np.ndarray | int) -> np.ndarray:
    """First offset, number of strings and whether they still have to be refined, in one integer."""
    return (place * 64 + strings - 1) * 2 + refine


DECIDED = "doc_id bigint, code bigint"
#: A run id travels as 32 bits. Equal runs also agree in their q-gram and parts, 64 bits more.
RUN_TYPES = ("<u4", "<u4", "<u2", "<u2", "<i8", "<i8", "<u1")
STRING_TYPES = ("<u8", "<i8", "<i8")


def _decided(doc: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "code": pa.array(code, pa.int64())})


def _judge_runs(gram: np.ndarray, run: np.ndarray, parts: Arrays, doc: np.ndarray, mixed: np.ndarray) -> Arrays:
    """Per run: an earlier document has the same run; it has to be refined; it is the first of its bucket to be.

    A run is refined where another document's different run shares a part with it, and where its bucket
    holds a ``mixed`` run: that one stands for all that its batch refined, whatever their parts.
    """
    order = np.lexsort((doc, run, gram))
    g, r, d = gram[order], run[order], doc[order]
    new_gram = np.concatenate([[True], g[1:] != g[:-1]])
    new_run = new_gram | np.concatenate([[True], r[1:] != r[:-1]])
    gone, shared, lead = np.zeros((3, len(order)), dtype=bool)
    gone[order] = d > d[np.flatnonzero(new_run)[np.cumsum(new_run) - 1]]
    starts = np.flatnonzero(new_gram)
    bucket = np.cumsum(new_gram) - 1
    shared[order] = (np.maximum.reduceat(mixed[order], starts) > 0)[bucket]
    several = order[(np.add.reduceat(new_run, starts, dtype=np.int64) > 1)[bucket]]
    for part in parts:
        rows = several[part[several] > 0]
        if not len(rows):
            continue
        key = gram[rows].astype(np.uint64) << np.uint64(16) | part[rows]
        rows, key = rows[(by := np.argsort(key, kind="stable"))], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        differ = [np.minimum.reduceat(x[rows], starts) != np.maximum.reduceat(x[rows], starts) for x in (run, doc)]
        shared[rows] |= (differ[0] & differ[1])[group]
    refined = order[shared[order]]
    lead[refined[np.unique(gram[refined], return_index=True)[1]]] = True
    return gone, shared, lead


def _send_runs(length: int, parts: int) -> ArrowStage:
    """Settle what one batch of texts can settle; one record per remaining run goes to its q-gram's bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=BATCH_BYTES):
            found, base = [], 0
            for piece in chunks([batch], limit=KERNEL_BYTES):
                data, offsets = text_bytes(piece.column("text"))
                # Only a text that comes alone takes several spans; each of its strings lies whole in one of them.
                for begin in range(0, max(len(data) - length, 0) + 1, KERNEL_BYTES):
                    span = data[begin : begin + KERNEL_BYTES + length - 1]
                    *ids, text, place, strings = text_runs(span, np.minimum(offsets, len(span)), length)
                    found.append((*ids, text + base, _code(place + begin, strings, 0)))
                base += piece.num_rows
            gram, whole, left, right, text, code = (np.concatenate(c) for c in zip(*found, strict=True))
            if not len(gram):
                continue
            doc = batch.column("doc_id").to_numpy()[text]
            gone, mixed, lead = _judge_runs(gram, whole, (left, right), doc, np.zeros(len(doc), dtype=np.uint8))
            local = gone | mixed
            yield outgoing(-1 - doc[local] % parts, (doc[local], code[local] + ~gone[local]))
            sent = ~gone & (~mixed | lead)
            part = (gram[sent].astype(np.uint64) * np.uint64(parts)) >> np.uint64(32)
            columns = (gram, (whole >> np.uint64(32)).astype(np.uint32), left, right, doc, code, mixed.astype(np.uint8))
            yield outgoing(part.astype(np.int64), tuple(c[sent] for c in columns))

    return run


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["part"]):
        part = table["part"].to_numpy()
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if part[begin] < 0:
                yield _decided(*unpacked(table, begin, end, ("<i8", "<i8")))
                continue
            gram, high, left, right, doc, code, mixed = unpacked(table, begin, end, RUN_TYPES)
            whole = high.astype(np.uint64) << np.uint64(32) | left.astype(np.uint64) << np.uint64(16) | right
            gone, several, _ = _judge_runs(gram, whole, (left, right), doc, mixed)
            told = gone | (several & (mixed == 0))
            yield _decided(doc[told], code[told] + ~gone[told])


def _later_copies(ids: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings an earlier document among these has too."""
    order = np.lexsort((doc, ids))
    new = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    out = np.zeros(len(ids), dtype=bool)
    out[order] = doc[order] > doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return out


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a batch, and the text index of each."""
    codes = batch.column("codes")
    counts = codes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return codes.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(batch.num_rows), counts)


def _send_strings(length: int, parts: int) -> ArrowStage:
    """Single strings of the runs left to refine, to the buckets of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=BATCH_BYTES):
            found = []
            for piece in chunks([batch], limit=KERNEL_BYTES):
                data, offsets = text_bytes(piece.column("text"))
                codes, text = _flat(piece)
                strings = codes // 2 % 64 + 1
                inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
                place, text = np.repeat(codes // 128, strings) + inner, np.repeat(text, strings)
                ids = bucket_ids(data, length)[0][place + offsets[text]]
                found.append((ids, piece.column("doc_id").to_numpy()[text], place))
            ids, doc, place = (np.concatenate(c) for c in zip(*found, strict=True))
            gone, code = _later_copies(ids, doc), _code(place, 1, 0)
            yield outgoing(-1 - doc[gone] % parts, (doc[gone], code[gone]))
            part = ((ids[~gone] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            yield outgoing(part.astype(np.int64), (ids[~gone], doc[~gone], code[~gone]))

    return run


def _settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["part"]):
        part = table["part"].to_numpy()
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if part[begin] < 0:
                yield _decided(*unpacked(table, begin, end, ("<i8", "<i8")))
                continue
            ids, doc, code = unpacked(table, begin, end, STRING_TYPES)
            gone = _later_copies(ids, doc)
            yield _decided(doc[gone], code[gone])


def _cut_texts(length: int) -> ArrowStage:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            codes, text = _flat(batch)
            begin = codes // 128 + offsets[text]
            cover = np.bincount(begin, minlength=len(data) + 1).astype(np.int64)
            cover -= np.bincount(begin + codes // 2 % 64 + length, minlength=len(data) + 1)[: len(data) + 1]
            gone = np.cumsum(cover)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[firsts] = gone[firsts]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
            left = data[~gone].tobytes()
            ends = offsets - removed
            kept = [left[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "n_removed": pa.array(np.diff(removed), pa.int64()),
                    "n_spans": pa.array(np.diff(spans), pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                }
            )

    return run


def remove_repeated_text(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts in a smaller doc_id's text.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes that stay, in
    order) and kept_sha256. Strings are judged on the input texts and never span two of them.
    ``length`` may be 44 to 83. Null and empty texts come back empty; repeats inside one document stay;
    rows that repeat a doc_id are one document to each other; a row without doc_id stays whole.
    """
    if not 44 <= length <= 83:
        raise ValueError("length must be between 44 and 83 bytes")
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // TASK_BYTES))

    def settled(sent: DataFrame, judge: ArrowStage) -> DataFrame:
        return sent.repartition(min(parts, MOST_TASKS), "part").sortWithinPartitions("part").mapInArrow(judge, DECIDED)

    # Both joins below read the texts through the same exchange, which Spark then runs once.
    known = texts.where("doc_id is not null")
    runs = written(settled(known.mapInArrow(_send_runs(length, parts), PACKED), _settle_runs))
    unclear = runs.where("code % 2 = 1").groupBy("doc_id").agg(F.collect_set("code").alias("codes"))
    strings = settled(known.join(unclear, "doc_id").mapInArrow(_send_strings(length, parts), PACKED), _settle_strings)
    gone = runs.where("code % 2 = 0").union(strings).groupBy("doc_id").agg(F.collect_list("code").alias("codes"))
    whole = texts.where("doc_id is null").withColumn("codes", F.lit(None).cast("array<bigint>"))
    return known.join(gone, "doc_id", "left").union(whole).mapInArrow(
        _cut_texts(length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string",
    )
