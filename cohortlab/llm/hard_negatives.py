"""Hard negatives of anchor vectors by Fagin's threshold algorithm.

Vectors are rounded to integers, so that scores (inner products) are exact and ties are real. Rows are dealt
over blocks of bounded size, and each block keeps one sorted list per dimension. An anchor reads all lists at
once, from the top where its own component is positive and from the bottom where it is negative, and scores
every row that turns up in any of them. No unseen row can score more than the anchor would with the last
values read, the threshold. Once that falls strictly below the last place that still counts, the block is
done: strictly, because equal scores are ranked by id.

Positives are searched first. Each gives a window of scores, and the second search fills the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.linking import checkpointed

#: Rounded components up to this give exact sums in vectors of up to 8,192 numbers; rows beyond it take no part.
LARGEST = 1 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Components become floor(scale * x). Each anchor has ``positives`` rows of its label, and each of
    these ``negatives`` rows of other labels that score at least ``least_percent`` and at most 100 percent of
    it. About ``block_rows`` rows are indexed at once, for as many anchors."""

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    block_rows: int = 8192


class _Index:
    """The rows of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.lists = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))
        self.values = np.take_along_axis(vectors.T, self.lists, axis=1)
        # Sums of up to 2^24 are exact in single precision.
        largest = np.abs(vectors).max(initial=0)
        self.exact = largest * largest * vectors.shape[1] < 1 << 24
        self.vectors = vectors.astype(np.float32) if self.exact else vectors

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows newly seen at growing depths, their scores, and the most that any other row can score."""
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        n, depth, reach = len(self.ids), 0, 32
        single = self.exact and np.abs(anchor).max(initial=0) ** 2 * len(anchor) < 1 << 24
        factors = anchor.astype(np.float32) if single else anchor
        unseen = np.ones(n, dtype=bool)
        while depth < n:
            stop = min(n, depth + reach) if len(up) + len(down) else n
            before = unseen.copy()
            unseen[self.lists[up, depth:stop]] = False
            unseen[self.lists[down, n - stop : n - depth]] = False
            if stop == n:
                unseen[:] = False
            rows = np.flatnonzero(before & ~unseen)
            threshold = -np.inf
            if unseen.any():
                threshold = self.values[up, stop - 1] @ anchor[up] + self.values[down, n - stop] @ anchor[down]
            yield rows, (np.take(self.vectors, rows, axis=0) @ factors).astype(np.float64), threshold
            if threshold == -np.inf:
                break
            depth, reach = stop, 2 * reach


def _best(ids: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:wanted]


def _search(index: _Index, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int):
    """Per window low..high the first ``wanted`` allowed rows, as (window, ids, scores)."""
    ids, scores = [np.zeros((0,), dtype=np.int64) for _ in low], [np.zeros((0,)) for _ in low]
    open_windows = list(range(len(low)))
    for rows, found, threshold in index.read(anchor):
        rows, found = rows[allowed[rows]], found[allowed[rows]]
        for w in open_windows:
            inside = (found >= low[w]) & (found <= high[w])
            if inside.any():
                all_ids = np.concatenate([ids[w], index.ids[rows[inside]]])
                all_scores = np.concatenate([scores[w], found[inside]])
                best = _best(all_ids, all_scores, wanted)
                ids[w], scores[w] = all_ids[best], all_scores[best]
        open_windows = [
            w for w in open_windows if threshold >= low[w] and not (len(ids[w]) == wanted and threshold < scores[w][-1])
        ]
        if not open_windows:
            break
    return zip(range(len(low)), ids, scores, strict=True)


def _width(column: pa.Array) -> int:
    return column.value_lengths().to_numpy(zero_copy_only=False).max()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _mine(wanted: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of a block and a group arrive one after another, each with its rows first and then its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, rows, index, width = None, [], None, 0
        for batch in batches:
            pairs, asks = batch.column("pair").to_numpy(), batch.column("asks").to_numpy()
            cuts = np.flatnonzero((pairs[1:] != pairs[:-1]) | (asks[1:] != asks[:-1])) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(pairs)], strict=True):
                part = batch.slice(begin, end - begin)
                if begin == end:
                    continue
                if pairs[begin] != pair:
                    pair, rows, index = pairs[begin], [], None
                if not asks[begin]:
                    rows.append(part)
                    continue
                if not rows:
                    continue
                if index is None:
                    table = pa.Table.from_batches(rows)
                    stored = table["vector"].combine_chunks()
                    width = _width(stored)
                    index = _Index(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(stored, width))
                found, asked = [], part.column("vector")
                vectors = _matrix(asked, max(width, _width(asked)))[:, :width]
                windows = part.column("windows").to_pylist()
                for k, (anchor, label) in enumerate(zip(part.column("id").to_numpy(), part.column("label").to_numpy(), strict=True)):
                    allowed = index.labels == label
                    allowed = allowed & (index.ids != anchor) if same_label else ~allowed
                    low, high = np.array([w["low"] for w in windows[k]], dtype=float), np.array([w["high"] for w in windows[k]], dtype=float)
                    for w, ids, scores in _search(index, vectors[k], allowed, low, high, wanted):
                        found += [(anchor, w, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
                if found:
                    names = ("anchor_id", "window", "id", "score")
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in ([int(v) for v in c] for c in zip(*found, strict=True))], names)

    return run


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    """The first ``wanted`` rows per anchor and window over all blocks."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Per anchor and positive the hardest negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id (bigint), embedding (array of numbers) and label (an integer); ``is_anchor`` marks
    the rows to search for. An anchor's positives are the best other rows of its label. Negatives have
    another label and a score from ``least_percent`` to 100 percent of the positive's; a positive below 0 has
    none. Higher scores come first, ties by smaller vec_id; fewer are returned where there are no more.

    Rows without vec_id, label or vector, with a null, infinite or NaN component, or with a rounded component
    beyond 2^20 take no part. Shorter vectors count as ending in zeros. Of rows that repeat a vec_id one is
    used, that with the smallest label and vector.
    """
    embedding = F.transform("embedding", lambda x: F.floor(x.cast("double") * config.scale).cast("double"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * config.scale) < LARGEST, F.lit(False)))
    rows = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), embedding.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = checkpointed(rows)
    sizes = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, groups = (max(1, -(-size // config.block_rows)) for size in sizes)
    # Every block of rows meets every group of anchors once, in a pair of its own.
    block, group = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (blocks, groups))
    every_block, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, groups))
    stored = rows.withColumn("other", every_group).select((block * groups + F.col("other")).alias("pair"), F.lit(0).alias("asks"), "id", "label", "vector")
    window = "array<struct<low: double, high: double>>"

    def search(anchors: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        asking = anchors.withColumn("other", every_block).select((F.col("other") * groups + group).alias("pair"), F.lit(1).alias("asks"), "id", "label", "vector", "windows")
        arranged = stored.withColumn("windows", F.lit(None).cast(window)).union(asking).repartition("pair").sortWithinPartitions("pair", "asks")
        return _ranked(arranged.mapInArrow(_mine(wanted, same_label), "anchor_id bigint, window bigint, id bigint, score bigint"), wanted)

    anchors = rows.where("anchor")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = checkpointed(search(anchors.withColumn("windows", everything), config.positives, True))
    limits = F.struct("rank", F.expr(f"double((score * {config.least_percent} + 99) div 100)").alias("low"), F.col("score").cast("double").alias("high"))
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(limits)).alias("limits"))
    windows = windows.select("id", F.transform("limits", lambda x: F.struct(x.low.alias("low"), x.high.alias("high"))).alias("windows"))
    negatives = search(anchors.join(windows, "id"), config.negatives, False)
    positives = positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
