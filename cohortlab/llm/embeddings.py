"""Near-duplicate vectors by a pivot-permutation index.

A bounded sample of vectors serves as pivots. Every vector is described by its nearest pivots in
order, and each pivot has an inverted list of the vectors that name it. Vectors of one list that
share enough pivots are candidates; their cosine similarity is then computed in double precision.
Lists are compared in blocks, so no pair ever becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.linking import checkpointed, connected_components
from cohortlab.llm.text import whole_groups


@dataclass(frozen=True)
class PivotConfig:
    """Least cosine of a link; at least ``pivots`` and at most ``most_pivots`` reference vectors (about
    the square root of the row count between them); pivots named per vector; pivots a candidate shares."""

    cosine: float = 0.93
    pivots: int = 128
    most_pivots: int = 4096
    named: int = 8
    shared: int = 2
    block_rows: int = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, since squares of very large or small numbers leave the range of doubles."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _name_pivots(pivots: np.ndarray, named: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per vector and named pivot; the vector travels as bytes, its pivots ordered by nearness."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                width = min(size, pivots.shape[1])
                near = _unit(vectors.astype(np.float64))[:, :width] @ pivots[:, :width].T
                order = np.argsort(-near, axis=1, kind="stable")[:, :named].astype(np.int32)
                again = np.repeat(np.arange(len(vectors)), order.shape[1])
                yield pa.record_batch(
                    {
                        "id": part.column("id").take(pa.array(again)),
                        "label": part.column("label").take(pa.array(again)),
                        "size": np.full(len(again), size, dtype=np.int32),
                        "pivot": order.ravel(),
                        "copies": part.column("copies").take(pa.array(again)),
                        "vector": pa.array([vectors[i].astype(np.float64).tobytes() for i in range(len(vectors))], pa.binary()).take(pa.array(again)),
                        "names": pa.array([row.tobytes() for row in order], pa.binary()).take(pa.array(again)),
                    }
                )

    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` rows over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(config: PivotConfig) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["grp", "pair"]):
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                rows = table.slice(begin, end - begin)
                block = rows["block"].to_numpy()
                left = np.flatnonzero(block == block.min())
                right = np.flatnonzero(block == block.max())
                # Blocks i and j meet in pair (i, j); a pair that holds one block twice compares it with itself.
                if rows["alone"][0].as_py():
                    right = left
                elif len(left) == len(block):
                    continue
                vectors = _unit(np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(block), -1))
                names = np.frombuffer(b"".join(rows["names"].to_pylist()), dtype=np.int32).reshape(len(block), -1)
                pivot = rows["pivot"][0].as_py()
                known, flat = np.unique(names, return_inverse=True)
                member = np.zeros((len(block), len(known)), dtype=np.float32)
                member[np.arange(len(block))[:, None], flat.reshape(names.shape)] = 1
                earlier = member[:, known < pivot]
                link = (member[left] @ member[right].T >= config.shared) & (earlier[left] @ earlier[right].T == 0)
                link &= vectors[left] @ vectors[right].T >= config.cosine
                a, b = np.nonzero(link)
                a, b = left[a], right[b]
                a, b = a[a != b], b[a != b]
                copies = rows["copies"].to_numpy()
                links = np.bincount(a, weights=copies[b], minlength=len(block))
                if right is not left:
                    links += np.bincount(b, weights=copies[a], minlength=len(block))
                met = np.flatnonzero(links)
                ids = rows["id"].to_numpy()
                roots = _roots(len(block), a, b)
                yield pa.record_batch({"id": ids[met], "links": links[met].astype(np.int64), "root": ids[roots[met]]})

    return run


def near_vectors(vectors: DataFrame, config: PivotConfig = PivotConfig()) -> DataFrame:
    """Group near-duplicate vectors of equal label: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id (bigint), embedding (array of numbers) and label. n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable over links, kept marks that
    vector. Vectors that are null, zero, or hold null or non-finite components, and rows without label
    or vec_id, link with nothing; so do vectors of different length. Equal vectors are compared once.
    """
    embedding = F.col("embedding").cast("array<double>")
    sound = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(embedding, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", embedding.alias("embedding"))
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    keyed = rows.withColumns({f"key{k}": F.when(F.col("sound"), F.xxhash64(F.lit(k), "embedding")) for k in (1, 2)})
    same = ["label", "key1", "key2"]
    classes = checkpointed(
        keyed.where("sound").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    wanted = int(min(config.most_pivots, max(config.pivots, classes.count() ** 0.5)))
    sample = [r.embedding for r in classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").collect()]
    width = max(map(len, sample), default=1)
    pivots = _unit(np.array([v + [0.0] * (width - len(v)) for v in sample]).reshape(-1, width)) if sample else np.zeros((1, 1))

    named = classes.select("id", "label", "copies", "embedding").mapInArrow(
        _name_pivots(pivots, config.named),
        f"id bigint, label {vectors.schema['label'].dataType.simpleString()}, size int, pivot int, copies bigint, vector binary, names binary",
    )
    named = named.withColumn("grp", F.xxhash64("label", "size", "pivot"))
    sizes = named.groupBy("grp").agg(F.ceil(F.count("*") / config.block_rows).cast("int").alias("blocks"), F.count("*").alias("n"))
    placed = named.join(sizes.where("n > 1"), "grp").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other").cast("bigint") * F.col("blocks") + F.greatest("block", "other")
    compared = checkpointed(
        placed.select("grp", pair.alias("pair"), "block", (F.col("block") == F.col("other")).alias("alone"), "id", "pivot", "copies", "vector", "names")
        .repartition("grp", "pair")
        .sortWithinPartitions("grp", "pair", "id")
        .mapInArrow(_compare(config), "id bigint, links bigint, root bigint")
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = classes.drop("embedding").join(links, "id", "left").join(components, "id", "left")
    found = found.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.drop("embedding").join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
