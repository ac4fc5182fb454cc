"""Links within groups and the components they form, without a row per pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import whole_groups
from cohortlab.session import checkpoint_dir, new_run_dir

#: Most members of a group that one task compares with each other.
BLOCK_ROWS = 4096

#: Turns a column of payloads into ``match(i, others) -> mask``: which of ``others`` link with row i.
Matcher = Callable[[pa.ChunkedArray], Callable[[int, np.ndarray], np.ndarray]]


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, as compressed columns: for many rows of plain numbers it takes far less disk."""
    folder = new_run_dir(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``edges`` (a, b: bigint): columns id, component.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are tied to the smallest neighbour. Both are a grouped minimum and a join, so a node with
    very many links is combined before the shuffle and split by the skew join. Rows with a null or
    with a = b carry no link; no links give no rows.
    """
    edges = checkpointed(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").union(least.where("a != root"))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        edges = checkpointed(small.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return roots.union(edges.select("b", "b").distinct())


def _spread(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk each block from its smallest id to everything that links, comparing only with rows not yet reached."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["grp", "block"]):
            ids, groups = table["id"].to_numpy(), table["grp"].to_numpy()
            roots = np.arange(table.num_rows)
            match = matcher(table["payload"])
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                left = np.arange(begin, end)
                while len(left):
                    root, left, front = left[0], left[1:], [left[0]]
                    while front and len(left):
                        hit = match(front.pop(), left)
                        found, left = left[hit], left[~hit]
                        roots[found] = root
                        front.extend(found)
            yield pa.record_batch({"grp": groups, "id": ids, "root": ids[roots]})

    return run


def _across(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare every asking row of a block with all its other rows; yields one link per asker and root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["grp", "block"]):
            ids, roots, asks = table["id"].to_numpy(), table["root"].to_numpy(), table["asks"].to_numpy()
            match, a, b = matcher(table["payload"]), [], []
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                rows = np.arange(begin, end)
                for i in rows[asks[begin:end] > 0]:
                    others = rows[asks[begin:end] == 0]
                    met = np.unique(roots[others[match(i, others)]]) if len(others) else others
                    a += [ids[i]] * len(met)
                    b += met.tolist()
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def group_links(members: DataFrame, matcher: Matcher, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect the same ids as all matching pairs within each group would.

    ``members`` has grp and id (bigint, not null) and payload; an id may be in many groups, once in
    each. Groups of up to ``block_rows`` are settled in one task. A larger group is cut into blocks;
    its smallest id is compared with all of them, and only rows that neither reach it nor a row that
    does are compared with every other block. No task holds more than two blocks.
    """
    sizes = members.groupBy("grp").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    placed = members.join(sizes, "grp").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    payload = members.schema["payload"].dataType.simpleString()
    arranged = placed.select("grp", "block", "id", "payload").repartition("grp", "block")
    within = arranged.sortWithinPartitions("grp", "block", "id").mapInArrow(
        _spread(matcher), "grp bigint, id bigint, root bigint"
    )
    within = checkpointed(within)
    links = within.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    large = sizes.where(F.col("n") > block_rows).withColumn("blocks", blocks)
    if large.isEmpty():
        return links

    split = placed.where(F.col("n") > block_rows).join(within, ["grp", "id"])
    lead = split.where("id = lead").select("grp", F.col("payload").alias("lead_payload"))

    def near_lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                pair = pa.chunked_array([batch.column("payload").slice(i, 1), batch.column("lead_payload").slice(i, 1)])
                hit[i] = matcher(pair)(0, np.array([1]))[0]
            yield pa.record_batch([batch.column(c) for c in ("grp", "id", "root", "lead")], ["grp", "id", "root", "lead"]).filter(pa.array(hit))

    near = checkpointed(
        split.join(lead, "grp")
        .select("grp", "id", "root", "lead", "payload", "lead_payload")
        .mapInArrow(near_lead, "grp bigint, id bigint, root bigint, lead bigint")
    )
    reached = near.select("grp", "root").distinct()
    apart = split.join(reached, ["grp", "root"], "left_anti").select("grp", "id", "root", "payload", "blocks")
    apart = apart.withColumn("part", F.expr(f"explode(sequence(0, blocks - 1))"))
    apart = apart.withColumn("ask_block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    asking = apart.select("grp", F.expr("part * bigint(blocks) + ask_block").alias("block"), "id", "root", "payload", F.lit(1).alias("asks"))
    wanted = asking.select("grp", "block").distinct()
    asked = split.withColumn("part", F.col("block")).select("grp", "part", "id", "root", "payload", "blocks")
    wanted = wanted.join(large.select("grp", "blocks"), "grp").withColumn("part", F.expr("cast(block div blocks as int)"))
    asked = asked.drop("blocks").join(wanted, ["grp", "part"]).select("grp", "block", "id", "root", "payload", F.lit(0).alias("asks"))
    across = (
        asking.union(asked)
        .select("grp", "block", "id", "root", F.col("payload").cast(payload).alias("payload"), "asks")
        .repartition("grp", "block")
        .sortWithinPartitions("grp", "block", "id")
        .mapInArrow(_across(matcher), "a bigint, b bigint")
    )
    return links.union(near.select(F.col("id").alias("a"), F.col("lead").alias("b"))).union(across)
