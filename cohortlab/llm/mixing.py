"""Mix sources to target weights by the cube method of balanced sampling.

A source whose target is r times its size takes each document floor(r) times, and once more with chance
p = r - floor(r). Independent draws would miss the target, most of all where a few documents are very long. The
cube method draws them together: three documents with open chances p, q, r can move along the one direction that
keeps both p + q + r and their expected words, until one of them is certain to stay or to go. It leaves and the
next comes in, so documents and words stay balanced to the end, where only a few documents remain to be landed.

Documents come longest first. A few of each magnitude of length (as it halves) are kept for the landing, where
every document still open is decided, longest first, so that the words taken come closest to those expected. A
large source is drawn in blocks, whose open documents meet in the next step.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.linking import written

#: Documents drawn one after another in one block.
BLOCK_DOCS = 4_000
#: Documents of each magnitude of length that a block leaves for the landing.
LANDING = 3

WORD = r"[^\x20\x09-\x0D]+"


class _Unit:
    __slots__ = ("chance", "row", "words")

    def __init__(self, row: tuple, words: int, chance: float):
        self.row, self.words, self.chance = row, words, chance


def _move(three: list[_Unit], rng: random.Random) -> None:
    """Move the chances along the direction that keeps their sum and the expected words, until one is 0 or 1."""
    a, b, c = (u.words for u in three)
    way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
    forth = [((1 - u.chance) if w > 0 else u.chance) / abs(w) if w else float("inf") for u, w in zip(three, way, strict=True)]
    back = [(u.chance if w > 0 else (1 - u.chance)) / abs(w) if w else float("inf") for u, w in zip(three, way, strict=True)]
    far, near = min(forth), min(back)
    ahead = rng.random() * (far + near) < near
    limits, step = (forth, far) if ahead else (back, -near)
    for u, w, limit in zip(three, way, limits, strict=True):
        if limit == abs(step):
            u.chance = float((w > 0) == ahead)
        elif w:
            u.chance = min(1.0, max(0.0, u.chance + step * w))


def _land(units: list[_Unit]) -> None:
    """Decide each document, longest first, so that the words taken come closest to those expected.

    To take a document adds half its words to what half of all open words gives, to leave it subtracts them.
    """
    missing = sum(u.words * (u.chance - 0.5) for u in units)
    for u in sorted(units, key=lambda u: -u.words):
        u.chance = float(missing > 0) if u.words else round(u.chance)
        missing -= u.words * (u.chance - 0.5)


def _draw(seed: int, columns: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decide the documents of each (source, block), which arrive one after another, longest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, held, waiting, out, rng = None, False, [], [], [], random.Random()
        magnitude, kept, schema = float("inf"), 0, None

        def close() -> None:
            rest = [*held, *waiting]
            if last:
                _land(rest)
            out.extend(rest)
            held.clear()
            waiting.clear()

        def decided() -> pa.RecordBatch:
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*(u.row for u in out), strict=True), schema, strict=False)]
            return pa.record_batch([*arrays, pa.array([u.chance for u in out], pa.float64())], [*columns, "chance"])

        for batch in batches:
            schema = [batch.schema.field(c) for c in columns]
            data = [batch.column(c).to_pylist() for c in (*columns, "block", "last", "words", "chance")]
            for *row, block, final, words, chance in zip(*data, strict=True):
                if (row[0], block) != key:
                    close()
                    key, last, magnitude, kept = (row[0], block), final, float("inf"), 0
                    rng.seed(f"{seed} {block} {row[0]}")
                if 0 < words <= magnitude / 2:
                    magnitude, kept = words, 0
                kept += 1
                (waiting if kept <= LANDING else held).append(_Unit(tuple(row), words, chance))
                if len(held) == 3:
                    _move(held, rng)
                    out += [u for u in held if u.chance in (0.0, 1.0)]
                    held[:] = [u for u in held if u.chance not in (0.0, 1.0)]
            if out:
                yield decided()
                out.clear()
        close()
        if out:
            yield decided()

    return run


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Columns source and weight: the sources of ``docs`` by code point, null last, weigh ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: int) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): words to take from each source.

    Together the targets are ``share`` times all words, in proportion to the weights. None exceeds ``most``
    times its source's size; what such a source can't give is shared among the others by weight, again and
    again. The end of that is one level for all: a target is weight times level, or the source's limit. Sources
    are ordered by the level at which they reach their limit; one row per source goes through one task.
    """
    limit = F.col("source_size") * float(most)
    rows = sizes.withColumn("_full", limit / F.col("weight"))
    order = Window.orderBy("_full", "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"]
    target = F.least(limit, F.coalesce(F.col("weight") * level, limit))
    return rows.withColumn("target", target).drop("_full", "_level")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 2, seed: int = 7) -> DataFrame:
    """How often a mix takes each document, so that the words taken from each source come near its target.

    ``docs`` has doc_id, source and text, ``weights`` one row per source with its weight above 0. Returns one row
    per row of ``docs``: doc_id, source, text_hash, ``size`` (words: characters other than space, tab and line
    breaks in a row), ``source_size``, ``target`` (see ``source_targets``), ``copies`` (0 to ``most``) and
    ``taken`` (words times copies). Documents without words are taken at the same rate as others. A null source
    is a source. Rows equal in doc_id, source and text are taken equally often. The same rows give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    units = docs.select("source", "doc_id", F.xxhash64("text").alias("text_hash"), size.alias("size"))
    units = written(units.groupBy("source", "doc_id", "text_hash", "size").agg(F.count("*").alias("rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("docs"))
    weighted = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.*", "w.weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = written(source_targets(weighted, share, most).withColumn("rate", rate).drop("weight"))

    keys = ["source", "doc_id", "text_hash", "size", "rows"]
    chance = F.col("rate") - F.floor("rate")
    same = F.expr("u.source <=> t.source")
    rows = units.alias("u").join(targets.alias("t"), same).select(*[f"u.{k}" for k in keys], "t.docs", chance.alias("chance"))
    decided, step = rows.where("chance = 0").select(*keys, "chance"), 0
    rows, open_docs = rows.where("chance > 0"), targets.agg(F.max("docs")).first()[0] or 0
    types = ", ".join(f"{k} {units.schema[k].dataType.simpleString()}" for k in keys)
    while True:
        blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
        placed = rows.withColumn("words", F.col("size") * F.col("rows")).withColumn("last", blocks <= 1)
        placed = placed.withColumn("block", F.pmod(F.xxhash64(F.lit(step), "doc_id", "text_hash"), blocks))
        placed = placed.repartition("source", "block").sortWithinPartitions("source", "block", F.desc("words"), "doc_id", "text_hash")
        drawn = written(placed.mapInArrow(_draw(seed + step, keys), f"{types}, chance double"))
        decided = decided.union(drawn.where("chance in (0, 1)"))
        if open_docs <= BLOCK_DOCS:
            break
        rows = drawn.where("chance not in (0, 1)")
        left = rows.groupBy("source").agg(F.count("*").alias("docs"))
        open_docs = left.agg(F.max("docs")).first()[0] or 0
        rows = rows.alias("u").join(left.alias("t"), same).select("u.*", "t.docs")
        step += 1
    copies = F.col("t.rate").cast("bigint") + F.col("u.chance").cast("bigint")
    mixed = decided.alias("u").join(targets.alias("t"), same).withColumn("copies", copies)
    mixed = mixed.withColumn("_row", F.explode(F.expr("sequence(1, u.rows)")))
    return mixed.select(
        "u.doc_id", "u.source", "u.text_hash", "u.size", "t.source_size", "t.target", "copies", (F.col("u.size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix``, a result of ``mix_sources`` for them, takes it."""
    taken = mix.where("copies > 0").select("doc_id", "source", "text_hash", "copies").distinct().alias("m")
    rows = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d")
    same = F.expr("d.doc_id <=> m.doc_id and d.source <=> m.source and d._text_hash = m.text_hash")
    copies = rows.join(taken, same).select("d.*", F.explode(F.expr("sequence(1, m.copies)")).alias("_copy"))
    return copies.select(docs.columns)
