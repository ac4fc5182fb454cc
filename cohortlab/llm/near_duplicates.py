"""Near-duplicate documents by MinHash bands, sequential Bayesian pruning and exact verification.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least 0.75.
Banded signatures propose candidates. A candidate pair is compared a batch of signature positions at
a time and dropped once the posterior probability that it is similar enough falls under the chosen
miss probability. What survives is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.linking import checkpointed, connected_components, group_links
from cohortlab.llm.text import chunks, distinct, mix, odd_constants, shingles, text_bytes, word_hashes


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity ``percent`` of ``shingle_words``-word sets; ``bands`` x ``band_rows`` signature
    positions, compared ``batch`` at a time; ``miss`` is the chance of dropping a similar pair."""

    percent: int = 75
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 4
    batch: int = 16
    miss: float = 1e-5


def fewest_matches(n: int, threshold: float, miss: float) -> int:
    """Fewest equal positions of ``n`` at which P(similarity >= threshold) is still at least ``miss``.

    With a uniform prior the posterior is a Beta distribution, whose upper tail at the threshold
    equals a binomial sum.
    """
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if tail >= miss:
            return m
    return n


def _signatures(config: NearDuplicateConfig) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = odd_constants(config.bands * config.band_rows, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, bounds = shingles(*word_hashes(*text_bytes(batch.column("text"))), config.shingle_words)
            sets = [distinct(grams[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            # Low halves of the minima: they differ as surely for the search, and what links is confirmed on full sets.
            least = np.zeros((len(sets), len(factors)), dtype=np.uint16)
            keys = np.zeros((2, len(sets)), dtype=np.int64)
            if len(full):
                flat = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                for j, factor in enumerate(factors):
                    least[full, j] = np.minimum.reduceat(mix_light(flat, factor), starts).astype(np.uint16)
                keys[0, full] = np.add.reduceat(flat, starts).view(np.int64)
                keys[1, full] = np.add.reduceat(mix(flat), starts).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "key1": keys[0],
                    "key2": keys[1],
                    "signature": pa.array([row.tobytes() for row in least], pa.binary()),
                }
            )

    return run


def mix_light(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """High half of a multiplication: one member of a family of hash functions."""
    return ((values * factor) >> np.uint64(32)).astype(np.uint32)


def _band_keys(config: NearDuplicateConfig) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = odd_constants(config.band_rows, 9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
            table = table.reshape(batch.num_rows, config.bands, config.band_rows).astype(np.uint64)
            keys = mix((table * factors).sum(axis=2, dtype=np.uint64) + np.arange(config.bands, dtype=np.uint64))
            yield pa.record_batch(
                {"id": np.repeat(batch.column("id").to_numpy(), config.bands), "grp": keys.ravel().view(np.int64)}
            )

    return run


def _posterior_matcher(config: NearDuplicateConfig) -> Callable:
    width = config.bands * config.band_rows
    needed = [
        (n, fewest_matches(n, config.percent / 100, config.miss)) for n in range(config.batch, width + 1, config.batch)
    ]

    def load(payloads: pa.ChunkedArray) -> Callable[[int, np.ndarray], np.ndarray]:
        table = np.frombuffer(b"".join(payloads.to_pylist()), dtype=np.uint16).reshape(len(payloads), width)

        def match(i: int, others: np.ndarray) -> np.ndarray:
            alive, equal = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
            for n, least in needed:
                part = slice(n - config.batch, n)
                equal = equal + (table[others[alive], part] == table[i, part]).sum(axis=1)
                keep = equal >= least
                alive, equal = alive[keep], equal[keep]
            mask = np.zeros(len(others), dtype=bool)
            mask[alive] = True
            return mask

        return match

    return load


def _exact_matcher(config: NearDuplicateConfig) -> Callable:
    def load(texts: pa.ChunkedArray) -> Callable[[int, np.ndarray], np.ndarray]:
        sets: list[np.ndarray] = []
        for part in chunks(pa.table({"text": texts}).to_batches()):
            grams, bounds = shingles(*word_hashes(*text_bytes(part.column("text"))), config.shingle_words)
            sets += [distinct(grams[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        sizes = np.array([len(s) for s in sets])

        def match(i: int, others: np.ndarray) -> np.ndarray:
            own = sets[i]
            mask = np.zeros(len(others), dtype=bool)
            if not len(own):
                return mask
            small, large = np.minimum(sizes[others], len(own)), np.maximum(sizes[others], len(own))
            for k in np.flatnonzero(100 * small >= config.percent * large):
                other = sets[others[k]]
                place = np.minimum(np.searchsorted(own, other), len(own) - 1)
                common = int((own[place] == other).sum())
                mask[k] = 100 * common >= config.percent * (len(own) + len(other) - common)
            return mask

        return match

    return load


def near_duplicates(docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id (bigint) and text; other columns are ignored. component_id is the smallest
    doc_id reachable over links, kept marks that document. Null, empty and blank texts have no
    shingles and link with nothing; a text of fewer words than a shingle is one shingle. Equal sets
    are one class from the start, so large groups of copies cost one row per document. A repeated
    row comes back repeated; a row without doc_id comes back alone, with null component_id and kept.
    """
    signed = checkpointed(
        docs.select("doc_id", "text").mapInArrow(
            _signatures(config), "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, signature binary"
        )
    )
    same = ["key1", "key2", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    leaders = signed.withColumnRenamed("doc_id", "id").join(classes, ["id", *same], "left_semi").dropDuplicates(["id"])
    bands = leaders.select("id", "signature").mapInArrow(_band_keys(config), "id bigint, grp bigint")

    # Bands that hold the same documents propose the same pairs: one of them is enough.
    shared = bands.groupBy("grp").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"), F.min("id").alias("lead")
    )
    shared = shared.where("n > 1").groupBy("n", "ids", "lead").agg(F.min("grp").alias("grp")).select("grp")
    members = bands.join(shared, "grp").join(leaders.select("id", F.col("signature").alias("payload")), "id")
    candidates = connected_components(group_links(members, _posterior_matcher(config)))

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("payload"))
    verified = texts.join(candidates.withColumnRenamed("component", "grp"), "id").dropDuplicates(["grp", "id"])
    components = connected_components(group_links(verified, _exact_matcher(config)))

    merged = classes.join(components, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = signed.drop("signature").join(merged, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
