"""Documents that leak benchmark items, found by greedy string tiling.

Runs of ``least_words`` equal words (rolling Karp-Rabin hashes) seed the matches between a document
and an item. Seeds in a row on one diagonal form a maximal match. The longest match is marked first;
what it leaves of overlapping matches goes back into the queue. The marked share of the item's words
is its coverage, which also catches passages whose parts were reordered.

Only items that share a telling seed with a text are tiled. Tiles that cover enough of an item hold several of
its seeds, so its most common ones can be left out of the search without missing a leak: a phrase with which
thousands of items begin finds none of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.files import read_array, write_array
from cohortlab.llm.text import chunks, shingles, text_bytes, word_hashes
from cohortlab.session import new_run_dir

#: Benchmark text that goes to every task at once; a larger benchmark is compared block by block.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class TilingConfig:
    """Shortest tile in words, and the share of an item that tiles must cover for a leak."""

    least_words: int = 5
    coverage: float = 0.75


@dataclass
class Items:
    """One block of benchmark items: ids, sizes in words, the seeds of all items in their order with the bounds
    of each item, and the telling seeds by hash with their items."""

    ids: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    bounds: np.ndarray
    telling: np.ndarray
    owner: np.ndarray

    def saved(self, folder: str) -> tuple[str, ...]:
        """Files with the block's arrays, from which tasks load it."""
        return tuple(write_array(folder, getattr(self, f.name)) for f in fields(self))


def load_items(ids: list[int], texts: list[str | None], config: TilingConfig) -> Items:
    words, word_bounds = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    seeds, bounds = shingles(words, word_bounds, config.least_words)
    sizes, counts = np.diff(word_bounds), np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), counts)
    # A tile of n words holds at least n / width seeds, so an item's tiles hold this many and one may be spared.
    spared = np.ceil(config.coverage * sizes / config.least_words - 1e-9) - 1
    _, kind, common = np.unique(seeds, return_inverse=True, return_counts=True)
    order = np.lexsort((-common[kind], owner))
    telling = order[np.arange(len(order)) - np.repeat(bounds[:-1], counts) >= spared[owner]]
    telling = telling[np.argsort(seeds[telling], kind="stable")]
    return Items(np.array(ids, dtype=np.int64), sizes, seeds, bounds, seeds[telling], owner[telling])


def maximal_matches(text_place: np.ndarray, item_place: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Join seeds that follow each other in both texts: (-length, text place, item place)."""
    order = np.lexsort((text_place, text_place - item_place))
    t, i = text_place[order], item_place[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(t) != 1) | (np.diff(i) != 1)]))
    lengths = np.diff(np.append(starts, len(t))) + width - 1
    return list(zip((-lengths).tolist(), t[starts].tolist(), i[starts].tolist(), strict=True))


def tiled_words(matches: list[tuple[int, int, int]], item_words: int, width: int) -> int:
    """Words of the item that greedy tiling covers with matches of at least ``width`` words."""
    text_marks: set[int] = set()
    item_marks = bytearray(item_words)
    heapify(matches)
    while matches and len(text_marks) < item_words:
        length, t, i = heappop(matches)
        free = [k for k in range(-length) if not item_marks[i + k] and t + k not in text_marks]
        if len(free) == -length:
            text_marks.update(range(t, t - length))
            item_marks[i : i - length] = b"\1" * -length
            continue
        begin = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - begin >= width:
                    heappush(matches, (begin - k, t + free[begin], i + free[begin]))
                begin = k
    return len(text_marks)


def candidates(seeds: np.ndarray, bounds: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, item) pairs that share a telling seed; a text's repeated seeds are looked up once."""
    known = np.flatnonzero(items.telling[np.minimum(np.searchsorted(items.telling, seeds), len(items.telling) - 1)] == seeds)
    row = np.searchsorted(bounds, known, side="right") - 1
    order = np.lexsort((seeds[known], row))
    known, row = known[order], row[order]
    fresh = (np.diff(row, prepend=-1) != 0) | np.append(True, seeds[known][1:] != seeds[known][:-1])[: len(known)]
    asked, row = known[fresh], row[fresh]
    low = np.searchsorted(items.telling, seeds[asked])
    counts = np.searchsorted(items.telling, seeds[asked], side="right") - low
    owner = items.owner[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    pairs = np.unique(np.repeat(row, counts) * len(items.ids) + owner)
    return pairs // len(items.ids), pairs % len(items.ids)


def batch_leaks(batch: pa.RecordBatch, items: Items, config: TilingConfig) -> list[tuple[int, int, int]]:
    """(row of the batch, item index, tiled words) of every leak in a batch of texts."""
    seeds, bounds = shingles(*word_hashes(*text_bytes(batch.column("text"))), config.least_words)
    if not len(seeds) or not len(items.telling):
        return []
    leaks, text, order = [], -1, np.zeros(0, dtype=np.int64)
    for row, item in zip(*(c.tolist() for c in candidates(seeds, bounds, items)), strict=True):
        own = seeds[bounds[row] : bounds[row + 1]]
        if row != text:
            text, order = row, np.argsort(own, kind="stable")
        wanted, ordered = items.seeds[items.bounds[item] : items.bounds[item + 1]], own[order]
        low = np.searchsorted(ordered, wanted)
        counts = np.searchsorted(ordered, wanted, side="right") - low
        text_place = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        item_place = np.repeat(np.arange(len(wanted)), counts)
        words = int(items.words[item])
        width = min(config.least_words, words)
        tiled = tiled_words(maximal_matches(text_place, item_place, width), words, width)
        if tiled >= config.coverage * words:
            leaks.append((row, item, tiled))
    return leaks


def item_blocks(benchmark: DataFrame, config: TilingConfig, limit: int = BLOCK_BYTES) -> list[tuple[str, ...]]:
    """The whole benchmark in blocks of about ``limit`` bytes, as files in the shared folder.

    One block at a time passes through the driver.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total, folder = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0, new_run_dir(benchmark.sparkSession, "benchmark")
    blocks = -(-total // limit)
    out = []
    for k in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {k}")).collect()
        out.append(load_items([r.item_id for r in rows], [r.text for r in rows], config).saved(folder))
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()) -> DataFrame:
    """Every (document, benchmark item) whose tiles cover enough of the item.

    Returns doc_id, item_id, tiled_words, item_words, coverage. Reads doc_id and text of ``docs`` and
    item_id and text of ``benchmark``. An item shorter than a tile leaks only where a text consists of
    exactly its words. Null, empty and blank texts on either side leak nothing; repeated rows are
    judged each by itself.
    """

    def find(files: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*map(read_array, files))
            for batch in chunks(batches):
                leaks = batch_leaks(batch, items, config)
                row, item, tiled = np.array(leaks, dtype=np.int64).reshape(-1, 3).T
                words = items.words[item]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row)),
                        "item_id": items.ids[item],
                        "tiled_words": tiled,
                        "item_words": words.astype(np.int64),
                        "coverage": tiled / words,
                    }
                )

        return run

    schema = "doc_id bigint, item_id bigint, tiled_words bigint, item_words bigint, coverage double"
    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for files in item_blocks(benchmark, config):
        found = found.union(texts.mapInArrow(find(files), schema))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()) -> DataFrame:
    """``docs`` with all its columns, without the documents that leak a benchmark item."""

    def clean(files: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*map(read_array, files))
            for batch in chunks(batches):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _, _ in batch_leaks(batch, items, config)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for files in item_blocks(benchmark, config):
        docs = docs.mapInArrow(clean(files), docs.schema)
    return docs
