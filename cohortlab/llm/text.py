"""Whole Arrow columns of text as byte, word and word-sequence arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that temporary arrays stay small whatever the batch size.
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUE = odd_constants(256, 11)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
BYTE_VALUE[IS_SPACE] = 0
BASE = np.uint64(0x9FB21C651E98DF25)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and where each begins (one more offset than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text (a longer text comes alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and each text's first word index (one more than texts)."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, never 0, and each text's first word index."""
    starts, bounds = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = BYTE_VALUE[data[starts[0] :]] * powers(BASE, int(spans.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])) | np.uint64(1), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row per text; a text with fewer words is one shingle."""
    counts = np.diff(bounds)
    first, last = np.repeat(bounds[:-1], counts), np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    keep = np.flatnonzero((at + size <= last) | ((at == first) & (last - first < size)))
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(keep), dtype=np.uint64)
    for j, factor in enumerate(odd_constants(size, 77)):
        total += np.where(keep + j < last[keep], padded[keep + j], np.uint64(0)) * factor
    return mix(total), np.searchsorted(keep, bounds)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Read rows that arrive ordered by integer ``keys`` and yield tables of whole groups with group bounds."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        cuts = np.flatnonzero(change) + 1
        if len(cuts):
            yield table.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            held = table.slice(cuts[-1])
        else:
            held = table
    if held is not None:
        yield held, np.array([0, held.num_rows])
