"""Stretches of text that repeat themselves word for word, found by recursive frequency splitting.

A run is a stretch of words with smallest period q (words q apart are identical) that is at least twice q
and at least ``LEAST_WORDS`` long and can't be extended. Every word of a run occurs in it twice or more, so
a word that occurs once in a segment lies in no run of that segment and splits it. Splitting goes on in the
parts, where further words have become rare, until nothing changes. Ordinary prose is gone by then.

What survives is scanned lag by lag. A run with period q holds two words q apart at some multiple of q, so
only those places are compared, n log n of them for n words; where they agree, the stretch is extended both
ways at once by tables that name equal word sequences of 1, 2, 4, 8 ... words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import chunks

#: A run has at least this many words.
LEAST_WORDS = 12
#: Places compared at once, so that temporary arrays stay small however long a text is.
PLACES = 1 << 21


def _parts(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each stretch of equal values."""
    begins = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]])) if len(segment) else np.zeros(0, int)
    return begins, np.diff(np.append(begins, len(segment)))


def split_by_frequency(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the segment of each.

    ``words`` and ``text`` hold the number of each word and of its text. A pass that removes under a 64th of
    the words it looks at is the last for these segments; what it leaves is scanned all the same.
    """
    places, segment = np.arange(len(words)), text
    settled, first_free, width = [], int(text.max(initial=0)) + 1, int(words.max(initial=0)) + 1
    while True:
        begins, sizes = _parts(segment)
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        places, segment = places[long], segment[long]
        if not len(places):
            break
        _, kind, counts = np.unique(segment * width + words[places], return_inverse=True, return_counts=True)
        rare = counts[kind] < 2
        begins, sizes = _parts(segment)
        cut = np.add.reduceat(rare, begins, dtype=np.int64) > 0
        if rare.sum() * 64 < len(places):
            cut[:] = False
        whole = np.repeat(~cut, sizes)
        settled.append((places[whole], segment[whole]))
        change = rare | np.concatenate([[True], segment[1:] != segment[:-1]])
        parts = first_free + np.cumsum(change)
        first_free = int(parts[-1]) + 1
        left = ~whole & ~rare
        places, segment = places[left], parts[left]
    if not settled:
        return places, segment
    places, segment = (np.concatenate(c) for c in zip(*settled, strict=True))
    order = np.argsort(places)
    return places[order], segment[order]


def _name_sequences(names: np.ndarray) -> list[np.ndarray]:
    """Per power of two, a number for the sequence of so many words at each place; equal means identical."""
    levels = [names]
    while True:
        last, size = levels[-1], 1 << (len(levels) - 1)
        if len(last) <= size:
            return levels
        distinct, named = np.unique(last[:-size] * (int(last.max()) + 1) + last[size:], return_inverse=True)
        if len(distinct) == len(named):
            return levels
        levels.append(named)


def _extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` (a < b) on, or before them."""
    a, b, agreed = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size, names = 1 << k, levels[k]
        low, high = (a - size, b - size) if back else (a, b)
        inside = (low >= 0) & (high < len(names))
        same = inside & (names[np.where(inside, low, 0)] == names[np.where(inside, high, 0)])
        step = np.where(same, size, 0)
        agreed += step
        a, b = (a - step, b - step) if back else (a + step, b + step)
    return agreed


def _scan_lags(names: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of each segment, ordered; ``names`` differ between segments."""
    levels = _name_sequences(names)
    lags = sizes // 2
    begin, size = np.repeat(begins, lags), np.repeat(sizes, lags)
    lag = np.arange(lags.sum()) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    # A run's words agree with those one period on for at least ``step`` places in a row.
    step = np.maximum(LEAST_WORDS - lag, lag)
    ends = np.cumsum(-((lag - size) // step))
    found, at = [np.zeros((0, 3), dtype=np.int64)], 0
    while at < len(lag):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PLACES, side="right")))
        counts = np.diff(ends[at:stop], prepend=done)
        which = np.repeat(np.arange(at, stop), counts)
        a = begin[which] + (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)) * step[which]
        q = lag[which]
        same = names[a] == names[a + q]
        a, q = a[same], q[same]
        before = _extend(levels, a, a + q, back=True)
        length = before + _extend(levels, a, a + q, back=False) + q
        keep = length >= np.maximum(LEAST_WORDS, 2 * q)
        found.append(np.unique(np.stack([a - before, length, q], axis=1)[keep], axis=0))
        at = stop
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats at multiples of its smallest period, over the same words.
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows (place of the first word, length, period), by place and period."""
    places, segment = split_by_frequency(words, text)
    if not len(places):
        return np.zeros((0, 3), dtype=np.int64)
    begins, sizes = _parts(segment)
    number = np.repeat(np.arange(len(begins)), sizes)
    names = np.unique(number * (int(words.max()) + 1) + words[places], return_inverse=True)[1]
    runs = _scan_lags(names, begins, sizes)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
        split = [text.split() for text in texts]
        counts = np.array([len(s) for s in split])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        words = pa.array([w for s in split for w in s], pa.binary())
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = word_runs(numbers, np.repeat(np.arange(len(split)), counts))
        owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
        repeated = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(repeated)[:-1] == 0
        collapsed = [
            b" ".join(s if keep.all() else [w for w, k in zip(s, keep.tolist(), strict=True) if k])
            for s, keep in zip(split, np.split(kept, bounds[1:-1]), strict=True)
        ]
        rows = pa.StructArray.from_arrays(
            [pa.array(c) for c in (runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2])], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "runs": pa.ListArray.from_arrays(pa.array(offsets), rows),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            }
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, its ``runs``, the ``longest`` of them and the ``collapsed`` text.

    ``runs`` is an array of structs (start, length, period: bigint) in words, by start and period, with the
    text's first word numbered 0. ``longest`` is the run of greatest length, ties to the smallest start, then
    period; null without runs. ``collapsed`` keeps each run's first period and all words outside runs, joined
    by one space. Words are runs of characters other than space, tab and line breaks, compared exactly. Null
    and empty texts have no runs and collapse to ''. Rows are independent: repeated ids each give their row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    found = docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, runs {runs}, collapsed string")
    order = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    longest = F.when(order.isNotNull(), F.struct((-order.s).alias("start"), order.length.alias("length"), (-order.p).alias("period")))
    return found.select("doc_id", "runs", longest.alias("longest"), "collapsed")
