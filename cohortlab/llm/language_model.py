"""Scoring texts with a three-word language model kept as a compact trie.

The first level holds the distinct words, ordered by hash, with their counts. The second level holds the
words seen after each of them, the third the words seen after each such pair. The pointers from a node to
its followers and the followers themselves are rising number sequences in Elias-Fano form; each follower
has its discounted log-probability in one byte. A follower is found by a successor search for its number
within its context.

The trie is cut into parts of bounded size, which tasks build apart and map into memory when they score. A
part holds all that follows a range of words. A frequent word has parts of its own, each for a range of
the words after it.

Probabilities are interpolated with absolute discounting: for a context h, seen c(h) times with t(h)
distinct followers, P(w | h) = (c(h,w) - D) / c(h) + D t(h) / c(h) P(w | h without its first word); the
first term is 0 for an unseen follower, and an unseen context passes the shorter one's value on. Single
words have P(w) = (c(w) + 1) / (N + V + 1).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.files import read_arrays, write_arrays
from cohortlab.llm.linking import checkpointed
from cohortlab.llm.packing import PACKED, outgoing, unpacked
from cohortlab.llm.text import chunks, text_bytes, whole_groups, word_hashes
from cohortlab.session import new_run_dir

#: Hash of the token that ends every text and stands before its first word.
END = np.uint64(2)
#: Text bytes per part of the model, and per batch of counts.
SHARD_BYTES, BATCH_BYTES = 10 << 20, 6 << 20
#: Text bytes scored at once.
SCORED_BYTES = 3 << 20
#: A word that occurs more often than once in so many bytes of a part gets parts of its own.
SPLIT_BYTES = 16
#: What is taken off every count and given to unseen followers.
DISCOUNT = 0.5
#: Bits of the Elias-Fano upper part between two entries of its directory.
BLOCK_BITS = 128
#: Place of the k-th set bit of a byte, lowest bit first.
PLACE_OF = np.array([[([j for j in range(8) if i >> j & 1] + [8] * 8)[k] for k in range(8)] for i in range(256)], dtype=np.uint8)
#: 64-bit words whose bytes are all 1, and all 128.
EACH_BYTE, TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: A file of the first level, with the words that occur often: their places in it and counts.
WORD_FILE = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "size": pa.int64(),
        "total": pa.int64(),
        "places": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class RisingSequence:
    """Rising numbers in Elias-Fano form: low bits as they are, high parts as a unary bit string."""

    shift: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @staticmethod
    def build(values: np.ndarray) -> RisingSequence:
        gap = int(values[-1]) // max(1, len(values)) if len(values) else 0
        shift = next(s for s in (0, 8, 16, 32) if gap >> s < 32 or s == 32)
        low = (values & ((1 << shift) - 1)).astype({0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}[shift])
        place = (values >> shift) + np.arange(len(values))
        size = int(place[-1]) + 2 if len(values) else 1
        bits = np.zeros(-(-size // BLOCK_BITS) * BLOCK_BITS, dtype=np.uint8)
        bits[place] = 1
        ones = np.cumsum(bits.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.int64))
        return RisingSequence(shift, low, np.packbits(bits, bitorder="little").view("<u8"), np.concatenate([[0], ones]))

    @cached_property
    def zeros(self) -> np.ndarray:
        """Unset bits before each block, as ``ones`` has the set ones."""
        return np.arange(len(self.ones)) * BLOCK_BITS - self.ones

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Bit position of the k-th (from 0) set or unset bit of the upper part."""
        before = self.ones if bit else self.zeros
        block = np.searchsorted(before, k, side="right") - 1
        left, word = k - before[block], block * (BLOCK_BITS // 64)
        flip = np.uint64(0 if bit else 2**64 - 1)
        inside = np.bitwise_count(self.high[word] ^ flip)
        second = left >= inside
        left, word = (left - second * inside).astype(np.uint64), word + second
        bits = self.high[word] ^ flip
        # Set bits up to the end of each byte, side by side in one number.
        ends = bits - (bits >> np.uint64(1) & np.uint64(0x5555555555555555))
        pairs = np.uint64(0x3333333333333333)
        ends = (ends & pairs) + (ends >> np.uint64(2) & pairs)
        ends = (ends + (ends >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * EACH_BYTE
        shift = np.bitwise_count(((left * EACH_BYTE | TOP_BITS) - ends) & TOP_BITS).astype(np.uint64) * np.uint64(8)
        left -= (ends << np.uint64(8)) >> shift & np.uint64(255)
        return word * 64 + shift.astype(np.int64) + PLACE_OF[bits >> shift & np.uint64(255), left]

    def at(self, i: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        return (self._select(i, 1) - i << self.shift) | self.low[i].astype(np.int64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is at least each value; the length where there is none."""
        top, high = len(self.high) * 64 - int(self.ones[-1]), values >> self.shift
        low = values & ((1 << self.shift) - 1)
        inside = np.minimum(high, top - 1)
        end = np.where(high < top, self._select(inside, 0) - inside, len(self.low))
        begin = np.where((high > 0) & (high <= top), self._select(np.maximum(inside, 1) - 1, 0) - np.maximum(inside, 1) + 1, 0)
        begin = np.where(high >= top, len(self.low), begin)
        while (wide := np.flatnonzero(begin < end)).size:
            middle = (begin[wide] + end[wide]) // 2
            less = self.low[middle] < low[wide]
            begin[wide] = np.where(less, middle + 1, begin[wide])
            end[wide] = np.where(less, end[wide], middle)
        return begin


@dataclass(frozen=True)
class Level:
    """The followers of a part's nodes. A follower's number is its node times the vocabulary's width, plus its word."""

    pointers: RisingSequence
    followers: RisingSequence
    steps: np.ndarray
    step: float

    @staticmethod
    def build(numbers: np.ndarray, kinds: np.ndarray, likely: np.ndarray) -> Level:
        """``kinds`` counts the followers of each node. The step adapts to the smallest probability."""
        cost = -np.log10(likely)
        step = float(cost.max(initial=0)) / 255 or 1.0
        pointers = np.concatenate([[0], np.cumsum(kinds)])
        return Level(RisingSequence.build(pointers), RisingSequence.build(numbers), np.round(cost / step).astype(np.uint8), step)

    def arrays(self) -> list[np.ndarray]:
        both = (self.pointers, self.followers)
        return [np.array([s.shift for s in both]), np.array([self.step]), self.steps, *(a for s in both for a in (s.low, s.high, s.ones))]

    @staticmethod
    def opened(arrays: list[np.ndarray]) -> Level:
        shifts, step, steps, *rest = arrays
        return Level(RisingSequence(int(shifts[0]), *rest[:3]), RisingSequence(int(shifts[1]), *rest[3:]), steps, float(step[0]))

    def kinds(self, nodes: np.ndarray) -> np.ndarray:
        return self.pointers.at(nodes + 1) - self.pointers.at(nodes)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (-1 where absent) and discounted probability (0 where absent) of each follower."""
        place = self.followers.successor(numbers)
        inside = np.flatnonzero(place < len(self.steps))
        hit = inside[self.followers.at(place[inside]) == numbers[inside]]
        found, likely = np.full(len(numbers), -1), np.zeros(len(numbers))
        found[hit] = place[hit]
        likely[hit] = 10.0 ** (self.steps[place[hit]] * -self.step)
        return found, likely


@dataclass(frozen=True)
class FrequentWords:
    """Words whose followers are spread over several parts: ids in order, counts, first part, number of parts,
    and distinct followers. A model of N tokens has at most N * SPLIT_BYTES / SHARD_BYTES of them."""

    ids: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Where the parts of a fitted model are, and its totals. ``first`` is the id of each word file's first word
    (one more than files); ``parts`` has a file per part of the trie that holds anything."""

    tokens: int
    first: np.ndarray
    words: tuple[str | None, ...]
    frequent: FrequentWords
    parts: dict[int, str]

    @property
    def distinct(self) -> int:
        return int(self.first[-1])

    @property
    def width(self) -> int:
        """One more than the word ids; the last stands for unknown words and for nothing."""
        return self.distinct + 1

    def locate(self, words: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part and node of each word, given the word after it, and its place among the frequent words (or -1)."""
        part = np.minimum(np.searchsorted(self.first, words, side="right") - 1, len(self.words) - 1)
        node, common = words - self.first[part], np.full(len(words), -1)
        if len(self.frequent.ids):
            at = np.minimum(np.searchsorted(self.frequent.ids, words), len(self.frequent.ids) - 1)
            split = np.flatnonzero(self.frequent.ids[at] == words)
            at = common[split] = at[split]
            part[split] = self.frequent.first[at] + following[split] * self.frequent.parts[at] // self.width
            node[split] = 0
        return part, node, common


@dataclass(frozen=True)
class Grams:
    """The distinct words, pairs and triples of some texts, and which of them each token has.

    A token's pair is the token before it and itself; its triple adds the token after it (``width`` - 1 at the
    end of a text). Words are numbered in order of their hash, pairs and triples in order of their words.
    """

    words: np.ndarray
    token: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    triples: np.ndarray
    triple: np.ndarray
    counts: np.ndarray

    @property
    def width(self) -> int:
        return len(self.words) + 1

    @staticmethod
    def of(column: pa.Array) -> tuple[Grams, np.ndarray]:
        """The grams of a column of texts, and where each text begins (one more than texts)."""
        hashes, bounds = word_hashes(*text_bytes(column))
        words, token = np.unique(np.insert(hashes, bounds[1:], END), return_inverse=True)
        bounds, width = bounds + np.arange(len(bounds)), len(words) + 1
        last = bounds[1:] - 1
        earlier, later = np.roll(token, 1), np.roll(token, -1)
        earlier[bounds[:-1]], later[last] = token[last], width - 1
        pairs, pair = np.unique(earlier * width + token, return_inverse=True)
        triples, triple, counts = np.unique(pair * width + later, return_inverse=True, return_counts=True)
        return Grams(words, token, pairs, pair, triples, triple, counts), bounds


def by_part(part: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The given rows, part by part."""
    rows = rows[np.argsort(part[rows], kind="stable")]
    for piece in np.split(rows, np.flatnonzero(np.diff(part[rows])) + 1):
        if len(piece):
            yield int(part[piece[0]]), piece


class OpenModel:
    """A model's files, mapped into memory when they are first needed."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._words: dict[int, list[np.ndarray]] = {}
        self._levels: dict[int, tuple[Level, Level]] = {}

    def levels(self, part: int) -> tuple[Level, Level] | None:
        """Second and third level of a part; None where nothing falls into it."""
        if part not in self._levels and part in self.model.parts:
            arrays = read_arrays(self.model.parts[part])
            half = len(arrays) // 2
            self._levels[part] = Level.opened(arrays[:half]), Level.opened(arrays[half:])
        return self._levels.get(part)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids (the number of words where unknown) and training counts of distinct hashes in order."""
        ids, counts = np.full(len(hashes), self.model.distinct), np.zeros(len(hashes), dtype=np.int64)
        for k, rows in by_part(shard_of(hashes, len(self.model.words)), np.arange(len(hashes))):
            if self.model.words[k] is None:
                continue
            if k not in self._words:
                self._words[k] = read_arrays(self.model.words[k])
            known, seen = self._words[k]
            place = np.minimum(np.searchsorted(known, hashes[rows]), len(known) - 1)
            hit = known[place] == hashes[rows]
            ids[rows[hit]], counts[rows[hit]] = place[hit] + self.model.first[k], seen[place[hit]]
        return ids, counts

    def likely(self, grams: Grams, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: training count, and log10 probability alone and after the two tokens before it."""
        model, frequent = self.model, self.model.frequent
        ids, seen = self.look_up(grams.words)
        alone = (seen + 1) / (model.tokens + model.width)

        u, v = np.divmod(grams.pairs, grams.width)
        part, node, common = model.locate(ids[u], ids[v])
        after_one = alone[v]
        # Of each pair as a context: its place, and the weight of what is known without its first word.
        place, weight = np.full(len(u), -1), np.ones(len(u))
        for k, rows in by_part(part, np.flatnonzero(seen[u] > 0)):
            levels, times, found = self.levels(k), seen[u[rows]], np.zeros(len(rows))
            if levels:
                place[rows], found = levels[0].find(node[rows] * model.width + ids[v[rows]])
                hit = np.flatnonzero(place[rows] >= 0)
                pair_times = np.round(found[hit] * times[hit] + DISCOUNT)
                weight[rows[hit]] = DISCOUNT * levels[1].kinds(place[rows[hit]]) / pair_times
            split = common[rows[0]] >= 0
            kinds = frequent.kinds[common[rows]] if split else levels[0].kinds(node[rows])
            after_one[rows] = found + DISCOUNT * kinds / times * after_one[rows]

        context, w = np.divmod(grams.triples, grams.width)
        shorter = np.zeros(len(w), dtype=np.int64)
        shorter[grams.triple[:-1]] = grams.pair[1:]
        after_two = after_one[shorter]
        for k, rows in by_part(part[context], np.flatnonzero((w < grams.width - 1) & (place[context] >= 0))):
            h = context[rows]
            _, found = self.levels(k)[1].find(place[h] * model.width + ids[w[rows]])
            after_two[rows] = found + weight[h] * after_two[rows]

        out = np.roll(after_two[grams.triple], 1)
        out[bounds[:-1]] = after_one[grams.pair[bounds[:-1]]]
        return seen[grams.token], np.log10(alone)[grams.token], np.log10(out)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=BATCH_BYTES):
        hashes, bounds = word_hashes(*text_bytes(batch.column("text")))
        words, counts = np.unique(np.insert(hashes, bounds[1:], END), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts.astype(np.int64)})


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count every run of one, two and three words of ``docs`` (text) and build the trie in the shared folder.

    Null and empty texts count as one end token each. Without any text all words are unknown. Repeated rows
    count as often as they occur.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language_model")
    texts = docs.select("text")
    shards = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES))
    often = SHARD_BYTES // SPLIT_BYTES

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["shard"]):
            words, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                order = a + np.argsort(words[a:b])
                split = np.flatnonzero(counts[order] > often)
                row = {"shard": table["shard"][a].as_py(), "file": write_arrays(folder, [words[order], counts[order]])}
                row |= {"size": b - a, "total": counts[a:b].sum(), "places": split, "counts": counts[order[split]]}
                yield pa.RecordBatch.from_pylist([row], WORD_FILE)

    counted = texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    shard = F.expr(f"shiftrightunsigned(shiftrightunsigned(word, 32) * {shards}L, 32)")
    kept = counted.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard")
    columns = "shard bigint, file string, size bigint, total bigint, places array<bigint>, counts array<bigint>"
    made = {r.shard: r for r in checkpointed(kept.mapInArrow(keep_words, columns)).collect()}
    first = np.cumsum([0, *(made[k].size if k in made else 0 for k in range(shards))])
    split = [(first[k] + i, n) for k in sorted(made) for i, n in zip(made[k].places, made[k].counts, strict=True)]
    ids, counts = np.array(split, dtype=np.int64).reshape(-1, 2).T
    parts = -(-counts // often)
    frequent = FrequentWords(ids, counts, shards + np.cumsum(parts) - parts, parts, np.zeros(len(ids), dtype=np.int64))
    files = tuple(made[k].file if k in made else None for k in range(shards))
    model = LanguageModel(sum(r.total for r in made.values()), first, files, frequent, {})

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenModel(model)
        for batch in chunks(batches, limit=BATCH_BYTES):
            grams, _ = Grams.of(batch.column("text"))
            ids = np.append(opened.look_up(grams.words)[0], model.distinct)
            u, v = np.divmod(grams.pairs, grams.width)
            part, node, _ = model.locate(ids[u], ids[v])
            context, w = np.divmod(grams.triples, grams.width)
            yield outgoing(part[context], ((node * model.width + ids[v])[context], ids[w], grams.counts.astype(np.uint32)))

    def keep_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["part"]):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                part = table["part"][a].as_py()
                levels = build_part(model, part, list(unpacked(table, a, b, ("<i8", "<i8", "<u4"))))
                file = write_arrays(folder, [x for level in levels for x in level.arrays()])
                yield pa.RecordBatch.from_pylist([{"part": part, "file": file, "pairs": len(levels[0].steps)}])

    sent = texts.mapInArrow(count_triples, PACKED).repartition("part").sortWithinPartitions("part")
    built = checkpointed(sent.mapInArrow(keep_parts, "part bigint, file string, pairs bigint")).collect()
    for r in built:
        if r.part >= shards:
            frequent.kinds[np.searchsorted(frequent.first, r.part, side="right") - 1] += r.pairs
    return replace(model, parts={r.part: r.file for r in built})


def build_part(model: LanguageModel, part: int, columns: list[np.ndarray]) -> tuple[Level, Level]:
    """Both levels of a part from its triples: each pair's number, the word after it and how often, in any order.

    ``columns`` is emptied on the way, so that its memory is free for what follows.
    """
    counts, after = columns.pop(), columns.pop()
    pairs, keys = np.unique(columns.pop(), return_inverse=True)
    keys *= model.width
    keys += after
    del after
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    triples, times = keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)
    del keys, counts, starts
    context, word = np.divmod(triples, model.width)
    pair_times, node = np.bincount(context, times), pairs // model.width
    if part < len(model.words):
        nodes = int(model.first[part + 1] - model.first[part])
        node_times = np.bincount(node, pair_times, nodes)
    else:
        nodes, at = 1, np.searchsorted(model.frequent.first, part, side="right") - 1
        node_times = model.frequent.counts[at : at + 1]
    second = Level.build(pairs, np.bincount(node, minlength=nodes), (pair_times - DISCOUNT) / node_times[node])
    going_on = np.flatnonzero(word < model.distinct)
    context = context[going_on]
    likely = (times[going_on] - DISCOUNT) / pair_times[context]
    return second, Level.build(triples[going_on], np.bincount(context, minlength=len(pairs)), likely)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (single words
    alone) and score (the three-word model), a row per row of ``docs``. Null and empty texts consist of
    their end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenModel(model)
        for batch in chunks(batches, limit=SCORED_BYTES):
            grams, bounds = Grams.of(batch.column("text"))
            counts, alone, likely = opened.likely(grams, bounds)
            starts = bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": np.diff(bounds).astype(np.int64),
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "train_tokens": np.full(len(starts), model.tokens, dtype=np.int64),
                    "base_score": np.add.reduceat(alone, starts),
                    "score": np.add.reduceat(likely, starts),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
