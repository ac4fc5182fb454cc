"""Document quality from a conditional random field over lines.

Each line of a text is good or bad. A linear-chain conditional random field labels the lines from
their own features and those of the neighbouring lines; a document's quality is the mean of its lines'
forward-backward marginals, weighted by line length. Training maximises the likelihood of documents
whose lines all carry their document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.linking import written
from cohortlab.llm.text import IS_SPACE, chunks, distinct, text_bytes, word_hashes

#: Most labelled documents, and most of their lines, that a model is fitted on. They are the documents with the
#: smallest hash of their id; 400,000 lines take about 60 MB.
TRAIN_DOCS, TRAIN_LINES = 20_000, 400_000
#: Longer texts are trained on as several chains of consecutive lines.
CHAIN_LINES = 200
#: Lines longer than this count as several, so that one unbroken text is judged in parts.
LINE_BYTES = 400

CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".!?",
    "mark": b"!?*#=~_",
    "frame": b"|<>{}[]\\/",
    "joint": b",;:'\"()-",
}
N_OWN = len(CLASSES) + 6
#: Constant, own features, then the previous and the next line's.
N_FEATURES = 1 + 3 * N_OWN


@dataclass(frozen=True)
class LineModel:
    """Weights of the good label against the bad one, and the scores of keeping each label."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    keep: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length per line, and each text's first line (one more than texts).

    Blank lines are left out. Repetition features look at the whole text, so all lines share them.
    """
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    cut = place == 0
    cut[1:] |= data[:-1] == 10
    starts = np.flatnonzero(cut)
    within = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    starts = np.flatnonzero((within % LINE_BYTES == 0) if len(data) else cut)
    if not len(starts):
        return np.zeros((0, N_FEATURES)), np.zeros(0), np.zeros(len(offsets), dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))

    def share(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int32) / lengths

    spaces = IS_SPACE[data]
    table = {name: np.isin(np.arange(256), list(members)) for name, members in CLASSES.items()}
    columns = [share(mask[data]) for mask in table.values()]
    words, bounds = word_hashes(data, offsets)
    fresh = np.array([len(distinct(words[a:b])) / max(1, b - a) for a, b in zip(bounds, bounds[1:], strict=False)])
    same = np.zeros(len(words), dtype=bool)
    same[1:] = words[1:] == words[:-1]
    same[bounds[:-1][np.diff(bounds) > 0]] = False
    echo = np.diff(np.concatenate([[0], np.cumsum(same)])[bounds]) / np.maximum(1, np.diff(bounds))
    text = np.searchsorted(offsets, starts, side="right") - 1
    columns += [share(spaces), share(data > 127), np.log1p(lengths), fresh[text], echo[text], np.log1p(np.diff(bounds))[text]]
    own = np.stack(columns, axis=1)
    solid = np.flatnonzero(columns[len(CLASSES)] < 1)
    own, text, lengths = own[solid], text[solid], lengths[solid]
    first = np.diff(text, prepend=-1) != 0
    before = np.where(first[:, None], own, np.roll(own, 1, axis=0))
    after = np.where(np.roll(first, -1)[:, None], own, np.roll(own, -1, axis=0))
    return (
        np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1),
        lengths.astype(float),
        np.searchsorted(text, np.arange(len(offsets))),
    )


def marginals(scores: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) per line, and P(both good), P(both bad) of each line and the one before it.

    ``scores`` are the good label's log odds per line, ``keep`` the scores of two bad, two good lines
    in a row. All texts advance together, longest first, so the loop runs over places, not texts.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begin, counts = bounds[:-1][order], counts[order]
    step = np.exp(np.array([[keep[0], 0.0], [0.0, keep[1]]]))
    emit = np.exp(np.stack([-np.maximum(scores, 0), np.minimum(scores, 0)], axis=1))
    ahead, back = np.ones_like(emit), np.ones_like(emit)
    longest = int(counts[0]) if len(counts) else 0
    alive = np.searchsorted(-counts, -np.arange(longest), side="left")
    for k in range(longest):
        at = begin[: alive[k]] + k
        ahead[at] = emit[at] * (ahead[at - 1] @ step if k else 1.0)
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for k in range(longest - 2, -1, -1):
        at = begin[: alive[k + 1]] + k
        back[at] = (emit[at + 1] * back[at + 1]) @ step.T
        back[at] /= back[at].sum(axis=1, keepdims=True)
    good = ahead * back
    good = good[:, 1] / good.sum(axis=1)
    pairs = np.zeros((len(scores), 2))
    inner = np.setdiff1d(np.arange(len(scores)), bounds[:-1])
    joint = ahead[inner - 1][:, :, None] * step * (emit[inner] * back[inner])[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    pairs[inner] = np.stack([joint[:, 0, 0], joint[:, 1, 1]], axis=1)
    return good, pairs


def chain_bounds(bounds: np.ndarray, longest: int = CHAIN_LINES) -> np.ndarray:
    """``bounds`` of texts with further ones, so that no chain has more than ``longest`` lines."""
    parts = np.maximum(1, -(-np.diff(bounds) // longest))
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(bounds[:-1], parts) + place * longest, bounds[-1])


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 300, decay: float = 1e-3) -> LineModel:
    """Gradient ascent (Adam steps) on the mean log-likelihood per line of fully labelled texts."""
    mean, scale = features.mean(axis=0), features.std(axis=0)
    mean[0], scale[scale < 1e-9] = 0.0, 1.0
    x = features - mean
    x /= scale
    counts = np.diff(bounds)
    y = np.repeat(labels, counts).astype(float)
    share = np.repeat(1 / np.maximum(1, counts), counts) / max(1, (counts > 0).sum())
    bounds = chain_bounds(bounds)
    inner = np.ones(len(x), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    theta = np.zeros(x.shape[1] + 2)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    seen = np.stack([inner * (1 - y), inner * y], axis=1)
    for k in range(1, rounds + 1):
        good, pairs = marginals(x @ theta[:-2], bounds, theta[-2:])
        slope = np.concatenate([((y - good) * share) @ x, share @ (seen - pairs)]) - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.05 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return LineModel(mean, scale, theta[:-2], theta[-2:])


def train_line_model(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS, lines: int = TRAIN_LINES) -> LineModel:
    """Fit on up to ``limit`` labelled documents (doc_id, text; doc_id, quality 0 or 1) with up to ``lines`` lines.

    Beyond either limit the documents with the smallest hash of their id are taken, which is a random but
    reproducible sample; a text of more than ``lines`` lines is not used. The features of all lines of the
    sample, not their texts, come to the driver. A document with both labels counts as bad.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            features, _, bounds = line_features(*text_bytes(batch.column("text")))
            features = features.astype(np.float32)
            rows = [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "features": pa.array(rows, pa.binary())})

    # At most ``limit`` rows: a bounded side, so no text is shuffled.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(run, "doc_id bigint, quality int, features binary")
    sizes = written(found.withColumn("lines", F.expr(f"octet_length(features) div {4 * N_FEATURES}")).where(F.col("lines").between(1, lines)))
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "features").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = sizes.withColumn("so_far", F.sum("lines").over(order)).where(F.col("so_far") <= lines)
    rows = sorted(taken.select("doc_id", "quality", "features").collect(), key=lambda r: r.doc_id)
    if len({r.quality for r in rows}) < 2:
        share = float(rows[0].quality) if rows else 0.5
        weights = np.zeros(N_FEATURES)
        weights[0] = np.log((share + 0.01) / (1.01 - share))
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights, np.zeros(2))
    tables = [np.frombuffer(r.features, dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
    bounds = np.cumsum([0, *(len(t) for t in tables)])
    return fit(np.concatenate(tables, dtype=float), bounds, np.array([r.quality for r in rows]))


def _score(batch: pa.RecordBatch, model: LineModel) -> np.ndarray:
    features, lengths, bounds = line_features(*text_bytes(batch.column("text")))
    good, _ = marginals(((features - model.mean) / model.scale) @ model.weights, bounds, model.keep)
    total = np.concatenate([[0.0], np.cumsum(good * lengths)])[bounds]
    weight = np.concatenate([[0.0], np.cumsum(lengths)])[bounds]
    size = np.diff(weight)
    return np.clip(np.where(size > 0, np.diff(total) / np.maximum(size, 1), 0.0), 0, 1)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality between 0 and 1 of every whole text: doc_id, score. Texts without any word score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": _score(batch, model)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """``docs`` with all its columns, without the documents that score under ``least``; texts without words go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(_score(batch, model) >= least))

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))
