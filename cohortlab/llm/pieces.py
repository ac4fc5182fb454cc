"""SentencePiece encoding and decoding with a given vocabulary.

Pieces are matched by one Aho-Corasick automaton. Running it over a text visits, at every position,
all pieces that end there (the automaton's output links), and each one relaxes the best score of that
position, so a single pass finds the segmentation with the highest sum of piece scores. No piece
crosses from a word into the next one's leading space, so words are encoded apart and frequent ones
are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
#: Kinds of pieces in the model format: ordinary, unknown, user-defined and single bytes.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: How much worse than the worst piece a character without any piece scores.
UNKNOWN_PENALTY = 10.0
#: Remembered words per task, and the longest one remembered.
MEMO_WORDS, MEMO_CHARS = 600_000, 40


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts by id, their scores and kinds, and whether a space is put before each text."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    leading_space: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file. Only models that leave their input's characters as they are fit."""
    model = model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError(f"{path} rewrites characters or spaces; its texts can't be restored")
    return Vocabulary(
        tuple(p.piece for p in model.pieces),
        tuple(p.score for p in model.pieces),
        tuple(p.type for p in model.pieces),
        rules.add_dummy_prefix,
    )


class Codec(dict):
    """Encodes and decodes texts; as a dict it maps remembered words to their ids as int32 bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.leading_space = vocabulary.leading_space
        self.unknown = [i for i, k in enumerate(vocabulary.kinds) if k == UNKNOWN][:1]
        self.byte_ids = {int(p[1:-1], 16): i for i, (p, k) in enumerate(zip(vocabulary.pieces, vocabulary.kinds, strict=True)) if k == BYTE}
        usable = [i for i, k in enumerate(vocabulary.kinds) if k in (NORMAL, USER_DEFINED)]
        self.floor = min((vocabulary.scores[i] for i in usable), default=0.0) - UNKNOWN_PENALTY
        self.single = {vocabulary.pieces[i] for i in usable if len(vocabulary.pieces[i]) == 1}
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(vocabulary.pieces[i], (len(vocabulary.pieces[i]), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        crossing = any(SPACE in vocabulary.pieces[i].lstrip(SPACE) for i in usable)
        breaks = "" if any("\n" in vocabulary.pieces[i] for i in usable) else "\n"
        self.words = re.compile(r"(?s).+" if crossing else rf"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")
        self.bytes_of = [
            bytes([int(p[1:-1], 16)]) if k == BYTE else p.replace(SPACE, " ").encode() if k in (NORMAL, USER_DEFINED) else b""
            for p, k in zip(vocabulary.pieces, vocabulary.kinds, strict=True)
        ]

    def segment(self, word: str) -> tuple[float, list[int]]:
        """Highest total score of ``word`` and the piece ids that reach it."""
        matches = self.automaton.iter(word) if len(self.automaton) else ()
        if not self.single.issuperset(word):
            lone = [(end, (1, self.floor, -1)) for end, char in enumerate(word) if char not in self.single]
            matches = sorted([*lone, *matches], key=itemgetter(0))
        best = [0.0] + [float("-inf")] * len(word)
        arcs = [(0, 0.0, -1)] * len(word)
        for end, arc in matches:
            score = best[end + 1 - arc[0]] + arc[1]
            if score > best[end + 1]:
                best[end + 1], arcs[end] = score, arc
        ids, at = [], len(word)
        while at:
            length, _, piece = arcs[at - 1]
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            else:
                ids += self.unknown
            at -= length
        return best[-1], ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.segment(word)[1]).tobytes()
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Piece ids of ``text`` as int32 bytes."""
        if text and self.leading_space:
            text = " " + text
        return b"".join(map(self.__getitem__, self.words.findall(text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of every whole text: doc_id, n_pieces, ids, restored (decoding gives the text back).

    Null and empty texts have no pieces. A text that holds the vocabulary's own space mark comes back
    with spaces there, so it isn't restored. Each row is encoded by itself; columns other than doc_id
    and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                encoded = [codec.encode(t) for t in texts]
                flat = np.frombuffer(b"".join(encoded), dtype=np.int32)
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
                restored = [codec.decode(flat[a:b].tolist()) == t for t, a, b in zip(texts, ends, ends[1:], strict=False)]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "n_pieces": pa.array(np.diff(ends), pa.int64()), "ids": ids, "restored": pa.array(restored, pa.bool_())}
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_pieces bigint, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of ``encoded`` (doc_id, ids): doc_id, text. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(run, "doc_id bigint, text string")
