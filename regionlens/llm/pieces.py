"""Encoding of texts as SentencePiece ids and back.

An Aho-Corasick automaton over the pieces reports, at each position, every piece
that ends there.  One pass over a text relaxes the best score of each position
with them, and the best segmentation is read off backwards.  No piece runs from a
word into the next space, so words are segmented alone and common ones once.

Scores are the model's own log-probabilities.  A byte-pair vocabulary has none,
only the rank of each merge; there the fewest pieces win, and among equally few
those of the lowest ranks.  The ids then differ from those that merging gives for
some words, but are never more.

Characters without a piece become byte pieces, and so does a literal ``▁``, which
otherwise stands for a space.  Decoding therefore gives back the exact text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.words import slices

SPACE = "▁"
# A word with the spaces before it, cut at characters no piece holds.
WORD = re.compile(r" *[^ \n\r\t]+| +|[\n\r\t]")
KNOWN_WORDS = 200_000
UNKNOWN_PENALTY = 10.0
# What a piece costs beside its rank: more than the ranks of a long word's pieces.
PIECE = 1e11


class PieceCoder:
    """Text to ids and back with the pieces of a SentencePiece file."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        pieces = {i: model.id_to_piece(i) for i in numbers if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        scores = {i: model.get_score(i) for i in pieces}
        if all(score == round(score) for score in scores.values()):
            scores = {i: score - PIECE for i, score in scores.items()}
        self.text_of = [b""] * len(numbers)
        for byte, i in self.bytes.items():
            self.text_of[i] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for i, piece in pieces.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
            self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), i, scores[i]))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, list[int]] = {}

    def segment(self, word: str) -> list[int]:
        """Ids of the segmentation with the highest sum of scores."""
        size = len(word)
        best, came = [0.0] + [-math.inf] * size, [(0, -1)] * (size + 1)
        at = 0  # positions up to here are settled
        for last, (length, piece, score) in self.automaton.iter(word):
            while at < last:
                at += 1
                self._bridge(best, came, at)
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], came[last + 1] = total, (last + 1 - length, piece)
        while at < size:
            at += 1
            self._bridge(best, came, at)
        ids: list[int] = []
        end = size
        while end:
            start, piece = came[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())]
            end = start
        return ids[::-1]

    def _bridge(self, best: list[float], came: list[tuple[int, int]], end: int) -> None:
        """A character that no piece ends at is taken as bytes."""
        if best[end] == -math.inf:
            best[end], came[end] = best[end - 1] + self.unknown, (end - 1, -1)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in WORD.findall(" " + text):
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                own = self.known[word] = self.segment(word)
            ids += own
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _encoded(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(path)
        for part in slices(batches, "text"):
            ids = [None if t is None else np.array(coder.encode(t), np.int32) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return encode


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id`` long,
    ``text``).  A null text has null ids; an empty one is a single space piece."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(_encoded(model_path), "doc_id long, ids array<int>")


def with_decoded(ids: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``ids`` with the text that its column ``ids`` stands for, null for null."""

    def decode(parts):
        coder = PieceCoder(model_path)
        for part in parts:
            yield part.map(lambda own: None if own is None else coder.decode(own))

    return ids.withColumn(text_col, F.pandas_udf(decode, "string", F.PandasUDFType.SCALAR_ITER)(F.col("ids")))
