"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut so that only their first piece may be
shorter; nothing else is cut.  Pieces then go to sequences by bounded-space
best fit: a task keeps a fixed number of open sequences, a bitset of the amounts
of free space that occur among them finds the tightest fit for a piece in a few
word operations, and when too many are open the fullest one closes.

Every task packs its own pieces, longest first, so packing is spread over the
cluster; a task leaves at most its last open sequences part empty, and has
thousands of sequences to fill.  Groups of documents can be kept apart: a task
then packs one after the other.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.words import slices

OPEN_SEQUENCES = 8192
# Tokens that one task packs, about: 65,536 sequences of 1,024.
TASK_TOKENS = 1 << 26


class OpenSequences:
    """Best fit over at most ``limit`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, limit: int = OPEN_SEQUENCES):
        self.size, self.limit = size, limit
        self.free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = 0  # bit f is set while an open sequence has f tokens free
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes the piece, and its offset there."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            sequence, space = self.made, self.size
            self.made += 1
        if space > length:
            self.free[space - length].append(sequence)
            self.bits |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space

    def close(self) -> None:
        """Closes all open sequences: the next piece begins a new one."""
        self.free = [[] for _ in range(self.size + 1)]
        self.bits = self.open = 0

    def _take(self, space: int) -> int:
        sequence = self.free[space].pop()
        self.open -= 1
        if not self.free[space]:
            self.bits &= ~(1 << space)
        return sequence


def byte_bpe_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Text to ids, as the ``tokenizers`` file at ``path`` (byte-level BPE)
    gives them without adding special tokens.

    The vocabulary is handed to ``tiktoken``, which is several times faster; in
    these files an id is also the rank of its merge.  Special tokens written out
    in a text are single ids, as in the original.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _pieces(tokenizer: str, end_id: int, size: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer)
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text, apart in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "apart"))):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                first = len(ids) % size or size
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), apart)
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "apart"]),
                schema=pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                  ("length", pa.int64()), ("ids_crc32", pa.int64()), ("apart", pa.string())]),
                preserve_index=False)

    return pieces


def _pack(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task, group = OpenSequences(size), None, None
        for batch in batches:
            lengths, tasks, groups = (batch.column(c).to_pylist() for c in ("length", "task", "apart"))
            ids, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for i, (length, own, apart) in enumerate(zip(lengths, tasks, groups)):
                if own != task:
                    sequences, task = OpenSequences(size), own
                elif apart != group:
                    sequences.close()
                group = apart
                number, offsets[i] = sequences.place(length)
                ids[i] = own << 32 | number
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(ids), pa.array(offsets)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return pack


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024,
                  apart: str | None = None) -> DataFrame:
    """``docs`` (``doc_id`` long, ``text``) as pieces in sequences of at most
    ``size`` tokens: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (the place in the sequence, without gaps).

    ``end_id`` follows every document.  A null or empty text is that id alone.
    A repeated row is packed as often as it is given; a null id stays null.

    ``apart`` names a column of ``docs`` with few values, such as a language:
    documents that differ in it share no sequence (nulls go together), and the
    result has it as its last column, as text.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                       (F.col(apart) if apart else F.lit(None)).cast("string").alias("apart"))
    pieces = text.mapInArrow(
        _pieces(tokenizer, end_id, size),
        "doc_id long, piece int, start long, length long, ids_crc32 long, apart string")
    # A byte of text gives a token at most, so its size bounds the work of a task.
    total = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = total // TASK_TOKENS + 1
    task = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks))
    packed = (pieces.withColumn("task", task).repartition(tasks, "task")
              .sortWithinPartitions("task", "apart", F.desc("length"), "doc_id", "piece").mapInArrow(
                  _pack(size), "doc_id long, piece int, start long, length long, ids_crc32 long, apart string,"
                               " sequence_id long, offset long"))
    return packed.select(*(c for c in packed.columns if c != "apart"), *([F.col("apart").alias(apart)] if apart else []))
