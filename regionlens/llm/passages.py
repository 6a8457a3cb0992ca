"""Removal of passages that stand earlier in the corpus, found by
difference-cover anchors.

A window is ``window`` consecutive words of one document.  A word is removed
when a window that covers it also starts earlier: in a document with a smaller
id, or in the same document before it.  Windows are judged on the input, not on
what is left.

Hashing every window would shuffle a row for every word.  Instead, shorter
anchors are hashed only where a position's remainder modulo ``PERIOD`` lies in
a difference cover: for any two positions there is a shift below ``PERIOD``
that puts both on the cover, so two equal windows always share an aligned
anchor.  Only around anchors that occur twice are whole windows hashed (with
128 bits) and the earliest one found.

Exact copies of a document are settled whole before any hashing.  Each task
then settles repeats among its own texts first, so that a passage shared by
many documents sends one row per slice of text to the shuffle, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.llm.components import first_with_same
from regionlens.llm.words import gram_hashes, mix, signed, slices, word_hashes

# {0, 1, 3, 9} modulo 13: every difference from 0 to 12 occurs between two members.
PERIOD = 13
COVER = (0, 1, 3, 9)

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_SPANS = "_repeated_spans"
_TO_THE_END = 2**31 - 1


def _placed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, word hashes, and for each text its first word and the end of its last."""
    hashes, ends = word_hashes(part.column("text").to_pylist())
    return part.column("doc_id").to_numpy(), hashes, np.r_[0, ends[:-1]].astype(np.int64), ends


def _spread(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys of their own for rows that need no partner, so they share no task."""
    return mix(mix(ids.astype(np.uint64)) + places.astype(np.uint64))


def _anchor_rows(window: int):
    size = window - PERIOD + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, hashes, starts, ends = _placed(part)
            anchors = gram_hashes(hashes, size)
            lengths = ends - starts
            owner = np.repeat(np.arange(len(ids)), lengths)[:len(anchors)]
            at = np.arange(len(anchors))
            place = at - starts[owner]
            chosen = _ON_COVER[place % PERIOD] & (at + size <= ends[owner]) & (lengths[owner] >= window)
            keys, owner, place = anchors[chosen], owner[chosen], place[chosen]
            _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            known = counts[inverse] > 1
            later = np.ones(len(keys), bool)
            later[first] = False
            keys = np.where(later, _spread(ids[owner], place), keys)
            yield pa.RecordBatch.from_arrays(
                [signed(keys), pa.array(ids[owner]), pa.array(place.astype(np.int32)), pa.array(known)],
                names=["anchor", "doc_id", "place", "known"])

    return rows


def _window_rows(window: int):
    reach = PERIOD - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            # In the order of ids, the first of equal windows is the earliest.
            # A repeated row stands for the same document and is taken once.
            _, rows_by_id = np.unique(part.column("doc_id").to_numpy(), return_index=True)
            part = part.take(pa.array(rows_by_id))
            ids, hashes, starts, ends = _placed(part)
            places = part.column("places")
            owner = np.repeat(np.arange(len(ids)), np.diff(places.offsets.to_numpy()))
            anchor = starts[owner] + places.flatten().to_numpy()
            low, high = np.maximum(anchor - reach, starts[owner]), np.minimum(anchor, ends[owner] - window)
            fits = low <= high
            marks = np.zeros(len(hashes) + 2, np.int64)
            np.add.at(marks, low[fits], 1)
            np.add.at(marks, high[fits] + 1, -1)
            at = np.flatnonzero(np.cumsum(marks) > 0)
            if not len(at):
                continue
            one, two = gram_hashes(hashes, window, 1)[at], gram_hashes(hashes, window, 2)[at]
            order = np.lexsort((two, one))
            repeats = np.zeros(len(at), bool)
            repeats[order[1:]] = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
            owner = np.searchsorted(ends, at, side="right")
            place = at - starts[owner]
            # Windows known to repeat an earlier one leave as runs of neighbours.
            head = np.r_[True, (np.diff(at) != 1) | (np.diff(owner) != 0) | (np.diff(repeats) != 0)] | ~repeats
            run = np.diff(np.r_[np.flatnonzero(head), len(at)])
            one, two, owner, place, repeats = (x[head] for x in (one, two, owner, place, repeats))
            one = np.where(repeats, _spread(ids[owner], place), one)
            yield pa.RecordBatch.from_arrays(
                [signed(one), signed(np.where(repeats, np.uint64(0), two)), pa.array(ids[owner]),
                 pa.array(place.astype(np.int32)), pa.array(run.astype(np.int32)), pa.array(repeats)],
                names=["one", "two", "doc_id", "place", "run", "known"])

    return rows


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per document with repeats: ``doc_id``, and the arrays ``places`` and
    ``runs``, where windows ``places[i]`` to ``places[i] + runs[i] - 1`` (by
    their first word, from 0) also start earlier in the corpus.  A run may
    reach beyond the last window.

    ``docs`` has ``doc_id`` (long, not null) and ``text``.  Its other columns
    don't matter; those that a later join of ``docs`` by ``doc_id`` keeps let
    that join share the shuffle of the texts made here.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    # Reading something of every column keeps all of them in the shuffle.
    others = F.array(*[docs[f"`{c}`"].isNull() for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    texts = [docs["doc_id"], docs["text"].cast("binary").alias("text"), others]
    copies = _later_copies(docs)
    anchors = docs.join(copies, "doc_id", "left_anti").select(*texts).mapInArrow(
        _anchor_rows(window), "anchor long, doc_id long, place int, known boolean")
    shared = F.count(F.lit(1)).over(Window.partitionBy("anchor")) > 1
    candidates = (anchors.withColumn("shared", shared).where("known or shared")
                  .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    windows = docs.join(candidates, "doc_id").select(*texts, candidates["places"]).mapInArrow(
        _window_rows(window), "one long, two long, doc_id long, place int, run int, known boolean")
    earlier = F.rank().over(Window.partitionBy("one", "two").orderBy("doc_id", "place")) > 1
    found = (windows.withColumn("earlier", earlier).where("known or earlier")
             .groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("run").alias("runs")))
    return found.union(copies.select("doc_id", F.array(F.lit(0)), F.array(F.lit(_TO_THE_END))))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text is that of a smaller id."""
    digests = docs.select("doc_id", F.xxhash64("text").alias("one"), F.xxhash64("text", F.lit(1)).alias("two"))
    return first_with_same(digests, ["one", "two"]).select("doc_id")


def _cut(window: int):
    import re

    word = re.compile(r"[^\x20\x09-\x0D]+")

    def cut(texts: pd.Series, places: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, place, run in zip(texts, places, runs):
            if text is None or place is None or not len(place):
                out.append((text, len(word.findall(text)) if text else 0, 0))
                continue
            starts = np.array([m.start() for m in word.finditer(text)] + [len(text)])
            edges = np.zeros(len(starts), np.int64)
            last = np.minimum(np.asarray(place, np.int64) + run, len(starts) - window)
            real = last > place
            np.add.at(edges, np.asarray(place)[real], 1)
            np.add.at(edges, last[real] + window - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            if not gone.any():
                out.append((text, len(gone), 0))
                continue
            turns = np.flatnonzero(np.diff(np.r_[True, gone, True]))
            kept = [text[starts[a]:starts[b]] for a, b in zip(turns[::2], turns[1::2])]
            lead = "" if gone[0] else text[:starts[0]]
            out.append((lead + "".join(kept), len(gone), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` with every passage cut from its text that stands earlier in the
    corpus, and with the columns ``n_words`` (words of the input text) and
    ``n_removed`` (words cut).  The white space after a kept word stays.

    Every row comes back, with its other columns; columns already named
    ``n_words`` or ``n_removed`` are replaced.  A null text stays null, with 0
    words.  A row with a null id is returned as it is and compared with
    nothing.  A row that repeats another, id included, gets the same result as
    that row: a document does not repeat itself by being listed twice.
    """
    docs = docs.drop("n_words", "n_removed")
    key = F.col(id_col)
    named = docs.where(key.isNotNull())
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col, "doc_id", "text")]
    found = repeated_windows(
        named.select(key.cast("long").alias("doc_id"), F.col(text_col).alias("text"), *others), window)
    found = found.select(F.col("doc_id").alias(_SPANS + "_id"), F.struct("places", "runs").alias(_SPANS))
    joined = named.join(found, key.cast("long") == F.col(_SPANS + "_id"), "left").drop(_SPANS + "_id")
    rest = docs.where(key.isNull()).withColumn(_SPANS, F.lit(None).cast(found.schema[_SPANS].dataType))
    cut = F.pandas_udf(_cut(window), "text string, n_words long, n_removed long")
    result = joined.unionByName(rest).withColumn(
        _SPANS, cut(F.col(text_col), F.col(_SPANS + ".places"), F.col(_SPANS + ".runs")))
    return result.select(
        *[F.col(_SPANS + ".text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.col(_SPANS + ".n_words").alias("n_words"), F.col(_SPANS + ".n_removed").alias("n_removed"))
