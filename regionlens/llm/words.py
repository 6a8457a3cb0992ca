"""Words of texts and their hashes, over Arrow batches with numpy.

A word is a run of bytes other than white space (``\\x20``, ``\\x09-\\x0D``).
Texts travel as UTF-8 bytes, so no text is decoded to be hashed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD = re.compile(rb"[^\x20\x09-\x0D]+")

# Text handled at a time inside a task: bounds the task's memory by this and
# the longest single text, however many rows an Arrow batch holds.
SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut into runs of rows with about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, in order, and for each text the
    number of words up to its end."""
    words: list[bytes] = []
    ends = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            words += WORD.findall(text)
        ends[i] = len(words)
    if not words:
        return np.empty(0, np.uint64), ends
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False), ends


def gram_hashes(words: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, by the run's start."""
    size = len(words)
    if size < n:
        return np.empty(0, np.uint64)
    level, width, result, covered = mix(words ^ np.uint64(int(_ODD) * seed % 2**64)), 1, None, 0
    while True:
        if n & width:
            if result is None:
                result = level
            else:
                count = size - covered - width + 1
                result = mix(result[:count] * _ODD + level[covered:covered + count])
            covered += width
        if covered == n:
            return result[:size - n + 1]
        count = size - 2 * width + 1
        level = mix(level[:count] * _ODD + level[width:width + count])
        width *= 2


def signed(x: np.ndarray) -> pa.Array:
    """Hashes as Spark's signed 64-bit integers."""
    return pa.array(x.view(np.int64))
