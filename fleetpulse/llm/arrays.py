"""Text columns as flat numpy arrays: bytes, words, rolling hashes and shingles.

Arrow hands a text column to Python as one block of UTF-8 bytes with row offsets.
The helpers here work on that block directly, so splitting words and hashing
n-grams takes a few vector operations per megabyte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))

# Bytes of words made of ASCII digits, letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("A") : ord("Z") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[128:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes; ``span_hash`` reads any span from it."""
    up, _ = _powers(1 << max(21, len(data).bit_length()))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal bytes give equal hashes."""
    _, down = _powers(1 << max(21, (len(prefix) - 1).bit_length()))
    return mix((prefix[end] - prefix[start]) * down[start])


def chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: (first row, bytes, row offsets).

    Null texts count as empty. A text longer than ``size`` forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word of ``WORD_BYTES``; words end with their row."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring word hashes, and the index of their first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(rows[:count] == rows[size - 1 :])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[first + k]
    return mix(total), first
