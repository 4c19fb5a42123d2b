"""Words, shingles and byte n-grams of Arrow text columns as numpy arrays.

Words are the runs of bytes other than space and the ASCII controls 9 to 13, with A-Z in
lower case. A word is known by a 64-bit hash of its bytes, computed for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Most bytes and texts of a slice, unless one text is longer; a text's number in its slice fits 16 bits.
SLICE_BYTES, SLICE_TEXTS = 2 << 20, 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Texts(NamedTuple):
    """Some rows of a text column: the row of the first, their bytes, and where each text begins."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some texts in order; those of text ``i`` are ``first[i]`` to ``first[i + 1] - 1``."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lower: np.ndarray


def texts(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``size`` bytes; NULL counts as empty."""
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + SLICE_TEXTS, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i under ``n``, kept for the next slice."""
    if n > len(_POWERS.get(base, ())):
        _POWERS.pop(base, None)
        out = np.full(min(n + (n >> 3), max(n, SLICE_BYTES + 1)), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are part of a word."""
    return ~_SPACE[data]


def words(part: Texts) -> Words:
    lower = _LOWER[part.data]
    letter = in_words(part.data)
    cut = np.zeros(len(lower) + 1, bool)
    cut[part.offsets] = True
    before = np.concatenate([[False], letter[:-1]]) if len(letter) else letter
    after = np.concatenate([letter[1:], [False]]) if len(letter) else letter
    start = np.flatnonzero(letter & (~before | cut[:-1]))
    end = np.flatnonzero(letter & (~after | cut[1:])) + 1
    return Words(runs(lower, start, end), np.searchsorted(start, part.offsets), start, end, lower)


def runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes from ``start`` to ``end``, from one running sum over all of them."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    return mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start])


def joined(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` items that begin at ``at``."""
    out = np.full(len(at), n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[at + i])
    return out


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct runs of ``n`` words of one text, sorted; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    return np.unique(joined(hashes, np.arange(len(hashes) - n + 1), n))
