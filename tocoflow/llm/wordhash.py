"""Vectorized word and shingle hashes over Arrow text columns.

Words are runs of bytes other than ASCII white space. All the words of a slice
of texts are hashed at once with NumPy, so Python does no work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word of the given rows, and each row's word offsets.

    ``fold`` reads A-Z as a-z.
    """
    part = data[offsets[0]:offsets[-1]]
    rows = offsets - offsets[0]
    if not len(part):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    inside = (part != 32) & ((part < 9) | (part > 13))
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    inner = rows[(rows > 0) & (rows < len(part))]
    before[inner] = False
    after[inner - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    total = np.cumsum((_FOLDED if fold else _BYTE)[part] * _powers(_BASE, len(part)))
    head = np.where(starts > 0, total[starts - 1], np.uint64(0)) if len(starts) else total[:0]
    hashes = mix((total[ends] - head) * _powers(_INVERSE, len(part))[starts])
    return hashes, starts, np.searchsorted(starts, rows)


def shingles(hashes: np.ndarray, offsets: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k-word shingle of each row, and the rows' offsets among them.

    A row of fewer than k words has one shingle, its whole word sequence.
    """
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(offsets), np.int64)
    joined = np.zeros(n, np.uint64)
    for j in range(min(k, n)):
        joined[:n - j] += hashes[j:] * _PLACE[j]
    lengths = np.diff(offsets)
    left = np.repeat(offsets[1:], lengths) - np.arange(n)
    keep = left >= k
    for row in np.flatnonzero((lengths > 0) & (lengths < k)):
        at = offsets[row]
        joined[at] = (hashes[at:offsets[row + 1]] * _PLACE[:lengths[row]]).sum() + np.uint64(lengths[row])
        keep[at] = True
    counts = np.concatenate(([0], np.cumsum(keep)))
    return mix(joined[keep]), counts[offsets]
