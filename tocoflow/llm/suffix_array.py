"""Suffix arrays by induced sorting, and common prefixes of neighbours, with NumPy.

The scan that induces one suffix from the next runs over whole buckets at a time:
all suffixes of a bucket that are known already place their left neighbours at once.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is larger than the empty suffix."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    at = np.searchsorted(change, np.arange(n))
    next_change = np.append(change, n - 1)[at]
    rises = np.append(text[1:] > text[:-1], False)
    return rises[next_change]


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    ``heads`` has the first place of each character's bucket, and the end of the last.
    """
    n, kinds = len(text), len(heads) - 1
    order = np.full(n, -1)
    of_seed = np.searchsorted(text[seeds], np.arange(kinds + 1))

    def place(known: np.ndarray, free: np.ndarray, wanted: bool, step: int) -> None:
        left = known[known > 0] - 1
        left = left[small[left] == wanted]
        if not len(left):
            return
        left = left[np.argsort(text[left], kind="stable")]
        characters = text[left]
        first = np.searchsorted(characters, characters)
        order[free[characters] + step * (np.arange(len(left)) - first)] = left
        free += step * np.bincount(characters, minlength=kinds)

    free = heads[:-1].copy()
    place(np.array([n]), free, False, 1)
    for c in range(kinds):
        done = heads[c]
        while done < free[c]:
            done, known = free[c], order[done:free[c]]
            place(known, free, False, 1)
        place(seeds[of_seed[c]:of_seed[c + 1]], free, False, 1)
    larger_end = free
    free = heads[1:] - 1
    for c in range(kinds - 1, -1, -1):
        done = heads[c + 1] - 1
        while done > free[c]:
            known, done = order[free[c] + 1:done + 1][::-1], free[c]
            place(known, free, True, -1)
        place(order[heads[c]:larger_end[c]][::-1], free, True, -1)
    return order


def _rank_order(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string over a large alphabet, by ranks of doubled length."""
    n, width = len(names), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = names[width:] + 1
        pairs = names.astype(np.int64) * (n + 2) + after
        order = np.argsort(pairs, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(pairs[order]) != 0)))
        names = np.empty(n, np.int64)
        names[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a string of small numbers, in order.

    A suffix that is smaller than the next and follows a larger one starts a piece.
    The pieces are sorted by inducing from their first characters, then named; the
    string of names is sorted itself; the result induces the order of all suffixes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    # NumPy sorts 16-bit numbers in linear time
    text = text.astype(np.uint16)
    small = _smaller_than_next(text)
    heads = np.concatenate(([0], np.cumsum(np.bincount(text))))
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(starts) > 1:
        rough = _induce(text, small, starts[np.argsort(text[starts], kind="stable")], heads)
        is_start = np.zeros(n + 1, bool)
        is_start[starts] = True
        pieces = rough[is_start[rough]]
        index = np.zeros(n, np.int64)
        index[starts] = np.arange(len(starts))
        length = np.append(np.diff(starts) + 1, n + 1 - starts[-1])
        size = length[index[pieces]]
        same = size[1:] == size[:-1]
        rows = np.flatnonzero(same)
        for k in range(int(size.max())):
            rows = rows[size[rows] > k]
            if not len(rows):
                break
            a, b = pieces[rows] + k, pieces[rows + 1] + k
            differ = (a >= n) | (b >= n)
            differ |= text[np.minimum(a, n - 1)] != text[np.minimum(b, n - 1)]
            same[rows[differ]] = False
            rows = rows[~differ]
        names = np.empty(len(starts), np.int64)
        names[index[pieces]] = np.concatenate(([0], np.cumsum(~same)))
        starts = starts[_rank_order(names)]
    return _induce(text, small, starts, heads)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """By position: how far each suffix agrees with the one before it in ``order``, up to ``most``.

    Shorter agreement is rounded down to a multiple of 8, as eight characters are compared at once.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    common = np.zeros(n, np.int64)
    wide = np.zeros(n + 8, np.uint64)
    wide[:n] = text
    packed = sum((wide[k:n + k] + np.uint64(1)) * np.uint64((2 * k + 3) ** 15 % (1 << 63)) for k in range(8))
    for step, values in ((8, packed), (1, wide)):
        open_ = np.flatnonzero((before >= 0) & ((step == 8) | (common > most - 8)))
        while len(open_):
            a, b = open_ + common[open_], before[open_] + common[open_]
            inside = (np.maximum(a, b) + step <= n) & (common[open_] + step <= most)
            open_, a, b = open_[inside], a[inside], b[inside]
            open_ = open_[values[a] == values[b]]
            common[open_] += step
    return common
