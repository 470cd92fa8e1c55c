"""Suffix arrays by induced sorting, and longest common prefixes in text order."""

from __future__ import annotations

import numpy as np

from vigil.llm.hashing import span_hashes

#: With more names than this, buckets hold too few suffixes each, and names are sorted by doubling.
BUCKETS = 1024


def _place(array: np.ndarray, at: np.ndarray, text: np.ndarray, found: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their first symbols, in order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    found, symbols = found[order], symbols[order]
    first = np.flatnonzero(np.diff(symbols.astype(np.int64), prepend=-1))
    sizes = np.diff(first, append=len(symbols))
    array[at[symbols] + step * (np.arange(len(symbols)) - np.repeat(first, sizes))] = found
    at[symbols[first]] += step * sizes


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray, symbols: int) -> np.ndarray:
    """Sort all suffixes from the leftmost-smaller ones, given in order.

    Buckets are scanned as the sequential method does, but all suffixes that a
    bucket holds already are taken at once.
    """
    n = len(text)
    out = np.empty(n, np.int64)
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    heads = np.concatenate(([0], ends[:-1]))
    large = heads.copy()
    own = text[lms]
    by_symbol = lms[np.argsort(own, kind="stable")]
    cut = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=symbols))))
    _place(out, large, text, np.array([n - 1]), 1)
    used = np.flatnonzero(ends > heads)
    for c in used:
        done = heads[c]
        while done < large[c]:
            wave, done = out[done:large[c]] - 1, large[c]
            wave = wave[wave >= 0]
            _place(out, large, text, wave[~small[wave]], 1)
        _place(out, large, text, by_symbol[cut[c]:cut[c + 1]] - 1, 1)
    tails = ends - 1
    for c in used[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            wave, done = out[tails[c] + 1:done + 1][::-1] - 1, tails[c]
            wave = wave[wave >= 0]
            _place(out, tails, text, wave[small[wave]], -1)
        wave = out[heads[c]:large[c]][::-1] - 1
        wave = wave[wave >= 0]
        _place(out, tails, text, wave[small[wave]], -1)
    return out


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a short text of many symbols by prefixes of 1, 2, 4, ... symbols."""
    rank, width, n = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if new[-1] == n - 1 or width >= n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2


def suffix_array(text: np.ndarray, symbols: int = 256) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; a shorter one comes before its extensions."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is small if it comes before the next one: the first different symbol decides.
    rise = np.sign(np.diff(text.astype(np.int64), append=-1))
    decides = np.minimum.accumulate(np.where(rise != 0, np.arange(n), n)[::-1])[::-1]
    small = rise[decides] > 0
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = _induce(text, small, lms, symbols)
        order = order[is_lms[order]]
        stop = np.zeros(n, np.int64)
        stop[lms] = np.append(lms[1:] + 1, n)
        code = span_hashes(text, order, stop[order])
        size = stop[order] - order
        fresh = (np.diff(code, prepend=code[:1]) != 0) | (np.diff(size, prepend=size[:1]) != 0)
        fresh |= (order == lms[-1]) | (np.roll(order, 1) == lms[-1])  # the last one ends with the text
        fresh[0] = False
        names = np.cumsum(fresh)
        if names[-1] < len(lms) - 1:
            name = np.zeros(n, np.int64)
            name[order] = names
            reduced = name[lms]
            inner = suffix_array(reduced, int(names[-1]) + 1) if names[-1] < BUCKETS else _by_doubling(reduced)
            order = lms[inner]
        lms = order
    return _induce(text, small, lms, symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the length that its suffix shares with the one before it in order.

    Only places where the symbols before the two suffixes differ are compared;
    each step to the right of one makes the shared length one less.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    previous = np.maximum(before, 1) - 1
    compared = (before <= 0) | (np.arange(n) == 0) | (text[np.arange(n) - 1] != text[previous])
    at = np.flatnonzero(compared & (before >= 0))
    length = np.zeros(n, np.int64)
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.zeros(n + 8, np.uint64)
    for k in range(8):
        words |= padded[k:k + n + 8].astype(np.uint64) << np.uint64(8 * k)
    room = n - np.maximum(at, before[at])
    done = 0
    alive = np.arange(len(at))
    while len(alive):
        i = at[alive]
        other = words[i + done] ^ words[before[i] + done]
        low = other & (~other + np.uint64(1))
        same = np.where(other == 0, 8, np.log2(np.maximum(low, np.uint64(1)).astype(float)).astype(np.int64) // 8)
        length[i] = np.minimum(done + same, room[alive])
        done += 8
        alive = alive[(other == 0) & (room[alive] > done)]
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return length[last] + last - np.arange(n)
