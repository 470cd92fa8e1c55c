"""Hashes of all words of many texts at once, for kernels that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that end a word: ASCII other than letters and digits. Upper case is folded before.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def blocks(sizes: list[int], limit: int) -> Iterator[slice]:
    """Cut a list into runs whose sizes add up to ``limit`` or little more, so memory stays even."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_UNBASE, len(data) + 1)[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the number of words of each."""
    raw = [t.lower().encode().translate(_FOLD) for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = data != 0x20
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    last = np.cumsum([len(r) + 1 for r in raw])
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, last), prepend=0)


def shingle_hashes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text that each belongs to.

    A text with fewer words than ``width`` has one shorter shingle; a text
    without a word has none.
    """
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + first[owner]
    out = np.zeros(len(at), np.uint64)
    stop = (first + counts)[owner]
    padded = np.append(words, np.zeros(width, np.uint64))
    for k in range(width):
        out = out * np.uint64(_BASE) + np.where(at + k < stop, padded[at + k], np.uint64(k))
    return mix(out), owner
