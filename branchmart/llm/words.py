"""Hash the words of many texts at once, straight from Arrow's string buffers.

A word is a run of bytes without ASCII white space. Its hash is a polynomial
over its bytes, read off a running sum, so no Python string is ever made.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""

    def upto(base: int) -> np.ndarray:
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return upto(_BASE), upto(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = random_words(256, 7)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _piece_words(data: np.ndarray, cuts: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; no word runs over a cut."""
    ink = ~_SPACE[data]
    starts, ends = ink.copy(), ink.copy()
    starts[1:] &= ~ink[:-1]
    ends[:-1] &= ~ink[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = ink[cuts]
    ends[cuts - 1] = ink[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _powers(max(PIECE, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[last + 1] - sums[first]) * down[first]), first


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for every text where its words begin and end.

    The second array has one entry more than there are texts. Null texts have
    no words. ``fold_case`` makes A-Z and a-z equal.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    hashes, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    while low < high:
        stop = _stop(data, offsets, low, high)
        found, first = _piece_words(data[low:stop], offsets - low, fold_case)
        hashes.append(found)
        places.append(first + low)
        low = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def _stop(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> int:
    """End of the piece from ``low``: a text's end, else a space, within a piece if possible."""
    size = PIECE
    while low + size < high:
        end = int(offsets[np.searchsorted(offsets, low + size, side="right") - 1])
        if end > low:
            return end
        spaces = np.flatnonzero(_SPACE[data[low + size // 2 : low + size]])
        if len(spaces):
            return low + size // 2 + int(spaces[-1])
        size *= 2
    return high


def window_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash of the words at the given weights' places from every word on; 0 weights are skipped."""
    n = len(hashes) - len(weights) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in np.flatnonzero(weights):
        total += hashes[k : k + n] * weights[k]
    return mixed(total)
