"""Word and shingle hashes of whole text columns, computed with numpy on Arrow batches.

Words are the runs between ASCII white space after A-Z are lower-cased.  Each
word becomes one 64-bit number, and each run of five words another, without a
Python object per word.  Different words get the same number with a chance of
about one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Text is handled in slices of about this many bytes, so a task's memory doesn't follow the batch.
SLICE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(h: np.ndarray) -> np.ndarray:
    """The distinct numbers in order; sorting is several times faster here than numpy's hashing."""
    h = np.sort(h)
    return h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) else h


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64, kept between calls up to a slice's size."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES)
        ones = np.full(size, _BASE, np.uint64)
        ones[0] = 1
        back = np.full(size, _BASE_INVERSE, np.uint64)
        back[0] = 1
        up, down = np.multiply.accumulate(ones), np.multiply.accumulate(back)
        if size > 4 * SLICE_BYTES:
            return up[:n], down[:n]
        _POWERS.update(up=up, down=down)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first row, its bytes, row offsets in them) for runs of rows of about ``size`` bytes; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows in order, and each row's first word in them (with the total at the end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    low = _LOWER[data]
    inside = ~_SPACE[low]
    fresh = np.ones(len(low), bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(low)]] = True
    starts = np.flatnonzero(inside & fresh)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(len(low))
    terms = (low.astype(np.uint64) + np.uint64(1)) * up
    terms[~inside] = 0
    return mixed(np.add.reduceat(terms, starts) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words within each row, and each row's first one in them.

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n = np.diff(rows)
    count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], count)
    size = np.repeat(np.minimum(n, SHINGLE_WORDS), count)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    h = size.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        word = padded[at + k]
        if len(size) and size.min() <= k:
            word = np.where(size > k, word, np.uint64(0))
        h = h * _BASE + word
    return mixed(h), bounds


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row."""
    for first, data, offsets in slices(texts):
        h, bounds = shingle_hashes(*word_hashes(data, offsets))
        for k in range(len(offsets) - 1):
            yield first + k, distinct(h[bounds[k]: bounds[k + 1]])
