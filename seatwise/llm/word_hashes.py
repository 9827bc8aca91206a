"""64-bit hashes of the words and word n-grams of Arrow text columns, in NumPy.

Words are maximal runs of characters other than space and ``\\t`` to ``\\r``; A-Z
count as a-z. Two different words or n-grams share a hash with a probability of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[_SPACE] = 0
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLICE_BYTES = 1_000_000
_kept_powers = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about 1 MB.

    Yields ``(first row, row count, bytes, offsets)``; a single longer text stays whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = offsets[first:last + 1]
        yield first, last - first, data[part[0]:part[-1]], part - part[0]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's bounds among them."""
    n_texts = len(offsets) - 1
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    powers, inverses = _powers(len(data))
    sums = np.add.reduceat(_BYTE_CODES[data] * powers[:len(data)], starts)
    return mix(sums * inverses[starts]), np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` positions."""
    global _kept_powers
    if len(_kept_powers[0]) < n:
        size = max(n, _SLICE_BYTES + 1)
        fresh = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)])) for base in (_BASE, _INVERSE))
        if size > 4 * _SLICE_BYTES:
            return fresh
        _kept_powers = fresh
    return _kept_powers


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words within a text, and each text's bounds among them.

    A text of 1 to ``n - 1`` words has its whole sequence as its only n-gram.
    """
    counts = np.diff(bounds)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(grams)])
    keys = (np.arange(1, n + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    full = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for j in range(n):
        full += words[j:j + len(full)] * keys[j]
    full = mix(full)
    text_of = np.repeat(np.arange(len(counts)), grams)
    position = bounds[:-1][text_of] + np.arange(out_bounds[-1]) - out_bounds[:-1][text_of]
    out = np.zeros(len(position), np.uint64)
    long_text = counts[text_of] >= n
    out[long_text] = full[position[long_text]]
    for t in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[bounds[t]:bounds[t + 1]]
        total = np.add.reduce(own * keys[:len(own)]) + np.uint64(len(own))
        out[out_bounds[t]] = mix(np.array([total], np.uint64))[0]
    return out, out_bounds
