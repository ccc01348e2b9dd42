"""Hashes of substrings and word sequences, for a batch of texts at a time."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@functools.lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Substrings:
    """Hashes of any substrings of a byte array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        bits = max(20, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(_STEP, bits)[: len(data)], out=self.sums[1:])
        self.inverse = _powers(pow(_STEP, -1, 1 << 64), bits)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


class Texts(NamedTuple):
    """Some texts of a batch: `first` is the row of the first, `offsets` cut `data`."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """A string array in runs of rows of about `most` bytes; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Texts(row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
        row = end
    pa.default_memory_pool().release_unused()  # workers live on and serve other stages


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, words before each text); A-Z count as a-z."""
    data = _LOWER[texts.data]
    space = _SPACE[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = space[:-1]
    begins[texts.offsets] = True
    starts = np.flatnonzero(begins[:-1] & ~space)
    stops = np.ones(len(data) + 1, bool)
    stops[:-1] = space
    stops[texts.offsets] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return Substrings(data).hashes(starts, ends), np.searchsorted(starts, texts.offsets)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of `size` words, runs before each text); fewer words make one run."""
    words, at = word_hashes(texts)
    number = np.diff(at)
    runs = np.where(number >= size, number - size + 1, (number > 0).astype(np.int64))
    before = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(at[:-1] - before[:-1], runs) + np.arange(before[-1])
    last = np.repeat(at[1:], runs)
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        inside = start + k < last
        word = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else total
        total = mix(total + np.uint64(_STEP)) + np.where(inside, word, np.uint64(0))
    return mix(total), before
