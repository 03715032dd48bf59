"""Vectorised words and word hashes of a batch of texts.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are cut at white space
with numpy, and every word gets a 64-bit hash from prefix sums, so no Python
object is made per word. Batches are worked through in slices of about a quarter
of a megabyte, which keeps the temporary arrays small; a longer text is a slice
of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]`` of text ``text[i]``."""

    data: np.ndarray
    bounds: np.ndarray  # byte offsets of the texts in data, one more than texts
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes; lanes are independent of each other."""
        return hash_ranges(self.data, self.start, self.end, lane)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _lane(lane: int) -> tuple[np.ndarray, int]:
    """Random value of every byte, and an odd multiplier."""
    rng = np.random.default_rng(1000 + lane)
    values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values, int(rng.integers(1 << 61, 1 << 62)) * 8 + 5


def _powers(lane: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the lane's multiplier and of its inverse modulo 2**64."""
    base = _lane(lane)[1]
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(length + 1, b & (2**64 - 1), dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _kept_powers(lane: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for an ordinary slice. Those for a longer text are made anew, so that a worker doesn't hold on to them."""
    return _powers(lane, SLICE_BYTES)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of ``data[start[i]:end[i]]`` for every i, from one pass of prefix sums."""
    up, down = _kept_powers(lane) if len(data) <= SLICE_BYTES else _powers(lane, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_lane(lane)[0][data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, data, bounds)`` for runs of texts; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, side="right")) - 1)
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def cut_words(data: np.ndarray, bounds: np.ndarray, separators: bytes = SPACES) -> Words:
    """Words are the longest runs of bytes other than ``separators`` within one text."""
    is_space = np.zeros(256, dtype=bool)
    is_space[np.frombuffer(separators, dtype=np.uint8)] = True
    inside = ~is_space[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[bounds] = False  # a word never runs on into the next text
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[bounds] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(data, bounds, text, start, end)


def batch_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``(first, last, words)`` for runs of texts of a batch."""
    for first, last, data, bounds in slices(texts, slice_bytes):
        yield first, last, cut_words(data, bounds)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of every ``width`` consecutive words (across texts; mask with ``whole_windows``)."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + word_hashes[j : j + n]
    return mix(out)


def whole_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` consecutive words lie in a single text."""
    n = len(text) - width + 1
    return text[:n] == text[width - 1 :] if n > 0 else np.zeros(0, dtype=bool)
