"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a maximal run of characters other than ASCII white space. Its hash is a polynomial over its
bytes modulo 2**64, mixed afterwards; equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 18

ASCII_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Word hashes of consecutive texts; the words of text i are hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Polynomial hashes modulo 2**64 of any range of a sequence, from running sums."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base | 1, pow(base | 1, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of values[starts[i]:ends[i]] for each i; equal ranges have equal hashes."""
        if len(values) >= len(self.up):
            size = max(len(values) + 1, CHUNK_BYTES)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def byte_values(seed: int, same: dict[int, int] | None = None) -> np.ndarray:
    """A 64-bit value for each byte; `same` maps bytes to others that count as equal to them."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(seed))
    for byte, other in (same or {}).items():
        values[byte] = values[other]
    return values


LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def in_words(separators: bytes = ASCII_SPACE) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


class WordHasher:
    """Hashes the words of texts. `ignore_case` folds A-Z only; `separators` are the bytes between words."""

    def __init__(self, ignore_case: bool = False, separators: bytes = ASCII_SPACE) -> None:
        self.values = byte_values(0x9E3779B97F4A7C15, LOWER if ignore_case else None)
        self.inside = in_words(separators)
        self.rolling = Rolling(0xA24BAED4963EE407)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; words end with their text."""
        inside = self.inside[data]
        breaks = offsets[(offsets > 0) & (offsets < len(data))]
        before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[breaks], after[breaks - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends = self.spans(data, offsets)
        return Words(self.rolling.ranges(self.values[data], starts, ends), np.searchsorted(starts, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def byte_slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of slices with at most `limit` bytes of text, or one longer row."""
    ends, at, done = text_bytes(column)[1][1:], 0, 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, to - at
        at, done = to, int(ends[to - 1])


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of balanced size: see byte_slices."""
    for batch in batches:
        for at, n in byte_slices(batch.column(column), limit):
            yield batch.slice(at, n)


def grams(words: Words, size: int, rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of `size` consecutive words of one text."""
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    text = words.text_of_word
    starts = starts[text[starts] == text[starts + size - 1]] if len(starts) else starts
    return rolling.ranges(words.hashes, starts, starts + size), text[starts]
