"""Words and word windows of UTF-8 texts as NumPy arrays.

Texts reach a Spark task as Arrow string columns. The functions here find the
words of many texts at once and give every word, and every run of consecutive
words, a 64-bit hash, without making a Python object per word. Equal words have
equal hashes everywhere, so hashes of different tasks can be joined and counted.
Two different words or runs share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the memory used for a text of any length.
SLICE = 1 << 18
#: Bytes of text that callers handle at a time; a longer text makes a block of its own.
BLOCK = 1 << 19

WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
RUN_STEP = np.uint64(0xD1342543DE82EF95)

#: Letters A-Z lower-cased, every other byte unchanged.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Every byte unchanged.
KEEP = np.arange(256, dtype=np.uint8)


def word_bytes(separators: bytes) -> np.ndarray:
    """Which bytes belong to words, given those that separate them."""
    mask = np.ones(256, dtype=bool)
    mask[np.frombuffer(separators, dtype=np.uint8)] = False
    return mask


#: Words are runs without white space.
SPACED = word_bytes(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of digits, letters and non-ASCII characters.
ALNUM = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * WORD_STEP)


class Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, as far as asked for."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = int(base), pow(int(base), -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, k, 1 << 64))])
        return self.up[:n], self.down[:n]


WORD_POWERS, RUN_POWERS = Powers(WORD_STEP), Powers(RUN_STEP)


@dataclass
class Words:
    """Words of several texts, in order. Text i has the words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray  # byte positions in the texts' common buffer
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n consecutive words of one text, and the index of each run's first word."""
        total = len(self.hash)
        if total < n:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        up, down = RUN_POWERS(total)
        sums = np.zeros(total + 1, dtype=np.uint64)
        np.cumsum(self.hash * up, out=sums[1:])
        at = np.arange(total - n + 1)
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = at[text[: total - n + 1] == text[n - 1 :]]
        return mix((sums[at + n] - sums[at]) * down[at] + np.uint64(n)), at


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its bytes and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Split texts into runs of rows with at most limit bytes, or one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end
        row = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; equal bytes have equal hashes."""
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = WORD_POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: np.ndarray = KEEP) -> Words:
    """The words of texts: maximal runs of bytes that are inside words after folding."""
    starts, ends, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    at, stop, size = int(offsets[0]), int(offsets[-1]), SLICE
    while at < stop:
        end = min(stop, at + size)
        part = fold[data[at:end]]
        mask = inside[part]
        cuts = offsets[np.searchsorted(offsets, at, side="right") : np.searchsorted(offsets, end, side="left")] - at
        if end < stop and mask[-1]:  # cut after the last separator or text, so that no word is split
            gaps = np.flatnonzero(~mask[-4096:])
            gaps = gaps + max(0, len(mask) - 4096) if len(gaps) else np.flatnonzero(~mask)
            keep = max(int(gaps[-1]) + 1 if len(gaps) else 0, int(cuts[-1]) if len(cuts) else 0)
            if not keep:
                size *= 2
                continue
            end, part, mask, cuts = at + keep, part[:keep], mask[:keep], cuts[cuts < keep]
        edge = np.empty(len(mask) + 1, dtype=bool)
        edge[0], edge[-1] = mask[0], mask[-1]
        np.not_equal(mask[1:], mask[:-1], out=edge[1:-1])
        edges = np.flatnonzero(edge)
        inner = cuts[(cuts > 0)]
        inner = np.unique(inner[mask[inner - 1] & mask[inner]])  # one text ends in a word, the next begins with one
        if len(inner):
            edges = np.sort(np.concatenate([edges, inner, inner]))
        start, stop_at = edges[::2], edges[1::2]
        starts.append(start + at)
        ends.append(stop_at + at)
        hashes.append(span_hashes(part, start, stop_at))
        at, size = end, SLICE
    start = np.concatenate(starts)
    return Words(np.searchsorted(start, offsets), start, np.concatenate(ends), np.concatenate(hashes))
