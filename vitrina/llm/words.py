"""Word and shingle hashing inside Arrow tasks.

A word is a run of bytes other than the ASCII white space 0x20 and
0x09-0x0D, with A-Z lower-cased; ``bytes.lower().split()`` does just that on
UTF-8 text. Hashes are 64 bits wide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
_CACHED_WORDS = 400_000
_SEEDS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63]
_BASE = 0x5851F42D4C957F2D
_SPACE = re.compile(rb"[\x09-\x0d\x20]")
_PIECE = 1 << 18


class WordHashes(dict):
    """Remembers the hash of each word; cleared when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), U64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    found = np.full(count, base, U64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class TextHashes:
    """Hashes the words of whole texts with a few passes over their bytes.

    A word's hash is a polynomial of its bytes, taken from running totals over
    the text. Long texts are cut at white space, so memory stays small.
    """

    def __init__(self) -> None:
        values = mix(np.arange(1, 257, dtype=U64) * U64(_SEEDS[0])) | U64(1)
        values[65:91] = values[97:123]
        values[[9, 10, 11, 12, 13, 32]] = 0
        self._values = values
        self._grow(1 << 12)

    def _grow(self, count: int) -> None:
        self._up = _powers(_BASE, count)
        self._down = _powers(pow(_BASE, -1, 1 << 64), count)

    def of(self, text: bytes) -> np.ndarray:
        """One hash per word of the text, in order."""
        parts, start = [], 0
        while start < len(text):
            cut = _SPACE.search(text, start + _PIECE)
            end = cut.start() if cut else len(text)
            parts.append(self._words(np.frombuffer(text, np.uint8, end - start, start)))
            start = end
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, U64), *parts])

    def _words(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._up):
            self._grow(2 * len(data))
        values = self._values[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = values != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        totals = np.zeros(len(data) + 1, U64)
        np.cumsum(values * self._up[: len(data)], out=totals[1:])
        first = edges[::2]
        # A word starts before the end of the data, so its power is in the table.
        return mix((totals[edges[1::2]] - totals[first]) * self._down[first])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` well-mixed values; of all of them if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = hashes[:count] + U64(size)
    for i in range(1, size):
        total *= U64(_BASE)
        total += hashes[i : i + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of a word sequence."""
    found = np.sort(window_hashes(hashes, size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed longs."""
    return np.asarray(values, U64).view(np.int64)


def lists(arrays: list[np.ndarray | None]) -> pa.Array:
    """A list column of longs; None stays null."""
    parts = [a for a in arrays if a is not None]
    ends = np.cumsum([0] + [0 if a is None else len(a) for a in arrays])
    offsets = pa.array(ends.astype(np.int32), mask=np.array([a is None for a in arrays] + [False]))
    return pa.ListArray.from_arrays(offsets, pa.array(signed(np.concatenate(parts)) if parts else [], pa.int64()))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few rows, so that long texts fit in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
