"""Vectorised byte, word and shingle hashing over Arrow string columns.

The functions work on slices of about a megabyte of UTF-8 text, so that the
64-bit arrays derived from each byte stay small however long a column batch is.
A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_DOCS = 1000  # document numbers within a slice fit in ten bits

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    return np.cumprod(np.concatenate([np.ones(min(n, 1), np.uint64), np.full(max(n - 1, 0), base)]))


_tables = {"up": powers(BASE, SLICE_BYTES), "down": powers(BASE_INVERSE, SLICE_BYTES)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for n positions; longer ones are not kept."""
    if n <= SLICE_BYTES:
        return _tables["up"][:n], _tables["down"][:n]
    return powers(BASE, n), powers(BASE_INVERSE, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive rows of a column: bytes of row first + i are data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    rows = rows.astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), rows


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_docs: int = SLICE_DOCS) -> Iterator[TextSlice]:
    """Cut a column into slices of whole rows; a row longer than max_bytes is a slice of its own."""
    data, offsets = column_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        stop = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        stop = min(max(stop, first + 1), first + max_docs, n)
        yield TextSlice(first, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first])
        first = stop
    # Workers wait for their next task with what they hold; Arrow's free memory is not needed then.
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a slice in order: their row, byte range and 64-bit hash of the lower-cased bytes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial hash; see range_hashes."""
    up, _ = power_tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up, out=out[1:])
    return out


def range_hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of every byte range [start, end), equal for equal bytes wherever they lie."""
    _, down = power_tables(len(running))
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def split_words(part: TextSlice) -> Words:
    """Find and hash the words of a slice; words never run across rows."""
    data, offsets = part.data, part.offsets
    word = ~SPACE[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(part.rows, np.int64))
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[begins] = word[begins]
    last = word.copy()
    last[:-1] &= ~word[1:]
    ends = begins[1:] - 1
    last[ends] = word[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    running = prefix_hashes(LOWER[data])
    before = np.searchsorted(start, offsets)
    counts = np.diff(before)
    return Words(np.repeat(np.arange(part.rows), counts), start, end, range_hashes(running, start, end), counts)
