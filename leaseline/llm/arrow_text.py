"""Whole texts of an Arrow batch as one byte buffer, with vectorised words, word hashes and window hashes.

Texts reach Python as Arrow columns, whose bytes already lie end to end. The
helpers here cut a batch into slices of bounded size and find words and hash
windows of words for a whole slice at once with numpy.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Temporary arrays take about 60 bytes per byte of a slice, and workers keep much of that. One more is a power of
#: two, which the tables of powers below just hold. A longer text gets a slice of its own.
SLICE_BYTES = (1 << 20) - 1

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random odd number for each byte value.
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1 << 63, size=256, dtype=np.uint64) * _U(2) + _U(1)

#: Bytes that may stand in a word: all but ASCII white space.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that may stand in a word: ASCII letters and digits, and every byte of a non-ASCII character.
LETTER_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: Codes of bytes with A-Z read as a-z.
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

_SPACE_AFTER = pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary())

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> _U(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h *= _U(factor)
        h ^= h >> _U(33)
    return h


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of each ``width`` consecutive codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    h = sums[width:] - sums[:-width]
    h *= down[:n]
    return mix(h)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for many spans, in time independent of their lengths."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def release_memory() -> None:
    """Give unused memory back to the system; else a worker keeps it, also while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None  # only glibc has it
    if trim:
        trim(0)


@dataclass
class TextSlice:
    """Some rows of a batch: their texts end to end, each followed by one space."""

    rows: pa.RecordBatch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # row i is data[offsets[i] : offsets[i + 1] - 1]


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text each (one row at least); null is empty."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        joined = pc.binary_join_element_wise(column.slice(first, last - first), *_SPACE_AFTER)
        offsets = np.concatenate([[0], ends[first:last] - before])
        data = np.frombuffer(joined.buffers()[2], np.uint8)[: offsets[-1]]
        yield TextSlice(batch.slice(first, last - first), data, offsets)
        first = last
    release_memory()


@dataclass
class Words:
    """The words of a slice in text order; those of row i are first[i] : first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    row: np.ndarray  # row of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(part: TextSlice, word_bytes: np.ndarray) -> Words:
    """Longest runs of ``word_bytes`` (a table over the 256 byte values that must exclude the space)."""
    inside = word_bytes[part.data].view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, part.offsets)
    return Words(starts, ends, first, np.repeat(np.arange(len(first) - 1), np.diff(first)))


def window_hashes(word_hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive words within one row: (index of its first word, hash)."""
    hashes = rolling_hashes(word_hashes, size)
    starts = np.flatnonzero(row[: len(hashes)] == row[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return starts, hashes[starts]
