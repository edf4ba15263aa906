"""Two rows of saturating counters over 64-bit hashes: a count-min sketch that tells none, one and several.

Tasks fill counters of their own, as two bits each, and slices of them are
merged by further tasks, so the driver receives one finished table of a size
that the caller fixes. A hash that occurs often enough is never missed; one
that does not can look as if it did where its counters are shared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from leaseline.llm.arrow_text import mix

ROWS = 2
MAX_BITS = 26  # tasks hold 256 MB at most, the driver 16 MB
_SLICES = 16
_OTHER = np.uint64(0xD1B54A32D192ED03)


def fitting_bits(hashes: int) -> int:
    """Counters (as a power of two) for about ``hashes`` different values, within the bounds."""
    return min(max((4 * hashes).bit_length(), 16), MAX_BITS)


def places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each hash in each row."""
    hashes = hashes.view(np.uint64)
    return [(h >> np.uint64(64 - bits)).astype(np.int64) for h in (mix(hashes), mix(hashes ^ _OTHER))]


def packed(table: np.ndarray) -> bytes:
    """A table of two rows, nearly all of one value, small enough to go along with every task."""
    return zlib.compress(table.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind).reshape(ROWS, -1)


def counted(df: DataFrame, hashes: Column, bits: int, times: int) -> np.ndarray:
    """For each counter of each row: whether ``hashes`` (not null) meet it at least ``times`` times, 1 or 2."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, ROWS, 1 << bits), bool)
        for batch in batches:
            for row, at in enumerate(places(batch.column(0).to_numpy(), bits)):
                at = np.sort(at)
                twice[row, at[1:][at[1:] == at[:-1]]] = True
                twice[row, at[once[row, at]]] = True
                once[row, at] = True
        parts = zip(once.reshape(ROWS * _SLICES, -1), twice.reshape(ROWS * _SLICES, -1))
        yield _as_batch({k: (np.packbits(a), np.packbits(b)) for k, (a, b) in enumerate(parts) if a.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if k in total:
                    once, twice = total[k][0] | once, total[k][1] | twice | (total[k][0] & once)
                total[k] = once, twice
        yield _as_batch(total)

    schema = "slice int, once binary, twice binary"
    merged = df.select(hashes).mapInArrow(fill, schema).repartition(_SLICES, "slice").mapInArrow(merge, schema)
    found = np.zeros((ROWS * _SLICES, (1 << bits) // _SLICES), bool)
    for k, plane in merged.select("slice", "once" if times == 1 else "twice").collect():  # 32 rows at most
        found[k] = np.unpackbits(np.frombuffer(plane, np.uint8)).view(bool)
    return found.reshape(ROWS, -1)


def _as_batch(slices: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    planes = ([p[i].tobytes() for p in slices.values()] for i in range(2))
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), *(pa.array(p, pa.binary()) for p in planes)], names=["slice", "once", "twice"])
