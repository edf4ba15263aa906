"""Count vast numbers of distinct hashes with a few bytes for each on its way between tasks.

Hashes are cut to keys: the number of a slice, and 32 bits more. Tasks send
sorted keys and small counts as one row per slice, and the rows of a slice are
added up in one place. The number of slices follows the size of the input. Two
hashes can share a key, so a count may be too high, never too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leaseline.llm.arrow_text import release_memory

SLICE_HASHES = 2_000_000  # for each slice, about
COUNT_SCHEMA = "slice int, group array<int>, keys binary, counts binary, often array<long>"


@dataclass
class Keys:
    """How many bits of a hash number its slice."""

    slice_bits: int

    @classmethod
    def for_about(cls, hashes: int) -> Keys:
        return cls(min(max((hashes // SLICE_HASHES).bit_length(), 4), 24))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(32 - self.slice_bits)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def counted_keys(held: dict[tuple[int, ...], list[np.ndarray]], most: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``COUNT_SCHEMA`` for the keys of each group, which ``held`` then no longer has; counts stop at ``most``."""
    while held:
        group = next(iter(held))
        keys = np.concatenate(held.pop(group))
        keys.sort()
        first = _starts(keys)
        counts = np.minimum(np.diff(first, append=len(keys)), most).astype(np.min_scalar_type(most))
        keys = keys[first]
        del first
        yield _sliced(group, keys, counts, most)
        del keys, counts
        release_memory()


def _sliced(group: tuple[int, ...], keys: np.ndarray, counts: np.ndarray, most: int) -> pa.RecordBatch:
    counts = np.minimum(counts, most).astype(np.min_scalar_type(most))
    high = (keys >> np.uint64(32)).astype(np.int32)
    first = _starts(high)
    cuts = list(zip(first, np.append(first[1:], len(keys))))
    low = keys.astype("<u4")
    columns = [
        pa.array(high[first]),
        pa.array([list(group)] * len(cuts), pa.list_(pa.int32())),
        pa.array([low[i:j].tobytes() for i, j in cuts], pa.binary()),
        pa.array([counts[i:j].tobytes() for i, j in cuts], pa.binary()),
        pa.array([keys[i:j][counts[i:j] == most].view(np.int64) for i, j in cuts], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["slice", "group", "keys", "counts", "often"])


def keys_and_counts(slice_number: int, keys: bytes, counts: bytes, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that a row holds."""
    return np.frombuffer(keys, "<u4").astype(np.uint64) | np.uint64(slice_number << 32), np.frombuffer(counts, np.min_scalar_type(most))


def add_up(most: int):
    """Add up rows of ``COUNT_SCHEMA`` that come slice by slice; ``often`` lists the keys that reach ``most``."""

    def flush(at: int, held: dict[tuple[int, ...], list[tuple[bytes, bytes]]]) -> Iterator[pa.RecordBatch]:
        for group, parts in held.items():
            keys, counts = keys_and_counts(at, b"".join(k for k, _ in parts), b"".join(c for _, c in parts), most)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = _starts(keys)
            yield _sliced(group, keys[new], np.add.reduceat(counts[order].astype(np.int64), new), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = -1, {}
        for batch in batches:
            for row in batch.select(["slice", "group", "keys", "counts"]).to_pylist():
                if row["slice"] != at:
                    yield from flush(at, held)
                    at, held = row["slice"], {}
                held.setdefault(tuple(row["group"]), []).append((row["keys"], row["counts"]))
        yield from flush(at, held)

    return run
