"""Memory that Python workers take and give back."""

from __future__ import annotations

import os
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from leaseline.llm.arrow_text import text_slices
from leaseline.llm.key_counts import counted_keys


@pytest.mark.skipif(sys.platform != "linux", reason="reads memory from /proc")
def test_memory_that_earlier_work_freed_goes_back_to_the_system():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [np.ones(8_000) for _ in range(2_000)]  # 128 MB in pieces too small to be given back one by one
    last = blocks[-1]  # keeps the pieces before it from being given back with the end of the heap
    del blocks
    before = resident()
    batch = pa.RecordBatch.from_arrays([pa.array(["one text"])], names=["text"])
    assert [part.data.tobytes() for part in text_slices(batch, "text")] == [b"one text "]
    assert before - resident() > 100_000_000
    assert len(last) == 8_000


def test_counting_keys_takes_few_copies_of_them():
    keys = np.random.default_rng(1).integers(1 << 36, size=1_000_000, dtype=np.uint64)
    held = {(): [keys]}
    tracemalloc.start()
    rows = pa.Table.from_batches(counted_keys(held, 256))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not held
    assert sum(len(k) // 4 for k in rows["keys"].to_pylist()) == len(np.unique(keys))
    assert peak < 4.5 * keys.nbytes
