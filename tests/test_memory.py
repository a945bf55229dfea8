"""Tests for the memory a Python worker retains after a task."""

import mmap
from pathlib import Path

import numpy as np
import pytest

from commentmill.runtime.memory import with_memory_release

STATM_PATH = Path("/proc/self/statm")


def resident_bytes():
    return int(STATM_PATH.read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    not STATM_PATH.exists(), reason="resident memory is read from /proc"
)
def test_task_releases_freed_memory_from_fragmented_heap():
    def task(sizes):
        arrays = [np.ones(size, np.uint8) for size in sizes]
        yield from arrays[::-100]

    rss_before = resident_bytes()
    retained_arrays = list(with_memory_release(task)([1 << 16] * 2000))
    assert len(retained_arrays) == 20
    assert resident_bytes() - rss_before < 32 << 20
