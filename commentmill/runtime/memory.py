"""Limit Python worker memory usage. Workers are reused across tasks, and their allocators retain freed memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy in this process back to the OS."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    partition_func: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterator]:
    """Wrap a partition function to release unused worker memory after it finishes."""

    def wrapper(partition: Iterable) -> Iterator:
        yield from partition_func(partition)
        release_freed_memory()

    return wrapper
