"""Release memory freed by Python tasks back to the operating system.

Spark reuses its Python workers in rotation, and their allocators retain freed memory. Without an explicit release,
every worker on an executor, including idle ones, would stay at its peak memory usage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release unused Arrow memory and, if `malloc_trim` is available, memory freed by NumPy and other extensions."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to call `release_memory` after it finishes and its locals are freed."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to process a large group, then return `result` unchanged."""
    release_memory()
    return result
