"""Release task memory, since Python workers are reused and may stay idle for long periods."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch iterator function to release unused memory before and after it runs."""

    @wraps(task)
    def wrapper(*args) -> Iterator:
        release_memory()
        yield from task(*args)
        release_memory()

    return wrapper
