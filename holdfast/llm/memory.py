"""Release unused memory in Python workers so that their footprint tracks the current task.

Spark reuses Python workers, and their allocators retain memory freed by earlier tasks. A worker that once built a
tokenizer would otherwise stay at its peak size while the executor JVM grows during a later stage.
"""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused memory to the OS from Arrow's memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
