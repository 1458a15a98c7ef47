"""Memory of Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that hands freed memory back to the system at its end.

    Workers outlive their tasks.  Without this, each keeps the most that any of its tasks took, and the executor's later
    stages have that much less.
    """

    @wraps(work)
    def tidied(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux":
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim:
                trim(0)

    return tidied
