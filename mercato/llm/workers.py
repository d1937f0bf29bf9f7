"""Memory of the Python workers that Spark keeps and uses again."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returning_memory(task: Task) -> Task:
    """A function for ``mapInArrow`` that gives freed memory back to the system when its task ends.

    The allocators keep what a task has freed.  A worker that waits for its
    next task would hold it beside the workers that other stages start.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # Only the GNU C library keeps so much that it has this function.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run
