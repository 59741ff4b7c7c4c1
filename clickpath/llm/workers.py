"""Keep Python workers small: Spark reuses them, and what one task leaves behind is missing in the next."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa

#: Rows that a step handles at once; Spark's own batches can hold ten times as many.
SLICE_ROWS = 1_000


def release_memory() -> None:
    """Give freed memory back to the system, which allocators otherwise keep for later use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches``, at most ``rows`` at a time; freed memory is released behind the last."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    release_memory()
