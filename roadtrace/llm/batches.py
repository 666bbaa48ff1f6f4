"""Arrow batches in small pieces, so that few texts are Python objects at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from roadtrace.llm.memo import Memo, hold_only

ROWS_AT_ONCE = 500


def small_batches(batches: Iterator[pa.RecordBatch], *memos: Memo) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose Python objects take little memory. As workers outlive their
    tasks, memory that Arrow holds on to is given back at the end, and only ``memos``, which the
    task uses, keep what they hold."""
    hold_only(*memos)
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)
    pa.default_memory_pool().release_unused()
