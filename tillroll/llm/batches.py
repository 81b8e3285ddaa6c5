"""Arrow batches in parts, for functions that work on long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Texts that a worker holds as Python values at a time.
ROWS_AT_ONCE = 256


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as thousands of long texts at once would not fit in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)
