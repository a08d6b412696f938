"""Helpers of the Arrow-batched steps: bounded slices of texts and column names."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts hold about ``most_bytes`` bytes, one row at least.

    Working memory then follows the slice, not the number of rows that Spark
    puts into a batch; a longer single text is a slice of its own.
    """
    start = held = 0
    for row, size in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > most_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)
    # Workers serve many tasks; what Arrow keeps for later would add up.
    pa.default_memory_pool().release_unused()


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, or if ``docs`` has such a column already, that name with underscores in front."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
