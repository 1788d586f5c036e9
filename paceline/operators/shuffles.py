"""Sizes of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 1 << 19


def partitions_for(*inputs: DataFrame) -> int:
    """So many partitions that a task sorts about ``ROWS_PER_PARTITION`` rows of ``inputs``, however large they are.

    Narrow rows compress so well that partitions sized by their shuffled bytes
    take gigabytes once they are sorted. Counting Parquet rows reads no columns.
    """
    rows = sum(df.count() for df in inputs)
    return max(inputs[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
