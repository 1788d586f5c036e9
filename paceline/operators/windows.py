"""Row-ordered windows per person: rolling sums and head/tail limits.

All windows are partitioned by ``subject_id`` and run on already aggregated
daily rows (bounded by the number of calendar days a person has data), or
carry a row limit that Spark applies partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_row_sum(value: Column, rows: int, order: str | Sequence[str],
                    partition: Sequence[str] = ("subject_id",)) -> Column:
    """Sum of the current and ``rows - 1`` preceding rows; NULL unless all are non-NULL."""
    order_cols = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*partition).orderBy(*order_cols).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(value).over(w) == rows, F.sum(value).over(w))


def last_n_rows(df: DataFrame, n: int, order: Sequence[str],
                partition: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Keep the last ``n`` rows per partition under ``order`` (ascending).

    ``n = 0`` keeps nothing; a negative ``n`` drops the first ``|n|`` rows and
    keeps the rest, as a tail of ``-|n|`` does on a sorted list.
    """
    if n == 0:
        return df.where(F.lit(False))
    if n > 0:
        w = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_first() for c in order])
        return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") <= n).drop("_row")
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") > -n).drop("_row")


def top_n_per_key(df: DataFrame, n: int, order: Sequence[Column],
                  partition: Sequence[str] = ("subject_id",),
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per partition under ``order``, optionally keeping the rank."""
    w = Window.partitionBy(*partition).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)
