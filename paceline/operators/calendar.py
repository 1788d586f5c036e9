"""Calendar helpers: week/month starts and per-person dense date or week ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_start(d: Column) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def dense_range(bounds: DataFrame, start: str, end: str, step_days: int, out: str,
                keys=("subject_id",)) -> DataFrame:
    """One row per key and date from ``start`` to ``end`` inclusive, every ``step_days``.

    Each key explodes its own range, so the work is spread by key and bounded
    by the length of that key's calendar span.
    """
    step = F.make_interval(days=F.lit(step_days)) if step_days != 1 else None
    seq = (F.sequence(F.col(start), F.col(end)) if step is None
           else F.sequence(F.col(start), F.col(end), step))
    return bounds.select(*keys, F.explode(seq).alias(out))

