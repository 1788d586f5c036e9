"""Interval operators over per-person time intervals (epoch milliseconds).

None of these gives one person's raw intervals to a single task:

* overlap joins replicate each interval into the fixed-width time buckets it
  touches and equi-join on (person, bucket); a pair is kept only in the bucket
  holding the start of its overlap, so it is emitted exactly once;
* session merging works in (person, day) partitions and carries running
  maxima and session counts between days through per-person day summaries;
* proration explodes an interval into the days it covers and aggregates with
  partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.session import materialize

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _bucket(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("bigint")


def explode_buckets(df: DataFrame, start: str, end: str, width: int = HOUR_MS) -> DataFrame:
    """One row per interval and ``width``-ms bucket that ``[start, end)`` touches."""
    return df.withColumn(
        "_bucket",
        F.explode(F.sequence(_bucket(F.col(start), width), _bucket(F.col(end) - 1, width))),
    )


def overlap_pairs(left: DataFrame, right: DataFrame, keys: list[str], width: int = HOUR_MS,
                  extra: Column | None = None) -> DataFrame:
    """Pairs of ``[l_start, l_end)`` x ``[r_start, r_end)`` sharing ``keys`` that overlap by >= 1 ms.

    Both inputs carry ``<prefix>_start`` / ``<prefix>_end`` columns named
    ``l_start, l_end`` and ``r_start, r_end`` plus their own payload; the
    result has both payloads and ``overlap_ms``. Empty intervals never match.
    """
    lb = explode_buckets(left.where(F.col("l_end") > F.col("l_start")), "l_start", "l_end", width)
    rb = explode_buckets(right.where(F.col("r_end") > F.col("r_start")), "r_start", "r_end", width)
    lb = lb.withColumnRenamed("_bucket", "_l_bucket")
    rb = rb.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                   *[F.col(c) for c in rb.columns if c not in keys]).withColumnRenamed(
        "_bucket", "_r_bucket")
    cond = F.col("_l_bucket") == F.col("_r_bucket")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    ov_start = F.greatest(F.col("l_start"), F.col("r_start"))
    overlap = F.least(F.col("l_end"), F.col("r_end")) - ov_start
    # A pair meets in every bucket both intervals touch; keep the one holding the overlap start.
    keep = (overlap > 0) & (F.col("_l_bucket") == _bucket(ov_start, width))
    if extra is not None:
        keep = keep & extra
    return (lb.join(rb, cond, "inner").where(keep).withColumn("overlap_ms", overlap)
            .drop("_l_bucket", "_r_bucket", *[f"_r_{k}" for k in keys]))


def covered_time(pairs: DataFrame, key: str) -> DataFrame:
    """(key, covered_ms): how much of each ``l_`` interval of :func:`overlap_pairs` its partners cover together."""
    start, end = F.greatest("l_start", "r_start"), F.least("l_end", "r_end")
    before = Window.partitionBy(key).orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    parts = pairs.select(key, start.alias("_start"), end.alias("_end")).withColumn("_upto", F.max("_end").over(before))
    fresh = F.greatest(F.lit(0), F.col("_end") - F.greatest("_start", "_upto"))
    return parts.groupBy(key).agg(F.sum(fresh).alias("covered_ms"))


def sessions(intervals: DataFrame, start: str = "start", end: str = "end",
             key: str = "subject_id") -> DataFrame:
    """Merge each key's overlapping or touching ``[start, end]`` intervals into sessions.

    An interval opens a new session iff its start lies beyond the greatest
    end of every interval sorted before it. That greatest end is the larger
    of the running maximum within the interval's (key, day) partition and the
    maximum carried from the key's earlier days; session numbers are the
    day's running count of openings plus the openings of earlier days. Only
    day summaries (bounded by the calendar) are windowed per key, so a key
    holding a large share of all intervals is still spread over its days.

    Input payload columns ``value`` (summed) and ``origin`` (counted
    distinct). Output: key, session_start, session_end, record_count,
    total_value, origins (distinct array).
    """
    before = Window.unboundedPreceding
    iv = intervals.withColumn("_day", _bucket(F.col(start), DAY_MS))
    in_day = Window.partitionBy(key, "_day").orderBy(F.col(start), F.col(end))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(before, -1)
    # Both the day summaries and the numbering read these rows: materialise them
    # once in the shared checkpoint folder instead of re-reading and
    # re-deduplicating the raw records for each branch.
    iv = materialize(iv.withColumn("_prev_end", F.max(end).over(in_day.rowsBetween(before, -1))))
    carry = iv.groupBy(key, "_day").agg(F.max(end).alias("_day_end")).withColumn(
        "_carry", F.max("_day_end").over(earlier_days)).select(key, "_day", "_carry")
    reach = F.greatest(F.col("_prev_end"), F.col("_carry"))
    iv = iv.join(carry, [key, "_day"]).withColumn(
        "_opens", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0))
    iv = iv.withColumn("_local", F.sum("_opens").over(in_day.rowsBetween(before, 0)))
    offsets = iv.groupBy(key, "_day").agg(F.sum("_opens").alias("_n")).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0))).select(key, "_day", "_offset")
    iv = iv.join(offsets, [key, "_day"])
    return iv.groupBy(key, (F.col("_offset") + F.col("_local")).alias("_session")).agg(
        F.min(start).alias("session_start"), F.max(end).alias("session_end"),
        F.count(F.lit(1)).alias("record_count"), F.sum("value").alias("total_value"),
        F.collect_set("origin").alias("origins"),
    ).drop("_session")


def prorate_by_day(df: DataFrame, start: str, end: str, value: str) -> DataFrame:
    """Split ``value`` over the days ``[start, end)`` covers, in proportion to time.

    Adds ``day`` (days since epoch) and ``share``; one row per interval and day.
    """
    d0 = _bucket(F.col(start), DAY_MS)
    d1 = _bucket(F.col(end) - 1, DAY_MS)
    x = df.withColumn("day", F.explode(F.sequence(d0, d1)))
    lo = F.greatest(F.col(start), F.col("day") * DAY_MS)
    hi = F.least(F.col(end), (F.col("day") + 1) * DAY_MS)
    return x.withColumn("share", F.col(value) * (hi - lo) / (F.col(end) - F.col(start)))
