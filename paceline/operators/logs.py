"""The merged training log: daily stats joined with individual runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = ["subject_id", "local_date"]

LOG_COLUMNS = [
    "subject_id", "local_date", "weight_lbs", "distance_miles_hc", "distance_miles_7d_sum",
    "activity_id", "distance_miles_strava", "moving_time_minutes", "minutes_per_mile",
]


def report_columns(stats: DataFrame) -> DataFrame:
    """The three daily measures a log shows: pounds, miles and the seven-row mile sum."""
    return stats.select(*K, "weight_lbs", "distance_miles", "distance_miles_7d_sum")


def merge_sources(stats: DataFrame, runs: DataFrame, since: str | None = None) -> DataFrame:
    """Full outer join of daily stats and runs; stats repeat on every run of their date.

    The colliding ``distance_miles`` becomes ``distance_miles_hc`` and
    ``distance_miles_strava``. A ``since`` cutoff is applied to both inputs
    before the join, which is the same as cutting the joined log (the join key
    is the date) but shuffles less; the stats must already carry their rolling
    sums, which therefore still see earlier rows.
    """
    left = report_columns(stats).withColumnRenamed("distance_miles", "distance_miles_hc")
    right = runs.select(*K, "activity_id",
                        F.col("distance_miles").alias("distance_miles_strava"),
                        "moving_time_minutes", "minutes_per_mile")
    if since is not None:
        cutoff = F.lit(str(since)).cast("date")
        left = left.where(F.col("local_date") >= cutoff)
        right = right.where(F.col("local_date") >= cutoff)
    return left.join(right, K, "full").select(*LOG_COLUMNS)


def order_by_date(df: DataFrame) -> DataFrame:
    """Output order: person, date, then activity where present."""
    cols = [c for c in ("subject_id", "local_date", "activity_id") if c in df.columns]
    return df.orderBy(*cols)
