"""Daily series per person and local date.

Every aggregate here is a ``groupBy(subject_id, local_date)``: Spark combines
partially before the shuffle, so a person with a tenth of all records sends at
most one row per date and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions import (
    grams_to_pounds, meters_to_km, meters_to_miles, nan_to_null, wall_clock_date,
)
from paceline.operators.versions import current_records
from paceline.operators.windows import rolling_row_sum

K = ["subject_id", "local_date"]


def current_weights(weight_records: DataFrame) -> DataFrame:
    """Latest weight versions: ``subject_id, local_date, weight`` (NaN as NULL, no NULL dates)."""
    cur = current_records(weight_records, ["uuid", "subject_id", "local_date_time", "weight"])
    return cur.where(F.col("local_date_time").isNotNull()).select(
        "subject_id",
        wall_clock_date(F.col("local_date_time")).alias("local_date"),
        nan_to_null(F.col("weight")).alias("weight"),
    )


def current_interval_values(records: DataFrame, value: str) -> DataFrame:
    """Latest interval versions: ``subject_id, local_date, <value>`` by local start date."""
    cur = current_records(records, ["uuid", "subject_id", "local_date_time_start_time", value])
    v = nan_to_null(F.col(value)) if dict(cur.dtypes)[value] == "double" else F.col(value)
    return cur.where(F.col("local_date_time_start_time").isNotNull()).select(
        "subject_id",
        wall_clock_date(F.col("local_date_time_start_time")).alias("local_date"),
        v.alias(value),
    )


def daily_weight(weight_records: DataFrame) -> DataFrame:
    """Mean of non-null weights per person and local date, with the reading count."""
    return current_weights(weight_records).groupBy(*K).agg(
        F.avg("weight").alias("weight"), F.count("weight").alias("reading_count")
    )


def daily_distance(distance_records: DataFrame) -> DataFrame:
    """Metres per person and local start date; 0 when all of a date's values are NULL."""
    return current_interval_values(distance_records, "distance").groupBy(*K).agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance")
    )


def daily_steps(steps_records: DataFrame) -> DataFrame:
    """Step count per person and local start date; 0 when all counts are NULL."""
    return current_interval_values(steps_records, "count").groupBy(*K).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("steps")
    )


def align_daily_series(weight_daily: DataFrame, distance_daily: DataFrame) -> DataFrame:
    """Full outer join of the daily weight and distance series; an absent side stays NULL."""
    return weight_daily.select(*K, "weight").join(distance_daily.select(*K, "distance"), K, "full")


def daily_stats_from_daily(weight_daily: DataFrame, distance_daily: DataFrame) -> DataFrame:
    """Aligned daily series with unit conversions and seven-row rolling sums.

    The rolling sums count rows, not calendar days: a date with only a weight
    makes its own row, and a window is NULL unless all seven rows have a distance.
    """
    aligned = align_daily_series(weight_daily, distance_daily)
    miles = meters_to_miles(F.col("distance"))
    km = meters_to_km(F.col("distance"))
    return aligned.select(
        *K,
        "weight",
        "distance",
        grams_to_pounds(F.col("weight")).alias("weight_lbs"),
        miles.alias("distance_miles"),
        rolling_row_sum(miles, 7, order="local_date").alias("distance_miles_7d_sum"),
        km.alias("distance_km"),
        rolling_row_sum(km, 7, order="local_date").alias("distance_km_7d_sum"),
    )


def daily_stats(weight_records: DataFrame, distance_records: DataFrame) -> DataFrame:
    """Daily stats of every person from the raw weight and distance record tables."""
    return daily_stats_from_daily(daily_weight(weight_records), daily_distance(distance_records))
