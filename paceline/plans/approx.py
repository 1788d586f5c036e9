"""Approximate aggregates for capacity tracking and population percentiles.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks, so a date or month with billions of rows never
needs its raw values in one place. HLL sketches are also serialisable, so
daily sketches can be stored and unioned later (``hll_union_agg``) instead of
rescanning records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions import wall_clock_date
from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.operators.calendar import month_start
from paceline.plans.summaries import runs_table
from paceline.sources import tables

# log2 of the HLL register count (relative standard error about 1.04 / 2^(k/2):
# 0.4% at 16) and the accuracy parameter of the quantile
# summaries (rank error about 1 / accuracy).
RECORDS_LG_K = 16
QUANTILE_ACCURACY = 10_000


def active_subject_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """(person, local date) of every weight, distance and activity row with a readable time."""
    w = tables.weight_records(spark, base_dir).select(
        "subject_id", wall_clock_date(F.col("local_date_time")).alias("local_date"))
    d = tables.distance_records(spark, base_dir).select(
        "subject_id", wall_clock_date(F.col("local_date_time_start_time")).alias("local_date"))
    a = A.with_local_start(tables.activities(spark, base_dir)).select("subject_id", "local_date")
    return w.unionByName(d).unionByName(a).where(F.col("local_date").isNotNull())


def approx_active_subjects_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active people per local date.

    Pairs of date and person are combined before the shuffle, so the exact
    count costs no more than a sketch and small dates need no second look.
    """
    return active_subject_days(spark, base_dir).groupBy("local_date").agg(
        F.countDistinct("subject_id").cast("double").alias("active_subjects"))


def approx_daily_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact person count and approximate quartiles of per-person daily distance per date."""
    daily = D.daily_distance(tables.distance_records(spark, base_dir))
    q = F.percentile_approx("distance", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return daily.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("subject_count"), q.alias("q")
    ).select("local_date", "subject_count", F.col("q")[0].alias("p25"),
             F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_distinct_records_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and estimated distinct record ids per record table and local month."""
    parts = []
    for name, col in (("weight_records", "local_date_time"),
                      ("distance_records", "local_date_time_start_time"),
                      ("steps_records", "local_date_time_start_time")):
        recs = tables.read_table(spark, base_dir, name).where(F.col(col).isNotNull())
        parts.append(recs.groupBy(month_start(wall_clock_date(F.col(col))).alias("month")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("uuid", RECORDS_LG_K)).cast("double")
            .alias("distinct_records"),
        ).select(F.lit(name).alias("table_name"), "month", "row_count", "distinct_records"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_pace_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run count and approximate median and 90th-percentile pace per calendar month."""
    runs = runs_table(spark, base_dir).where(
        (F.col("distance_miles") > 0) & F.col("moving_time_minutes").isNotNull())
    q = F.percentile_approx(F.col("moving_time_minutes") / F.col("distance_miles"), [0.5, 0.9],
                            QUANTILE_ACCURACY)
    return runs.groupBy(month_start(F.col("local_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("run_count"), q.alias("q")
    ).select("month", "run_count", F.col("q")[0].alias("p50_pace"), F.col("q")[1].alias("p90_pace"))
