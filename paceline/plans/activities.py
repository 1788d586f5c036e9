"""Activity jobs: typed views, recent activities, run metrics and the current activities table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions import parse_utc_instant
from paceline.operators import activities as A
from paceline.operators.versions import latest_fetch
from paceline.plans import sqlparts as Q
from paceline.session import dataset_path
from paceline.sinks.buckets import BucketedTable
from paceline.sources import tables

ACTIVITY_COLUMNS = [
    "activity_id", "subject_id", "name", "type", "sport_type", "start_date", "start_date_local",
    "timezone", "utc_offset", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
    "average_speed", "max_speed", "average_heartrate", "manual", "description", "fetched_at",
]


def parse_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched copy with its UTC start, wall-clock local start and local date."""
    return A.parse_activities(tables.activities(spark, base_dir))


def latest_activities(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                      n: int = 14) -> DataFrame:
    """Each person's ``n`` most recent activities of any type before midnight after ``as_of``.

    ``as_of`` defaults to today's date. The per-person limit is applied with a
    partial window-group limit before the shuffle, so a person with a huge
    activity history never sends more than ``n`` rows per map task.
    """
    acts = A.current_activities(tables.activities(spark, base_dir))
    acts = A.activities_before(acts.where(F.col("local_start").isNotNull()), as_of)
    return A.latest_n(acts, n, rank_col="rank").select(
        "subject_id", "activity_id", F.col("rank").cast("int").alias("rank"), "type",
        "local_start", "distance", "moving_time",
    )


def run_metrics(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                limit: int = 14) -> DataFrame:
    """Miles, minutes and pace of the runs among each person's latest ``limit`` activities."""
    return A.run_metrics(tables.activities(spark, base_dir), as_of, limit)


def all_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Miles, minutes and pace of every run ever fetched (latest copy of each)."""
    acts = A.current_activities(tables.activities(spark, base_dir))
    runs = A.with_run_metrics(acts.where(F.col("type") == A.RUN_TYPE))
    return runs.select("activity_id", "subject_id", "local_date", "distance_miles",
                       "moving_time_minutes", "minutes_per_mile")


def current_activities_table(spark: SparkSession, path: str) -> BucketedTable:
    """The table of current activities at ``path``."""
    return BucketedTable(spark, path, ["activity_id"])


def upsert_activity_batch(target: BucketedTable, batch: DataFrame) -> DataFrame:
    """Merge one batch of fetched activities into the current-activities table.

    The latest ``fetched_at`` per ``activity_id`` wins; applying a batch twice
    or out of order leaves the same table. Only buckets with news are written.
    """
    return target.merge(latest_fetch(batch, ACTIVITY_COLUMNS), "fetched_at")


def upsert_activities(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the fetched activities into the current activities table and return it."""
    path = target_path or dataset_path(spark, base_dir, "tables", "current_activities")
    return upsert_activity_batch(current_activities_table(spark, path), tables.activities(spark, base_dir))


def activity_fetch_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person the newest stored activity: the lower bound of the next incremental fetch."""
    acts = tables.activities(spark, base_dir).withColumn(
        "start_utc", parse_utc_instant(F.col("start_date"))
    )
    newest = F.max(F.when(F.col("start_utc").isNotNull(),
                          F.struct(F.col("start_utc"), F.col("activity_id"))))
    return acts.groupBy("subject_id").agg(
        newest.alias("newest"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.countDistinct("activity_id").alias("activity_count"),
    ).select(
        "subject_id",
        F.col("newest.start_utc").alias("last_start"),
        F.col("newest.activity_id").alias("last_activity_id"),
        "last_fetched_at",
        "activity_count",
    )


PARSE_ACTIVITIES_SQL = f"""
SELECT activity_id, subject_id, type, {Q.utc_instant('start_date')} AS start_utc,
       {Q.wall_clock('start_date_local')} AS local_start,
       CAST({Q.wall_clock('start_date_local')} AS DATE) AS local_date,
       {Q.nan_null('distance')} AS distance, moving_time, elapsed_time, fetched_at
FROM activities
"""


def latest_activities_sql(as_of=None, n: int = 14) -> str:
    return "WITH " + Q.CURRENT_ACTIVITIES + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY local_start DESC, activity_id DESC) AS rank
      FROM ca WHERE local_start IS NOT NULL AND local_start < {Q.as_of_bound(as_of)})
SELECT subject_id, activity_id, CAST(rank AS INTEGER) AS rank, type, local_start, distance, moving_time
FROM r WHERE rank <= {n}
"""


def run_metrics_sql(as_of=None, limit: int = 14) -> str:
    return "WITH " + Q.run_metrics_cte(as_of, limit) + " SELECT * FROM run_metrics"


ALL_RUN_METRICS_SQL = "WITH " + Q.CURRENT_ACTIVITIES + f""",
r AS (SELECT activity_id, subject_id, CAST(local_start AS DATE) AS local_date,
             distance / 1609.34e0 AS miles, moving_time / 60e0 AS minutes
      FROM ca WHERE type = 'Run')
SELECT activity_id, subject_id, local_date, miles AS distance_miles, minutes AS moving_time_minutes,
       {Q.PACE} AS minutes_per_mile FROM r
"""

UPSERT_ACTIVITIES_SQL = """
SELECT activity_id, subject_id, name, type, sport_type, start_date, start_date_local, timezone,
       utc_offset, distance, moving_time, elapsed_time, total_elevation_gain, average_speed,
       max_speed, average_heartrate, manual, description, fetched_at
FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
"""

ACTIVITY_FETCH_CHECKPOINT_SQL = f"""
WITH a AS (SELECT *, {Q.utc_instant('start_date')} AS start_utc FROM activities)
SELECT subject_id, max(start_utc) AS last_start,
       max_by(activity_id, (start_utc, activity_id)) FILTER (WHERE start_utc IS NOT NULL) AS last_activity_id,
       max(fetched_at) AS last_fetched_at, count(DISTINCT activity_id) AS activity_count
FROM a GROUP BY subject_id
"""
