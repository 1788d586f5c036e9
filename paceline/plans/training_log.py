"""The merged training log (daily stats plus individual runs) and its published snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.operators.logs import LOG_COLUMNS, merge_sources
from paceline.operators.windows import last_n_rows
from paceline.plans import sqlparts as Q
from paceline.plans.daily import DAILY_STATS_SQL
from paceline.session import dataset_path
from paceline.sinks.snapshots import (
    export_rows, read_partitioned, refuse_input_overlap, write_snapshot,
)
from paceline.sources import tables

DEFAULT_SINCE = "2025-01-01"

LOG_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()), T.StructField("local_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("weight_lbs", "distance_miles_hc",
                                                  "distance_miles_7d_sum")],
    T.StructField("activity_id", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("distance_miles_strava", "moving_time_minutes",
                                                  "minutes_per_mile")],
])

CSV_SCHEMA = T.StructType([
    T.StructField("local_date", T.StringType()),
    *[f for f in LOG_SCHEMA.fields if f.name not in ("subject_id", "local_date")],
    T.StructField("subject_id", T.LongType()),
])

NOTE_COLUMNS = ["note", "effort", "shoe"]


def build_training_log(weight_records: DataFrame, distance_records: DataFrame,
                       activities: DataFrame, as_of: str | dt.date | None,
                       since: str | None = DEFAULT_SINCE, limit: int = 100) -> DataFrame:
    """Daily stats over full history joined with the runs among the latest ``limit`` activities."""
    stats = D.daily_stats(weight_records, distance_records)
    runs = A.run_metrics(activities, as_of, limit)
    return merge_sources(stats, runs, since)


def training_log(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                 since: str = DEFAULT_SINCE, limit: int = 100) -> DataFrame:
    """Each person's log of daily stats and runs from ``since`` on (the published table).

    The cutoff applies after the rolling sums, so rows before ``since`` still
    feed them. ``as_of`` bounds the activities and defaults to today.
    """
    return build_training_log(
        tables.weight_records(spark, base_dir), tables.distance_records(spark, base_dir),
        tables.activities(spark, base_dir), as_of, since, limit,
    )


def recent_training_log(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                        days: int = 14, limit: int = 30) -> DataFrame:
    """The last ``days`` rows of each person's log (rows, not dates), with no date cutoff."""
    log = build_training_log(
        tables.weight_records(spark, base_dir), tables.distance_records(spark, base_dir),
        tables.activities(spark, base_dir), as_of, None, limit,
    )
    return last_n_rows(log, days, ["local_date", "activity_id"])


def _input_paths(base_dir: str, names) -> list[str]:
    return [tables.table_path(base_dir, n) for n in names]


def publish_csv(log: DataFrame, output_path: str) -> str:
    """Write one headed CSV file per person as the next version; return that version's folder."""
    rows = export_rows(log).select(*[f.name for f in CSV_SCHEMA.fields])
    return write_snapshot(rows, output_path, "subject_id", "csv", ["local_date", "activity_id"],
                          header=True)


def publish_training_log(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                         since: str = DEFAULT_SINCE, limit: int = 100,
                         output_path: str | None = None) -> DataFrame:
    """Publish the training log as per-person CSV snapshots and return the written rows.

    Each person's folder holds a header row and that person's rows sorted by
    date then activity; missing values are empty cells; numbers are not
    rounded. Writing over one of the inputs is refused.
    """
    out = output_path or dataset_path(spark, base_dir, "published", "training_log_csv")
    refuse_input_overlap(out, _input_paths(base_dir, ["weight_records", "distance_records",
                                                      "activities"]))
    version = publish_csv(training_log(spark, base_dir, as_of, since, limit), out)
    written = read_partitioned(spark, version, CSV_SCHEMA, "csv", header=True)
    return written.select("subject_id", *[c for c in LOG_COLUMNS if c != "subject_id"])


def publish_training_log_parquet(spark: SparkSession, base_dir: str,
                                 as_of: str | dt.date | None = None, since: str = DEFAULT_SINCE,
                                 limit: int = 100, output_path: str | None = None) -> DataFrame:
    """Publish the training log as one Parquet table partitioned by person; return the written rows."""
    out = output_path or dataset_path(spark, base_dir, "published", "training_log_parquet")
    refuse_input_overlap(out, _input_paths(base_dir, ["weight_records", "distance_records",
                                                      "activities"]))
    log = training_log(spark, base_dir, as_of, since, limit)
    version = write_snapshot(log.select(*LOG_COLUMNS), out, "subject_id", "parquet",
                             ["local_date", "activity_id"])
    return read_partitioned(spark, version, LOG_SCHEMA, "parquet").select(*LOG_COLUMNS)


def current_notes(log_notes: DataFrame) -> DataFrame:
    """Per person and date the latest edit of the note columns, with the number of edits.

    Ties on ``edited_at`` keep the note that sorts last (NULL lowest), then the
    greatest effort.
    """
    k = ["subject_id", "local_date"]
    w = Window.partitionBy(*k).orderBy(
        F.col("edited_at").desc(), F.col("note").desc_nulls_last(), F.col("effort").desc_nulls_last()
    )
    return (
        log_notes.withColumn("_n", F.row_number().over(w))
        .withColumn("edit_count", F.count(F.lit(1)).over(Window.partitionBy(*k)))
        .where(F.col("_n") == 1)
        .select(*k, "note", "effort", "shoe", "edited_at", "edit_count")
    )


def latest_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current note, effort and shoe per person and date after all edits."""
    return current_notes(tables.log_notes(spark, base_dir))


def merge_log_with_notes(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                         since: str = DEFAULT_SINCE, limit: int = 100,
                         output_path: str | None = None) -> DataFrame:
    """Refresh the log while keeping the user's note columns; write it per person.

    Notes repeat on every log row of their date; a note on a date without log
    rows becomes its own row. Note text is carried exactly as stored.
    """
    log = training_log(spark, base_dir, as_of, since, limit)
    notes = current_notes(tables.log_notes(spark, base_dir)).where(
        F.col("local_date") >= F.lit(since).cast("date")
    ).select("subject_id", "local_date", *NOTE_COLUMNS)
    merged = log.join(notes, ["subject_id", "local_date"], "full").select(*LOG_COLUMNS, *NOTE_COLUMNS)
    out = output_path or dataset_path(spark, base_dir, "published", "training_log_with_notes")
    refuse_input_overlap(out, _input_paths(base_dir, ["weight_records", "distance_records",
                                                      "activities", "log_notes"]))
    version = write_snapshot(merged, out, "subject_id", "parquet", ["local_date", "activity_id"])
    schema = T.StructType(LOG_SCHEMA.fields + [
        T.StructField("note", T.StringType()), T.StructField("effort", T.IntegerType()),
        T.StructField("shoe", T.StringType()),
    ])
    return read_partitioned(spark, version, schema, "parquet").select(*LOG_COLUMNS, *NOTE_COLUMNS)


def _log_sql(as_of, limit: int) -> str:
    return ("WITH st AS (" + DAILY_STATS_SQL + "), " + Q.run_metrics_cte(as_of, limit) + """,
log AS (SELECT coalesce(st.subject_id, r.subject_id) AS subject_id,
               coalesce(st.local_date, r.local_date) AS local_date,
               st.weight_lbs, st.distance_miles AS distance_miles_hc, st.distance_miles_7d_sum,
               r.activity_id, r.distance_miles AS distance_miles_strava, r.moving_time_minutes,
               r.minutes_per_mile
        FROM st FULL OUTER JOIN run_metrics r
          ON st.subject_id = r.subject_id AND st.local_date = r.local_date)
""")


def training_log_sql(as_of=None, since: str = DEFAULT_SINCE, limit: int = 100) -> str:
    return _log_sql(as_of, limit) + f" SELECT * FROM log WHERE local_date >= DATE '{since}'"


def recent_training_log_sql(as_of=None, days: int = 14, limit: int = 30) -> str:
    if days >= 0:
        keep = (f"row_number() OVER (PARTITION BY subject_id ORDER BY local_date DESC, "
                f"activity_id DESC NULLS FIRST) <= {days}")
    else:
        keep = (f"row_number() OVER (PARTITION BY subject_id ORDER BY local_date, "
                f"activity_id NULLS LAST) > {-days}")
    return _log_sql(as_of, limit) + f" SELECT * FROM log QUALIFY {keep}"


def publish_training_log_sql(as_of=None, since: str = DEFAULT_SINCE, limit: int = 100) -> str:
    return _log_sql(as_of, limit) + f"""
SELECT subject_id, strftime(local_date, '%Y-%m-%d') AS local_date, weight_lbs, distance_miles_hc,
       distance_miles_7d_sum, activity_id, distance_miles_strava, moving_time_minutes,
       minutes_per_mile
FROM log WHERE local_date >= DATE '{since}'"""


LATEST_NOTES_SQL = """
SELECT subject_id, local_date, note, effort, shoe, edited_at,
       count(*) OVER (PARTITION BY subject_id, local_date) AS edit_count
FROM log_notes
QUALIFY row_number() OVER (PARTITION BY subject_id, local_date
                           ORDER BY edited_at DESC, note DESC NULLS LAST, effort DESC NULLS LAST) = 1
"""


def merge_log_with_notes_sql(as_of=None, since: str = DEFAULT_SINCE, limit: int = 100) -> str:
    return _log_sql(as_of, limit) + f""",
n AS ({LATEST_NOTES_SQL}),
lg AS (SELECT * FROM log WHERE local_date >= DATE '{since}'),
nn AS (SELECT * FROM n WHERE local_date >= DATE '{since}')
SELECT coalesce(lg.subject_id, nn.subject_id) AS subject_id,
       coalesce(lg.local_date, nn.local_date) AS local_date,
       weight_lbs, distance_miles_hc, distance_miles_7d_sum, activity_id, distance_miles_strava,
       moving_time_minutes, minutes_per_mile, note, effort, shoe
FROM lg FULL OUTER JOIN nn ON lg.subject_id = nn.subject_id AND lg.local_date = nn.local_date
"""


def shoe_mileage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and shoe: runs and miles on dates whose current note names that shoe.

    A run counts toward the shoe noted for its local date (the latest edit of
    that date's note); runs on dates without a noted shoe count toward none.
    """
    runs = A.current_runs(tables.activities(spark, base_dir)).select(
        "subject_id", "local_date", "distance_miles")
    shoes = current_notes(tables.log_notes(spark, base_dir)).where(
        F.col("shoe").isNotNull()).select("subject_id", "local_date", "shoe")
    return runs.join(shoes, ["subject_id", "local_date"]).groupBy("subject_id", "shoe").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("distance_miles").alias("total_miles"),
        F.min("local_date").alias("first_run_date"),
        F.max("local_date").alias("last_run_date"),
    )


SHOE_MILEAGE_SQL = "WITH " + Q.RUNS + f""",
n AS ({LATEST_NOTES_SQL})
SELECT r.subject_id, n.shoe, count(*) AS run_count, sum(r.miles) AS total_miles,
       min(r.local_date) AS first_run_date, max(r.local_date) AS last_run_date
FROM runs r JOIN n ON r.subject_id = n.subject_id AND r.local_date = n.local_date
WHERE n.shoe IS NOT NULL
GROUP BY r.subject_id, n.shoe
"""
