"""Streaming jobs: exactly-once landing, change streams and upserts.

Progress lives in each query's checkpoint (source offsets, commits and
operator state) below the shared checkpoint folder.

* Record ingest appends typed rows through the exactly-once file sink.
* Revisable tables (daily distance, latest weight, current activities) keep
  each record's newest version in the state store and land it whenever the
  record arrives again (``paceline.streaming.changes``), so a micro-batch
  costs work in proportion to its own size. Readers take the newest landed
  version; landed batches are folded into a base now and then.
* Landed batches go to ``epoch=<n>`` folders numbered by the batch id; a batch
  replayed after a failure rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions import decode_epoch_ms, nan_to_null, wall_clock_date
from paceline.functions import GRAMS_TO_POUNDS
from paceline.operators.versions import latest_per_key
from paceline.plans import sqlparts as Q
from paceline.plans.activities import ACTIVITY_COLUMNS, UPSERT_ACTIVITIES_SQL
from paceline.session import dataset_path
from paceline.streaming.changes import COMPACT_AFTER, land_newest
from paceline.streaming.sources import stream_table

INGEST_COLUMNS = ["uuid", "row_id", "subject_id", "last_modified_time", "start_time", "end_time",
                  "local_date_time_start_time", "local_date_time_end_time", "local_date",
                  "distance", "data_origin"]


def _state_root(spark: SparkSession, name: str, base_dir: str, root: str | None) -> str:
    return root or dataset_path(spark, base_dir, "streams", name)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    handle = q.start()
    if trigger_once:
        handle.awaitTermination()
        if handle.exception():
            raise handle.exception()
    return handle


def decode_distance_rows(df: DataFrame) -> DataFrame:
    times = ["last_modified_time", "start_time", "end_time", "local_date_time_start_time",
             "local_date_time_end_time"]
    return df.select(
        "uuid", "row_id", "subject_id", *[decode_epoch_ms(F.col(c)).alias(c) for c in times],
        wall_clock_date(F.col("local_date_time_start_time")).alias("local_date"),
        nan_to_null(F.col("distance")).alias("distance"), "data_origin",
    )


def stream_ingest_distance_records(
        spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
        state_path: str | None = None) -> DataFrame:
    """Land arriving distance records as typed Parquet rows, exactly once across restarts."""
    root = _state_root(spark, "ingest_distance", base_dir, state_path)
    rows = decode_distance_rows(
        stream_table(spark, base_dir, "distance_records", max_files_per_trigger))
    _run(rows.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append"),
         f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{root}/table").select(*INGEST_COLUMNS)


def stream_activity_upserts(
        spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
        state_path: str | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Apply streamed activity fetches to the current activities table (latest fetch wins).

    The current table is the newest landed copy per activity (merge on read).
    """
    root = _state_root(spark, "activity_upserts", base_dir, state_path)
    fetches = stream_table(spark, base_dir, "activities", max_files_per_trigger).select(
        *ACTIVITY_COLUMNS)
    return land_newest(fetches, "activity_id", "fetched_at", root, _run, compact_after)


def stream_daily_distance(
        spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
        state_path: str | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Per-person daily distance totals kept current as records and revisions stream in.

    Totals are sums over the newest version of every record, so a revision that
    moves a record to another date updates both dates and repeats count once.
    """
    root = _state_root(spark, "daily_distance", base_dir, state_path)
    records = stream_table(spark, base_dir, "distance_records", max_files_per_trigger).select(
        "uuid", "last_modified_time", "subject_id",
        wall_clock_date(F.col("local_date_time_start_time")).alias("local_date"),
        nan_to_null(F.col("distance")).alias("distance"))
    current = land_newest(records, "uuid", "last_modified_time", root, _run, compact_after)
    return current.where("local_date is not null").groupBy("subject_id", "local_date").agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance"), F.count(F.lit(1)).alias("record_count"))


def latest_weight_per_subject(current: DataFrame) -> DataFrame:
    """Newest reading per person (ties: larger uuid) and the mean of that local date."""
    readings = current.where(F.col("local_date_time").isNotNull() & F.col("weight").isNotNull())
    newest = latest_per_key(readings, ["subject_id"],
                            [F.col("local_date_time").desc(), F.col("uuid").desc()],
                            ["subject_id", "local_date_time", "weight"])
    day = wall_clock_date(F.col("local_date_time"))
    means = readings.withColumn("d", day).join(
        newest.select("subject_id", day.alias("d")), ["subject_id", "d"], "left_semi"
    ).groupBy("subject_id").agg(F.avg("weight").alias("latest_day_mean"))
    return newest.join(means, "subject_id").select(
        "subject_id", decode_epoch_ms(F.col("local_date_time")).alias("latest_local_time"),
        F.col("weight").alias("latest_weight"), "latest_day_mean",
        (F.col("weight") * GRAMS_TO_POUNDS).alias("latest_weight_lbs"))


def stream_latest_weight(
        spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
        state_path: str | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Each person's newest weight reading and that day's mean, kept current from a stream.

    As for daily distance, only the newest version of every record counts; a
    late reading replaces the latest only if it was taken later.
    """
    root = _state_root(spark, "latest_weight", base_dir, state_path)
    records = stream_table(spark, base_dir, "weight_records", max_files_per_trigger).select(
        "uuid", "last_modified_time", "subject_id", "local_date_time",
        nan_to_null(F.col("weight")).alias("weight"))
    return latest_weight_per_subject(
        land_newest(records, "uuid", "last_modified_time", root, _run, compact_after))


# Expected-result SQL (DuckDB dialect) for the final state of each stream over all input rows.
STREAM_DAILY_DISTANCE_SQL = f"""
WITH cd AS (SELECT * FROM distance_records
            QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1)
SELECT subject_id, {Q.ms_date('local_date_time_start_time')} AS local_date,
       coalesce(sum({Q.nan_null('distance')}), 0e0) AS distance, count(*) AS record_count
FROM cd WHERE local_date_time_start_time IS NOT NULL GROUP BY ALL
"""

STREAM_INGEST_DISTANCE_RECORDS_SQL = f"""
SELECT uuid, row_id, subject_id, {Q.ms_ts('last_modified_time')} AS last_modified_time,
       {Q.ms_ts('start_time')} AS start_time, {Q.ms_ts('end_time')} AS end_time,
       {Q.ms_ts('local_date_time_start_time')} AS local_date_time_start_time,
       {Q.ms_ts('local_date_time_end_time')} AS local_date_time_end_time,
       {Q.ms_date('local_date_time_start_time')} AS local_date, {Q.nan_null('distance')} AS distance,
       data_origin
FROM distance_records
"""

STREAM_LATEST_WEIGHT_SQL = f"""
WITH cw AS (SELECT * REPLACE ({Q.nan_null('weight')} AS weight) FROM weight_records
            QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1),
r AS (SELECT * FROM cw WHERE local_date_time IS NOT NULL AND weight IS NOT NULL),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY local_date_time DESC, uuid DESC) = 1),
m AS (SELECT r.subject_id, avg(r.weight) AS mean FROM r JOIN n ON r.subject_id = n.subject_id
        AND {Q.ms_date('r.local_date_time')} = {Q.ms_date('n.local_date_time')} GROUP BY r.subject_id)
SELECT n.subject_id, {Q.ms_ts('n.local_date_time')} AS latest_local_time, n.weight AS latest_weight,
       m.mean AS latest_day_mean, n.weight * 0.00220462e0 AS latest_weight_lbs
FROM n JOIN m USING (subject_id)
"""

STREAM_ACTIVITY_UPSERTS_SQL = UPSERT_ACTIVITIES_SQL
