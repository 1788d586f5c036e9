"""Maintenance jobs: backfills, the current-records upsert and the resumable daily refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.operators.calendar import month_start
from paceline.operators.logs import LOG_COLUMNS, merge_sources
from paceline.operators.versions import latest_per_key
from paceline.plans.activities import ACTIVITY_COLUMNS, current_activities_table, upsert_activity_batch
from paceline.plans.daily import DAILY_STATS_COLUMNS, DAILY_STATS_SQL
from paceline.plans.quality import CURRENT_COLUMNS, current_health_record_rows
from paceline.plans.training_log import DEFAULT_SINCE, LOG_SCHEMA
from paceline.session import dataset_path, fresh_work_path
from paceline.sinks.buckets import BucketedTable
from paceline.sinks.snapshots import (
    path_exists, read_partitioned, refuse_input_overlap, remove_own_folder, write_snapshot,
)
from paceline.sinks.versioned import VersionedTable
from paceline.sources import archives as S
from paceline.sources import tables


def _months(from_date: str, to_date: str) -> list[str]:
    start = dt.date.fromisoformat(str(from_date)).replace(day=1)
    end = dt.date.fromisoformat(str(to_date))
    out = []
    while start <= end:
        out.append(start.isoformat())
        start = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def backfill_daily_stats(spark: SparkSession, base_dir: str, from_date: str = "2025-01-01",
                         to_date: str = "2025-06-30", output_path: str | None = None) -> DataFrame:
    """Recompute daily stats for ``[from_date, to_date]`` from full history and replace that range.

    The target is partitioned by month. Months touched by the range are
    rewritten whole: their rows outside the range are carried over from the
    current table through a staging copy, so only the range changes and
    months outside it are never touched.
    """
    out = output_path or dataset_path(spark, base_dir, "tables", "daily_stats_by_month")
    refuse_input_overlap(out, [tables.table_path(base_dir, n)
                               for n in ("weight_records", "distance_records")])
    lo, hi = F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    stats = D.daily_stats(tables.weight_records(spark, base_dir),
                          tables.distance_records(spark, base_dir)).select(*DAILY_STATS_COLUMNS)
    fresh = stats.where(F.col("local_date").between(lo, hi)).withColumn(
        "month", month_start(F.col("local_date")))
    staged, months = fresh, _months(from_date, to_date)
    replaces = path_exists(spark, out)
    if replaces:
        kept = spark.read.parquet(out).where(
            F.col("month").isin(*(F.lit(m).cast("date") for m in months)) & ~F.col("local_date").between(lo, hi))
        staged = fresh.unionByName(kept.select(*fresh.columns))
    stage_path = fresh_work_path(spark, "staging", "daily_stats_by_month")
    staged.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    # Large months are split over several tasks and files.
    (staged.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out))
    if replaces:
        # A month that has lost all its rows has nothing to replace its partition.
        filled = {str(row[0]) for row in staged.select("month").distinct().collect()}
        for month in set(months) - filled:
            if path_exists(spark, f"{out}/month={month}"):
                staged.drop("month").limit(0).write.mode("overwrite").parquet(f"{out}/month={month}")
    remove_own_folder(spark, stage_path)
    return spark.read.parquet(out).where(F.col("local_date").between(lo, hi)).select(
        *DAILY_STATS_COLUMNS)


def current_records_table(spark: SparkSession, path: str) -> BucketedTable:
    """The table of current health records at ``path``."""
    return BucketedTable(spark, path, ["record_type", "uuid"])


def upsert_current_records(target: BucketedTable, batch: DataFrame) -> DataFrame:
    """Merge record rows keyed by (record_type, uuid); only a later version replaces a stored one."""
    return target.merge(latest_per_key(batch, target.keys, [F.col("last_modified_time").desc()], CURRENT_COLUMNS),
                        "last_modified_time")


def current_health_records(spark: SparkSession, base_dir: str,
                           target_path: str | None = None) -> DataFrame:
    """Upsert weight, distance and steps records into one current-records table."""
    batch = current_health_record_rows(
        tables.weight_records(spark, base_dir), tables.distance_records(spark, base_dir),
        tables.steps_records(spark, base_dir))
    path = target_path or dataset_path(spark, base_dir, "tables", "current_health_records")
    return upsert_current_records(current_records_table(spark, path), batch)


REFRESH_INPUTS = ["export_archives", "weight_records", "distance_records", "activities"]
LANDED_TABLES = ("weight_record_table", "distance_record_table")


def land_archives_once(spark: SparkSession, archives: DataFrame, path: str) -> DataFrame:
    """Open every archive not landed by an earlier run once; return everything landed so far.

    Each archive contributes one status row and its weight and distance rows
    (``sources.archives.decode_archives``). The archives of one run form a
    version below ``path`` that counts once complete, so a stop neither repeats
    nor loses an archive, and later runs never reopen it.
    """
    schema = S.multi_table_schema(LANDED_TABLES)
    batches = VersionedTable(spark, path)

    def landed() -> DataFrame:
        paths = [batches.version_path(v) for v in batches.versions()]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    known = landed().where(F.col("part") == "status").select("archive_path")
    todo = archives.join(known, "archive_path", "left_anti")
    if not todo.select("archive_path").isEmpty():
        S.decode_archives(todo, LANDED_TABLES).write.parquet(batches.next_path())
    return landed().select(*schema.names)


def daily_refresh(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                  since: str = DEFAULT_SINCE, limit: int = 100,
                  state_path: str | None = None) -> DataFrame:
    """The scheduled refresh: ingest archives, merge fetches, rebuild and publish every log.

    1. open each archive not seen by an earlier run once, landing its health
       status and its weight and distance records;
    2. list unusable archives in a quarantine list, and take each person's
       records from their newest usable archive;
    3. upsert the activity fetches into the current activities table;
    4. build the log from table and archive records and publish it per person.

    Each step commits a complete version of its table. A run after a stop
    reuses the archives landed and the fetches merged before it. A finished run
    notes its parameters and the state of its input files; while both stay the
    same, later runs return the log that it published.
    """
    if as_of is None:
        # Today in the session's time zone, resolved once so the run folder and
        # the activity bound agree even across midnight.
        as_of = spark.range(1).select(F.current_date()).first()[0]
    root = state_path or dataset_path(spark, base_dir, "refresh")
    refuse_input_overlap(root, [tables.table_path(base_dir, n) for n in REFRESH_INPUTS])
    # Taken before any input is read: what arrives meanwhile counts as new for the next run.
    this_run = (tables.files_state(spark, base_dir, REFRESH_INPUTS), str(as_of), str(since), limit)
    finished = VersionedTable(spark, f"{root}/finished")
    if finished.versions():
        *last_run, published = finished.read().first()
        if tuple(last_run) == this_run and path_exists(spark, f"{published}/_SUCCESS"):
            return read_partitioned(spark, published, LOG_SCHEMA, "parquet").select(*LOG_COLUMNS)
    archives = tables.export_archives(spark, base_dir)
    landed = land_archives_once(spark, archives, f"{root}/landed")
    report = S.with_status_latest(landed.where(F.col("part") == "status").select(
        "archive_path", "subject_id", "exported_at", "status"))
    VersionedTable(spark, f"{root}/quarantine").commit(report.where(F.col("status") != S.OK))
    latest = report.where("is_latest").select("archive_path")
    newest = landed.join(latest, "archive_path", "left_semi")

    current_acts = upsert_activity_batch(current_activities_table(spark, f"{root}/current_activities"),
                                         tables.activities(spark, base_dir)).select(*ACTIVITY_COLUMNS)

    wcols = ["uuid", "subject_id", "last_modified_time", "local_date_time", "weight"]
    dcols = ["uuid", "subject_id", "last_modified_time", "local_date_time_start_time", "distance"]
    weights = tables.weight_records(spark, base_dir).select(*wcols).unionByName(
        newest.where(F.col("part") == "weight_record_table").select(*wcols))
    distances = tables.distance_records(spark, base_dir).select(*dcols).unionByName(
        newest.where(F.col("part") == "distance_record_table").select(*dcols))
    log = merge_sources(D.daily_stats(weights, distances),
                        A.run_metrics(current_acts, as_of, limit), since)

    published = write_snapshot(log.select(*LOG_COLUMNS), f"{root}/published/training_log", "subject_id",
                               "parquet", ["local_date", "activity_id"])
    finished.commit(spark.createDataFrame(
        [(*this_run, published)], "inputs string, as_of string, since string, activity_limit int, published string"))
    return read_partitioned(spark, published, LOG_SCHEMA, "parquet").select(*LOG_COLUMNS)


def backfill_daily_stats_sql(from_date: str = "2025-01-01", to_date: str = "2025-06-30") -> str:
    """Expected-result SQL (DuckDB dialect) for the rows a backfill returns."""
    return (f"WITH s AS ({DAILY_STATS_SQL}) SELECT * FROM s "
            f"WHERE local_date BETWEEN DATE '{from_date}' AND DATE '{to_date}'")
