"""Erasure of people whose account is gone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.session import dataset_path
from paceline.sinks.snapshots import refuse_input_overlap
from paceline.sinks.versioned import VersionedTable
from paceline.sources import tables

PERSONAL_TABLES = ("weight_records", "distance_records", "steps_records", "activities", "log_notes",
                   "export_archives")


# So many identifiers fit any executor.
BROADCAST_IDS = 1 << 20


def _identifiers(kept: DataFrame, key: str) -> DataFrame:
    """The ``key`` column of ``kept``, to be looked up by tasks that hold only identifiers and sort no rows."""
    ids = kept.select(key)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")


def _removal_counts(name: str, rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """One row: how many of ``rows`` there are, and how many have a ``key`` that is not in ``ids``."""
    # Counted per key before the join, so a key with very many rows meets it once.
    gone = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(ids, key, "left_anti")
    return gone.agg(F.lit(name).alias("table_name"), F.lit(rows.count()).cast("long").alias("rows_before"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows_removed"), F.count(key).alias("ids_removed"))


def purge_deleted_accounts(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every table anew without people who have no row in ``subjects``; report what went.

    The purged tables form a new folder below the output folder and the inputs
    stay as they are. Samples go with the activities that they belong to.
    """
    out = output_path or dataset_path(spark, base_dir, "purged")
    names = (*PERSONAL_TABLES, "activity_streams")
    refuse_input_overlap(out, [tables.table_path(base_dir, n) for n in names])
    version = VersionedTable(spark, out).next_path()

    def purge(name: str, key: str, ids: DataFrame) -> DataFrame:
        rows = tables.read_table(spark, base_dir, name)
        rows.join(ids, key, "left_semi").select(*rows.columns).write.parquet(tables.table_path(version, name))
        return _removal_counts(name, rows, key, ids)

    people = _identifiers(tables.subjects(spark, base_dir), "subject_id")
    reports = [purge(name, "subject_id", people) for name in PERSONAL_TABLES]
    reports.append(purge("activity_streams", "activity_id",
                         _identifiers(tables.activities(spark, version), "activity_id")))
    return reduce(DataFrame.unionByName, reports)


_GONE = "subject_id NOT IN (SELECT subject_id FROM subjects)"

PURGE_DELETED_ACCOUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {_GONE}) AS rows_removed,
       count(DISTINCT subject_id) FILTER (WHERE {_GONE}) AS ids_removed FROM {name}
""" for name in PERSONAL_TABLES) + f""" UNION ALL
SELECT 'activity_streams', count(*), count(*) FILTER (WHERE gone), count(DISTINCT activity_id) FILTER (WHERE gone)
FROM (SELECT activity_id, activity_id NOT IN (SELECT activity_id FROM activities WHERE NOT {_GONE}) AS gone
      FROM activity_streams)
"""
