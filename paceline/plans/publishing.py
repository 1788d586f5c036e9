"""The training log published person by person, and built straight from files."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.logs import LOG_COLUMNS
from paceline.plans.archives import newest_exports, write_quarantine
from paceline.plans.training_log import DEFAULT_SINCE, LOG_SCHEMA, build_training_log, training_log_sql
from paceline.session import dataset_path, fresh_work_path, materialize
from paceline.sinks.snapshots import refuse_input_overlap
from paceline.sinks.versioned import VersionedTable
from paceline.sources import archives as S
from paceline.sources import tables
from paceline.sources.activity_files import read_activity_json

LOG_KEY = ["subject_id", "local_date", "activity_id"]
LOG_VALUES = [name for name in LOG_COLUMNS if name not in LOG_KEY]
_VALUES_TYPE = T.StructType([LOG_SCHEMA[name] for name in LOG_VALUES])
INPUTS = ("weight_records", "distance_records", "activities")
DEFAULT_CUT = "2025-07-01T00:00:00Z"
DEFAULT_VERSION_CUTS = tuple(f"2025-{month:02}-01T00:00:00Z" for month in range(3, 9))


def log_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows in which two logs differ: their key, the change and the new values.

    A row is ``added``, ``removed`` (with NULL values) or ``changed``. Rows match
    on person, date and activity, NULL matching NULL. Missing values equal each
    other, and so do numbers within a relative 1e-9, as sums depend on the order
    in which rows arrive.
    """
    def equal(name: str):
        a, b = F.col("old")[name], F.col("new")[name]
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(False))

    values = F.struct(*LOG_VALUES)
    both = old.select(*LOG_KEY, values.alias("old"), F.lit(None).cast(_VALUES_TYPE).alias("new")).union(
        new.select(*LOG_KEY, F.lit(None).cast(_VALUES_TYPE), values))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~reduce(operator.and_, map(equal, LOG_VALUES)), "changed"))
    return (both.groupBy(*LOG_KEY).agg(F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new"))
            .select(*LOG_KEY, change.alias("change"), "new.*").where("change is not null"))


def changed_people(old: DataFrame, new: DataFrame) -> DataFrame:
    """(subject_id) of everyone whose rows differ between two logs."""
    return log_changes(old, new).select("subject_id").distinct()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot of every person below ``path``."""
    log = VersionedTable(spark, path)
    folders = [log.version_path(v) for v in log.versions()]
    if not folders:
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = spark.read.schema(T.StructType([*LOG_SCHEMA, T.StructField("v", T.IntegerType())])).option(
        "basePath", path).parquet(*folders)
    newest = rows.groupBy("subject_id").agg(F.max("v").alias("v"))
    return rows.join(newest, ["subject_id", "v"]).where("local_date is not null").select(*LOG_COLUMNS)


def publish_changes(log: DataFrame, path: str) -> DataFrame:
    """Publish the people whose rows in ``log`` differ from their snapshot below ``path``.

    Each run writes one folder with whole snapshots of the changed people alone,
    and none if nobody changed. Someone who has no rows any more gets a single
    row without a date, which stands for an empty snapshot. Returns the rows of
    the changed people.
    """
    log = materialize(log.select(*LOG_COLUMNS))
    return _publish_people(log, changed_people(read_published(log.sparkSession, path), log), path)


def _publish_people(log: DataFrame, people: DataFrame, path: str) -> DataFrame:
    """Write whole snapshots of some people as the next version below ``path``, if there are any."""
    spark, people = log.sparkSession, materialize(people)
    if people.isEmpty():
        return log.limit(0)
    version = VersionedTable(spark, path).next_path()
    people.join(log, "subject_id", "left").select(*LOG_COLUMNS).write.parquet(version)
    return spark.read.schema(LOG_SCHEMA).parquet(version).where("local_date is not null").select(*LOG_COLUMNS)


def publish_training_log_incremental(
        spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None, since: str = DEFAULT_SINCE,
        limit: int = 100, cut: str = DEFAULT_CUT, output_path: str | None = None) -> DataFrame:
    """Republish only the people whose training log changed since it was last published.

    An output folder without snapshots first gets the log as it stood at
    ``cut``: from records modified and activities fetched before then. Without
    ``output_path`` a new folder is used.
    """
    out = output_path or fresh_work_path(spark, "published", "training_log_by_person")
    refuse_input_overlap(out, [tables.table_path(base_dir, n) for n in INPUTS])
    inputs = [tables.read_table(spark, base_dir, n) for n in INPUTS]
    if not VersionedTable(spark, out).versions():
        publish_changes(build_training_log(*known_before(inputs, cut), as_of, since, limit), out)
    return publish_changes(build_training_log(*inputs, as_of, since, limit), out)


def _known(records: DataFrame, cut: str) -> Column:
    """Whether a version of a record or an activity came before a point in time."""
    then = F.lit(cut).cast("timestamp")
    return F.col("fetched_at") < then if "fetched_at" in records.columns else F.col("last_modified_time") < F.unix_millis(then)


def known_before(inputs: Sequence[DataFrame], cut: str) -> list[DataFrame]:
    """Records modified and activities fetched before a point in time."""
    return [records.where(_known(records, cut)) for records in inputs]


def touched_people(inputs: Sequence[DataFrame], cut: str) -> DataFrame:
    """(subject_id) of everyone with a record or activity that came or was revised since ``cut``.

    If a revision gives a record to someone else, both people count.
    """
    found = []
    for records in inputs:
        key = "activity_id" if "fetched_at" in records.columns else "uuid"
        news = records.where(~_known(records, cut)).select(key).distinct()
        found.append(records.select(key, "subject_id").join(news, key, "left_semi").select("subject_id"))
    return reduce(DataFrame.union, found).distinct()


def apply_changes(changes: DataFrame, path: str) -> DataFrame:
    """Bring the log stored below ``path`` up to date with the rows of :func:`log_changes`.

    Only people whose stored rows turn out different are written; the same
    changes applied again alter nothing. Returns the rows of the people written.
    """
    old = materialize(read_published(changes.sparkSession, path)
                      .join(changes.select("subject_id").distinct(), "subject_id", "left_semi"))
    kept = old.select(*LOG_COLUMNS, F.lit("kept").alias("change"), F.lit(0).alias("turn"))
    row = F.max_by(F.struct("change", *LOG_VALUES), "turn")
    new = materialize(kept.unionByName(changes.withColumn("turn", F.lit(1))).groupBy(*LOG_KEY).agg(row.alias("row"))
                      .where("row.change != 'removed'").select(*LOG_KEY, "row.*").select(*LOG_COLUMNS))
    return _publish_people(new, changed_people(old, new), path)


def training_log_changes(
        spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None, since: str = DEFAULT_SINCE,
        limit: int = 100, cut: str = DEFAULT_CUT, log_path: str | None = None) -> DataFrame:
    """List what came since ``cut`` changes in the training log, and bring the stored log up to date.

    Only people with new or revised records are computed again, as they stood
    at ``cut`` and as they stand now; a late record also changes the seven-row
    sums after it. ``log_path`` holds the log as stored by
    :func:`publish_changes`; if it holds none, the log at ``cut`` is stored first.
    """
    out = log_path or fresh_work_path(spark, "published", "training_log_kept_current")
    refuse_input_overlap(out, [tables.table_path(base_dir, n) for n in INPUTS])
    inputs = [tables.read_table(spark, base_dir, n) for n in INPUTS]
    if not VersionedTable(spark, out).versions():
        publish_changes(build_training_log(*known_before(inputs, cut), as_of, since, limit), out)
    people = materialize(touched_people(inputs, cut))
    inputs = [records.join(people, "subject_id", "left_semi") for records in inputs]
    changes = materialize(log_changes(build_training_log(*known_before(inputs, cut), as_of, since, limit),
                                      build_training_log(*inputs, as_of, since, limit)))
    apply_changes(changes, out)
    return changes


def publish_log_versions(
        spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None, since: str = DEFAULT_SINCE,
        limit: int = 100, keep: int = 3, cuts: Sequence[str] = DEFAULT_VERSION_CUTS,
        output_path: str | None = None) -> DataFrame:
    """Publish the log as it stood at each of ``cuts``, keep the newest ``keep`` versions and sum them up.

    Each version is complete before an older one goes, and the newest never
    goes, so its readers are not disturbed. Versions of earlier runs are left to
    whoever keeps the storage.
    """
    out = output_path or fresh_work_path(spark, "published", "training_log_versions")
    refuse_input_overlap(out, [tables.table_path(base_dir, n) for n in INPUTS])
    inputs, table = [tables.read_table(spark, base_dir, n) for n in INPUTS], VersionedTable(spark, out)
    for cut in cuts:
        log = build_training_log(*known_before(inputs, cut), as_of, since, limit)
        table.commit(log.withColumn("version", F.lit(cut).cast("timestamp")))
        table.expire(keep)
    schema = T.StructType([*LOG_SCHEMA, T.StructField("version", T.TimestampType())])
    held = [table.version_path(v) for v in table.written]
    versions = spark.read.schema(schema).parquet(*held) if held else spark.createDataFrame([], schema)
    return versions.groupBy("version", "subject_id").agg(
        F.count("*").alias("log_rows"), F.count("activity_id").alias("run_rows"), F.max("local_date").alias("last_date"),
        F.coalesce(F.sum("distance_miles_strava"), F.lit(0.0)).alias("run_miles"))


def training_log_from_files(
        spark: SparkSession, archives_dir: str, activities_dir: str, as_of: str | dt.date | None = None,
        since: str = DEFAULT_SINCE, limit: int = 100, quarantine_path: str | None = None) -> DataFrame:
    """Everyone's training log from a folder of export zips and a folder of fetched activity JSON.

    Each person's newest usable export counts. Unusable ones are listed with
    their status below ``quarantine_path`` and add no rows; lines that are not
    activities are passed over.
    """
    archives = S.read_archive_files(spark, archives_dir)
    landed = materialize(S.decode_archives(archives, S.REQUIRED_TABLES))
    write_quarantine(landed, quarantine_path or dataset_path(spark, archives_dir, "archives", "unusable_files"))
    activities = read_activity_json(spark, activities_dir).where("activity_id is not null")
    return build_training_log(*newest_exports(landed), activities, as_of, since, limit)


def _old_and_new_sql(cut: str) -> str:
    """The log at ``cut`` as ``o``, the present one as ``n``."""
    return f"""n AS ({training_log_sql()}), o AS ({_log_at_sql(cut)})"""


def _log_at_sql(cut: str) -> str:
    return f"""
WITH weight_records AS (SELECT * FROM main.weight_records WHERE last_modified_time < epoch_ms(TIMESTAMPTZ '{cut}')),
     distance_records AS (SELECT * FROM main.distance_records WHERE last_modified_time < epoch_ms(TIMESTAMPTZ '{cut}')),
     activities AS (SELECT * FROM main.activities WHERE fetched_at < TIMESTAMPTZ '{cut}')
SELECT * FROM ({training_log_sql()})"""


_SAME_KEY = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in LOG_KEY)
_SAME_VALUES = " AND ".join(
    f"(o.{c} IS NOT DISTINCT FROM n.{c} OR abs(o.{c} - n.{c}) <= 1e-9 * greatest(abs(o.{c}), abs(n.{c})))" for c in LOG_VALUES)


def publish_training_log_incremental_sql(cut: str = DEFAULT_CUT) -> str:
    """Reference result (DuckDB dialect)."""
    return f"""
WITH {_old_and_new_sql(cut)},
d AS (SELECT coalesce(o.subject_id, n.subject_id) AS subject_id FROM o FULL JOIN n ON {_SAME_KEY}
      WHERE o.subject_id IS NULL OR n.subject_id IS NULL OR NOT coalesce({_SAME_VALUES}, false))
SELECT * FROM n WHERE subject_id IN (SELECT subject_id FROM d)
"""


def training_log_changes_sql(cut: str = DEFAULT_CUT) -> str:
    """Reference result (DuckDB dialect)."""
    keys = ", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" for c in LOG_KEY)
    return f"""
WITH {_old_and_new_sql(cut)}
SELECT {keys}, CASE WHEN o.subject_id IS NULL THEN 'added' WHEN n.subject_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"n.{c}" for c in LOG_VALUES)}
FROM o FULL JOIN n ON {_SAME_KEY}
WHERE o.subject_id IS NULL OR n.subject_id IS NULL OR NOT coalesce({_SAME_VALUES}, false)
"""


def publish_log_versions_sql(keep: int = 3, cuts: Sequence[str] = DEFAULT_VERSION_CUTS) -> str:
    """Reference result (DuckDB dialect)."""
    return " UNION ALL ".join(f"""
SELECT TIMESTAMPTZ '{cut}' AS version, subject_id, count(*) AS log_rows, count(activity_id) AS run_rows,
       max(local_date) AS last_date, coalesce(sum(distance_miles_strava), 0e0) AS run_miles
FROM ({_log_at_sql(cut)}) GROUP BY subject_id""" for cut in cuts[-keep:])
