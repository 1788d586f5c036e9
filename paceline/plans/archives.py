"""Jobs over uploaded export archives: health check, ingest, merge and daily stats.

Every job opens archives on executors (one archive per unit of work) and
hands decoded rows to Spark immediately; nothing about an archive passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.functions import decode_epoch_ms
from paceline.operators import daily as D
from paceline.operators.versions import latest_per_key
from paceline.session import dataset_path, materialize
from paceline.sinks.buckets import BucketedTable
from paceline.sinks.snapshots import read_or_empty
from paceline.sources import archives as S
from paceline.sources import tables

TIME_COLUMNS = {
    "weight_record_table": ["last_modified_time", "time", "local_date_time"],
    "distance_record_table": ["last_modified_time", "start_time", "end_time",
                              "local_date_time_start_time", "local_date_time_end_time"],
    "steps_record_table": ["last_modified_time", "start_time", "end_time",
                           "local_date_time_start_time", "local_date_time_end_time"],
}

INGEST_COLUMNS = {
    "weight_record_table": ["archive_path", "subject_id", "row_id", "uuid", "last_modified_time",
                            "time", "zone_offset", "local_date_time", "weight", "data_origin"],
    "distance_record_table": ["archive_path", "subject_id", "row_id", "uuid", "last_modified_time",
                              "start_time", "end_time", "local_date_time_start_time",
                              "local_date_time_end_time", "distance", "data_origin"],
    "steps_record_table": ["archive_path", "subject_id", "row_id", "uuid", "start_time",
                           "end_time", "local_date_time_start_time", "local_date_time_end_time",
                           "count", "data_origin"],
}

MERGE_COLUMNS = {
    "weight_record_table": ["subject_id", "uuid", "row_id", "last_modified_time", "time",
                            "zone_offset", "local_date_time", "weight", "data_origin",
                            "source_archive"],
    "distance_record_table": ["subject_id", "uuid", "row_id", "last_modified_time", "start_time",
                              "end_time", "local_date_time_start_time",
                              "local_date_time_end_time", "distance", "data_origin",
                              "source_archive"],
}



def health_check(archives: DataFrame) -> DataFrame:
    """Status of every archive and whether it is its person's newest usable one."""
    return S.with_status_latest(S.archive_statuses(archives)).select(
        "archive_path", "subject_id", "exported_at", "status", "is_latest"
    )


def archive_health_check(spark: SparkSession, base_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Classify every uploaded archive, write the report and the quarantine list of unusable ones."""
    out = output_path or dataset_path(spark, base_dir, "archives", "health")
    health_check(tables.export_archives(spark, base_dir)).write.mode("overwrite").parquet(
        f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    report.where(F.col("status") != S.OK).write.mode("overwrite").parquet(f"{out}/quarantine")
    return report


def archive_table_row_counts(spark: SparkSession, base_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """Row count of every table in every readable archive; unreadable ones are reported apart.

    One pass over the archives writes the counts and the unreadable-archive
    report together, split by outcome; the counts are returned.
    """
    out = output_path or dataset_path(spark, base_dir, "archives", "row_counts")
    tagged = S.table_row_counts_with_status(tables.export_archives(spark, base_dir))
    tagged.withColumn("outcome", F.when(F.col("status").isNull(), "counted").otherwise("unreadable")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("outcome").parquet(out)
    return read_or_empty(spark, f"{out}/outcome=counted", S.COUNT_SCHEMA).select(
        "archive_path", "subject_id", "table_name", "row_count")


def decoded_records(archives: DataFrame, table: str) -> DataFrame:
    """Decoded rows with epoch-ms times turned into wall-clock timestamps."""
    raw = S.decode_archive_table(archives, table)
    return raw.withColumns({c: decode_epoch_ms(F.col(c)) for c in TIME_COLUMNS[table]})


def ingest_table(spark: SparkSession, base_dir: str, table: str,
                 output_path: str | None = None) -> DataFrame:
    """Land one record table of every readable archive as Parquet; quarantine the rest.

    A single pass over the archives writes ``outcome=records`` (decoded rows,
    times as wall-clock timestamps) and ``outcome=quarantine`` (one row per
    unreadable archive with its reason); the landed records are read back, so
    later stages never reopen the archives.
    """
    out = output_path or dataset_path(spark, base_dir, "archives", "ingest", table)
    tagged = S.decode_archive_table_with_status(tables.export_archives(spark, base_dir), table)
    tagged = tagged.withColumns({c: decode_epoch_ms(F.col(c)) for c in TIME_COLUMNS[table]})
    tagged.withColumn("outcome", F.when(F.col("status").isNull(), "records").otherwise("quarantine")) \
        .withColumnRenamed("status", "reason").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("outcome") \
        .parquet(out)
    return read_ingested(spark, out, table)


def read_ingested(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The landed records of an ingest written to ``out``."""
    schema = S.decoded_schema(table, with_status=True)
    schema = T.StructType([
        T.StructField(f.name, T.TimestampNTZType()) if f.name in TIME_COLUMNS[table]
        else T.StructField("reason" if f.name == "status" else f.name, f.dataType)
        for f in schema.fields])
    return read_or_empty(spark, f"{out}/outcome=records", schema).select(*INGEST_COLUMNS[table])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Unreadable archives of an ingest written to ``out``, with their reason."""
    schema = T.StructType([
        T.StructField("archive_path", T.StringType()), T.StructField("subject_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()), T.StructField("reason", T.StringType())])
    return read_or_empty(spark, f"{out}/outcome=quarantine", schema)


def ingest_archive_weight_records(spark: SparkSession, base_dir: str,
                                  output_path: str | None = None) -> DataFrame:
    """Weight readings of every readable archive as a typed record table."""
    return ingest_table(spark, base_dir, "weight_record_table", output_path)


def ingest_archive_distance_records(spark: SparkSession, base_dir: str,
                                    output_path: str | None = None) -> DataFrame:
    """Distance intervals of every readable archive as a typed record table."""
    return ingest_table(spark, base_dir, "distance_record_table", output_path)


def ingest_archive_steps_records(spark: SparkSession, base_dir: str,
                                 output_path: str | None = None) -> DataFrame:
    """Step-count intervals of every readable archive as a typed record table."""
    return ingest_table(spark, base_dir, "steps_record_table", output_path)


def merged_archive_records(archives: DataFrame, table: str) -> DataFrame:
    """One current record per person and uuid across all of a person's exports.

    The greatest ``last_modified_time`` wins, ties going to the later export.
    Times stay epoch ms as stored.
    """
    raw = S.decode_archive_table(archives, table).withColumnRenamed("archive_path", "source_archive")
    return latest_per_key(
        raw, ["subject_id", "uuid"],
        [F.col("last_modified_time").desc(), F.col("exported_at").desc(),
         F.col("source_archive").desc()],
        MERGE_COLUMNS[table],
    )


def merge_archives(spark: SparkSession, base_dir: str, table: str, path: str) -> DataFrame:
    """Merge the records of all readable exports into the record table at ``path`` and return it.

    A stored version is only replaced by a strictly later one (or the same
    version from a later export), never by an earlier one.
    """
    batch = merged_archive_records(tables.export_archives(spark, base_dir), table)
    return BucketedTable(spark, path, ["subject_id", "uuid"]).merge(batch, "last_modified_time", "source_archive")


def merge_archive_weight_records(spark: SparkSession, base_dir: str,
                                 target_path: str | None = None) -> DataFrame:
    """Upsert weight records of all readable exports into the current weight record table."""
    return merge_archives(spark, base_dir, "weight_record_table",
                          target_path or dataset_path(spark, base_dir, "tables", "archive_weight"))


def merge_archive_distance_records(spark: SparkSession, base_dir: str,
                                   target_path: str | None = None) -> DataFrame:
    """Upsert distance records of all readable exports into the current distance record table."""
    return merge_archives(spark, base_dir, "distance_record_table",
                          target_path or dataset_path(spark, base_dir, "tables", "archive_distance"))


# What a change feed compares: record type and value column of each table.
FEED_TABLES = {
    "weight_record_table": ("weight", "weight"),
    "distance_record_table": ("distance", "distance"),
    "steps_record_table": ("steps", "count"),
}


def changes_between_exports(landed: DataFrame) -> DataFrame:
    """Records added, changed or removed in each usable export since the person's previous one.

    ``landed`` comes from ``decode_archives``. Every record takes part twice:
    as new in its own export and as old in the next, so one aggregation finds
    all differences.
    """
    usable = landed.where((F.col("part") == "status") & (F.col("status") == S.OK))
    order = Window.partitionBy("subject_id").orderBy("exported_at", "archive_path")
    following = usable.select("archive_path", F.lead("archive_path").over(order).alias("next_path"))
    kind, value = F.lit(None).cast("string"), F.lit(None).cast("double")
    for table, (name, column) in FEED_TABLES.items():
        here = F.col("part") == table
        kind, value = F.when(here, name).otherwise(kind), F.when(here, F.col(column).cast("double")).otherwise(value)
    records = landed.where(F.col("part") != "status").join(following, "archive_path").select(
        "archive_path", "next_path", "subject_id", kind.alias("record_type"), "uuid",
        F.struct("last_modified_time", value.alias("value")).alias("record"))
    nothing = F.lit(None).cast(records.schema["record"].dataType)
    key = ["archive_path", "subject_id", "record_type", "uuid"]
    both = records.select(*key, F.col("record").alias("new"), nothing.alias("old")).unionByName(
        records.where("next_path is not null").select(
            F.col("next_path").alias("archive_path"), *key[1:], nothing.alias("new"), F.col("record").alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.groupBy(*key).agg(F.max("new").alias("new"), F.max("old").alias("old")).select(
        *key, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
    ).where("change is not null")


def export_change_feed(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Write and return what each full export changes against the person's previous usable one.

    ``changes`` below the output folder holds the feed, ``quarantine`` the
    unusable exports with their status.
    """
    out = output_path or dataset_path(spark, base_dir, "archives", "change_feed")
    landed = materialize(S.decode_archives(tables.export_archives(spark, base_dir), tuple(FEED_TABLES),
                                           required=tuple(FEED_TABLES)))
    write_quarantine(landed, f"{out}/quarantine")
    changes = changes_between_exports(landed)
    changes.write.mode("overwrite").parquet(f"{out}/changes")
    return spark.read.schema(changes.schema).parquet(f"{out}/changes")


def write_quarantine(landed: DataFrame, path: str) -> None:
    """List the unusable archives among ``landed`` (from ``decode_archives``) with their status."""
    landed.where((F.col("part") == "status") & (F.col("status") != S.OK)).select(
        "archive_path", "subject_id", "exported_at", "status").write.mode("overwrite").parquet(path)


def newest_exports(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weight and distance records of each person's newest usable archive among ``landed``."""
    statuses = landed.where(F.col("part") == "status").select(
        "archive_path", "subject_id", "exported_at", "status")
    latest = S.with_status_latest(statuses).where("is_latest").select("archive_path")
    newest = landed.join(latest, "archive_path", "left_semi")
    return (newest.where(F.col("part") == "weight_record_table"),
            newest.where(F.col("part") == "distance_record_table"))


def archive_daily_stats_from(archives: DataFrame) -> DataFrame:
    """Daily stats from each person's newest usable archive, opening every archive once.

    The decoded statuses and records are checkpointed to the shared
    checkpoint folder, so choosing the newest usable archive and reading its
    weights and distances do not reopen any archive.
    """
    tables_needed = ("weight_record_table", "distance_record_table")
    landed = materialize(S.decode_archives(archives, tables_needed))
    return D.daily_stats(*newest_exports(landed)).select(
        "subject_id", "local_date", "weight", "distance", "weight_lbs", "distance_miles",
        "distance_miles_7d_sum",
    )


def archive_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stats of people who only send archives, from each one's newest usable export."""
    return archive_daily_stats_from(tables.export_archives(spark, base_dir))
