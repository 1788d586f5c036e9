"""Readers for the record tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Only the columns a job selects are read: Parquet column pruning and filter
    pushdown apply as usual.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def files_state(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A value that changes when files of the named tables are added, removed or rewritten.

    Looks at names, sizes and times of change; contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [table_path(base_dir, name) for name in names])
    count, mixed = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("*"), F.bit_xor("file")).first()
    return f"{count}:{mixed}"


def subjects(spark, base_dir):
    return read_table(spark, base_dir, "subjects")


def weight_records(spark, base_dir):
    return read_table(spark, base_dir, "weight_records")


def distance_records(spark, base_dir):
    return read_table(spark, base_dir, "distance_records")


def steps_records(spark, base_dir):
    return read_table(spark, base_dir, "steps_records")


def activities(spark, base_dir):
    return read_table(spark, base_dir, "activities")


def activity_streams(spark, base_dir):
    return read_table(spark, base_dir, "activity_streams")


def log_notes(spark, base_dir):
    return read_table(spark, base_dir, "log_notes")


def export_archives(spark, base_dir):
    return read_table(spark, base_dir, "export_archives")
