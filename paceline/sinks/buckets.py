"""A table with one row per key, kept in buckets so that a merge rewrites only those it changes.

A key's hash names its bucket. Each merge that brings news writes one version
(``paceline.sinks.versioned``) that holds the changed buckets whole; the newest
version of every bucket makes up the table. So a merge that dies changes
nothing, and files that a reader has listed stay as they are.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.session import materialize
from paceline.sinks.versioned import VersionedTable

_PREFIX = "bucket_of_"


class BucketedTable:
    """``buckets`` is fixed for the life of a table; choose it so that a bucket holds a few gigabytes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.keys, self.buckets = spark, list(keys), buckets
        self.column = f"{_PREFIX}{buckets}"
        self.merges = VersionedTable(spark, path)

    def folders(self) -> dict[int, str]:
        """The newest folder of each bucket that has rows."""
        found: dict[int, str] = {}
        for version in reversed(self.merges.versions()):
            for name in self.merges.parts(version):
                column, _, bucket = name.partition("=")
                if column.startswith(_PREFIX) and column != self.column:
                    raise ValueError(f"{self.merges.path} has {column[len(_PREFIX):]} buckets, not {self.buckets}")
                if column == self.column:
                    found.setdefault(int(bucket), f"{self.merges.version_path(version)}/{name}")
            if len(found) == self.buckets:
                break
        return found

    def read(self, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The rows of the table, or of some ``buckets``; None where nothing is stored."""
        paths = [path for bucket, path in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, version: str, tie: str | None = None) -> DataFrame:
        """Take in what ``batch`` (one row per key) brings, and return the table.

        A row is taken in if its key is new or its ``version`` is greater than the
        stored one; NULL counts as the least, and NULL keys are equal. With equal
        versions it also replaces a row that differs from it in column ``tie``. A
        batch without news writes nothing.
        """
        rows = self._with_bucket(batch)
        if self.folders():
            # Read once: a batch may come from archives that are slow to open.
            rows = materialize(rows)
            stored = self.read(self._buckets_of(rows))
            if stored is not None:
                rows = rows.alias("new").join(
                    stored.select(*{*self.keys, version, *([tie] if tie else [])}, F.lit(True).alias("_stored")).alias("old"),
                    self._same_key(), "left").where(F.col("old._stored").isNull() | _replaces(version, tie)).select("new.*")
            rows = materialize(rows)
            changed = self._buckets_of(rows)
            if not changed:
                return self.read()
            stored = self.read(changed)
            if stored is not None:
                kept = stored.alias("old").join(rows.select(*self.keys).alias("new"), self._same_key(), "left_anti")
                rows = self._with_bucket(kept).unionByName(rows)
        self.merges.commit(rows, partition_by=self.column)
        merged = self.read()
        return self.spark.createDataFrame([], batch.schema) if merged is None else merged

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {row[0] for row in rows.select(self.column).distinct().collect()}

    def _same_key(self) -> Column:
        return reduce(and_, (F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) for key in self.keys))


def _replaces(version: str, tie: str | None) -> Column:
    # Structs compare NULL fields as the least values.
    new, old = F.struct(F.col(f"new.{version}").alias("v")), F.struct(F.col(f"old.{version}").alias("v"))
    if tie is None:
        return new > old
    return (new > old) | ((new == old) & ~F.col(f"new.{tie}").eqNullSafe(F.col(f"old.{tie}")))
