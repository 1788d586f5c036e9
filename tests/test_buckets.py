import glob
import os

import pytest
from pyspark.sql import functions as F

from paceline.sinks.buckets import BucketedTable

SCHEMA = "id long, version int, source string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(folder):
    return set(glob.glob(os.path.join(folder, "v=*", "*", "*.parquet")))


def test_random_batches_equal_one_merge_of_all(spark, scratch_dir):
    table, expected = BucketedTable(spark, scratch_dir, ["id"], 8), {}
    for seed in range(4):
        batch = spark.range(60).select(
            "id", (F.rand(seed) * 5).cast("int").alias("version"), F.lit(str(seed)).alias("source")).where(F.rand(seed + 9) < 0.4)
        rows = batch.collect()
        got = table.merge(spark.createDataFrame(rows, SCHEMA), "version")
        for row in rows:
            if row.id not in expected or row.version > expected[row.id][1]:
                expected[row.id] = tuple(row)
        assert _rows(got) == sorted(expected.values(), key=str)


def test_a_merge_writes_only_buckets_with_news(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["id"], 100)
    whole = spark.range(2000).selectExpr("id", "1 version", "'a' source")
    table.merge(whole, "version")
    before, reader = _files(scratch_dir), table.read()
    news = spark.createDataFrame([(7, 2, "b"), (8, 1, "b"), (9, 0, "b")], SCHEMA)
    for _ in range(2):
        merged = table.merge(news, "version")
        written = _files(scratch_dir) - before
        assert len({os.path.dirname(path) for path in written}) == 1 and before <= _files(scratch_dir)
    assert _rows(merged.where("version <> 1 or source <> 'a'")) == [(7, 2, "b")] and merged.count() == 2000
    assert _rows(reader) == _rows(whole)


def test_nulls_ties_and_empty_batches(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["id"], 4)
    empty = spark.createDataFrame([], SCHEMA)
    assert table.merge(empty, "version").schema.names == ["id", "version", "source"]
    table.merge(spark.createDataFrame([(None, 1, "a"), (1, None, "a"), (2, 5, "a")], SCHEMA), "version", "source")
    table.merge(empty, "version")
    batch = spark.createDataFrame([(None, 1, "a"), (1, 0, "b"), (2, 5, "b")], SCHEMA)
    assert _rows(table.merge(batch, "version")) == [(1, 0, "b"), (2, 5, "a"), (None, 1, "a")]
    assert _rows(table.merge(batch, "version", "source")) == [(1, 0, "b"), (2, 5, "b"), (None, 1, "a")]
    with pytest.raises(ValueError, match="4 buckets"):
        BucketedTable(spark, scratch_dir, ["id"], 8).read()
