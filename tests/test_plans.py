"""Physical-plan properties the jobs rely on at scale."""

import re

from paceline.plans import daily, intervals, training_log
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(daily.daily_stats(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(schemas) == sorted([
        "uuid:string,subject_id:bigint,last_modified_time:bigint,local_date_time:bigint,weight:double",
        "uuid:string,subject_id:bigint,last_modified_time:bigint,"
        "local_date_time_start_time:bigint,distance:double",
    ])


def test_raw_records_shuffle_on_record_id_then_partially_aggregated_days(spark):
    plan = _plan(daily.daily_stats(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = [tuple(k.split("#")[0].strip() for k in e.split(",")[:-1]) for e in exchanges]
    assert keys.count(("uuid",)) == 2
    assert keys.count(("subject_id", "local_date")) == 2
    assert ("subject_id",) in keys
    assert "partial_max_by" in plan and "partial_avg" in plan and "partial_sum" in plan


def test_training_log_reuses_per_person_partitioning(spark):
    old = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    try:
        plan = _plan(training_log.training_log(spark, data_dir("sf0.001"), "2025-06-30"))
    finally:
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", old)
    assert plan.count("Exchange hashpartitioning") == 7
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sessions_never_window_raw_intervals_per_person_only(spark):
    plan = _plan(intervals.distance_sessions(spark, data_dir("sf0.001")))
    windows = re.findall(r"windowspecdefinition\(([^,]*#\d+L?), ([^ ,]*)", plan)
    for first, second in windows:
        if first.startswith("subject_id"):
            assert second.startswith("_day"), (first, second)
