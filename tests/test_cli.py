import os

from paceline.__main__ import main
from paceline.jobs import catalogue
from paceline.plans import daily
from tests.helpers import data_dir


def test_catalogue_lists_jobs():
    jobs = catalogue()
    assert "training_log" in jobs and "stream_daily_distance" in jobs
    assert "build_training_log" not in jobs


def test_runs_a_job_with_parameters(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "recent")
    assert main(["recent_daily_stats", base, "--days", "3", "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = daily.recent_daily_stats(spark, base, 3)
    assert written.count() == expected.count()
    assert written.columns == expected.columns
    csv_out = os.path.join(scratch_dir, "csv")
    assert main(["daily_weight", base, "--out", csv_out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(csv_out).count() == daily.daily_weight(
        spark, base).count()
