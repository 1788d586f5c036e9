import glob
import os

import pytest
from pyspark.sql import functions as F

from paceline.plans import refresh as R
from paceline.plans.archives import archive_daily_stats
from paceline.plans.daily import DAILY_STATS_SQL
from paceline.plans.training_log import training_log_sql
from tests.helpers import assert_same_rows, check_against_sql, data_dir, duck

AS_OF = "2025-06-30"


def _stats_between(lo, hi):
    return (f"WITH s AS ({DAILY_STATS_SQL}) SELECT * FROM s "
            f"WHERE local_date BETWEEN DATE '{lo}' AND DATE '{hi}'")


def test_backfill_replaces_only_the_range(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "stats")
    first = R.backfill_daily_stats(spark, base, "2024-01-01", "2025-06-30", out)
    check_against_sql(first, base, _stats_between("2024-01-01", "2025-06-30"),
                      ["subject_id", "local_date"])
    untouched = sorted(glob.glob(os.path.join(out, "month=2024-0[1-9]*", "*.parquet")))
    stamps = {p: os.path.getmtime(p) for p in untouched}
    got = R.backfill_daily_stats(spark, base, "2025-02-10", "2025-03-05", out)
    check_against_sql(got, base, _stats_between("2025-02-10", "2025-03-05"),
                      ["subject_id", "local_date"])
    assert {p: os.path.getmtime(p) for p in untouched if os.path.exists(p)} == stamps
    whole = spark.read.parquet(out).drop("month")
    expected = duck(base).execute(_stats_between("2024-01-01", "2025-06-30")).df()
    assert_same_rows(whole.select(*expected.columns).toPandas(), expected,
                     key=["subject_id", "local_date"])


def _non_archive(df_pd, archive_subjects):
    return df_pd[~df_pd.subject_id.isin(archive_subjects)].reset_index(drop=True)


def test_backfill_empties_months_without_rows(spark, scratch_dir):
    base, small = data_dir("sf0.001"), os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "stats")
    R.backfill_daily_stats(spark, base, "2025-01-01", "2025-03-31", out)
    in_february = "from_unixtime({} / 1000) LIKE '2025-02%'"
    for name, column in (("weight_records", "local_date_time"),
                         ("distance_records", "local_date_time_start_time")):
        records = R.tables.read_table(spark, base, name)
        records.where("NOT coalesce(" + in_february.format(column) + ", false)").write.parquet(
            os.path.join(small, f"{name}.parquet"))
    got = R.backfill_daily_stats(spark, small, "2025-01-01", "2025-03-31", out)
    fresh = R.backfill_daily_stats(spark, small, "2025-01-01", "2025-03-31", os.path.join(scratch_dir, "fresh"))
    assert got.where("month(local_date) = 2").count() == 0
    assert_same_rows(got.toPandas(), fresh.toPandas(), key=["subject_id", "local_date"])


def test_daily_refresh_takes_in_changes_on_the_same_day(spark, scratch_dir):
    base, inputs = data_dir("sf0.001"), os.path.join(scratch_dir, "in")
    state, key = os.path.join(scratch_dir, "refresh"), ["subject_id", "local_date", "activity_id"]
    os.makedirs(inputs)
    for name in ("weight_records", "distance_records"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(inputs, f"{name}.parquet"))
    archives, activities = R.tables.export_archives(spark, base), R.tables.activities(spark, base)
    held_back = archives.agg(F.max("archive_path")).first()[0]
    archives.where(F.col("archive_path") != held_back).write.parquet(f"{inputs}/export_archives.parquet")
    activities.where("activity_id % 2 = 0").write.parquet(f"{inputs}/activities.parquet")
    # A stop after the first step, and a batch that was never finished.
    R.land_archives_once(spark, R.tables.export_archives(spark, inputs), f"{state}/landed")
    os.makedirs(f"{state}/landed/v=0000000009")
    R.daily_refresh(spark, inputs, AS_OF, state_path=state)

    archives.where(F.col("archive_path") == held_back).write.mode("append").parquet(f"{inputs}/export_archives.parquet")
    activities.where("activity_id % 2 = 1").write.mode("append").parquet(f"{inputs}/activities.parquet")
    got = R.daily_refresh(spark, inputs, AS_OF, "2025-03-01", 20, state).toPandas()
    expected = R.daily_refresh(spark, base, AS_OF, "2025-03-01", 20, os.path.join(scratch_dir, "fresh")).toPandas()
    assert_same_rows(got, expected, key=key)
    # With the same files and parameters, nothing is written again.
    files = set(glob.glob(f"{state}/**", recursive=True))
    assert_same_rows(R.daily_refresh(spark, inputs, AS_OF, "2025-03-01", 20, state).toPandas(), expected, key=key)
    assert set(glob.glob(f"{state}/**", recursive=True)) == files

    # People whose data comes only from archives have the daily stats of their newest usable one.
    stats = archive_daily_stats(spark, base).where("local_date >= '2025-03-01'").toPandas()
    people = set(duck(base).execute("SELECT DISTINCT subject_id FROM export_archives").df().subject_id)
    days = got[got.subject_id.isin(people) & got.distance_miles_7d_sum.notna()]
    sums = stats.set_index(["subject_id", "local_date"]).distance_miles_7d_sum
    assert len(days) and all(abs(sums[(r.subject_id, r.local_date)] - r.distance_miles_7d_sum) < 1e-9
                             for r in days.itertuples())
    others = duck(base).execute(training_log_sql(AS_OF, "2025-03-01", 20)).df()
    assert_same_rows(_non_archive(got, people), _non_archive(others, people), key=key)
