"""A single made-up person whose expected log was worked out by hand.

Each row exercises one rule: row-based (not calendar) rolling sums, the
activity limit applied before the run filter, the cutoff applied after the
rolling sums, zero-distance pace, run-only dates and NULL handling.
"""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from paceline.functions import decode_epoch_ms
from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.operators.logs import merge_sources, order_by_date
from paceline.operators.windows import last_n_rows
from paceline.sinks.snapshots import export_rows
from paceline.sources.activity_files import read_activity_json
from tests.helpers import data_dir


def ms(text):
    return int((dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


WEIGHTS = [("2025-01-01 07:00", 80000.0), ("2025-01-01 21:00", 81000.0), ("2025-01-03 07:00", None),
           ("2025-01-05 07:00", 79000.0), (None, 70000.0)]
DISTANCES = [("2024-12-26 08:00", 1000.0), ("2024-12-27 08:00", 2000.0), ("2024-12-28 08:00", 1000.0),
             ("2024-12-28 18:00", 2000.0), ("2024-12-29 08:00", 4000.0), ("2024-12-30 08:00", 5000.0),
             ("2024-12-31 23:50", 6000.0), ("2025-01-01 08:00", 7000.0), ("2025-01-03 08:00", 8000.0),
             ("2025-01-04 08:00", None), ("2025-01-06 08:00", 1000.0), (None, 9000.0)]
ACTIVITIES = [(1, "Run", "2024-12-31T07:00:00Z", 1609.34, 600), (2, "Run", "2025-01-01T07:00:00Z", 3218.68, 1080),
              (3, "Run", "2025-01-01T18:00:00Z", 1609.34, 480), (4, "Run", "2025-01-02T07:00:00Z", 0.0, 300),
              (5, "Ride", "2025-01-03T07:00:00Z", 20000.0, 3600), (6, "Run", "2025-01-07T00:00:00Z", 1609.34, 540)]


@pytest.fixture(scope="module")
def inputs(spark):
    w = spark.createDataFrame(
        [(f"w{i}", 1, 1, ms(t) if t else None, v) for i, (t, v) in enumerate(WEIGHTS)],
        "uuid string, subject_id long, last_modified_time long, local_date_time long, weight double")
    d = spark.createDataFrame(
        [(f"d{i}", 1, 1, ms(t) if t else None, v) for i, (t, v) in enumerate(DISTANCES)],
        "uuid string, subject_id long, last_modified_time long, local_date_time_start_time long, "
        "distance double")
    a = spark.createDataFrame(
        [(i, 1, ty, s, dist, mt, dt.datetime(2025, 1, 8)) for i, ty, s, dist, mt in ACTIVITIES],
        "activity_id long, subject_id long, type string, start_date_local string, distance double, "
        "moving_time long, fetched_at timestamp")
    for c in ["start_date", "total_elevation_gain", "average_speed", "max_speed",
              "average_heartrate", "elapsed_time"]:
        a = a.withColumn(c, F.lit(None).cast("string" if c == "start_date" else "double"))
    return w, d, a


def test_daily_stats_rows_not_days(inputs):
    w, d, _ = inputs
    rows = {r.local_date.isoformat(): r for r in D.daily_stats(w, d).collect()}
    assert list(sorted(rows)) == ["2024-12-26", "2024-12-27", "2024-12-28", "2024-12-29", "2024-12-30",
                                  "2024-12-31", "2025-01-01", "2025-01-03", "2025-01-04", "2025-01-05",
                                  "2025-01-06"]
    km = {k: r.distance_km_7d_sum for k, r in rows.items()}
    assert [km[k] for k in sorted(km)] == [None] * 6 + [28.0, 35.0, 33.0, None, None]
    assert rows["2025-01-01"].weight == 80500.0
    assert rows["2025-01-03"].weight is None and rows["2025-01-04"].distance == 0.0
    assert rows["2025-01-05"].distance is None


EXPECTED_Q5 = [
    ("2025-01-01", 177.47191, 4.349597, 17.398388, 2, 2.0, 18.0, 9.0),
    ("2025-01-01", 177.47191, 4.349597, 17.398388, 3, 1.0, 8.0, 8.0),
    ("2025-01-02", None, None, None, 4, 0.0, 5.0, 0.0),
    ("2025-01-03", None, 4.970968, 21.747985, None, None, None, None),
    ("2025-01-04", None, 0.0, 20.505243, None, None, None, None),
    ("2025-01-05", 174.16498, None, None, None, None, None, None),
    ("2025-01-06", None, 0.621371, None, None, None, None, None),
]


def _log(inputs, limit=100, since="2025-01-01"):
    w, d, a = inputs
    return merge_sources(D.daily_stats(w, d), A.run_metrics(a, "2025-01-06", limit), since)


def test_training_log_matches_hand_computed(inputs):
    got = order_by_date(_log(inputs)).collect()
    assert len(got) == len(EXPECTED_Q5)
    for r, e in zip(got, EXPECTED_Q5):
        vals = (r.local_date.isoformat(), r.weight_lbs, r.distance_miles_hc, r.distance_miles_7d_sum,
                r.activity_id, r.distance_miles_strava, r.moving_time_minutes, r.minutes_per_mile)
        for x, y in zip(vals, e):
            if isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (vals, e)
            else:
                assert x == y, (vals, e)


def test_edge_cases(inputs):
    assert _log(inputs, since=None).count() == 13
    w, d, a = inputs
    assert [r.activity_id for r in A.run_metrics(a, "2025-01-06", 2).collect()] == [4]
    assert A.run_metrics(a, "2025-01-06", 1).count() == 0
    assert _log(inputs, limit=1, since=None).count() == 11
    full = _log(inputs, limit=100, since=None)
    six = order_by_date(last_n_rows(full, 6, ["local_date", "activity_id"])).collect()
    assert (six[0].local_date.isoformat(), six[0].activity_id) == ("2025-01-01", 3)
    assert last_n_rows(full, 0, ["local_date", "activity_id"]).count() == 0
    assert last_n_rows(full, -2, ["local_date", "activity_id"]).count() == 11


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_epoch_decoding_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1735689000000,), (1735691400000,), (1741487400000,), (-1,)], "ms long")
        got = [r.t for r in df.select(decode_epoch_ms(F.col("ms")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 12, 31, 23, 50), dt.datetime(2025, 1, 1, 0, 30),
                   dt.datetime(2025, 3, 9, 2, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999000)]


def test_export_rows_blank_missing(inputs):
    rows = export_rows(_log(inputs)).where("local_date = '2025-01-05'").collect()
    assert rows[0].local_date == "2025-01-05" and rows[0].activity_id is None


def test_activity_json_round_trip(spark, scratch_dir):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "activities.parquet"))
    out = os.path.join(scratch_dir, "acts_json")
    src.write.json(out)
    back = read_activity_json(spark, out)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_results_independent_of_partitioning_and_order(spark):
    from paceline.plans import training_log as T
    base = data_dir("odd")
    a = T.training_log(spark, base, "2025-06-30").toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        w = spark.read.parquet(os.path.join(base, "weight_records.parquet")).repartition(7).orderBy(F.rand(1))
        d = spark.read.parquet(os.path.join(base, "distance_records.parquet")).repartition(5).orderBy(F.rand(2))
        acts = spark.read.parquet(os.path.join(base, "activities.parquet")).repartition(2).orderBy(F.rand(3))
        b = T.build_training_log(w, d, acts, "2025-06-30").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    key = ["subject_id", "local_date", "activity_id"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.equals(b) or (a.fillna(-1).round(9).equals(b.fillna(-1).round(9)))


def test_other_people_never_change_a_persons_log(spark):
    from paceline.plans import training_log as T
    base = data_dir("odd")
    full = T.training_log(spark, base, "2025-06-30").toPandas()
    people = sorted(full.subject_id.unique())[:3]
    for person in people:
        def only(name):
            return spark.read.parquet(os.path.join(base, f"{name}.parquet")).where(
                F.col("subject_id") == int(person))
        alone = T.build_training_log(only("weight_records"), only("distance_records"),
                                     only("activities"), "2025-06-30").toPandas()
        key = ["local_date", "activity_id"]
        mine = full[full.subject_id == person].sort_values(key).reset_index(drop=True)
        alone = alone.sort_values(key).reset_index(drop=True)
        assert len(mine) == len(alone) > 0
        assert mine.fillna(-1).round(9).equals(alone.fillna(-1).round(9))
