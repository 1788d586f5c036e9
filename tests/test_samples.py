import re

import pytest

from paceline.operators import shuffles
from paceline.plans import samples as P
from tests.helpers import check_against_sql, data_dir


@pytest.mark.parametrize("name,sql,key", [
    ("run_mile_splits", P.RUN_MILE_SPLITS_SQL, ["activity_id", "mile"]),
    ("weekly_heart_rate_zones", P.WEEKLY_HEART_RATE_ZONES_SQL, ["subject_id", "week_start", "zone"]),
    ("fastest_race_distances", P.FASTEST_RACE_DISTANCES_SQL, ["subject_id", "race"]),
])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_job_matches_sql(spark, scale, name, sql, key):
    base = data_dir(scale)
    got = check_against_sql(getattr(P, name)(spark, base), base, sql, key)
    assert len(got) > 0


def _tables(spark, folder, samples):
    run = [(1, 7, "Run", "2025-03-05T08:00:00Z", "2025-03-06 00:00:00")]
    spark.createDataFrame(run, "activity_id long, subject_id long, type string, start_date_local string, fetched_at string") \
        .selectExpr("* except (fetched_at)", "cast(fetched_at as timestamp) fetched_at") \
        .write.parquet(f"{folder}/activities.parquet")
    spark.createDataFrame(samples, "activity_id long, offset_s long, distance double, heart_rate int") \
        .write.parquet(f"{folder}/activity_streams.parquet")


def test_splits_zones_and_races_of_one_run(spark, scratch_dir):
    # Samples made up for the test: a lost position, a repeated row and a pause.
    _tables(spark, scratch_dir, [
        (1, 0, 0.0, 100), (1, 10, 1609.34, 150), (1, 10, 1609.34, 150), (1, 15, None, 200),
        (1, 20, 3218.68 + 1609.34, None), (1, 100, 5000.0, 120)])
    miles = [tuple(r) for r in P.run_mile_splits(spark, scratch_dir).orderBy("mile").select(
        "mile", "split_seconds", "elapsed_seconds", "mean_heart_rate").collect()]
    assert [m[0] for m in miles] == [1, 2, 3]
    assert [m[1:3] for m in miles] == [pytest.approx(x) for x in ((10, 10), (5, 15), (5, 20))]
    assert [m[3] for m in miles][0] == 100 and miles[1][3] in (150, 175)
    zones = {r.zone: r.seconds for r in P.weekly_heart_rate_zones(spark, scratch_dir).collect()}
    assert zones == {1: 10, 3: 5, 5: 5}
    races = {r.race: r.best_seconds for r in P.fastest_race_distances(spark, scratch_dir).collect()}
    assert races == {"mile": 10, "5k": 100}


@pytest.mark.parametrize("name", ["run_mile_splits", "weekly_heart_rate_zones", "fastest_race_distances"])
def test_more_samples_make_more_tasks(spark, scratch_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(shuffles, "ROWS_PER_PARTITION", 100)
    _tables(spark, scratch_dir, [(1, second, 5.0 * second, 120) for second in range(2000)])
    result = getattr(P, name)(spark, scratch_dir)
    assert result.count() > 0
    result.explain()
    by_activity = re.findall(r"hashpartitioning\(activity_id#\d+L, (\d+)\)", capsys.readouterr().out)
    assert by_activity and set(by_activity) == {"21"}
