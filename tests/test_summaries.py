import math

import pandas as pd
import pytest

from paceline.plans import summaries as S
from tests.helpers import check_against_sql, data_dir, duck

CASES = [
    ("weekly_training_summary", S.WEEKLY_TRAINING_SUMMARY_SQL, ["subject_id", "week_start"]),
    ("monthly_training_summary", S.MONTHLY_TRAINING_SUMMARY_SQL, ["subject_id", "month"]),
    ("weekly_steps_summary", S.WEEKLY_STEPS_SUMMARY_SQL, ["subject_id", "week_start"]),
    ("calendar_7day_distance", S.CALENDAR_7DAY_DISTANCE_SQL, ["subject_id", "local_date"]),
    ("lifetime_run_totals", S.LIFETIME_RUN_TOTALS_SQL, ["subject_id"]),
    ("top_runs_by_distance", S.TOP_RUNS_BY_DISTANCE_SQL, ["subject_id", "rank"]),
    ("run_streaks", S.RUN_STREAKS_SQL, ["subject_id", "start_date"]),
    ("subject_coverage", S.SUBJECT_COVERAGE_SQL, ["subject_id"]),
    ("distance_source_reconciliation", S.DISTANCE_SOURCE_RECONCILIATION_SQL,
     ["subject_id", "local_date"]),
    ("activity_type_mix", S.ACTIVITY_TYPE_MIX_SQL, ["subject_id", "month", "type"]),
    ("multi_run_days", S.MULTI_RUN_DAYS_SQL, ["subject_id", "local_date"]),
    ("weekly_mileage_change", S.WEEKLY_MILEAGE_CHANGE_SQL, ["subject_id", "week_start"]),
    ("interpolated_daily_weight", S.INTERPOLATED_DAILY_WEIGHT_SQL, ["subject_id", "local_date"]),
    ("weight_trend_smoothing", S.WEIGHT_TREND_SMOOTHING_SQL, ["subject_id", "local_date"]),
    ("training_load", S.TRAINING_LOAD_SQL, ["subject_id", "local_date"]),
    ("activity_totals_by_level", S.activity_totals_by_level_sql(), ["level", "subject_id", "month", "type"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_matches_sql(spark, scale, name, sql, key):
    base = data_dir(scale)
    check_against_sql(getattr(S, name)(spark, base), base, sql, key)


def _loop_ewm(values, alpha, start):
    out, prev = [], start
    for v in values:
        prev = v if prev is None else prev + alpha * (v - prev)
        out.append(prev)
    return out


def test_weight_trend_matches_loop(spark):
    base = data_dir("odd")
    got = S.weight_trend_smoothing(spark, base).toPandas()
    daily = duck(base).execute(
        "WITH " + S._CR + " SELECT subject_id, local_date, weight FROM dw WHERE weight IS NOT NULL"
    ).df().sort_values(["subject_id", "local_date"])
    assert len(got) == len(daily)
    got = got.sort_values(["subject_id", "local_date"]).reset_index(drop=True)
    expected = []
    for _, g in daily.groupby("subject_id", sort=True):
        expected += _loop_ewm(list(g.weight), 0.1, None)
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got.trend, expected))
    assert all(math.isclose(a, b * 0.00220462, rel_tol=1e-9) for a, b in zip(got.trend_lbs, got.trend))


def test_training_load_matches_loop(spark):
    base = data_dir("odd")
    got = S.training_load(spark, base).toPandas().sort_values(["subject_id", "local_date"])
    runs = duck(base).execute(
        "WITH " + S._Q.RUNS + " SELECT subject_id, local_date, coalesce(sum(miles), 0) AS load "
        "FROM runs GROUP BY ALL").df()
    for subject, g in got.groupby("subject_id"):
        r = runs[runs.subject_id == subject]
        r = pd.Series(r["load"].to_numpy(), index=pd.to_datetime(r["local_date"]).dt.date)
        days = pd.date_range(r.index.min(), r.index.max(), freq="D").date
        assert list(g.local_date) == list(days)
        loads = [float(r.get(d, 0.0)) for d in days]
        acute = _loop_ewm(loads, S.ACUTE_ALPHA, 0.0)
        chronic = _loop_ewm(loads, S.CHRONIC_ALPHA, 0.0)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(g.acute, acute))
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(g.chronic, chronic))
        assert all(math.isclose(x, c - a, rel_tol=1e-9, abs_tol=1e-12)
                   for x, c, a in zip(g.balance, g.chronic, g.acute))
