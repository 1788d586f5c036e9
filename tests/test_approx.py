"""Approximate jobs against exact answers computed by DuckDB on the same tables."""

import math

import numpy as np

from paceline.plans import approx as P
from paceline.plans import sqlparts as Q
from paceline.plans.daily import CURRENT_RECORDS_CTE
from tests.helpers import data_dir, duck


def _within_rank(values, got, q, n):
    """``got`` is one of ``values`` whose ascending rank lies within 1% of n of q*n."""
    s = np.sort(np.asarray(values, dtype=float))
    ranks = np.nonzero(np.isclose(s, got, rtol=0, atol=1e-9))[0]
    return len(ranks) > 0 and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_active_subjects(spark):
    base = data_dir("odd")
    got = P.approx_active_subjects_per_day(spark, base).toPandas().set_index("local_date")
    exact = duck(base).execute(f"""
        SELECT d, count(DISTINCT subject_id) AS n FROM (
          SELECT subject_id, {Q.ms_date('local_date_time')} AS d FROM weight_records
          UNION ALL SELECT subject_id, {Q.ms_date('local_date_time_start_time')} FROM distance_records
          UNION ALL SELECT subject_id, CAST({Q.wall_clock('start_date_local')} AS DATE) FROM activities)
        WHERE d IS NOT NULL GROUP BY d""").df()
    assert len(got) == len(exact)
    for d, n in zip(exact.d, exact.n):
        g = got.loc[d.date(), "active_subjects"]
        assert g == n if n < 100 else abs(g - n) <= 0.03 * n


def test_daily_distance_quantiles(spark):
    base = data_dir("odd")
    got = P.approx_daily_distance_quantiles(spark, base).toPandas()
    daily = duck(base).execute("WITH " + CURRENT_RECORDS_CTE + " SELECT * FROM dd").df()
    groups = {d.date(): g.distance.to_numpy() for d, g in daily.groupby("local_date")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[r.local_date]
        assert r.subject_count == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(vals, v, q, len(vals))


def test_distinct_records_by_month(spark):
    base = data_dir("odd")
    got = P.approx_distinct_records_by_month(spark, base).toPandas()
    exact = duck(base).execute(" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, date_trunc('month', {Q.ms_date(c)}) AS month, count(*) AS rc, "
        f"count(DISTINCT uuid) AS dr FROM {t} WHERE {c} IS NOT NULL GROUP BY ALL"
        for t, c in (("weight_records", "local_date_time"),
                     ("distance_records", "local_date_time_start_time"),
                     ("steps_records", "local_date_time_start_time")))).df()
    assert len(got) == len(exact)
    e = {(r.table_name, r.month.date()): (r.rc, r.dr) for r in exact.itertuples()}
    for r in got.itertuples():
        rc, dr = e[(r.table_name, r.month)]
        assert r.row_count == rc and abs(r.distinct_records - dr) <= 0.02 * dr


def test_pace_percentiles(spark):
    base = data_dir("odd")
    got = P.approx_pace_percentiles(spark, base).toPandas()
    runs = duck(base).execute("WITH " + Q.RUNS + """
        SELECT date_trunc('month', local_date) AS m, minutes / miles AS pace FROM runs
        WHERE miles > 0 AND minutes IS NOT NULL""").df()
    groups = {m.date(): g.pace.to_numpy() for m, g in runs.groupby("m")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[r.month]
        assert r.run_count == len(vals)
        assert _within_rank(vals, r.p50_pace, 0.5, len(vals))
        assert _within_rank(vals, r.p90_pace, 0.9, len(vals))
        assert not math.isnan(r.p50_pace)
