"""Shared fragments of the expected-result SQL (DuckDB dialect) used to test the jobs."""

from __future__ import annotations

ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?$'"


def wall_clock(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {ISO}) "
            f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END")


def utc_instant(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {ISO}) THEN TRY_CAST({col} AS TIMESTAMPTZ) END"


def ms_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER))"


def ms_ts(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000)"


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def as_of_bound(as_of) -> str:
    day = "current_date" if as_of is None else f"DATE '{as_of}'"
    return f"CAST({day} + 1 AS TIMESTAMP)"


CURRENT_ACTIVITIES = f"""
ca AS (SELECT * REPLACE ({nan_null('distance')} AS distance),
              {wall_clock('start_date_local')} AS local_start
       FROM activities
       QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1)
"""

RUNS = CURRENT_ACTIVITIES + """,
runs AS (SELECT *, CAST(local_start AS DATE) AS local_date, distance / 1609.34e0 AS miles,
                moving_time / 60e0 AS minutes
         FROM ca WHERE type = 'Run' AND local_start IS NOT NULL)
"""

PACE = ("CASE WHEN miles > 0 THEN minutes / miles "
        "WHEN miles IS NOT NULL AND minutes IS NOT NULL THEN 0e0 END")


def run_metrics_cte(as_of, limit: int) -> str:
    return CURRENT_ACTIVITIES + f""",
recent AS (SELECT * FROM ca WHERE local_start IS NOT NULL AND local_start < {as_of_bound(as_of)}
           QUALIFY row_number() OVER (PARTITION BY subject_id
                                      ORDER BY local_start DESC, activity_id DESC) <= {limit}),
rm AS (SELECT subject_id, CAST(local_start AS DATE) AS local_date, activity_id,
              distance / 1609.34e0 AS miles, moving_time / 60e0 AS minutes
       FROM recent WHERE type = 'Run'),
run_metrics AS (SELECT subject_id, local_date, activity_id, miles AS distance_miles,
                       minutes AS moving_time_minutes, {PACE} AS minutes_per_mile FROM rm)
"""
