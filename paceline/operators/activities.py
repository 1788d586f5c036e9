"""Activity operators: parse fetched copies, bound by date, keep the latest N, run metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions import (
    meters_to_run_miles, nan_to_null, pace, parse_utc_instant, parse_wall_clock, seconds_to_minutes,
)
from paceline.operators.versions import latest_fetch
from paceline.operators.windows import top_n_per_key

RUN_TYPE = "Run"


def with_local_start(activities: DataFrame) -> DataFrame:
    """Add ``local_start`` (wall clock) and ``local_date``; normalise NaN distance to NULL."""
    return activities.withColumns({
        "local_start": parse_wall_clock(F.col("start_date_local")),
        "distance": nan_to_null(F.col("distance")),
    }).withColumn("local_date", F.col("local_start").cast("date"))


def parse_activities(activities: DataFrame) -> DataFrame:
    """Typed view of every fetched copy: UTC start, local start and local date."""
    return with_local_start(activities).select(
        "activity_id", "subject_id", "type",
        parse_utc_instant(F.col("start_date")).alias("start_utc"),
        "local_start", "local_date", "distance", "moving_time", "elapsed_time", "fetched_at",
    )


def current_activities(activities: DataFrame) -> DataFrame:
    """Latest fetch per activity with parsed local start (NULL when unparseable)."""
    cols = ["activity_id", "subject_id", "type", "start_date", "start_date_local", "distance",
            "moving_time", "elapsed_time", "total_elevation_gain", "average_speed", "max_speed",
            "average_heartrate", "fetched_at"]
    return with_local_start(latest_fetch(activities, cols))


def current_runs(activities: DataFrame) -> DataFrame:
    """Latest fetch of every run (type exactly ``Run``) with a parseable local start."""
    return with_run_metrics(runs_only(current_activities(activities)).where(
        F.col("local_start").isNotNull()))


def day_after(as_of: str | dt.date | None) -> Column:
    """Exclusive upper bound: midnight after ``as_of``, or after today's date when None."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.date_add(day, 1).cast("timestamp_ntz")


def activities_before(acts: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """Activities whose local start lies before midnight after ``as_of``."""
    return acts.where(F.col("local_start") < day_after(as_of))


def latest_n(acts: DataFrame, n: int, rank_col: str | None = None) -> DataFrame:
    """Each person's ``n`` most recent activities of any type (ties: larger id first)."""
    return top_n_per_key(
        acts, n, [F.col("local_start").desc(), F.col("activity_id").desc()], rank_col=rank_col
    )


def runs_only(acts: DataFrame) -> DataFrame:
    """Activities whose type is exactly ``Run`` (case-sensitive; other run-like types excluded)."""
    return acts.where(F.col("type") == RUN_TYPE)


def with_run_metrics(runs: DataFrame) -> DataFrame:
    """Add ``distance_miles``, ``moving_time_minutes`` and ``minutes_per_mile``."""
    miles = meters_to_run_miles(F.col("distance"))
    minutes = seconds_to_minutes(F.col("moving_time").cast("double"))
    return runs.withColumns({
        "distance_miles": miles,
        "moving_time_minutes": minutes,
        "minutes_per_mile": pace(minutes, miles),
    })


def run_metrics(activities: DataFrame, as_of: str | dt.date | None, limit: int = 14) -> DataFrame:
    """Runs among each person's ``limit`` most recent activities before ``as_of``.

    The limit counts activities of every type and is applied before the run
    filter, so fewer than ``limit`` runs may remain.
    """
    acts = current_activities(activities).where(F.col("local_start").isNotNull())
    recent = latest_n(activities_before(acts, as_of), limit)
    runs = with_run_metrics(runs_only(recent))
    return runs.select("subject_id", "local_date", "activity_id", "distance_miles",
                       "moving_time_minutes", "minutes_per_mile")
