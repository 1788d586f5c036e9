"""Body weight over time: beside each run, and split into lasting spells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions import grams_to_pounds, nan_to_null
from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.plans import sqlparts as Q
from paceline.plans.daily import CURRENT_RECORDS_CTE
from paceline.sources import tables

# Weights below this are kilograms that someone entered as grams.
KILOGRAMS_BELOW = 1000
SPELL_DAYS = 7
SPELL_COST = 30.0


def with_latest(rows: DataFrame, readings: DataFrame, columns: list[str]) -> DataFrame:
    """Each of ``rows`` with ``columns`` of the person's last reading on or before its date.

    Both tables have subject_id and local_date; no person has two readings on
    one date. One pass over their union in date order carries the last reading
    forward, so rows and readings are never paired. Rows without an earlier
    reading get NULLs.
    """
    reading = F.struct(*columns)
    kind = readings.select(reading.alias("_reading")).schema[0].dataType
    both = rows.withColumn("_reading", F.lit(None).cast(kind)).withColumn("_is_row", F.lit(True)).unionByName(
        readings.select("subject_id", "local_date", reading.alias("_reading"), F.lit(False).alias("_is_row")),
        allowMissingColumns=True)
    # A reading comes before the rows of its own date.
    so_far = Window.partitionBy("subject_id").orderBy("local_date", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumn("_last", F.last("_reading", ignorenulls=True).over(so_far))
    return last.where("_is_row").select(*rows.columns, *(F.col("_last")[c].alias(c) for c in columns))


def runs_with_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run with the person's last daily weight on or before its date, and that weight's age in days."""
    runs = A.current_runs(tables.activities(spark, base_dir)).select(
        "activity_id", "subject_id", "local_date", "distance_miles", "minutes_per_mile")
    weights = D.daily_weight(tables.weight_records(spark, base_dir)).where("weight is not null").select(
        "subject_id", "local_date", F.col("local_date").alias("weight_date"),
        grams_to_pounds(F.col("weight")).alias("weight_lbs"))
    return with_latest(runs, weights, ["weight_date", "weight_lbs"]).withColumn(
        "weight_age_days", F.date_diff("local_date", "weight_date"))


def spell_starts(values: np.ndarray, least: int = SPELL_DAYS, cost: float = SPELL_COST) -> list[int]:
    """Where each spell begins in the split of ``values`` that costs least.

    A split costs the squared distances from the mean of each spell, and
    ``cost`` for each spell. Spells have ``least`` values or more; too few for
    two make one. Of splits that cost the same, the one with the fewest spells counts.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    best, spells, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(min(least, n), n + 1):
        starts = np.arange(max(0, end - least) + 1)
        total = sums[end] - sums[starts]
        costs = best[starts] + squares[end] - squares[starts] - total ** 2 / (end - starts) + cost
        equal = np.flatnonzero(costs <= costs.min() + 1e-9)
        before[end] = equal[np.argmin(spells[equal])]
        best[end], spells[end] = costs[before[end]], spells[before[end]] + 1
    found = [int(before[n])]
    while found[-1]:
        found.append(int(before[found[-1]]))
    return found[::-1]


def weight_shifts(spark: SparkSession, base_dir: str, least_days: int = SPELL_DAYS, spell_cost: float = SPELL_COST) -> DataFrame:
    """Each person's weight history as lasting spells, with the shift from one to the next.

    Daily means are in pounds; weights entered in kilograms are mended first. A
    person's history has at most a row a day, so one task can hold it.
    """
    weight = nan_to_null(F.col("weight"))
    readings = tables.weight_records(spark, base_dir).withColumn(
        "weight", F.when(weight < KILOGRAMS_BELOW, weight * 1000).otherwise(weight))
    daily = D.daily_weight(readings).where("weight is not null").select(
        "subject_id", "local_date", grams_to_pounds(F.col("weight")).alias("weight_lbs"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("local_date")
        starts = spell_starts(days["weight_lbs"].to_numpy(), least_days, spell_cost)
        spell = np.zeros(len(days), int)
        spell[starts] = 1
        spells = days.groupby(np.cumsum(spell)).agg(
            subject_id=("subject_id", "first"), start_date=("local_date", "first"), end_date=("local_date", "last"),
            day_count=("local_date", "size"), mean_weight_lbs=("weight_lbs", "mean"))
        return spells.assign(shift_lbs=spells["mean_weight_lbs"].diff())

    return daily.groupBy("subject_id").applyInPandas(
        split, "subject_id long, start_date date, end_date date, day_count long, mean_weight_lbs double, shift_lbs double"
    ).withColumn("shift_lbs", nan_to_null(F.col("shift_lbs")))


RUNS_WITH_WEIGHT_SQL = "WITH " + CURRENT_RECORDS_CTE + ", " + Q.RUNS + f""",
w AS (SELECT subject_id, local_date AS weight_date, weight * 0.00220462e0 AS weight_lbs FROM dw WHERE weight IS NOT NULL)
SELECT r.activity_id, r.subject_id, r.local_date, r.miles AS distance_miles, {Q.PACE} AS minutes_per_mile,
       w.weight_date, w.weight_lbs, CAST(r.local_date - w.weight_date AS INTEGER) AS weight_age_days
FROM runs r ASOF LEFT JOIN w ON r.subject_id = w.subject_id AND r.local_date >= w.weight_date
"""
