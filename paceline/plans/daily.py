"""Daily health series per person: weight, distance, steps and the daily stats table.

Shuffle layout of ``daily_stats`` (one job, three exchanges per input): the
current version per ``uuid`` (hash aggregate with partial ``max_by``), the
daily aggregate per (person, date) (partial aggregation first, so a person
with a tenth of all rows sends one row per date and map task), then one
exchange on ``subject_id`` for the seven-row window, which only sees daily
rows. The full outer join reuses the aggregate's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import daily as D
from paceline.operators.windows import last_n_rows
from paceline.sources import tables

DAILY_STATS_COLUMNS = [
    "subject_id", "local_date", "weight", "distance", "weight_lbs", "distance_miles",
    "distance_miles_7d_sum", "distance_km", "distance_km_7d_sum",
]


def daily_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weight (grams) and reading count per person and local date."""
    return D.daily_weight(tables.weight_records(spark, base_dir))


def daily_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metres per person and local start date; intervals are not split at midnight."""
    return D.daily_distance(tables.distance_records(spark, base_dir))


def daily_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step count per person and local start date."""
    return D.daily_steps(tables.steps_records(spark, base_dir))


def daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weight, distance, conversions and seven-row rolling sums for every person."""
    return D.daily_stats(
        tables.weight_records(spark, base_dir), tables.distance_records(spark, base_dir)
    ).select(*DAILY_STATS_COLUMNS)


def daily_stats_with_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stats with the day's step count; steps-only dates leave the rolling sums alone."""
    stats = daily_stats(spark, base_dir)
    steps = daily_steps(spark, base_dir)
    return stats.join(steps, D.K, "full").select(*DAILY_STATS_COLUMNS, "steps")


def recent_daily_stats(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """The last ``days`` daily-stats rows per person (rows, not calendar days).

    The rolling sums are computed over the full history first, so the kept
    rows still see the rows before them.
    """
    stats = daily_stats(spark, base_dir)
    return last_n_rows(stats, days, ["local_date"]).select(
        "subject_id", "local_date", "weight_lbs", "distance_miles", "distance_miles_7d_sum"
    )


def backfill_range(stats: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Daily-stats rows inside an inclusive date range."""
    return stats.where(
        F.col("local_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    )


# Expected-result SQL (DuckDB dialect) stating what the jobs above return; the tests
# compare each job with it on the sample tables.
CURRENT_RECORDS_CTE = """
cw AS (SELECT * FROM weight_records
       QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1),
cd AS (SELECT * FROM distance_records
       QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1),
dw AS (SELECT subject_id, DATE '1970-01-01' + CAST(floor(local_date_time / 86400000) AS INTEGER) AS local_date,
              avg(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS weight,
              count(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS reading_count
       FROM cw WHERE local_date_time IS NOT NULL GROUP BY ALL),
dd AS (SELECT subject_id,
              DATE '1970-01-01' + CAST(floor(local_date_time_start_time / 86400000) AS INTEGER) AS local_date,
              coalesce(sum(CASE WHEN isnan(distance) THEN NULL ELSE distance END), 0.0) AS distance
       FROM cd WHERE local_date_time_start_time IS NOT NULL GROUP BY ALL)
"""

DAILY_WEIGHT_SQL = "WITH " + CURRENT_RECORDS_CTE + " SELECT * FROM dw"

DAILY_DISTANCE_SQL = "WITH " + CURRENT_RECORDS_CTE + " SELECT * FROM dd"

DAILY_STEPS_SQL = """
WITH cs AS (SELECT * FROM steps_records
            QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1)
SELECT subject_id,
       DATE '1970-01-01' + CAST(floor(local_date_time_start_time / 86400000) AS INTEGER) AS local_date,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS steps
FROM cs WHERE local_date_time_start_time IS NOT NULL GROUP BY ALL
"""

DAILY_STATS_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
j AS (SELECT coalesce(dw.subject_id, dd.subject_id) AS subject_id,
             coalesce(dw.local_date, dd.local_date) AS local_date, dw.weight, dd.distance
      FROM dw FULL OUTER JOIN dd ON dw.subject_id = dd.subject_id AND dw.local_date = dd.local_date),
s AS (SELECT *, weight * 0.00220462e0 AS weight_lbs, distance * 0.000621371e0 AS distance_miles,
             distance / 1000e0 AS distance_km FROM j)
SELECT subject_id, local_date, weight, distance, weight_lbs, distance_miles,
       CASE WHEN count(distance_miles) OVER w = 7 THEN sum(distance_miles) OVER w END AS distance_miles_7d_sum,
       distance_km,
       CASE WHEN count(distance_km) OVER w = 7 THEN sum(distance_km) OVER w END AS distance_km_7d_sum
FROM s
WINDOW w AS (PARTITION BY subject_id ORDER BY local_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_STATS_WITH_STEPS_SQL = (
    "WITH st AS (" + DAILY_STATS_SQL + "), sp AS (" + DAILY_STEPS_SQL + """)
SELECT coalesce(st.subject_id, sp.subject_id) AS subject_id,
       coalesce(st.local_date, sp.local_date) AS local_date,
       weight, distance, weight_lbs, distance_miles, distance_miles_7d_sum, distance_km,
       distance_km_7d_sum, steps
FROM st FULL OUTER JOIN sp ON st.subject_id = sp.subject_id AND st.local_date = sp.local_date
""")


def recent_daily_stats_sql(days: int = 14) -> str:
    if days >= 0:
        keep = f"row_number() OVER (PARTITION BY subject_id ORDER BY local_date DESC) <= {days}"
    else:
        keep = f"row_number() OVER (PARTITION BY subject_id ORDER BY local_date) > {-days}"
    return ("WITH st AS (" + DAILY_STATS_SQL + ") SELECT subject_id, local_date, weight_lbs, "
            "distance_miles, distance_miles_7d_sum FROM st QUALIFY " + keep)
