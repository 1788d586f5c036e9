"""Per-person training summaries over runs, daily weight and daily distance.

Runs are the latest fetch of each activity with type exactly ``Run`` and a
parseable local start. All per-person windows here run on daily (or weekly,
monthly) rows, so their partitions are bounded by calendar span.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions import GRAMS_TO_POUNDS, METERS_TO_MILES
from paceline.operators import activities as A
from paceline.operators import daily as D
from paceline.operators.calendar import dense_range, month_start, week_start
from paceline.operators.smoothing import smooth_per_key
from paceline.operators.windows import top_n_per_key
from paceline.plans import sqlparts as _Q
from paceline.plans.daily import CURRENT_RECORDS_CTE as _CR
from paceline.session import materialize
from paceline.sources import tables

K = ["subject_id", "local_date"]


def runs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetch of every run with a parseable local start, with miles, minutes and pace."""
    return A.current_runs(tables.activities(spark, base_dir))


def _paced_totals():
    """Total minutes over total miles, over runs with both values and positive miles."""
    ok = (F.col("distance_miles") > 0) & F.col("moving_time_minutes").isNotNull()
    minutes = F.sum(F.when(ok, F.col("moving_time_minutes")))
    miles = F.sum(F.when(ok, F.col("distance_miles")))
    return minutes / miles


def weekly_training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and Monday-started week: runs, run miles and minutes, phone miles, weight."""
    wk = ["subject_id", "week_start"]
    runs = runs_table(spark, base_dir).withColumn("week_start", week_start(F.col("local_date")))
    run_w = runs.groupBy(*wk).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("distance_miles").alias("run_miles"),
        F.sum("moving_time_minutes").alias("run_minutes"),
    )
    dist_w = (D.daily_distance(tables.distance_records(spark, base_dir))
              .withColumn("week_start", week_start(F.col("local_date")))
              .groupBy(*wk).agg(F.sum("distance").alias("hc_m")))
    weight_w = (D.daily_weight(tables.weight_records(spark, base_dir))
                .withColumn("week_start", week_start(F.col("local_date")))
                .groupBy(*wk).agg(F.avg("weight").alias("mean_w"),
                                  F.count("weight").alias("weight_days")))
    j = run_w.join(dist_w, wk, "full").join(weight_w, wk, "full")
    return j.select(
        *wk,
        F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"),
        F.coalesce("run_miles", F.lit(0.0)).alias("run_miles"),
        F.coalesce("run_minutes", F.lit(0.0)).alias("run_minutes"),
        F.coalesce(F.col("hc_m") * METERS_TO_MILES, F.lit(0.0)).alias("hc_miles"),
        (F.col("mean_w") * GRAMS_TO_POUNDS).alias("mean_weight_lbs"),
        F.coalesce("weight_days", F.lit(0)).cast("bigint").alias("weight_days"),
    )


def weekly_steps_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and Monday week: total steps, days with steps, mean daily steps, run miles.

    One row per person and week with any step record or run; the mean is over
    the days that have step records.
    """
    wk = ["subject_id", "week_start"]
    steps = (D.daily_steps(tables.steps_records(spark, base_dir))
             .withColumn("week_start", week_start(F.col("local_date")))
             .groupBy(*wk).agg(F.sum("steps").alias("total_steps"),
                               F.count(F.lit(1)).alias("step_days")))
    runs = (runs_table(spark, base_dir).withColumn("week_start", week_start(F.col("local_date")))
            .groupBy(*wk).agg(F.sum("distance_miles").alias("miles")))
    return steps.join(runs, wk, "full").select(
        *wk,
        F.coalesce("total_steps", F.lit(0)).cast("bigint").alias("total_steps"),
        F.coalesce("step_days", F.lit(0)).cast("bigint").alias("step_days"),
        (F.col("total_steps") / F.col("step_days")).alias("mean_daily_steps"),
        F.coalesce("miles", F.lit(0.0)).alias("run_miles"),
    )


def monthly_training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and month: runs, miles, longest run, mean pace, first and last daily weight."""
    mk = ["subject_id", "month"]
    runs = runs_table(spark, base_dir).withColumn("month", month_start(F.col("local_date")))
    run_m = runs.groupBy(*mk).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("run_miles"),
        F.max("distance_miles").alias("longest_run_miles"),
        _paced_totals().alias("mean_minutes_per_mile"),
    )
    weights = (D.daily_weight(tables.weight_records(spark, base_dir))
               .where(F.col("weight").isNotNull())
               .withColumn("month", month_start(F.col("local_date"))))
    weight_m = weights.groupBy(*mk).agg(
        (F.min_by("weight", "local_date") * GRAMS_TO_POUNDS).alias("first_weight_lbs"),
        (F.max_by("weight", "local_date") * GRAMS_TO_POUNDS).alias("last_weight_lbs"),
    )
    return run_m.join(weight_m, mk, "full").select(
        *mk,
        F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"),
        F.coalesce("run_miles", F.lit(0.0)).alias("run_miles"),
        "longest_run_miles", "mean_minutes_per_mile", "first_weight_lbs", "last_weight_lbs",
    )


def calendar_7day_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance over each date with records and the six calendar days before it."""
    daily = D.daily_distance(tables.distance_records(spark, base_dir))
    day_no = F.datediff(F.col("local_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("subject_id").orderBy(day_no).rangeBetween(-6, 0)
    total = F.sum("distance").over(w)
    return daily.select(
        *K,
        total.alias("distance_7day"),
        (total * METERS_TO_MILES).alias("distance_7day_miles"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"),
    )


def lifetime_run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career running totals per person."""
    return runs_table(spark, base_dir).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("distance_miles").alias("total_miles"),
        F.sum("moving_time_minutes").alias("total_minutes"),
        _paced_totals().alias("overall_minutes_per_mile"),
        F.min("local_date").alias("first_run_date"),
        F.max("local_date").alias("last_run_date"),
        F.count(F.when(F.col("distance") == 0, 1)).alias("zero_distance_runs"),
    )


def top_runs_by_distance(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each person's ``n`` longest runs (ties: smaller activity id first).

    The per-person limit is applied partially before the shuffle.
    """
    runs = runs_table(spark, base_dir).where(F.col("distance").isNotNull())
    top = top_n_per_key(runs, n, [F.col("distance").desc(), F.col("activity_id").asc()],
                        rank_col="rank")
    return top.select("subject_id", F.col("rank").cast("int").alias("rank"), "activity_id",
                      "local_date", "distance_miles", "minutes_per_mile")


def run_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every streak of consecutive calendar days with a run, flagging each person's longest."""
    per_day = runs_table(spark, base_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("runs"))
    order = Window.partitionBy("subject_id").orderBy("local_date")
    islands = per_day.withColumn(
        "_island", F.date_sub(F.col("local_date"), F.row_number().over(order).cast("int"))
    )
    streaks = islands.groupBy("subject_id", "_island").agg(
        F.min("local_date").alias("start_date"), F.max("local_date").alias("end_date"),
        F.sum("runs").alias("run_count"),
    ).withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    best = Window.partitionBy("subject_id").orderBy(F.col("days").desc(), F.col("start_date"))
    return streaks.select(
        "subject_id", "start_date", "end_date", "days", F.col("run_count").cast("bigint"),
        (F.row_number().over(best) == 1).alias("is_longest"),
    )


def subject_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: which sources have data, over which dates and how many days each covers."""
    weights = D.current_weights(tables.weight_records(spark, base_dir))
    dists = D.current_interval_values(tables.distance_records(spark, base_dir), "distance")
    acts = A.current_activities(tables.activities(spark, base_dir)).where(
        F.col("local_date").isNotNull())

    def span(df, name):
        days = df.select(*K).distinct()
        return days.groupBy("subject_id").agg(
            F.min("local_date").alias(f"first_{name}_date"),
            F.max("local_date").alias(f"last_{name}_date"),
            F.count(F.lit(1)).alias(f"{name}_days"),
        )

    ids = tables.subjects(spark, base_dir).select("subject_id", F.lit(True).alias("known"))
    for name in ("weight_records", "distance_records", "activities"):
        ids = ids.unionByName(tables.read_table(spark, base_dir, name).select(
            "subject_id", F.lit(False).alias("known")))
    ids = ids.groupBy("subject_id").agg(F.max("known").alias("known"))
    out = (ids.join(span(weights, "weight"), "subject_id", "left")
           .join(span(dists, "distance"), "subject_id", "left")
           .join(span(acts, "activity"), "subject_id", "left"))
    return out.select(
        "subject_id", "known",
        "first_weight_date", "last_weight_date",
        F.coalesce("weight_days", F.lit(0)).alias("weight_days"),
        "first_distance_date", "last_distance_date",
        F.coalesce("distance_days", F.lit(0)).alias("distance_days"),
        "first_activity_date", "last_activity_date",
        F.coalesce("activity_days", F.lit(0)).alias("activity_days"),
    )


def distance_source_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone-recorded miles against the day's run miles, per person and date."""
    hc = D.daily_distance(tables.distance_records(spark, base_dir)).select(
        *K, (F.col("distance") * METERS_TO_MILES).alias("hc_miles"))
    runs = runs_table(spark, base_dir).groupBy(*K).agg(
        F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("run_miles"),
        F.count(F.lit(1)).alias("run_count"),
    )
    return hc.join(runs, K, "full").select(
        *K, "hc_miles", "run_miles", (F.col("hc_miles") - F.col("run_miles")).alias("difference"),
        F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"),
    )


def activity_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, month and activity type: count, metres and moving hours."""
    acts = A.current_activities(tables.activities(spark, base_dir)).where(
        F.col("local_date").isNotNull())
    return acts.groupBy("subject_id", month_start(F.col("local_date")).alias("month"), "type").agg(
        F.count(F.lit(1)).alias("activity_count"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_m"),
        F.coalesce(F.sum("moving_time") / 3600.0, F.lit(0.0)).alias("moving_hours"),
    )


def multi_run_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates with two or more runs, their combined miles and first and last run."""
    runs = runs_table(spark, base_dir)
    order = F.struct(F.col("local_start"), F.col("activity_id"))
    return runs.groupBy(*K).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("distance_miles").alias("total_miles"),
        F.min(order).alias("_first"), F.max(order).alias("_last"),
    ).where(F.col("run_count") >= 2).select(
        *K, "run_count", "total_miles",
        F.col("_first.activity_id").alias("first_activity_id"),
        F.col("_last.activity_id").alias("last_activity_id"),
    )


def weekly_mileage_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run miles per calendar week (empty weeks included) and the change on the week before."""
    runs = runs_table(spark, base_dir).withColumn("week_start", week_start(F.col("local_date")))
    weekly = materialize(
        runs.groupBy("subject_id", "week_start").agg(F.sum("distance_miles").alias("miles")))
    bounds = weekly.groupBy("subject_id").agg(F.min("week_start").alias("lo"),
                                              F.max("week_start").alias("hi"))
    weeks = dense_range(bounds, "lo", "hi", 7, "week_start")
    filled = weeks.join(weekly, ["subject_id", "week_start"], "left").withColumn(
        "run_miles", F.coalesce("miles", F.lit(0.0)))
    prev = F.lag("run_miles").over(Window.partitionBy("subject_id").orderBy("week_start"))
    return filled.withColumn("prev_miles", prev).select(
        "subject_id", "week_start", "run_miles", "prev_miles",
        F.when(F.col("prev_miles") != 0, F.col("run_miles") / F.col("prev_miles"))
        .alias("change_ratio"),
    )


def interpolated_daily_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """A weight for every day between a person's first and last reading, filled linearly."""
    following = Window.partitionBy("subject_id").orderBy("local_date")
    measured = D.daily_weight(tables.weight_records(spark, base_dir)).where(
        F.col("weight").isNotNull()).select(
        "subject_id", F.col("local_date").alias("d0"), F.col("weight").alias("w0"),
        F.lead("local_date").over(following).alias("d1"), F.lead("weight").over(following).alias("w1"))
    # Each reading brings the days up to the next one.
    last_day = F.coalesce(F.date_sub("d1", 1), F.col("d0"))
    days = measured.withColumn("local_date", F.explode(F.sequence("d0", last_day)))
    read = F.col("local_date") == F.col("d0")
    share = F.datediff("local_date", "d0") / F.datediff("d1", "d0")
    w = F.when(read, F.col("w0")).otherwise(F.col("w0") + (F.col("w1") - F.col("w0")) * share)
    return days.select(*K, w.alias("weight"), (w * GRAMS_TO_POUNDS).alias("weight_lbs"),
                       read.alias("measured"))


TREND_ALPHA = 0.1


def weight_trend_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially smoothed weight over each person's dates with a daily mean weight."""
    daily = D.daily_weight(tables.weight_records(spark, base_dir)).where(
        F.col("weight").isNotNull()).select(*K, "weight")
    out = smooth_per_key(daily, "subject_id", "local_date", "weight",
                         {"trend": (TREND_ALPHA, None)},
                         "subject_id long, local_date date, weight double, trend double")
    return out.withColumn("trend_lbs", F.col("trend") * GRAMS_TO_POUNDS)


ACUTE_ALPHA = 1 - math.exp(-1 / 7)
CHRONIC_ALPHA = 1 - math.exp(-1 / 42)


def training_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acute (7-day) and chronic (42-day) exponentially weighted daily run miles."""
    runs = runs_table(spark, base_dir)
    load = materialize(
        runs.groupBy(*K).agg(F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("load")))
    bounds = load.groupBy("subject_id").agg(F.min("local_date").alias("lo"),
                                            F.max("local_date").alias("hi"))
    days = dense_range(bounds, "lo", "hi", 1, "local_date").join(load, K, "left").select(
        *K, F.coalesce("load", F.lit(0.0)).alias("load_miles"))
    out = smooth_per_key(days, "subject_id", "local_date", "load_miles",
                         {"acute": (ACUTE_ALPHA, 0.0), "chronic": (CHRONIC_ALPHA, 0.0)},
                         "subject_id long, local_date date, load_miles double, acute double, "
                         "chronic double")
    return out.withColumn("balance", F.col("chronic") - F.col("acute"))


# Expected-result SQL (DuckDB dialect) for the summaries; the tests compare each job with it.

_RUNS = "WITH " + _Q.RUNS + ", " + _CR
_OKPACE = ("sum(minutes) FILTER (WHERE miles > 0 AND minutes IS NOT NULL) / "
           "sum(miles) FILTER (WHERE miles > 0 AND minutes IS NOT NULL)")

WEEKLY_TRAINING_SUMMARY_SQL = _RUNS + """,
rw AS (SELECT subject_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start,
              count(*) AS run_count, sum(miles) AS run_miles, sum(minutes) AS run_minutes
       FROM runs GROUP BY ALL),
hw AS (SELECT subject_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start,
              sum(distance) AS hc_m FROM dd GROUP BY ALL),
ww AS (SELECT subject_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start,
              avg(weight) AS mean_w, count(weight) AS weight_days FROM dw GROUP BY ALL),
keys AS (SELECT subject_id, week_start FROM rw UNION SELECT subject_id, week_start FROM hw
         UNION SELECT subject_id, week_start FROM ww)
SELECT k.subject_id, k.week_start, coalesce(run_count, 0) AS run_count,
       coalesce(run_miles, 0e0) AS run_miles, coalesce(run_minutes, 0e0) AS run_minutes,
       coalesce(hc_m * 0.000621371e0, 0e0) AS hc_miles, mean_w * 0.00220462e0 AS mean_weight_lbs,
       coalesce(weight_days, 0) AS weight_days
FROM keys k LEFT JOIN rw USING (subject_id, week_start) LEFT JOIN hw USING (subject_id, week_start)
     LEFT JOIN ww USING (subject_id, week_start)
"""

MONTHLY_TRAINING_SUMMARY_SQL = _RUNS + f""",
rm AS (SELECT subject_id, date_trunc('month', local_date)::DATE AS month, count(*) AS run_count,
              coalesce(sum(miles), 0e0) AS run_miles, max(miles) AS longest_run_miles,
              {_OKPACE} AS mean_minutes_per_mile
       FROM runs GROUP BY ALL),
wm AS (SELECT subject_id, date_trunc('month', local_date)::DATE AS month,
              arg_min(weight, local_date) * 0.00220462e0 AS first_weight_lbs,
              arg_max(weight, local_date) * 0.00220462e0 AS last_weight_lbs
       FROM dw WHERE weight IS NOT NULL GROUP BY ALL)
SELECT coalesce(rm.subject_id, wm.subject_id) AS subject_id, coalesce(rm.month, wm.month) AS month,
       coalesce(run_count, 0) AS run_count, coalesce(run_miles, 0e0) AS run_miles,
       longest_run_miles, mean_minutes_per_mile, first_weight_lbs, last_weight_lbs
FROM rm FULL OUTER JOIN wm ON rm.subject_id = wm.subject_id AND rm.month = wm.month
"""

CALENDAR_7DAY_DISTANCE_SQL = "WITH " + _CR + """
SELECT subject_id, local_date, sum(distance) OVER w AS distance_7day,
       sum(distance) OVER w * 0.000621371e0 AS distance_7day_miles,
       CAST(count(*) OVER w AS INTEGER) AS days_with_data
FROM dd WINDOW w AS (PARTITION BY subject_id ORDER BY local_date
                     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LIFETIME_RUN_TOTALS_SQL = _RUNS + f"""
SELECT subject_id, count(*) AS run_count, sum(miles) AS total_miles, sum(minutes) AS total_minutes,
       {_OKPACE} AS overall_minutes_per_mile, min(local_date) AS first_run_date,
       max(local_date) AS last_run_date, count(*) FILTER (WHERE distance = 0) AS zero_distance_runs
FROM runs GROUP BY subject_id
"""

TOP_RUNS_BY_DISTANCE_SQL = _RUNS + f"""
SELECT subject_id, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY distance DESC, activity_id) AS INTEGER) AS rank,
       activity_id, local_date, miles AS distance_miles, {_Q.PACE} AS minutes_per_mile
FROM runs WHERE distance IS NOT NULL
QUALIFY rank <= 3
"""

RUN_STREAKS_SQL = _RUNS + """,
pd AS (SELECT subject_id, local_date, count(*) AS runs FROM runs GROUP BY ALL),
isl AS (SELECT *, local_date - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY local_date) AS INTEGER) AS g FROM pd),
st AS (SELECT subject_id, min(local_date) AS start_date, max(local_date) AS end_date,
              CAST(max(local_date) - min(local_date) + 1 AS INTEGER) AS days, sum(runs)::BIGINT AS run_count
       FROM isl GROUP BY subject_id, g)
SELECT subject_id, start_date, end_date, days, run_count,
       row_number() OVER (PARTITION BY subject_id ORDER BY days DESC, start_date) = 1 AS is_longest
FROM st
"""

SUBJECT_COVERAGE_SQL = "WITH " + _Q.CURRENT_ACTIVITIES + ", " + _CR + """,
ids AS (SELECT subject_id, bool_or(known) AS known FROM (
          SELECT subject_id, true AS known FROM subjects
          UNION ALL SELECT subject_id, false FROM weight_records
          UNION ALL SELECT subject_id, false FROM distance_records
          UNION ALL SELECT subject_id, false FROM activities) GROUP BY subject_id),
wd AS (SELECT subject_id, min(d) AS first_weight_date, max(d) AS last_weight_date, count(DISTINCT d) AS weight_days
       FROM (SELECT subject_id, DATE '1970-01-01' + CAST(floor(local_date_time / 86400000) AS INTEGER) AS d
             FROM cw WHERE local_date_time IS NOT NULL) GROUP BY subject_id),
xd AS (SELECT subject_id, min(d) AS first_distance_date, max(d) AS last_distance_date, count(DISTINCT d) AS distance_days
       FROM (SELECT subject_id, DATE '1970-01-01' + CAST(floor(local_date_time_start_time / 86400000) AS INTEGER) AS d
             FROM cd WHERE local_date_time_start_time IS NOT NULL) GROUP BY subject_id),
ad AS (SELECT subject_id, min(d) AS first_activity_date, max(d) AS last_activity_date, count(DISTINCT d) AS activity_days
       FROM (SELECT subject_id, CAST(local_start AS DATE) AS d FROM ca WHERE local_start IS NOT NULL) GROUP BY subject_id)
SELECT ids.subject_id, known, first_weight_date, last_weight_date, coalesce(weight_days, 0) AS weight_days,
       first_distance_date, last_distance_date, coalesce(distance_days, 0) AS distance_days,
       first_activity_date, last_activity_date, coalesce(activity_days, 0) AS activity_days
FROM ids LEFT JOIN wd USING (subject_id) LEFT JOIN xd USING (subject_id) LEFT JOIN ad USING (subject_id)
"""

DISTANCE_SOURCE_RECONCILIATION_SQL = _RUNS + """,
r AS (SELECT subject_id, local_date, coalesce(sum(miles), 0e0) AS run_miles, count(*) AS run_count
      FROM runs GROUP BY ALL),
h AS (SELECT subject_id, local_date, distance * 0.000621371e0 AS hc_miles FROM dd)
SELECT coalesce(h.subject_id, r.subject_id) AS subject_id, coalesce(h.local_date, r.local_date) AS local_date,
       hc_miles, run_miles, hc_miles - run_miles AS difference, coalesce(run_count, 0) AS run_count
FROM h FULL OUTER JOIN r ON h.subject_id = r.subject_id AND h.local_date = r.local_date
"""

ACTIVITY_TYPE_MIX_SQL = "WITH " + _Q.CURRENT_ACTIVITIES + """
SELECT subject_id, date_trunc('month', CAST(local_start AS DATE))::DATE AS month, type,
       count(*) AS activity_count, coalesce(sum(distance), 0e0) AS distance_m,
       coalesce(sum(moving_time) / 3600e0, 0e0) AS moving_hours
FROM ca WHERE local_start IS NOT NULL GROUP BY ALL
"""

MULTI_RUN_DAYS_SQL = _RUNS + """
SELECT subject_id, local_date, count(*) AS run_count, sum(miles) AS total_miles,
       arg_min(activity_id, (local_start, activity_id)) AS first_activity_id,
       arg_max(activity_id, (local_start, activity_id)) AS last_activity_id
FROM runs GROUP BY ALL HAVING count(*) >= 2
"""

WEEKLY_MILEAGE_CHANGE_SQL = _RUNS + """,
wk AS (SELECT subject_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start, sum(miles) AS miles
       FROM runs GROUP BY ALL),
b AS (SELECT subject_id, min(week_start) AS lo, max(week_start) AS hi FROM wk GROUP BY subject_id),
allw AS (SELECT subject_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAYS)) AS DATE) AS week_start FROM b),
f AS (SELECT allw.subject_id, allw.week_start, coalesce(miles, 0e0) AS run_miles
      FROM allw LEFT JOIN wk USING (subject_id, week_start)),
l AS (SELECT *, lag(run_miles) OVER (PARTITION BY subject_id ORDER BY week_start) AS prev_miles FROM f)
SELECT subject_id, week_start, run_miles, prev_miles,
       CASE WHEN prev_miles <> 0 THEN run_miles / prev_miles END AS change_ratio FROM l
"""

INTERPOLATED_DAILY_WEIGHT_SQL = "WITH " + _CR + """,
m AS (SELECT subject_id, local_date, weight FROM dw WHERE weight IS NOT NULL),
b AS (SELECT subject_id, min(local_date) AS lo, max(local_date) AS hi FROM m GROUP BY subject_id),
days AS (SELECT subject_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS local_date FROM b),
j AS (SELECT days.subject_id, days.local_date, m.weight,
             CASE WHEN m.weight IS NOT NULL THEN days.local_date END AS md FROM days LEFT JOIN m USING (subject_id, local_date)),
f AS (SELECT *,
        last_value(weight IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY local_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w0,
        last_value(md IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY local_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d0,
        first_value(weight IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY local_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS w1,
        first_value(md IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY local_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS d1
      FROM j),
o AS (SELECT subject_id, local_date,
             CASE WHEN weight IS NOT NULL THEN weight
                  ELSE w0 + (w1 - w0) * CAST(local_date - d0 AS DOUBLE) / CAST(d1 - d0 AS DOUBLE) END AS weight,
             weight IS NOT NULL AS measured FROM f)
SELECT subject_id, local_date, weight, weight * 0.00220462e0 AS weight_lbs, measured FROM o
"""

WEIGHT_TREND_SMOOTHING_SQL = "WITH RECURSIVE " + _CR + f""",
d AS (SELECT subject_id, local_date, weight,
             row_number() OVER (PARTITION BY subject_id ORDER BY local_date) AS rn
      FROM dw WHERE weight IS NOT NULL),
t AS (SELECT subject_id, rn, local_date, weight, weight AS trend FROM d WHERE rn = 1
      UNION ALL
      SELECT d.subject_id, d.rn, d.local_date, d.weight, t.trend + {TREND_ALPHA}e0 * (d.weight - t.trend)
      FROM t JOIN d ON d.subject_id = t.subject_id AND d.rn = t.rn + 1)
SELECT subject_id, local_date, weight, trend, trend * 0.00220462e0 AS trend_lbs FROM t
"""

TRAINING_LOAD_SQL = "WITH RECURSIVE " + _Q.RUNS + f""",
l AS (SELECT subject_id, local_date, coalesce(sum(miles), 0e0) AS load FROM runs GROUP BY ALL),
b AS (SELECT subject_id, min(local_date) AS lo, max(local_date) AS hi FROM l GROUP BY subject_id),
days AS (SELECT subject_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS local_date FROM b),
d AS (SELECT days.subject_id, days.local_date, coalesce(l.load, 0e0) AS load_miles,
             row_number() OVER (PARTITION BY days.subject_id ORDER BY days.local_date) AS rn
      FROM days LEFT JOIN l USING (subject_id, local_date)),
t AS (SELECT subject_id, rn, local_date, load_miles,
             {ACUTE_ALPHA!r}e0 * load_miles AS acute, {CHRONIC_ALPHA!r}e0 * load_miles AS chronic
      FROM d WHERE rn = 1
      UNION ALL
      SELECT d.subject_id, d.rn, d.local_date, d.load_miles,
             t.acute + {ACUTE_ALPHA!r}e0 * (d.load_miles - t.acute),
             t.chronic + {CHRONIC_ALPHA!r}e0 * (d.load_miles - t.chronic)
      FROM t JOIN d ON d.subject_id = t.subject_id AND d.rn = t.rn + 1)
SELECT subject_id, local_date, load_miles, acute, chronic, chronic - acute AS balance FROM t
"""

WEEKLY_STEPS_SUMMARY_SQL = "WITH " + _Q.RUNS + """,
cs AS (SELECT * FROM steps_records
       QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1),
ds AS (SELECT subject_id, DATE '1970-01-01' + CAST(floor(local_date_time_start_time / 86400000) AS INTEGER) AS d,
              coalesce(sum("count"), 0) AS steps
       FROM cs WHERE local_date_time_start_time IS NOT NULL GROUP BY ALL),
sw AS (SELECT subject_id, CAST(date_trunc('week', d) AS DATE) AS week_start, sum(steps) AS total_steps,
              count(*) AS step_days FROM ds GROUP BY ALL),
rw AS (SELECT subject_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start, sum(miles) AS miles
       FROM runs GROUP BY ALL)
SELECT coalesce(sw.subject_id, rw.subject_id) AS subject_id, coalesce(sw.week_start, rw.week_start) AS week_start,
       CAST(coalesce(total_steps, 0) AS BIGINT) AS total_steps, coalesce(step_days, 0) AS step_days,
       total_steps / step_days AS mean_daily_steps, coalesce(miles, 0e0) AS run_miles
FROM sw FULL OUTER JOIN rw ON sw.subject_id = rw.subject_id AND sw.week_start = rw.week_start
"""


LEVEL_COLUMNS = ("subject_id", "month", "type")


def activity_totals_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity totals for every combination of person, month and type, from single people up to everyone.

    ``level`` names the columns that a row is about; the others are NULL there.
    An activity without a readable start has no month and still counts. All
    levels come from one pass over totals per person, month and type, so a
    heavy person costs no more than anyone else.
    """
    finest = (A.current_activities(tables.activities(spark, base_dir))
              .groupBy("subject_id", month_start(F.col("local_date")).alias("month"), "type")
              .agg(F.count("*").alias("activities"), F.sum("distance").alias("distance"), F.sum("moving_time").alias("seconds"))
              .withColumn("person", F.col("subject_id")))
    names = [F.when(F.grouping(name) == 0, name) for name in LEVEL_COLUMNS]
    return finest.cube(*LEVEL_COLUMNS).agg(
        F.concat_ws("+", *names).alias("level"), F.sum("activities").alias("activity_count"),
        F.count_distinct("person").alias("person_count"), F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_m"),
        F.coalesce(F.sum("seconds") / 3600, F.lit(0.0)).alias("moving_hours"),
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *LEVEL_COLUMNS,
             "activity_count", "person_count", "distance_m", "moving_hours")


def activity_totals_by_level_sql() -> str:
    """Reference result (DuckDB dialect): one GROUP BY for each level."""
    def level(columns: list[str]) -> str:
        shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in LEVEL_COLUMNS)
        return f"""
SELECT '{"+".join(columns) or "all"}' AS level, {shown}, count(*) AS activity_count, count(DISTINCT person) AS person_count,
       coalesce(sum(distance), 0e0) AS distance_m, coalesce(sum(moving_time) / 3600e0, 0e0) AS moving_hours
FROM m {"GROUP BY " + ", ".join(columns) if columns else ""}"""

    levels = [[c for i, c in enumerate(LEVEL_COLUMNS) if bits >> i & 1] for bits in range(8)]
    return "WITH " + _Q.CURRENT_ACTIVITIES + f""",
m AS (SELECT subject_id, subject_id AS person, CAST(date_trunc('month', local_start) AS DATE) AS month, type, distance, moving_time FROM ca)
""" + " UNION ALL ".join(map(level, levels))
