"""Interval jobs over distance records and runs: sessions, proration and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions import decode_epoch_ms, meters_to_miles, nan_to_null, wall_clock_date
from paceline.operators import activities as A
from paceline.operators import intervals as I
from paceline.operators.versions import current_records, latest_fetch
from paceline.plans import sqlparts as Q
from paceline.session import materialize
from paceline.sources import tables


def _current_distance(spark, base_dir, columns) -> DataFrame:
    return current_records(tables.distance_records(spark, base_dir), ["uuid", *columns])


def distance_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each person's overlapping or touching distance intervals into sessions."""
    cur = _current_distance(spark, base_dir, [
        "subject_id", "local_date_time_start_time", "local_date_time_end_time", "distance",
        "data_origin"])
    iv = cur.where(
        F.col("local_date_time_start_time").isNotNull()
        & (F.col("local_date_time_end_time") > F.col("local_date_time_start_time"))
    ).select(
        "subject_id",
        F.col("local_date_time_start_time").alias("start"),
        F.col("local_date_time_end_time").alias("end"),
        nan_to_null(F.col("distance")).alias("value"),
        F.col("data_origin").alias("origin"),
    )
    s = I.sessions(iv)
    return s.select(
        "subject_id",
        decode_epoch_ms(F.col("session_start")).alias("session_start"),
        decode_epoch_ms(F.col("session_end")).alias("session_end"),
        "record_count",
        F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_distance"),
        F.size("origins").cast("bigint").alias("origin_count"),
    )


def distance_by_day_prorated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distance with intervals crossing local midnight split in proportion to time."""
    cur = _current_distance(spark, base_dir, [
        "subject_id", "local_date_time_start_time", "local_date_time_end_time", "distance"])
    iv = cur.select(
        "subject_id", F.col("local_date_time_start_time").alias("s"),
        F.col("local_date_time_end_time").alias("e"), nan_to_null(F.col("distance")).alias("d"),
    ).where(F.col("s").isNotNull() & F.col("d").isNotNull() & (F.col("e") > F.col("s")))
    shares = I.prorate_by_day(iv, "s", "e", "d")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return shares.groupBy("subject_id", day.alias("local_date")).agg(
        F.sum("share").alias("distance"))


def double_counted_distance(spark: SparkSession, base_dir: str,
                            bucket_ms: int = I.HOUR_MS) -> DataFrame:
    """Pairs of one person's distance records from two different apps that overlap in time."""
    cur = _current_distance(spark, base_dir, [
        "subject_id", "start_time", "end_time", "distance", "data_origin"])
    base = cur.select("subject_id", "uuid", "start_time", "end_time",
                      nan_to_null(F.col("distance")).alias("distance"), "data_origin")
    left = base.select("subject_id", F.col("uuid").alias("uuid_a"),
                       F.col("start_time").alias("l_start"), F.col("end_time").alias("l_end"),
                       F.col("distance").alias("distance_a"), F.col("data_origin").alias("origin_a"))
    right = base.select("subject_id", F.col("uuid").alias("uuid_b"),
                        F.col("start_time").alias("r_start"), F.col("end_time").alias("r_end"),
                        F.col("distance").alias("distance_b"), F.col("data_origin").alias("origin_b"))
    pairs = I.overlap_pairs(
        left, right, ["subject_id"], bucket_ms,
        extra=(F.col("uuid_a") < F.col("uuid_b")) & (F.col("origin_a") != F.col("origin_b")),
    )
    return pairs.select("subject_id", "uuid_a", "uuid_b", F.col("overlap_ms").cast("bigint"),
                        "distance_a", "distance_b")


def daily_distance_counted_once(spark: SparkSession, base_dir: str, bucket_ms: int = I.HOUR_MS) -> DataFrame:
    """Daily distance per person, with what several apps recorded at the same time counted once.

    A person's apps are ranked by their number of records. Of a record, only the
    time that no higher-ranked app covers counts, in proportion.
    """
    cur = _current_distance(spark, base_dir, [
        "subject_id", "start_time", "end_time", "local_date_time_start_time", "distance", "data_origin"])
    used = materialize(cur.select(
        "uuid", "subject_id", "data_origin", "start_time", "end_time",
        wall_clock_date(F.col("local_date_time_start_time")).alias("local_date"),
        nan_to_null(F.col("distance")).alias("distance"),
    ).where("end_time > start_time and local_date is not null and distance is not null"))
    order = Window.partitionBy("subject_id").orderBy(F.col("n").desc(), "data_origin")
    ranks = used.groupBy("subject_id", "data_origin").agg(F.count(F.lit(1)).alias("n")).select(
        "subject_id", "data_origin", F.row_number().over(order).alias("rank"))
    ranked = used.join(ranks, ["subject_id", "data_origin"])
    left = ranked.where("rank > 1").select(
        "subject_id", "uuid", F.col("rank").alias("l_rank"), F.col("start_time").alias("l_start"),
        F.col("end_time").alias("l_end"))
    right = ranked.select("subject_id", F.col("rank").alias("r_rank"), F.col("start_time").alias("r_start"),
                          F.col("end_time").alias("r_end"))
    pairs = I.overlap_pairs(left, right, ["subject_id"], bucket_ms, F.col("r_rank") < F.col("l_rank"))
    covered = I.covered_time(pairs, "uuid")
    covered_ms = F.coalesce("covered_ms", F.lit(0))
    length = F.col("end_time") - F.col("start_time")
    return used.join(covered, "uuid", "left").groupBy("subject_id", "local_date").agg(
        F.sum(F.col("distance") * (length - covered_ms) / length).alias("distance"),
        F.sum(F.col("distance") * covered_ms / length).alias("double_counted"),
    ).select("subject_id", "local_date", "distance",
             meters_to_miles(F.col("distance")).alias("distance_miles"), "double_counted")


def run_interval_coverage(spark: SparkSession, base_dir: str,
                          bucket_ms: int = I.HOUR_MS) -> DataFrame:
    """For each run, the phone-recorded distance inside its elapsed time span."""
    acts = latest_fetch(tables.activities(spark, base_dir),
                        ["activity_id", "subject_id", "type", "start_date", "distance",
                         "elapsed_time"])
    runs = acts.where(F.col("type") == A.RUN_TYPE).select(
        "activity_id", "subject_id", nan_to_null(F.col("distance")).alias("run_distance"),
        F.unix_millis(A.parse_utc_instant(F.col("start_date"))).alias("l_start"),
        "elapsed_time",
    ).where(F.col("l_start").isNotNull()).withColumn(
        "l_end", F.col("l_start") + F.col("elapsed_time") * 1000)
    recs = _current_distance(spark, base_dir, ["subject_id", "start_time", "end_time", "distance"])
    right = recs.select("subject_id", F.col("start_time").alias("r_start"),
                        F.col("end_time").alias("r_end"),
                        nan_to_null(F.col("distance")).alias("d")).where(F.col("d").isNotNull())
    pairs = I.overlap_pairs(runs.select("activity_id", "subject_id", "l_start", "l_end"),
                            right, ["subject_id"], bucket_ms)
    per_run = pairs.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("matched_records"),
        F.sum(F.col("d") * F.col("overlap_ms") / (F.col("r_end") - F.col("r_start"))).alias("cov"),
    )
    return runs.join(per_run, "activity_id", "left").select(
        "activity_id", "subject_id", "run_distance",
        F.coalesce("matched_records", F.lit(0)).cast("bigint").alias("matched_records"),
        F.coalesce("cov", F.lit(0.0)).alias("covered_distance"),
    )


_CUR_D = """cd AS (SELECT * FROM distance_records
       QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_modified_time DESC) = 1)"""

DISTANCE_SESSIONS_SQL = f"""
WITH {_CUR_D},
iv AS (SELECT subject_id, local_date_time_start_time AS s, local_date_time_end_time AS e,
              {Q.nan_null('distance')} AS d, data_origin
       FROM cd WHERE local_date_time_start_time IS NOT NULL
                 AND local_date_time_end_time > local_date_time_start_time),
m AS (SELECT *, max(e) OVER (PARTITION BY subject_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM iv),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM m)
SELECT subject_id, {Q.ms_ts('min(s)')} AS session_start, {Q.ms_ts('max(e)')} AS session_end,
       count(*) AS record_count, coalesce(sum(d), 0e0) AS total_distance,
       count(DISTINCT data_origin) AS origin_count
FROM g GROUP BY subject_id, sid
"""

DISTANCE_BY_DAY_PRORATED_SQL = f"""
WITH {_CUR_D},
iv AS (SELECT subject_id, local_date_time_start_time AS s, local_date_time_end_time AS e,
              {Q.nan_null('distance')} AS d
       FROM cd WHERE local_date_time_start_time IS NOT NULL AND local_date_time_end_time > local_date_time_start_time),
x AS (SELECT * FROM iv WHERE d IS NOT NULL),
days AS (SELECT *, unnest(generate_series(CAST(floor(s / 86400000) AS BIGINT), CAST(floor((e - 1) / 86400000) AS BIGINT))) AS day FROM x)
SELECT subject_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS local_date,
       sum(d * (least(e, (day + 1) * 86400000) - greatest(s, day * 86400000)) / (e - s)) AS distance
FROM days GROUP BY ALL
"""

DOUBLE_COUNTED_DISTANCE_SQL = f"""
WITH {_CUR_D},
iv AS (SELECT subject_id, uuid, start_time AS s, end_time AS e, {Q.nan_null('distance')} AS d, data_origin
       FROM cd WHERE end_time > start_time)
SELECT a.subject_id, a.uuid AS uuid_a, b.uuid AS uuid_b,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS BIGINT) AS overlap_ms, a.d AS distance_a, b.d AS distance_b
FROM iv a JOIN iv b ON a.subject_id = b.subject_id AND a.uuid < b.uuid
     AND a.data_origin <> b.data_origin AND least(a.e, b.e) - greatest(a.s, b.s) >= 1
"""

DAILY_DISTANCE_COUNTED_ONCE_SQL = f"""
WITH {_CUR_D},
u AS (SELECT uuid, subject_id, data_origin, start_time AS s, end_time AS e, distance AS d,
             {Q.ms_date('local_date_time_start_time')} AS local_date
      FROM cd WHERE end_time > start_time AND local_date_time_start_time IS NOT NULL AND {Q.nan_null('distance')} IS NOT NULL),
r AS (SELECT subject_id, data_origin, row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, data_origin) AS rank
      FROM u GROUP BY subject_id, data_origin),
x AS (SELECT * FROM u JOIN r USING (subject_id, data_origin)),
o AS (SELECT a.uuid, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
      FROM x a JOIN x b ON a.subject_id = b.subject_id AND b.rank < a.rank AND a.s < b.e AND b.s < a.e),
g AS (SELECT *, max(e) OVER (PARTITION BY uuid ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto FROM o),
c AS (SELECT uuid, sum(greatest(0, e - greatest(s, coalesce(upto, s)))) AS covered FROM g GROUP BY uuid)
SELECT subject_id, local_date, sum(d * (e - s - coalesce(covered, 0)) / (e - s)) AS distance,
       sum(d * (e - s - coalesce(covered, 0)) / (e - s)) * 0.000621371e0 AS distance_miles,
       sum(d * coalesce(covered, 0) / (e - s)) AS double_counted
FROM u LEFT JOIN c USING (uuid) GROUP BY subject_id, local_date
"""

RUN_INTERVAL_COVERAGE_SQL = f"""
WITH {_CUR_D},
ra AS (SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1),
runs AS (SELECT activity_id, subject_id, {Q.nan_null('distance')} AS run_distance,
                epoch_ms({Q.utc_instant('start_date')}) AS rs, elapsed_time
         FROM ra WHERE type = 'Run'),
r2 AS (SELECT *, rs + elapsed_time * 1000 AS re FROM runs WHERE rs IS NOT NULL),
iv AS (SELECT subject_id, start_time AS s, end_time AS e, {Q.nan_null('distance')} AS d
       FROM cd WHERE end_time > start_time AND {Q.nan_null('distance')} IS NOT NULL),
m AS (SELECT r2.activity_id, count(*) AS n, sum(d * (least(re, e) - greatest(rs, s)) / (e - s)) AS cov
      FROM r2 JOIN iv ON r2.subject_id = iv.subject_id AND least(re, e) - greatest(rs, s) > 0
      GROUP BY r2.activity_id)
SELECT r2.activity_id, r2.subject_id, run_distance, coalesce(n, 0) AS matched_records,
       coalesce(cov, 0e0) AS covered_distance
FROM r2 LEFT JOIN m USING (activity_id)
"""
