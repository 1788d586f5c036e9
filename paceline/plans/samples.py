"""Jobs over the samples that watches record during activities.

The samples are the largest table. They are shuffled once, by activity, and an
activity's samples are bounded by its length, so every window here is small.
The number of partitions follows the number of samples, so tasks stay small too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions import METERS_PER_MILE, nan_to_null, parse_wall_clock
from paceline.operators.activities import RUN_TYPE
from paceline.operators.calendar import week_start
from paceline.operators.shuffles import partitions_for
from paceline.operators.versions import latest_fetch
from paceline.plans import sqlparts as Q
from paceline.sources import tables

RACES = {"mile": METERS_PER_MILE, "5k": 5000.0, "10k": 10000.0, "half_marathon": 21097.5, "marathon": 42195.0}

# A longer gap between samples is a pause.
PAUSE_SECONDS = 15
LOWEST_HEART_RATE, HIGHEST_HEART_RATE = 30, 220


def _partitions(spark: SparkSession, base_dir: str) -> int:
    return partitions_for(tables.activity_streams(spark, base_dir), tables.activities(spark, base_dir))


def _activities(spark: SparkSession, base_dir: str, partitions: int) -> DataFrame:
    acts = latest_fetch(tables.activities(spark, base_dir).repartition(partitions, "activity_id"),
                        ["activity_id", "subject_id", "type", "start_date_local"])
    return acts.withColumn("local_date", parse_wall_clock(F.col("start_date_local")).cast("date"))


def _samples(spark: SparkSession, base_dir: str, partitions: int, *columns: str) -> DataFrame:
    """Samples without repeated rows, those of an activity in one partition."""
    return (tables.activity_streams(spark, base_dir).select("activity_id", "offset_s", *columns)
            .repartition(partitions, "activity_id").dropDuplicates(["activity_id", "offset_s"]))


def run_mile_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split time, elapsed time and mean heart rate of every full mile of every run.

    The moment a mile ends lies between two positions, in proportion to
    distance. Heart rates count towards the mile during which they were taken,
    also where the position was lost.
    """
    n = _partitions(spark, base_dir)
    runs = _activities(spark, base_dir, n).where(F.col("type") == RUN_TYPE).select("activity_id", "subject_id")
    run = Window.partitionBy("activity_id").orderBy("offset_s")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    here, at = F.col("distance"), F.col("offset_s").cast("double")
    rows = (_samples(spark, base_dir, n, "distance", "heart_rate").join(runs, "activity_id")
            .withColumn("distance", nan_to_null(here)))
    position = F.when(here.isNotNull(), F.struct("offset_s", "distance"))
    rows = rows.withColumns({
        "reached": F.max("distance").over(before),
        "last": F.last(position, ignorenulls=True).over(before),
        "start": F.first(F.when(here.isNotNull(), at), ignorenulls=True).over(
            run.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })

    mile = METERS_PER_MILE
    reached = F.coalesce("reached", F.lit(0.0))
    near = F.sequence(F.floor(reached / mile), F.floor(F.greatest(here, reached) / mile) + 1)
    ended = F.filter(near, lambda k: (k > 0) & (k * mile <= here)
                     & (F.col("reached").isNull() | (k * mile > F.col("reached"))))
    crossed = F.transform(F.coalesce(ended, F.array().cast("array<bigint>")), lambda k: F.struct(
        F.coalesce(F.col("last.offset_s") + (k * mile - F.col("last.distance"))
                   / (here - F.col("last.distance")) * (at - F.col("last.offset_s")), at).alias("at"),
        k.alias("ends"), F.lit(None).cast("int").alias("heart_rate")))
    sample = F.array(F.struct(at.alias("at"), F.lit(None).cast("bigint").alias("ends"), "heart_rate"))
    events = rows.select("activity_id", "subject_id", "start", F.explode(F.concat(crossed, sample)).alias("e"))
    # A sample taken at the very end of a mile belongs to the next one.
    earlier = (Window.partitionBy("activity_id").orderBy("e.at", F.col("e.ends").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    miles = events.withColumn("mile", F.count("e.ends").over(earlier) + 1).groupBy(
        "activity_id", "subject_id", "mile").agg(
        F.max(F.when(F.col("e.ends").isNotNull(), F.col("e.at"))).alias("end"), F.min("start").alias("start"),
        F.avg(F.when(F.col("start").isNotNull(), F.col("e.heart_rate"))).alias("mean_heart_rate"))
    previous = F.lag("end").over(Window.partitionBy("activity_id").orderBy("mile"))
    return miles.withColumn("began", F.coalesce(previous, "start")).where("end is not null").select(
        "activity_id", "subject_id", F.col("mile").cast("int").alias("mile"),
        (F.col("end") - F.col("began")).alias("split_seconds"), F.col("end").alias("elapsed_seconds"),
        "mean_heart_rate")


def weekly_heart_rate_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per person, week and heart-rate zone (fifths from 60% of the person's own maximum).

    A sample lasts until the next one unless a pause follows. Samples are
    summed per heart rate first, so only a few hundred rows per person and week
    meet in the window that finds the maximum.
    """
    n = _partitions(spark, base_dir)
    weeks = _activities(spark, base_dir, n).where("local_date is not null").select(
        "activity_id", "subject_id", week_start(F.col("local_date")).alias("week_start"))
    lasts = F.lead("offset_s").over(Window.partitionBy("activity_id").orderBy("offset_s")) - F.col("offset_s")
    rates = (_samples(spark, base_dir, n, "heart_rate")
             .withColumn("seconds", F.when(lasts <= PAUSE_SECONDS, lasts).otherwise(0))
             .where(F.col("heart_rate").between(LOWEST_HEART_RATE, HIGHEST_HEART_RATE))
             .join(weeks, "activity_id").groupBy("activity_id", "subject_id", "week_start", "heart_rate")
             .agg(F.sum("seconds").alias("seconds")))
    rates = (rates.repartition(n, "subject_id", "week_start", "heart_rate")
             .groupBy("subject_id", "week_start", "heart_rate").agg(F.sum("seconds").alias("seconds")))
    rates = rates.repartition(n, "subject_id").withColumn("max_heart_rate", F.max("heart_rate").over(Window.partitionBy("subject_id")))
    tenths = F.col("heart_rate") * 10
    zone = F.lit(5)
    for number, share in ((4, 9), (3, 8), (2, 7), (1, 6)):
        zone = F.when(tenths < F.col("max_heart_rate") * share, number).otherwise(zone)
    return (rates.groupBy("subject_id", "week_start", zone.alias("zone"))
            .agg(F.sum("seconds").alias("seconds"), F.max("max_heart_rate").alias("max_heart_rate"))
            .where("seconds > 0"))


def fastest_race_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's fastest time over the usual race distances within any recorded run.

    For each sample, the latest one that lies at least the race's metres behind
    it starts the fastest stretch that ends there. The distance covered so far
    never falls, so a frame over distances finds it.
    """
    n = _partitions(spark, base_dir)
    runs = _activities(spark, base_dir, n).where(F.col("type") == RUN_TYPE).select(
        "activity_id", "subject_id", "local_date")
    rows = (tables.activity_streams(spark, base_dir).select("activity_id", "offset_s", "distance")
            .where("distance is not null and not isnan(distance)").repartition(n, "activity_id")
            .join(runs, "activity_id"))
    times = {race: F.expr(f"""offset_s - max(offset_s) OVER (PARTITION BY activity_id ORDER BY distance
                              RANGE BETWEEN UNBOUNDED PRECEDING AND {metres}D PRECEDING)""")
             for race, metres in RACES.items()}
    per_run = rows.withColumns(times).groupBy("activity_id", "subject_id", "local_date").agg(
        *(F.min(F.when(F.col(race) > 0, F.col(race))).alias(race) for race in RACES))
    one = F.explode(F.array(*(F.struct(F.lit(race).alias("race"), F.lit(metres).alias("metres"),
                                       F.col(race).alias("seconds")) for race, metres in RACES.items())))
    best = (per_run.select("subject_id", "activity_id", "local_date", one.alias("r")).where("r.seconds is not null")
            .groupBy("subject_id", "r.race", "r.metres")
            .agg(F.min(F.struct("r.seconds", "activity_id", "local_date")).alias("b")))
    return best.select(
        "subject_id", "race", F.col("b.seconds").alias("best_seconds"),
        (F.col("b.seconds") / 60 / (F.col("metres") / METERS_PER_MILE)).alias("minutes_per_mile"),
        "b.activity_id", "b.local_date")


# Reference results (DuckDB dialect).
_SAMPLES = f"""{Q.CURRENT_ACTIVITIES},
s AS (SELECT activity_id, offset_s, any_value({Q.nan_null('distance')}) AS distance,
             any_value(heart_rate) AS heart_rate FROM activity_streams GROUP BY activity_id, offset_s)"""

RUN_MILE_SPLITS_SQL = f"""
WITH {_SAMPLES},
p AS (SELECT s.*, subject_id, lag(s.distance) OVER w AS d0, lag(offset_s) OVER w AS t0, min(offset_s) OVER (PARTITION BY activity_id) AS began
      FROM s JOIN ca USING (activity_id) WHERE type = 'Run' AND s.distance IS NOT NULL
      WINDOW w AS (PARTITION BY activity_id ORDER BY offset_s)),
k AS (SELECT activity_id, unnest(generate_series(1, CAST(floor(max(distance) / 1609.34e0) AS BIGINT) + 1)) AS mile FROM p GROUP BY activity_id),
f AS (SELECT * FROM k JOIN p USING (activity_id) WHERE distance >= mile * 1609.34e0
      QUALIFY row_number() OVER (PARTITION BY activity_id, mile ORDER BY offset_s) = 1),
e AS (SELECT activity_id, subject_id, mile, began,
             coalesce(t0 + (mile * 1609.34e0 - d0) / (distance - d0) * (offset_s - t0), offset_s) AS ends FROM f),
m AS (SELECT *, coalesce(lag(ends) OVER (PARTITION BY activity_id ORDER BY mile), began) AS starts FROM e)
SELECT m.activity_id, m.subject_id, CAST(mile AS INTEGER) AS mile, ends - starts AS split_seconds,
       ends AS elapsed_seconds, avg(heart_rate) AS mean_heart_rate
FROM m LEFT JOIN s ON s.activity_id = m.activity_id AND offset_s >= starts AND offset_s < ends
GROUP BY ALL
"""

WEEKLY_HEART_RATE_ZONES_SQL = f"""
WITH {_SAMPLES},
l AS (SELECT subject_id, CAST(date_trunc('week', local_start) AS DATE) AS week_start,
             CASE WHEN heart_rate BETWEEN 30 AND 220 THEN heart_rate END AS h,
             lead(offset_s) OVER (PARTITION BY activity_id ORDER BY offset_s) - offset_s AS gap
      FROM s JOIN ca USING (activity_id) WHERE local_start IS NOT NULL),
x AS (SELECT *, max(h) OVER (PARTITION BY subject_id) AS top FROM l)
SELECT subject_id, week_start, CASE WHEN 10 * h < 6 * top THEN 1 WHEN 10 * h < 7 * top THEN 2
         WHEN 10 * h < 8 * top THEN 3 WHEN 10 * h < 9 * top THEN 4 ELSE 5 END AS zone,
       CAST(sum(gap) AS BIGINT) AS seconds, max(top) AS max_heart_rate
FROM x WHERE h IS NOT NULL AND gap <= 15 GROUP BY ALL
"""

FASTEST_RACE_DISTANCES_SQL = f"""
WITH {Q.CURRENT_ACTIVITIES},
races(race, metres) AS (VALUES {", ".join(f"('{r}', {m}e0)" for r, m in RACES.items())}),
p AS (SELECT activity_id, s.distance AS d, max(offset_s) AS last, min(offset_s) AS first
      FROM activity_streams s JOIN ca USING (activity_id)
      WHERE type = 'Run' AND {Q.nan_null('s.distance')} IS NOT NULL GROUP BY ALL),
ends AS (SELECT activity_id, race, metres, first, d - metres AS behind FROM p, races),
t AS (SELECT ends.activity_id, race, metres, min(ends.first - p.last) AS seconds
      FROM ends ASOF JOIN p ON ends.activity_id = p.activity_id AND ends.behind >= p.d GROUP BY ALL)
SELECT subject_id, race, seconds AS best_seconds, seconds / 60e0 / (metres / 1609.34e0) AS minutes_per_mile,
       activity_id, CAST(local_start AS DATE) AS local_date
FROM t JOIN ca USING (activity_id)
QUALIFY row_number() OVER (PARTITION BY subject_id, race ORDER BY seconds, activity_id) = 1
"""
