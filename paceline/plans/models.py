"""Learned and rule-based predictions over activities.

* ``activity_type_classifier`` trains a random forest (Spark ML) on the
  latest fetch of every activity, labels being the fetched types, and
  predicts a type for every activity. A deterministic hash of the activity id
  holds out a fifth of the activities for measuring accuracy; the model never
  sees them while training.
* ``race_time_forecast`` projects each person's best recent efforts to the
  marathon distance with Riegel's endurance formula ``t2 = t1 * (d2/d1)^1.06``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions import nan_to_null
from paceline.operators import activities as A
from paceline.session import materialize
from paceline.sources import tables

FEATURES = ["distance", "moving_time", "elapsed_time", "average_speed", "max_speed",
            "total_elevation_gain", "average_heartrate"]
HOLDOUT_BUCKETS = 5
NUM_TREES = 60
MAX_DEPTH = 10


def activity_features(activities: DataFrame) -> DataFrame:
    """Latest fetch per activity with numeric features (NaN as NULL) and a holdout flag."""
    acts = A.current_activities(activities)
    return acts.select(
        "activity_id", "subject_id", "type",
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in FEATURES],
        (F.pmod(F.xxhash64("activity_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("is_holdout"),
    ).withColumn("has_hr", F.col("average_heartrate").isNotNull().cast("double"))


def type_estimator(seed: int = 7, trees: int = NUM_TREES, depth: int = MAX_DEPTH) -> Pipeline:
    imputed = [f"{c}_f" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="label", handleInvalid="keep"),
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + ["has_hr"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                               maxDepth=depth, seed=seed),
    ])


def activity_type_classifier(spark: SparkSession, base_dir: str, trees: int = NUM_TREES,
                             depth: int = MAX_DEPTH) -> DataFrame:
    """Predicted type of every activity from a model trained on the non-held-out ones.

    Columns: activity_id, subject_id, type (fetched label), predicted_type,
    confidence (probability of the predicted type), is_holdout. The forest has
    ``trees`` trees of at most ``depth`` levels.
    """
    data = activity_features(tables.activities(spark, base_dir))
    # The indexer, imputer and every tree level pass over the training rows;
    # keep them in executor memory (spilling to disk) for the fit only.
    train = data.where(~F.col("is_holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = type_estimator(trees=trees, depth=depth).fit(train)
    finally:
        train.unpersist()
    labels = model.stages[0].labels
    scored = model.transform(data.withColumn("type", F.coalesce("type", F.lit(""))))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_type",
                           labels=labels).transform(scored)
    return scored.select(
        "activity_id", "subject_id", "type", "predicted_type",
        _max_probability(F.col("probability")).alias("confidence"),
        "is_holdout",
    )


def _max_probability(c):
    return F.array_max(vector_to_array(c))


MARATHON_M = 42195.0
RIEGEL_EXPONENT = 1.06
MIN_EFFORT_M = 5000.0
RECENT_DAYS = 84


def race_time_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marathon forecast per person from runs of at least 5 km in the 12 weeks before their last run.

    Columns: subject_id, last_run_date, runs_considered, basis_activity_id,
    basis_distance_miles, basis_minutes, forecast_minutes (best projection),
    median_forecast_minutes (median projection of the considered runs).

    Runs are first reduced to one row per person and date (their best
    projection and the list of that day's projections), so the per-person
    window that finds the last run date only sees daily rows.
    """
    runs = A.current_runs(tables.activities(spark, base_dir))
    qualifies = (F.col("distance") >= MIN_EFFORT_M) & (F.col("moving_time") > 0)
    projection = F.col("moving_time") / 60.0 * F.pow(F.lit(MARATHON_M) / F.col("distance"),
                                                     RIEGEL_EXPONENT)
    runs = runs.withColumn("projection", F.when(qualifies, projection))
    best = F.struct("projection", "activity_id", "distance_miles", "moving_time_minutes")
    daily = runs.groupBy("subject_id", "local_date").agg(
        F.count("projection").alias("n"),
        F.min(F.when(qualifies, best)).alias("best"),
        F.collect_list("projection").alias("projections"),
    ).withColumn("last_run_date", F.max("local_date").over(Window.partitionBy("subject_id")))
    recent = materialize(daily.where(
        (F.col("n") > 0) & (F.col("local_date") > F.date_sub(F.col("last_run_date"), RECENT_DAYS))))
    per_person = recent.groupBy("subject_id", "last_run_date").agg(
        F.sum("n").alias("runs_considered"), F.min("best").alias("b"))
    medians = recent.select("subject_id", F.explode("projections").alias("p")).groupBy(
        "subject_id").agg(F.percentile_approx("p", 0.5, 10_000).alias("median_forecast_minutes"))
    return per_person.join(medians, "subject_id").select(
        "subject_id", "last_run_date", "runs_considered",
        F.col("b.activity_id").alias("basis_activity_id"),
        F.col("b.distance_miles").alias("basis_distance_miles"),
        F.col("b.moving_time_minutes").alias("basis_minutes"),
        F.col("b.projection").alias("forecast_minutes"), "median_forecast_minutes",
    )
