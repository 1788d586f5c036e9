import glob
import os

import pytest

from paceline.plans import activities, training_log
from tests.helpers import assert_same_rows, check_against_sql, data_dir

AS_OF = "2025-06-30"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_activities(spark, scale):
    base = data_dir(scale)
    check_against_sql(activities.parse_activities(spark, base), base, activities.PARSE_ACTIVITIES_SQL)


@pytest.mark.parametrize("as_of,n", [(AS_OF, 14), ("2024-09-01", 3), (None, 5)])
def test_latest_activities(spark, as_of, n):
    base = data_dir("odd")
    check_against_sql(activities.latest_activities(spark, base, as_of, n), base,
                      activities.latest_activities_sql(as_of, n), ["activity_id"])


@pytest.mark.parametrize("as_of,limit", [(AS_OF, 14), ("2024-12-31", 1), (AS_OF, 100)])
def test_run_metrics(spark, as_of, limit):
    base = data_dir("odd")
    check_against_sql(activities.run_metrics(spark, base, as_of, limit), base,
                      activities.run_metrics_sql(as_of, limit), ["activity_id"])


def test_all_run_metrics(spark):
    base = data_dir("odd")
    check_against_sql(activities.all_run_metrics(spark, base), base, activities.ALL_RUN_METRICS_SQL,
                      ["activity_id"])


def test_activity_fetch_checkpoint(spark):
    base = data_dir("odd")
    check_against_sql(activities.activity_fetch_checkpoint(spark, base), base,
                      activities.ACTIVITY_FETCH_CHECKPOINT_SQL, ["subject_id"])


def test_upsert_activities_is_idempotent(spark, scratch_dir):
    base = data_dir("odd")
    target = os.path.join(scratch_dir, "current_activities")
    first = activities.upsert_activities(spark, base, target)
    check_against_sql(first, base, activities.UPSERT_ACTIVITIES_SQL, ["activity_id"])
    again = activities.upsert_activities(spark, base, target)
    check_against_sql(again, base, activities.UPSERT_ACTIVITIES_SQL, ["activity_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_log(spark, scale):
    base = data_dir(scale)
    check_against_sql(training_log.training_log(spark, base, AS_OF), base,
                      training_log.training_log_sql(AS_OF),
                      ["subject_id", "local_date", "activity_id"])


@pytest.mark.parametrize("days", [14, 0, -3])
def test_recent_training_log(spark, days):
    base = data_dir("odd")
    check_against_sql(training_log.recent_training_log(spark, base, AS_OF, days), base,
                      training_log.recent_training_log_sql(AS_OF, days),
                      ["subject_id", "local_date", "activity_id"])


def test_latest_notes(spark):
    base = data_dir("odd")
    check_against_sql(training_log.latest_notes(spark, base), base, training_log.LATEST_NOTES_SQL,
                      ["subject_id", "local_date"])


def test_merge_log_with_notes(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "log")
    check_against_sql(training_log.merge_log_with_notes(spark, base, AS_OF, output_path=out), base,
                      training_log.merge_log_with_notes_sql(AS_OF),
                      ["subject_id", "local_date", "activity_id"])


def test_publish_training_log_csv(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "csv")
    got = training_log.publish_training_log(spark, base, AS_OF, output_path=out)
    check_against_sql(got, base, training_log.publish_training_log_sql(AS_OF),
                      ["subject_id", "local_date", "activity_id"])
    folders = glob.glob(os.path.join(out, "v=*", "subject_id=*"))
    assert folders
    for folder in folders:
        files = [f for f in glob.glob(os.path.join(folder, "*.csv"))]
        assert len(files) == 1
        with open(files[0]) as fh:
            header = fh.readline().strip()
        assert header.startswith("local_date,weight_lbs,distance_miles_hc")


def test_publish_refuses_input_path(spark):
    base = data_dir("odd")
    with pytest.raises(ValueError):
        training_log.publish_training_log(spark, base, AS_OF,
                                          output_path=os.path.join(base, "activities.parquet"))


def test_publish_training_log_parquet_replaces_partitions(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "pq")
    got = training_log.publish_training_log_parquet(spark, base, AS_OF, output_path=out)
    check_against_sql(got, base, training_log.training_log_sql(AS_OF),
                      ["subject_id", "local_date", "activity_id"])
    rows = got.count()
    again = training_log.publish_training_log_parquet(spark, base, AS_OF, output_path=out)
    assert again.count() == rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shoe_mileage(spark, scale):
    base = data_dir(scale)
    check_against_sql(training_log.shoe_mileage(spark, base), base, training_log.SHOE_MILEAGE_SQL,
                      ["subject_id", "shoe"])


def test_reapplying_a_batch_writes_no_new_version(spark, scratch_dir):
    from paceline.sinks.versioned import VersionedTable
    base = data_dir("odd")
    target = os.path.join(scratch_dir, "acts")
    activities.upsert_activities(spark, base, target)
    activities.upsert_activities(spark, base, target)
    assert VersionedTable(spark, target).versions() == [0]


@pytest.mark.parametrize("publish", [
    training_log.publish_training_log, training_log.publish_training_log_parquet,
    training_log.merge_log_with_notes])
def test_publishing_later_rows_leaves_none_of_the_earlier(spark, scratch_dir, publish):
    base, out = data_dir("sf0.001"), os.path.join(scratch_dir, "log")
    publish(spark, base, "2025-07-01", "2025-01-01", output_path=out)
    again = publish(spark, base, "2025-07-01", "2025-06-28", output_path=out).toPandas()
    fresh = publish(spark, base, "2025-07-01", "2025-06-28", output_path=os.path.join(scratch_dir, "fresh")).toPandas()
    assert_same_rows(again, fresh)
