import os

import pyarrow.parquet as pq
import pytest

from paceline.plans.activities import UPSERT_ACTIVITIES_SQL
from paceline.streaming import jobs as J
from paceline.streaming.jobs import (
    STREAM_DAILY_DISTANCE_SQL, STREAM_INGEST_DISTANCE_RECORDS_SQL, STREAM_LATEST_WEIGHT_SQL,
)
from tests.helpers import check_against_sql, data_dir, duck

def split_table(src_dir, name, out_dir, parts, upto=None, newest_first=False):
    """Copy one table as ``parts`` files ordered by version (later versions later, or first)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = "fetched_at" if name == "activities" else "last_modified_time"
    table = table.sort_by([(order, "descending" if newest_first else "ascending")])
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
    return out_dir


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_stream_jobs_on_single_file(spark, scratch_dir, scale):
    base = data_dir(scale)
    check_against_sql(J.stream_ingest_distance_records(spark, base, state_path=f"{scratch_dir}/i"),
                      base, STREAM_INGEST_DISTANCE_RECORDS_SQL)
    check_against_sql(J.stream_daily_distance(spark, base, state_path=f"{scratch_dir}/d"), base,
                      STREAM_DAILY_DISTANCE_SQL, ["subject_id", "local_date"])
    check_against_sql(J.stream_activity_upserts(spark, base, state_path=f"{scratch_dir}/a"), base,
                      UPSERT_ACTIVITIES_SQL, ["activity_id"])
    check_against_sql(J.stream_latest_weight(spark, base, state_path=f"{scratch_dir}/w"), base,
                      STREAM_LATEST_WEIGHT_SQL, ["subject_id"])


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("job,table,sql,key", [
    ("stream_daily_distance", "distance_records", STREAM_DAILY_DISTANCE_SQL, ["subject_id", "local_date"]),
    ("stream_ingest_distance_records", "distance_records", STREAM_INGEST_DISTANCE_RECORDS_SQL, None),
    ("stream_activity_upserts", "activities", UPSERT_ACTIVITIES_SQL, ["activity_id"]),
    ("stream_latest_weight", "weight_records", STREAM_LATEST_WEIGHT_SQL, ["subject_id"]),
])
def test_stream_restart_in_batches(spark, scratch_dir, job, table, sql, key, newest_first):
    src = data_dir("odd")
    staged = os.path.join(scratch_dir, "in")
    state = os.path.join(scratch_dir, "state")
    fn = getattr(J, job)
    split_table(src, table, staged, parts=4, upto=2, newest_first=newest_first)
    fn(spark, staged, max_files_per_trigger=1, state_path=state).count()
    split_table(src, table, staged, parts=4, newest_first=newest_first)
    got = fn(spark, staged, max_files_per_trigger=1, state_path=state)
    check_against_sql(got, staged, sql, key)
    again = fn(spark, staged, max_files_per_trigger=1, state_path=state)
    check_against_sql(again, staged, sql, key)


@pytest.mark.parametrize("job,table,sql,key", [
    ("stream_daily_distance", "distance_records", STREAM_DAILY_DISTANCE_SQL, ["subject_id", "local_date"]),
    ("stream_activity_upserts", "activities", UPSERT_ACTIVITIES_SQL, ["activity_id"]),
])
def test_compaction_keeps_results(spark, scratch_dir, job, table, sql, key):
    src = data_dir("odd")
    staged = os.path.join(scratch_dir, "in")
    state = os.path.join(scratch_dir, "state")
    fn = getattr(J, job)
    options = {"max_files_per_trigger": 1, "state_path": state, "compact_after": 1}
    split_table(src, table, staged, parts=6, upto=3)
    fn(spark, staged, **options).count()
    split_table(src, table, staged, parts=6)
    check_against_sql(fn(spark, staged, **options), staged, sql, key)
    assert os.path.isdir(os.path.join(state, "base"))
    check_against_sql(fn(spark, staged, **options), staged, sql, key)
