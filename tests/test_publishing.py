"""Incremental publishing, logs built from files, change feeds and account erasure."""

import datetime as dt
import os
import shutil

import pytest

from paceline.plans import accounts, archives, publishing
from paceline.plans.training_log import LOG_SCHEMA, build_training_log
from paceline.sinks.versioned import VersionedTable
from paceline.sources import archives as S
from paceline.sources import tables
from tests.helpers import assert_same_rows, check_against_sql, data_dir


def test_incremental_publishing_matches_sql(spark):
    base = data_dir("sf0.001")
    check_against_sql(publishing.publish_training_log_incremental(spark, base), base,
                      publishing.publish_training_log_incremental_sql())


def test_only_changed_people_are_published(spark, scratch_dir):
    def log(*rows):
        return spark.createDataFrame([(p, None, w, None, None, a, None, None, None) for p, w, a in rows], LOG_SCHEMA) \
            .selectExpr("subject_id", "date'2025-01-01' as local_date", *LOG_SCHEMA.names[2:])

    def people(df):
        return sorted({r.subject_id for r in df.collect()})

    first = log((1, 80.0, None), (1, None, 5), (2, 70.0, None), (3, None, None))
    assert people(publishing.publish_changes(first, scratch_dir)) == [1, 2, 3]
    assert people(publishing.publish_changes(first, scratch_dir)) == []
    assert len(os.listdir(scratch_dir)) == 1
    second = log((1, 80.0 * (1 + 1e-12), None), (1, None, 5), (3, None, None), (3, 60.0, 9), (4, None, None))
    assert people(publishing.publish_changes(second, scratch_dir)) == [3, 4]
    assert_same_rows(publishing.read_published(spark, scratch_dir).toPandas(), second.toPandas())


def test_log_from_files_equals_log_from_tables(spark, scratch_dir):
    base = data_dir("sf0.001")
    for row in tables.export_archives(spark, base).toLocalIterator():
        path = os.path.join(scratch_dir, row.archive_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(row.content)
    activities = tables.activities(spark, base)
    activities.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch_dir}/activities")
    with open(f"{scratch_dir}/activities/broken.json", "w") as file:
        file.write("{not an activity\n")
    got = publishing.training_log_from_files(spark, f"{scratch_dir}/exports", f"{scratch_dir}/activities",
                                             quarantine_path=f"{scratch_dir}/unusable")
    landed = S.decode_archives(tables.export_archives(spark, base), S.REQUIRED_TABLES)
    expected = build_training_log(*archives.newest_exports(landed), activities, None)
    assert_same_rows(got.toPandas(), expected.toPandas())
    bad = archives.health_check(tables.export_archives(spark, base)).where("status != 'ok'").count()
    assert spark.read.parquet(f"{scratch_dir}/unusable").count() == bad


def _records(content):
    """Brute force: the records of one archive, or None if it can't be used."""
    status, con = S.open_database(content)
    names = {r[0] for r in con.execute("SELECT name FROM sqlite_master")} if con else set()
    if not set(archives.FEED_TABLES) <= names:
        return None
    return {(kind, uuid): (changed, value) for table, (kind, column) in archives.FEED_TABLES.items()
            for uuid, changed, value in con.execute(
                f"SELECT lower(hex(uuid)), last_modified_time, {column} FROM {table}")}


def test_change_feed_equals_brute_force(spark, scratch_dir):
    base, previous, expected = data_dir("sf0.01"), {}, set()
    for row in sorted(tables.export_archives(spark, base).collect(), key=lambda r: (r.exported_at, r.archive_path)):
        new, old = _records(row.content), previous.get(row.subject_id, {})
        if new is None:
            continue
        previous[row.subject_id] = new
        for key in new.keys() | old.keys():
            if new.get(key) != old.get(key):
                change = "added" if key not in old else "changed" if key in new else "removed"
                expected.add((row.archive_path, row.subject_id, *key, change,
                              old.get(key, (0, None))[1], new.get(key, (0, None))[1]))
    got = [tuple(r) for r in archives.export_change_feed(spark, base, scratch_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_change_feed_skips_unusable_exports(spark):
    # Exports made up for the test; the second one can't be used.
    day = [dt.datetime(2025, 1, n) for n in (1, 2, 3)]
    fields = ["archive_path", "exported_at", "part", "status", "uuid", "last_modified_time", "weight", "count"]
    rows = [("a", day[0], "status", "ok"), ("b", day[1], "status", "bad_zip"), ("c", day[2], "status", "ok"),
            ("a", day[0], "weight_record_table", None, "same", 1, 5.0), ("c", day[2], "weight_record_table", None, "same", 1, 5.0),
            ("a", day[0], "weight_record_table", None, "null", 1, None), ("c", day[2], "weight_record_table", None, "null", 1, None),
            ("a", day[0], "weight_record_table", None, "edit", 1, 5.0), ("c", day[2], "weight_record_table", None, "edit", 2, 5.0),
            ("a", day[0], "steps_record_table", None, "gone", 1, None, 7), ("c", day[2], "weight_record_table", None, "gone", 1, 8.0)]
    schema = S.multi_table_schema(tuple(archives.FEED_TABLES))
    landed = spark.createDataFrame([tuple({**dict(zip(fields, r)), "subject_id": 1}.get(n) for n in schema.names) for r in rows], schema)
    got = {tuple(r)[2:] for r in archives.changes_between_exports(landed).where("archive_path = 'c'").collect()}
    assert got == {("weight", "edit", "changed", 5.0, 5.0), ("steps", "gone", "removed", 7.0, None),
                   ("weight", "gone", "added", None, 8.0)}
    assert archives.changes_between_exports(landed).where("archive_path = 'a' and change = 'added'").count() == 4


def test_purge_matches_sql_and_leaves_nothing_to_purge(spark, scratch_dir):
    base = data_dir("odd")
    check_against_sql(accounts.purge_deleted_accounts(spark, base, scratch_dir), base,
                      accounts.PURGE_DELETED_ACCOUNTS_SQL)
    version = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    shutil.copy(f"{base}/subjects.parquet", version)
    again = accounts.purge_deleted_accounts(spark, version, f"{scratch_dir}-again").collect()
    assert len(again) == 7 and all(r.rows_removed == 0 == r.ids_removed for r in again)


def test_purge_sorts_no_rows_for_many_accounts(spark, scratch_dir, monkeypatch, capsys):
    monkeypatch.setattr(accounts, "BROADCAST_IDS", 0)
    report = accounts.purge_deleted_accounts(spark, data_dir("odd"), scratch_dir)
    check_against_sql(report, data_dir("odd"), accounts.PURGE_DELETED_ACCOUNTS_SQL)
    report.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_changes_of_the_log_match_sql_and_bring_the_stored_log_up_to_date(spark, scratch_dir):
    base = data_dir("sf0.001")
    changes = publishing.training_log_changes(spark, base, log_path=scratch_dir)
    check_against_sql(changes, base, publishing.training_log_changes_sql())
    stored = publishing.read_published(spark, scratch_dir)
    assert_same_rows(stored.toPandas(), build_training_log(*(tables.read_table(spark, base, n) for n in publishing.INPUTS), None).toPandas())
    log = VersionedTable(spark, scratch_dir)
    written = spark.read.parquet(log.version_path(log.latest_version()))
    assert written.select("subject_id").distinct().count() == changes.select("subject_id").distinct().count()
    before = sorted(os.listdir(scratch_dir))
    assert publishing.apply_changes(changes, scratch_dir).count() == 0 and sorted(os.listdir(scratch_dir)) == before


def test_changes_after_random_batches_equal_a_full_rebuild(spark, scratch_dir):
    base = data_dir("odd")
    inputs = [tables.read_table(spark, base, n) for n in publishing.INPUTS]
    for i, cut in enumerate(["2024-09-01T00:00:00Z", "2025-02-10T12:00:00Z", "2025-07-02T00:00:00Z"]):
        out = f"{scratch_dir}/{i}"
        publishing.training_log_changes(spark, base, since="2024-01-01", cut=cut, log_path=out)
        assert_same_rows(publishing.read_published(spark, out).toPandas(), build_training_log(*inputs, None, "2024-01-01").toPandas())


def test_log_versions(spark, scratch_dir):
    base = data_dir("sf0.001")
    other = VersionedTable(spark, scratch_dir)
    other.commit(spark.range(3))
    got = publishing.publish_log_versions(spark, base, output_path=scratch_dir)
    check_against_sql(got, base, publishing.publish_log_versions_sql())
    # What an earlier run wrote stays.
    assert VersionedTable(spark, scratch_dir).versions() == [0, 4, 5, 6]


def test_readers_of_the_newest_version_are_not_disturbed(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir)
    for i in range(4):
        table.commit(spark.range(i + 1))
        reader = table.read()
        assert table.expire(1) == ([i - 1] if i else [])
        assert reader.count() == i + 1
    with pytest.raises(ValueError):
        table.expire(0)
    assert table.versions() == [3]
