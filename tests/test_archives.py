"""Archive jobs against a brute-force reader run in the test process."""

import datetime as dt
import io
import os
import sqlite3
import tempfile
import zipfile

import pandas as pd
import pytest

from paceline.plans import archives as P
from paceline.sources import archives as S
from tests.helpers import assert_same_rows, data_dir

MEMBER = "health_connect_export.db"


def _db_bytes(build, wal=False) -> bytes:
    folder = tempfile.mkdtemp(prefix="paceline-db-")
    path = os.path.join(folder, "x.db")
    con = sqlite3.connect(path)
    if wal:
        con.execute("PRAGMA journal_mode=WAL")
    build(con)
    con.commit()
    if wal:
        con.execute("PRAGMA wal_checkpoint(TRUNCATE)")
    con.close()
    with open(path, "rb") as fh:
        return fh.read()


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _schema(con, weights=(), distances=(), with_distance_table=True):
    con.execute("CREATE TABLE application_info_table (row_id INTEGER PRIMARY KEY AUTOINCREMENT, "
                "package_name TEXT NOT NULL, app_name TEXT)")
    con.execute("INSERT INTO application_info_table (package_name, app_name) VALUES "
                "('app.one', 'One'), ('app.two', 'Two')")
    con.execute("CREATE TABLE weight_record_table (row_id INTEGER PRIMARY KEY AUTOINCREMENT, "
                "uuid BLOB NOT NULL, last_modified_time INTEGER NOT NULL, client_record_id TEXT, "
                "app_info_id INTEGER, time INTEGER NOT NULL, zone_offset INTEGER, "
                "local_date_time INTEGER, weight REAL)")
    con.executemany("INSERT INTO weight_record_table (uuid, last_modified_time, app_info_id, time, "
                    "zone_offset, local_date_time, weight) VALUES (?, ?, ?, ?, ?, ?, ?)", weights)
    if with_distance_table:
        con.execute("CREATE TABLE distance_record_table (row_id INTEGER PRIMARY KEY AUTOINCREMENT, "
                    "uuid BLOB NOT NULL, last_modified_time INTEGER NOT NULL, "
                    "client_record_id TEXT, app_info_id INTEGER, start_time INTEGER NOT NULL, "
                    "start_zone_offset INTEGER, end_time INTEGER NOT NULL, "
                    "end_zone_offset INTEGER, local_date_time_start_time INTEGER, "
                    "local_date_time_end_time INTEGER, distance REAL)")
        con.executemany("INSERT INTO distance_record_table (uuid, last_modified_time, app_info_id, "
                        "start_time, start_zone_offset, end_time, end_zone_offset, "
                        "local_date_time_start_time, local_date_time_end_time, distance) "
                        "VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", distances)
    con.execute("CREATE VIEW recent_weight AS SELECT * FROM weight_record_table")


U1, U2, U3 = bytes(range(16)), bytes(range(16, 32)), bytes(range(32, 48))
DAY = 86_400_000
T0 = 1735689600000  # 2025-01-01 00:00 as epoch ms


def odd_archives(spark):
    """Small archives made up for the test, one per failure mode plus good ones."""
    good_old = _zip({MEMBER: _db_bytes(lambda c: _schema(
        c, weights=[(U1, T0, 1, T0, 0, T0 + 7 * 3600_000, 80000.0)],
        distances=[(U2, T0, 2, T0, 0, T0 + 60_000, 0, T0 - 600_000, T0 + 60_000, 1000.0)]))})
    good_new = _zip({MEMBER: _db_bytes(lambda c: _schema(
        c, weights=[(U1, T0 + DAY, 1, T0, 0, T0 + 7 * 3600_000, 81000.0),
                    (U3, T0 + DAY, 9, T0 + DAY, 0, None, 70000.0)],
        distances=[(U2, T0, 2, T0, 0, T0 + 60_000, 0, T0 - 600_000, T0 + 60_000, 1000.0)]),
        wal=True)})
    empty = _zip({MEMBER: _db_bytes(lambda c: _schema(c))})
    no_distance = _zip({MEMBER: _db_bytes(lambda c: _schema(c, with_distance_table=False))})
    rows = [
        ("exports/1/a_old.zip", 1, dt.datetime(2025, 1, 2), good_old),
        ("exports/1/a_new.zip", 1, dt.datetime(2025, 1, 3), good_new),
        ("exports/2/empty.zip", 2, dt.datetime(2025, 1, 3), empty),
        ("exports/3/truncated.zip", 3, dt.datetime(2025, 1, 3), good_old[: len(good_old) // 2]),
        ("exports/4/renamed.zip", 4, dt.datetime(2025, 1, 3),
         _zip({"export/health_connect_backup.db": b"x"})),
        ("exports/4/upper.zip", 4, dt.datetime(2025, 1, 4),
         _zip({"Health_Connect_Export.db": b"x"})),
        ("exports/5/notdb.zip", 5, dt.datetime(2025, 1, 3), _zip({MEMBER: b"not a database" * 100})),
        ("exports/6/nodist.zip", 6, dt.datetime(2025, 1, 3), no_distance),
    ]
    return spark.createDataFrame(
        rows, "archive_path string, subject_id bigint, exported_at timestamp, content binary")


EXPECTED_STATUS = {
    "exports/1/a_old.zip": "ok", "exports/1/a_new.zip": "ok", "exports/2/empty.zip": "ok",
    "exports/3/truncated.zip": "bad_zip", "exports/4/renamed.zip": "missing_database",
    "exports/4/upper.zip": "missing_database", "exports/5/notdb.zip": "bad_database",
    "exports/6/nodist.zip": "missing_table",
}


def test_health_check_odd_archives(spark):
    got = P.health_check(odd_archives(spark)).toPandas()
    assert dict(zip(got.archive_path, got.status)) == EXPECTED_STATUS
    latest = set(got.loc[got.is_latest, "archive_path"])
    assert latest == {"exports/1/a_new.zip", "exports/2/empty.zip"}


def test_row_counts_odd_archives(spark):
    got = S.table_row_counts(odd_archives(spark)).toPandas()
    counts = {(r.archive_path, r.table_name): r.row_count for r in got.itertuples()}
    assert counts[("exports/1/a_new.zip", "weight_record_table")] == 2
    assert counts[("exports/2/empty.zip", "weight_record_table")] == 0
    assert ("exports/2/empty.zip", "sqlite_sequence") in counts
    assert all(t != "recent_weight" for _, t in counts)
    assert {a for a, _ in counts} == {"exports/1/a_old.zip", "exports/1/a_new.zip",
                                      "exports/2/empty.zip", "exports/6/nodist.zip"}


def test_merge_and_daily_stats_odd_archives(spark, scratch_dir):
    arch = odd_archives(spark)
    merged = P.merged_archive_records(arch, "weight_record_table").toPandas()
    u1 = merged[merged.uuid == U1.hex()].iloc[0]
    assert u1.weight == 81000.0 and u1.source_archive == "exports/1/a_new.zip"
    assert u1.data_origin == "app.one"
    stats = P.archive_daily_stats_from(arch).toPandas()
    assert set(stats.subject_id) == {1}
    by_date = {r.local_date: r for r in stats.itertuples()}
    assert by_date[dt.date(2025, 1, 1)].weight == 81000.0
    assert by_date[dt.date(2024, 12, 31)].distance == 1000.0


def _brute_force(base_dir, table):
    """Decode every readable archive of the sample with zipfile and sqlite3 directly."""
    arch = pd.read_parquet(os.path.join(base_dir, "export_archives.parquet"))
    out = []
    for r in arch.itertuples():
        try:
            zf = zipfile.ZipFile(io.BytesIO(r.content))
            data = zf.read(MEMBER)
        except Exception:
            continue
        folder = tempfile.mkdtemp(prefix="paceline-bf-")
        path = os.path.join(folder, "db")
        with open(path, "wb") as fh:
            fh.write(data)
        con = sqlite3.connect(path)
        try:
            apps = dict(con.execute("SELECT row_id, package_name FROM application_info_table"))
            cols = [c[1] for c in con.execute(f"PRAGMA table_info({table})")]
            for row in con.execute(f"SELECT * FROM {table}"):
                d = dict(zip(cols, row))
                d["uuid"] = d["uuid"].hex()
                d["data_origin"] = apps.get(d.pop("app_info_id"))
                d.pop("client_record_id", None)
                d["archive_path"], d["subject_id"] = r.archive_path, r.subject_id
                out.append(d)
        except sqlite3.DatabaseError:
            pass
        con.close()
    return pd.DataFrame(out)


def _ms_to_ts(s):
    return pd.to_datetime(s, unit="ms")


@pytest.mark.parametrize("table", ["weight_record_table", "distance_record_table",
                                   "steps_record_table"])
def test_ingest_matches_brute_force(spark, scratch_dir, table):
    base = data_dir("sf0.001")
    got = P.ingest_table(spark, base, table, os.path.join(scratch_dir, table)).toPandas()
    exp = _brute_force(base, table)
    for c in P.TIME_COLUMNS[table]:
        if c in exp:
            exp[c] = _ms_to_ts(exp[c])
    cols = P.INGEST_COLUMNS[table]
    assert list(got.columns) == cols
    assert_same_rows(got, exp[cols], key=["archive_path", "row_id"])
    quarantine = P.read_quarantine(spark, os.path.join(scratch_dir, table)).toPandas()
    assert set(quarantine.reason) <= {"bad_zip", "missing_database", "bad_database"}
    assert len(quarantine) >= 1


def test_health_check_job_writes_quarantine(spark, scratch_dir):
    base = data_dir("sf0.001")
    report = P.archive_health_check(spark, base, scratch_dir).toPandas()
    assert len(report) == len(pd.read_parquet(os.path.join(base, "export_archives.parquet")))
    q = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).toPandas()
    assert set(q.archive_path) == set(report.loc[report.status != "ok", "archive_path"])


def test_merge_archive_weight_upsert_never_regresses(spark, scratch_dir):
    base = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "weights")
    first = P.merge_archive_weight_records(spark, base, target).toPandas()
    exp = _brute_force(base, "weight_record_table")
    exp = exp.sort_values("last_modified_time").groupby(["subject_id", "uuid"]).tail(1)
    assert len(first) == len(exp)
    again = P.merge_archive_weight_records(spark, base, target).toPandas()
    assert_same_rows(again, first, key=["subject_id", "uuid"])


def test_archive_files_round_trip(spark, scratch_dir):
    rows = odd_archives(spark).collect()
    root = os.path.join(scratch_dir, "exports")
    for r in rows:
        path = os.path.join(scratch_dir, r.archive_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(r.content)
    files = S.read_archive_files(spark, root)
    got = {os.path.relpath(p.replace("file:", ""), scratch_dir): (s, st) for p, s, st in
           P.health_check(files).select("archive_path", "subject_id", "status").collect()}
    assert {k: v[1] for k, v in got.items()} == EXPECTED_STATUS
    assert all(int(k.split("/")[1]) == v[0] for k, v in got.items())
    counts = S.table_row_counts(files).where("table_name = 'weight_record_table'").collect()
    by_file = {os.path.basename(r.archive_path): r.row_count for r in counts}
    assert by_file["a_new.zip"] == 2 and by_file["empty.zip"] == 0


def test_corrupt_compressed_data_is_a_bad_zip(spark):
    # Archives made up for the test: intact directory, damaged compressed bytes.
    good = _zip({MEMBER: _db_bytes(lambda c: _schema(
        c, weights=[(U1, T0, 1, T0, 0, T0, 80000.0)] * 50))})
    damaged = []
    for offset in (60, len(good) // 3, len(good) // 2):
        b = bytearray(good)
        for i in range(offset, offset + 16):
            b[i] ^= 0xFF
        damaged.append(bytes(b))
    for content in damaged:
        assert S.archive_status(content) in ("bad_zip", "bad_database")
    rows = [(f"exports/9/d{i}.zip", 9, dt.datetime(2025, 1, 1), c) for i, c in enumerate(damaged)]
    df = spark.createDataFrame(rows, "archive_path string, subject_id bigint, exported_at timestamp, content binary")
    assert P.health_check(df).count() == len(rows)
    assert S.decode_archive_table(df, "weight_record_table").count() >= 0


def test_single_open_decoder_matches_per_table_decoding(spark):
    arch = odd_archives(spark)
    tables = ("weight_record_table", "distance_record_table")
    both = S.decode_archives(arch, tables).cache()
    statuses = {r.archive_path: r.status for r in both.where("part = 'status'").collect()}
    assert statuses == EXPECTED_STATUS
    for table in tables:
        cols = [n for n, _ in S.RECORD_TABLES[table]] + ["archive_path", "subject_id"]
        got = both.where(both.part == table).select(*cols).toPandas()
        exp = S.decode_archive_table(arch, table).select(*cols).toPandas()
        assert_same_rows(got, exp, key=["archive_path", "row_id"])
    both.unpersist()


def _has_both_tables(content) -> bool:
    try:
        data = zipfile.ZipFile(io.BytesIO(content)).read(MEMBER)
    except Exception:
        return False
    path = os.path.join(tempfile.mkdtemp(prefix="paceline-bf-"), "db")
    with open(path, "wb") as fh:
        fh.write(data)
    try:
        con = sqlite3.connect(path)
        names = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
        con.close()
    except sqlite3.DatabaseError:
        return False
    return {"weight_record_table", "distance_record_table"} <= names


def test_archive_daily_stats_matches_brute_force(spark):
    base = data_dir("sf0.001")
    arch = pd.read_parquet(os.path.join(base, "export_archives.parquet"))
    w = _brute_force(base, "weight_record_table")
    d = _brute_force(base, "distance_record_table")
    usable = arch[[_has_both_tables(c) for c in arch.content]]
    latest = usable.sort_values("exported_at").groupby("subject_id").tail(1).archive_path
    w, d = w[w.archive_path.isin(latest)], d[d.archive_path.isin(latest)]
    day = 86_400_000
    w = w[w.local_date_time.notna()].assign(day=lambda x: x.local_date_time // day)
    d = d[d.local_date_time_start_time.notna()].assign(
        day=lambda x: x.local_date_time_start_time // day)
    dw = w.groupby(["subject_id", "day"]).weight.mean()
    dd = d.groupby(["subject_id", "day"]).distance.sum(min_count=0)
    j = pd.concat([dw, dd], axis=1).reset_index().sort_values(["subject_id", "day"])
    j["miles"] = j.distance * 0.000621371
    j["sum7"] = j.groupby("subject_id").miles.transform(lambda s: s.rolling(7).sum())
    got = P.archive_daily_stats(spark, base).toPandas().sort_values(["subject_id", "local_date"])
    assert len(got) == len(j)
    for (g, e) in zip(got.itertuples(), j.itertuples()):
        assert g.subject_id == e.subject_id
        assert (g.local_date - dt.date(1970, 1, 1)).days == e.day
        for a, b in ((g.weight, e.weight), (g.distance, e.distance),
                     (g.distance_miles_7d_sum, e.sum7)):
            assert (pd.isna(a) and pd.isna(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_damaged_inner_pages_give_no_rows(spark):
    weights = [(i.to_bytes(16, "big"), 1, 1, i, 0, i, 80000.0) for i in range(5000)]
    data = bytearray(_db_bytes(lambda con: _schema(con, weights)))
    # Deliberately corrupted for the test: a page in the middle of the weight records.
    middle = len(data) // 2 // 4096 * 4096
    data[middle:middle + 4096] = b"\xff" * 4096
    archives = spark.createDataFrame(
        [("a.zip", 1, dt.datetime(2025, 1, 1), bytearray(_zip({MEMBER: bytes(data)})))],
        "archive_path string, subject_id long, exported_at timestamp, content binary")
    assert S.archive_status(archives.first()["content"]) == S.BAD_DATABASE
    assert S.decode_archive_table(archives, "weight_record_table").count() == 0
    landed = S.decode_archives(archives, ("weight_record_table",)).select("part", "status").collect()
    assert [tuple(row) for row in landed] == [("status", S.BAD_DATABASE)]
