"""Export archives: zip files that each hold one SQLite health-record database.

Archives arrive either as rows of a table (``archive_path, subject_id,
exported_at, content``) or as files in storage (:func:`read_archive_files`).
Each archive is opened whole by one Python task; the database is loaded into
an in-memory SQLite connection (no local scratch files), its tables are read
with a cursor and emitted in bounded chunks, and Spark does everything after
that. Unreadable archives never fail a task: they get a status instead.

Archives reach Python in Arrow batches bounded by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so a task
holds at most that much archive content at once (or one larger archive).
"""

from __future__ import annotations

import io
import sqlite3
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATABASE_MEMBER = "health_connect_export.db"
REQUIRED_TABLES = ("weight_record_table", "distance_record_table")
CHUNK_ROWS = 50_000

OK, BAD_ZIP, MISSING_DATABASE, BAD_DATABASE, MISSING_TABLE = (
    "ok", "bad_zip", "missing_database", "bad_database", "missing_table",
)

ARCHIVE_COLUMNS = ["archive_path", "subject_id", "exported_at"]

# Columns read from each record table: (name, Spark type, SQL expression).
_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
RECORD_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "weight_record_table": [
        ("row_id", _L), ("uuid", _S), ("last_modified_time", _L), ("time", _L),
        ("zone_offset", _I), ("local_date_time", _L), ("weight", _D), ("data_origin", _S),
    ],
    "distance_record_table": [
        ("row_id", _L), ("uuid", _S), ("last_modified_time", _L), ("start_time", _L),
        ("end_time", _L), ("start_zone_offset", _I), ("end_zone_offset", _I),
        ("local_date_time_start_time", _L), ("local_date_time_end_time", _L),
        ("distance", _D), ("data_origin", _S),
    ],
    "steps_record_table": [
        ("row_id", _L), ("uuid", _S), ("last_modified_time", _L), ("start_time", _L),
        ("end_time", _L), ("start_zone_offset", _I), ("end_zone_offset", _I),
        ("local_date_time_start_time", _L), ("local_date_time_end_time", _L),
        ("count", _L), ("data_origin", _S),
    ],
}


def open_database(content: bytes | None) -> tuple[str, sqlite3.Connection | None]:
    """Open the archive's database in memory; return (status, connection or None)."""
    if content is None:
        return BAD_ZIP, None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            if DATABASE_MEMBER not in zf.namelist():
                return MISSING_DATABASE, None
            data = zf.read(DATABASE_MEMBER)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, struct.error, EOFError,
            OSError, ValueError, NotImplementedError, RuntimeError):
        return BAD_ZIP, None
    image = bytearray(data)
    if len(image) >= 20 and image[18:20] == b"\x02\x02":
        # WAL-mode header: the log is not part of the export, so open in rollback mode.
        image[18:20] = b"\x01\x01"
    con = sqlite3.connect(":memory:")
    try:
        con.deserialize(bytes(image))
        # Damaged pages are found before any row is read, so no part of an archive passes for all of it.
        if con.execute("PRAGMA quick_check(1)").fetchone() != ("ok",):
            raise sqlite3.DatabaseError("damaged pages")
    except (sqlite3.DatabaseError, ValueError, OverflowError):
        con.close()
        return BAD_DATABASE, None
    return OK, con


def _tables(con: sqlite3.Connection) -> list[str]:
    return [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")]


def archive_status(content: bytes | None) -> str:
    """First failing check of an archive, or ``ok``."""
    status, con = open_database(content)
    if con is None:
        return status
    try:
        present = set(_tables(con))
        return OK if all(t in present for t in REQUIRED_TABLES) else MISSING_TABLE
    except sqlite3.DatabaseError:
        return BAD_DATABASE
    finally:
        con.close()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _select_sql(con: sqlite3.Connection, table: str, fields) -> str:
    present = {r[1] for r in con.execute(f"PRAGMA table_info({_quote(table)})")}
    has_apps = "application_info_table" in set(_tables(con))
    parts = []
    for name, _ in fields:
        if name == "uuid":
            parts.append("lower(hex(t.uuid))" if "uuid" in present else "NULL")
        elif name == "data_origin":
            parts.append("a.package_name" if has_apps and "app_info_id" in present else "NULL")
        else:
            parts.append(f"t.{_quote(name)}" if name in present else "NULL")
    join = (" LEFT JOIN application_info_table a ON t.app_info_id = a.row_id"
            if has_apps and "app_info_id" in present else "")
    return f"SELECT {', '.join(parts)} FROM {_quote(table)} t{join}"


def decoded_schema(table: str, with_status: bool = False) -> T.StructType:
    fields = ([T.StructField("archive_path", _S), T.StructField("subject_id", _L),
               T.StructField("exported_at", T.TimestampType())]
              + [T.StructField(n, t) for n, t in RECORD_TABLES[table]])
    if with_status:
        fields.append(T.StructField("status", _S))
    return T.StructType(fields)


def _decoder(table: str):
    """Per archive: its decoded rows (status NULL), or one status row if it cannot be read."""
    fields = RECORD_TABLES[table]
    names = [n for n, _ in fields]
    out_cols = ARCHIVE_COLUMNS + names + ["status"]

    def failed(path, subject, exported, status):
        row = {c: None for c in out_cols}
        row.update(archive_path=path, subject_id=subject, exported_at=exported, status=status)
        return pd.DataFrame([row], columns=out_cols)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, subject, exported, content in zip(
                pdf["archive_path"], pdf["subject_id"], pdf["exported_at"], pdf["content"]
            ):
                status, con = open_database(content)
                if con is None:
                    yield failed(path, subject, exported, status)
                    continue
                try:
                    if table not in set(_tables(con)):
                        continue
                    cur = con.execute(_select_sql(con, table, fields))
                    while True:
                        rows = cur.fetchmany(CHUNK_ROWS)
                        if not rows:
                            break
                        chunk = pd.DataFrame.from_records(rows, columns=names)
                        chunk.insert(0, "exported_at", exported)
                        chunk.insert(0, "subject_id", subject)
                        chunk.insert(0, "archive_path", path)
                        chunk["status"] = None
                        yield chunk[out_cols]
                except sqlite3.DatabaseError:
                    yield failed(path, subject, exported, BAD_DATABASE)
                finally:
                    con.close()

    return decode


def _spread(archives: DataFrame) -> DataFrame:
    """One archive is one unit of work: hash archives across tasks before opening them."""
    return archives.select(*ARCHIVE_COLUMNS, "content").repartition("archive_path")


def decode_archive_table_with_status(archives: DataFrame, table: str) -> DataFrame:
    """Decoded rows of ``table`` (``status`` NULL) plus one status row per unreadable archive.

    One pass over the archives serves both the record table and the
    quarantine list.
    """
    return _spread(archives).mapInPandas(_decoder(table), decoded_schema(table, True))


def decode_archive_table(archives: DataFrame, table: str) -> DataFrame:
    """Rows of one record table from every readable archive, times still epoch ms.

    ``uuid`` becomes 32 lower-case hex digits and ``data_origin`` the app
    package matched on ``app_info_id``. Archives that cannot be read, or lack
    the table, contribute no rows.
    """
    tagged = decode_archive_table_with_status(archives, table)
    return tagged.where(F.col("status").isNull()).drop("status")


def multi_table_schema(tables: Sequence[str]) -> T.StructType:
    """Archive columns, ``part`` (``status`` or a table name), ``status``, then every table's columns."""
    fields = [T.StructField("archive_path", _S), T.StructField("subject_id", _L),
              T.StructField("exported_at", T.TimestampType()), T.StructField("part", _S),
              T.StructField("status", _S)]
    seen = {f.name for f in fields}
    for table in tables:
        for name, dtype in RECORD_TABLES[table]:
            if name not in seen:
                fields.append(T.StructField(name, dtype))
                seen.add(name)
    return T.StructType(fields)


def _multi_decoder(tables: Sequence[str], required: Sequence[str]):
    """Per archive: one status row, then the rows of each requested table it holds."""
    out_cols = multi_table_schema(tables).names

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, subject, exported, content in zip(
                pdf["archive_path"], pdf["subject_id"], pdf["exported_at"], pdf["content"]
            ):
                status, con = open_database(content)
                present = set()
                if con is not None:
                    try:
                        present = set(_tables(con))
                        if not all(t in present for t in required):
                            status = MISSING_TABLE
                    except sqlite3.DatabaseError:
                        con.close()
                        status, con = BAD_DATABASE, None
                head = {c: None for c in out_cols}
                head.update(archive_path=path, subject_id=subject, exported_at=exported,
                            part="status", status=status)
                yield pd.DataFrame([head], columns=out_cols)
                if con is None:
                    continue
                try:
                    for table in tables:
                        if table not in present:
                            continue
                        fields = RECORD_TABLES[table]
                        names = [n for n, _ in fields]
                        cur = con.execute(_select_sql(con, table, fields))
                        while True:
                            rows = cur.fetchmany(CHUNK_ROWS)
                            if not rows:
                                break
                            chunk = pd.DataFrame.from_records(rows, columns=names)
                            chunk["archive_path"], chunk["subject_id"] = path, subject
                            chunk["exported_at"], chunk["part"], chunk["status"] = exported, table, None
                            yield chunk.reindex(columns=out_cols)
                except sqlite3.DatabaseError:
                    continue
                finally:
                    con.close()

    return decode


def decode_archives(archives: DataFrame, tables: Sequence[str],
                    required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Status of every archive and the rows of several record tables, opening each archive once.

    ``part`` tells the row kind: ``status`` rows carry the archive's health
    status (usable ones hold all ``required`` tables); table rows carry that
    table's columns (others NULL).
    """
    return _spread(archives).mapInPandas(_multi_decoder(tables, required), multi_table_schema(tables))


def _status_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        yield pd.DataFrame({
            "archive_path": pdf["archive_path"],
            "subject_id": pdf["subject_id"],
            "exported_at": pdf["exported_at"],
            "status": [archive_status(c) for c in pdf["content"]],
        })


STATUS_SCHEMA = T.StructType([
    T.StructField("archive_path", _S), T.StructField("subject_id", _L),
    T.StructField("exported_at", T.TimestampType()), T.StructField("status", _S),
])


def archive_statuses(archives: DataFrame) -> DataFrame:
    """``archive_path, subject_id, exported_at, status`` for every archive."""
    return _spread(archives).mapInPandas(_status_rows, STATUS_SCHEMA)


COUNT_SCHEMA = T.StructType([
    T.StructField("archive_path", _S), T.StructField("subject_id", _L),
    T.StructField("table_name", _S), T.StructField("row_count", _L), T.StructField("status", _S),
])


def _count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, subject, content in zip(pdf["archive_path"], pdf["subject_id"], pdf["content"]):
            status, con = open_database(content)
            if con is None:
                out.append((path, subject, None, None, status))
                continue
            try:
                counts = [(name, con.execute(f"SELECT count(*) FROM {_quote(name)}").fetchone()[0])
                          for name in _tables(con)]
                out.extend((path, subject, name, n, None) for name, n in counts)
            except sqlite3.DatabaseError:
                out.append((path, subject, None, None, BAD_DATABASE))
            finally:
                con.close()
        if out:
            yield pd.DataFrame.from_records(out, columns=[f.name for f in COUNT_SCHEMA.fields])


def table_row_counts_with_status(archives: DataFrame) -> DataFrame:
    """Per archive, one row per table with its row count, or one status row if unreadable."""
    return _spread(archives).mapInPandas(_count_rows, COUNT_SCHEMA)


def table_row_counts(archives: DataFrame) -> DataFrame:
    """Rows of every table (including empty and ``sqlite_*`` tables, not views) per archive."""
    return table_row_counts_with_status(archives).where(F.col("status").isNull()).drop("status")


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archives stored as files under ``exports/<subject_id>/...zip``.

    The person comes from the folder name and the export date from the
    ``yyyymmdd`` at the end of the file name. Only files without such a date
    count as exported when they were last modified.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(
        F.col("path").alias("archive_path"),
        F.regexp_extract("path", r"/(\d+)/[^/]+$", 1).try_cast("bigint").alias("subject_id"),
        F.coalesce(F.try_to_timestamp(F.regexp_extract("path", r"(\d{8})\.zip$", 1), F.lit("yyyyMMdd")),
                   "modificationTime").alias("exported_at"),
        "content",
    )


def with_status_latest(statuses: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Flag the newest usable archive of each person (``is_latest``)."""
    w = Window.partitionBy(*keys).orderBy(
        F.when(F.col("status") == OK, 0).otherwise(1), F.col("exported_at").desc(),
        F.col("archive_path").desc(),
    )
    return statuses.withColumn(
        "is_latest", (F.row_number().over(w) == 1) & (F.col("status") == OK)
    )
