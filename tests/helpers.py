"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "subjects", "weight_records", "distance_records", "steps_records", "activities",
    "activity_streams",
    "log_notes", "export_archives",
]


def data_dir(name: str) -> str:
    """Folder of one sample scale (``sf0.001``, ``odd``, ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return v
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and hasattr(a, "hour") and hasattr(b, "hour"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, key=None):
    """Both frames hold the same multiset of rows (floats within 1e-9)."""
    columns = list(columns or actual.columns)
    assert list(actual.columns) == columns or set(columns) <= set(actual.columns)
    assert set(columns) <= set(expected.columns), set(columns) - set(expected.columns)
    a = _rows(actual, columns)
    e = _rows(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if key:
        idx = [columns.index(k) for k in key]
        a.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        a.sort(key=_key)
        e.sort(key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y), f"column {c}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"


def check_against_sql(spark_df, base_dir: str, sql: str, key=None):
    expected = duck(base_dir).execute(sql).df()
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert_same_rows(actual, expected, key=key)
    return actual
