"""Pick the current version of re-exported or re-fetched records.

Health records are re-exported under the same ``uuid`` with a later
``last_modified_time``; activities are fetched again with a later
``fetched_at``. Rows equal in (key, version) are verbatim copies, so any of
them may stand for the version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _is_fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED_WIDTH) and not isinstance(dtype, T.DecimalType)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending columns).

    Plans as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle, so repeated versions are dropped
    map-side and a key with many versions never reaches one task whole.
    """
    cols = list(columns) if columns is not None else df.columns
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .select(*cols)
    )


def latest_values(df: DataFrame, key: str | Sequence[str], version: str,
                  columns: Sequence[str]) -> DataFrame:
    """Current version per key carrying only ``columns``.

    When every carried column is fixed-width this is a single hash aggregate of
    ``max_by`` values (partial aggregation before the shuffle, no sort); other
    column types fall back to :func:`latest_per_key`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = {f.name: f.dataType for f in df.schema.fields}
    carried = [c for c in columns if c not in keys]
    if all(_is_fixed_width(fields[c]) for c in carried + [version]):
        aggs = [F.max_by(c, version).alias(c) for c in carried if c != version]
        if version in carried:
            aggs.append(F.max(version).alias(version))
        return df.groupBy(*keys).agg(*aggs).select(*columns)
    return latest_per_key(df, keys, [F.col(version).desc()], columns)


def current_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Health records at their latest ``last_modified_time`` per ``uuid``."""
    return latest_values(records, "uuid", "last_modified_time", columns)


def latest_fetch(activities: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Activities at their latest ``fetched_at`` per ``activity_id``."""
    return latest_per_key(activities, ["activity_id"], [F.col("fetched_at").desc()], columns)
