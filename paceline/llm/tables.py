"""Reading the corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.session import fresh_work_path
from paceline.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table, with the columns that its files have."""
    return spark.read.parquet(table_path(base_dir, name))


#: For rows of megabytes each. Parquet otherwise gathers a hundred rows before it looks at their size,
#: and a reader takes all that were written together into memory at once.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def stored(df: DataFrame, name: str, compression: str = "snappy", options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it from there.

    Cuts lineage, so a lost executor costs only the tasks that it ran, and
    spares later branches of a plan the work behind ``df``. ``options`` go to
    the writer.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 1 << 22) -> Iterator[None]:
    """Within it, Python functions get batches of about ``most_bytes`` or a single larger row.

    By default a task holds up to 64 MB of texts at once, in the JVM and again in
    Python. The setting counts when a job starts, so run the job within it.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


#: So many identifiers fit any executor many times over.
BROADCAST_ROWS = 1 << 20


def rows_of(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose identifier is in ``ids`` (one column), or not in it (``left_anti``).

    Long texts stay where they are if the identifiers are few enough to send to
    every task; beyond that number both sides are shuffled.
    """
    ids = stored(ids.distinct(), "ids")
    side = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return df.join(side, ids.columns[0], how).select(*df.columns)
