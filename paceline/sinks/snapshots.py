"""Writers of published snapshots, partitioned by person.

Each publication is a complete new version below the output folder. Readers see
the previous one until the new one is whole, and nothing of an earlier
publication remains in a later one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.sinks.versioned import VersionedTable


def _resolved(path: str) -> str:
    """The path with its file system and without relative parts."""
    spark = SparkSession.active()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def refuse_input_overlap(output_path: str, input_paths: Iterable[str]) -> None:
    """Raise if the output would overwrite (or sit inside) one of the job's inputs."""
    out = _resolved(output_path)
    for src in input_paths:
        s = _resolved(src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise ValueError(f"output path {output_path!r} overlaps input {src!r}")


def export_rows(df: DataFrame, date_col: str = "local_date") -> DataFrame:
    """Shape rows for a text snapshot: the date as yyyy-MM-dd text, NaN as missing."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if name == date_col:
            c = F.date_format(c, "yyyy-MM-dd")
        elif dtype in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(dtype))
        cols.append(c.alias(name))
    return df.select(*cols)


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str,
                      sort_cols: Sequence[str] = (), header: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_col`` into a new folder.

    Rows are hash-distributed on the partition column first, so each partition
    folder is written by one task as one file (a person's log is bounded by
    their number of dates and runs).
    """
    out = df.repartition(partition_col)
    if sort_cols:
        out = out.sortWithinPartitions(partition_col, *sort_cols)
    writer = out.write.partitionBy(partition_col)
    if fmt == "csv":
        writer = writer.option("header", header).option("nullValue", "").option("emptyValue", "")
    writer.format(fmt).save(path)


def write_snapshot(df: DataFrame, path: str, partition_col: str, fmt: str,
                   sort_cols: Sequence[str] = (), header: bool = False) -> str:
    """Write ``df`` as the next version below ``path`` and return that version's folder."""
    version = VersionedTable(df.sparkSession, path).next_path()
    write_partitioned(df, version, partition_col, fmt, sort_cols, header)
    return version


def read_partitioned(spark, path: str, schema: T.StructType, fmt: str,
                     header: bool = False) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", header).option("nullValue", "")
    return reader.load(path)


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` with ``schema``, or no rows when nothing was written there.

    A partitioned write creates no folder for an outcome that has no rows.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.createDataFrame([], schema)


def remove_own_folder(spark, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
