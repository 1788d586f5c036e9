"""Streaming readers over the record tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paceline import schemas
from paceline.session import local_path
from paceline.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one input table as they arrive.

    A table stored as a folder streams every file that lands in it; a table
    stored as a single file streams that file from its parent folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lp = local_path(path)
    if lp is not None and os.path.isfile(lp):
        return reader.option("pathGlobFilter", os.path.basename(lp)).parquet(os.path.dirname(path))
    return reader.parquet(path)
