"""Activity fetches kept as JSON files (one object per line, or arrays of objects).

Start times are read as text and parsed by the jobs, because a ``Z``-suffixed
local start is a wall-clock reading, not an instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline import schemas


def read_activity_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read fetched activities with the declared activities schema.

    ``multiline=True`` reads files holding one JSON array (a fetched page)
    each; such files cannot be split, so keep pages modest in size.
    """
    return (spark.read.schema(schemas.ACTIVITIES).option("multiLine", multiline)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .json(path))
