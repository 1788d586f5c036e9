"""Derived run metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pace(minutes: Column, miles: Column) -> Column:
    """Minutes per mile: 0 for zero or negative distance, NULL if an input is NULL."""
    return F.when(miles > 0, minutes / miles).when(
        miles.isNotNull() & minutes.isNotNull(), F.lit(0.0)
    )
