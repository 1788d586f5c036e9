"""paceline: Spark jobs that turn raw health and workout records into training logs.

The package is organised as
  functions/  Column expressions (time decoding, unit conversion, pace)
  sources/    readers for the record tables, activity fetches and export archives
  operators/  DataFrame -> DataFrame building blocks (versions, daily series, windows, intervals)
  plans/      the jobs themselves: one function per query, taking (spark, base_dir, ...)
  sinks/      snapshot writers (CSV / Parquet, partition-replacing)
  streaming/  Structured Streaming variants of the ingest and upsert jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (archive decoding, smoothing, change
# streams) are shipped by value, so executors need not have this package
# installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
