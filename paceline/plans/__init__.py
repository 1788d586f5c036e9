"""The jobs: one function per query, taking ``(spark, base_dir, ...)`` and returning a DataFrame.

``base_dir`` is a folder holding one Parquet file or folder per input table
(``weight_records.parquet``, ``activities.parquet``, ...).
"""
