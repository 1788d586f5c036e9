"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface and the job that applies it to the tables of a folder. Intermediate
tables live below the shared folder named by ``spark.checkpoint.dir``.
"""
