"""Cleaning of the ``documents`` table for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and gets what the one before it kept.
``run`` writes each stage's result to the shared checkpoint folder, so a
failure costs one stage at most. The last stage returns token ids.

Stages whose last step hands texts to Python write what it returns themselves,
as the limit on the size of its batches holds only while the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paceline.llm import decontamination, exact_dedup, language_id, near_dedup, sentencepiece_backend
from paceline.llm.tables import read, small_batches, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found."""
    with small_batches(spark):
        return stored(language_id.keep_identified(docs), "identified")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    with small_batches(spark):
        return decontamination.keep_clean(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into token ids and check that they decode to it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with small_batches(spark):
        return stored(sentencepiece_backend.encode_texts(docs, model).drop("decoded"), "token-ids")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
