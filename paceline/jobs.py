"""Catalogue of the jobs by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paceline.plans import (
    accounts, activities, approx, archives, daily, intervals, models, publishing, quality, refresh, samples,
    summaries, training_log, trends,
)
from paceline.streaming import jobs as streams

_MODULES = [daily, activities, training_log, archives, quality, refresh, summaries, intervals,
            approx, models, streams, samples, accounts, publishing, trends]

_EXCLUDE = {"build_training_log", "health_check", "ingest_table", "read_ingested",
            "read_quarantine", "merge_archives", "upsert_activity_batch", "upsert_current_records",
            "merged_archive_records", "archive_daily_stats_from",
            "decoded_records", "current_notes", "current_health_record_rows", "backfill_range",
            "publish_csv", "runs_table", "active_subject_days", "activity_features",
            "type_estimator", "decode_distance_rows", "latest_weight_per_subject",
            "lateness_bucket", "first_failure", "split_quarantine"}


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every job taking ``(spark, base_dir, ...)``, or a folder of archives in its place, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _EXCLUDE or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "base_dir"], ["spark", "archives_dir"]):
                found[name] = fn
    return dict(sorted(found.items()))
