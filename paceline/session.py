"""Session construction and the shared working folder.

Jobs that must materialise state (snapshots, quarantine lists, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes job state with it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    # Jobs never depend on the zone (times are decoded as wall clock), but
    # pinning it keeps timestamps printed and written the same everywhere.
    "spark.sql.session.timeZone": "UTC",
    # Joins of per-person daily tables reuse the per-person partitioning of
    # their inputs instead of re-shuffling on (person, date); the inputs are
    # already aggregated, so a heavy person cannot overload a task.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep one state entry per record; RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Tables checkpointed for one plan go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "paceline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table once to the shared checkpoint folder and read it from there.

    Used where one derived table feeds several branches of a plan, so the
    records behind it are read and shuffled once; also cuts lineage. When the
    folder is configured only on the session, the context is pointed at it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared checkpoint folder (same path on every run)."""
    return "/".join([checkpoint_root(spark), "paceline", *parts])


# Version of the folder layout below the checkpoint folder; bumped whenever a
# job's state format changes so old state is never resumed by new code.
STATE_LAYOUT = "v8"


def dataset_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A stable path for state derived from one input dataset.

    Tables merged, published or streamed from ``base_dir`` live below a key
    of that input location, so runs over different inputs never share state
    while reruns over the same input resume it.
    """
    key = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:16]
    return work_path(spark, STATE_LAYOUT, key, *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
