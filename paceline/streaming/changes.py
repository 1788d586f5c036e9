"""Keep a table of the newest copy of every record up to date from a stream.

A streaming aggregation keeps one row per key in its state: the copy with the
greatest version so far. For every key that a micro-batch touches, that copy is
landed in ``changes/epoch=<n>``, which a replayed batch writes again. Readers
take the newest landed copy per key, so results depend on versions alone, never
on when or in which order copies arrived. A batch costs work in proportion to
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.versions import latest_per_key

COMPACT_AFTER = 64


def land_newest(stream: DataFrame, key: str, version: str, root: str, run,
                compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Run the stream; return the newest copy of every key landed under ``root`` so far.

    Once more than ``compact_after`` epochs have landed since the last base,
    they are folded into a new one, so readers open a bounded number of epochs.
    """
    state = stream.groupBy(key).agg(F.max_by(F.struct(*stream.columns), F.col(version)).alias("_newest"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.select("_newest.*").write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch_id}")

    run(state.writeStream.outputMode("update").foreachBatch(handle), f"{root}/checkpoint")

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [key], [F.col(version).desc()], stream.columns)

    log = EpochLog(stream.sparkSession, root, stream.schema, newest)
    log.compact_if_due(compact_after)
    return newest(log.read())


class EpochLog:
    """Rows landed per micro-batch under ``changes/epoch=<n>``, plus an optional folded base.

    ``fold`` turns any set of landed rows into the equivalent smaller set (the
    newest copy per key); compaction writes the fold of everything landed as
    ``base/upto=<n>``, and readers take the newest base plus the epochs after it.
    """

    def __init__(self, spark, root: str, schema: T.StructType, fold):
        self.spark, self.root, self.schema, self.fold = spark, root, schema, fold

    def _children(self, folder: str, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith(prefix) and fs.exists(done):
                found.append(int(name[len(prefix):]))
        return sorted(found)

    def base_epoch(self) -> int | None:
        bases = self._children(f"{self.root}/base", "upto=")
        return bases[-1] if bases else None

    def _later_epochs(self) -> list[int]:
        base = self.base_epoch()
        return [e for e in self._children(f"{self.root}/changes", "epoch=")
                if base is None or e > base]

    def read(self) -> DataFrame:
        """Rows of the newest base plus every epoch landed after it."""
        later = self._later_epochs()
        if later:
            paths = [f"{self.root}/changes/epoch={e}" for e in later]
            rows = self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.names)
        else:
            rows = self.spark.createDataFrame([], self.schema)
        base = self.base_epoch()
        if base is not None:
            rows = self.spark.read.schema(self.schema).parquet(
                f"{self.root}/base/upto={base}").select(*self.schema.names).unionByName(rows)
        return rows

    def compact_if_due(self, compact_after: int) -> None:
        """Fold everything landed into a new base once more than ``compact_after`` epochs follow the last."""
        later = self._later_epochs()
        if len(later) > compact_after:
            self.fold(self.read()).select(*self.schema.names).write.mode("overwrite").parquet(
                f"{self.root}/base/upto={later[-1]}")
