"""A table kept as numbered immutable versions in shared storage.

Each commit writes a complete new version folder ``v=<n>``; a version counts
once its ``_SUCCESS`` marker exists, so a job that dies mid-write leaves no
half-visible table and simply rewrites that version when rerun. Readers always
see the newest complete version. Writing version ``n`` from version ``n - 1``
also cuts the lineage of long-running merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        #: Versions that this object has written and not removed again, oldest first.
        self.written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    done.append(int(name[len(_PREFIX):]))
        return sorted(done)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:010d}"

    def next_path(self) -> str:
        """A folder for the next version that holds nothing, not even a version left unfinished."""
        fs, jvm = self._fs()
        number = (self.latest_version() or 0) + 1
        while fs.exists(jvm.org.apache.hadoop.fs.Path(self.version_path(number))):
            number += 1
        return self.version_path(number)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.format(self.fmt).load(self.version_path(v))

    def parts(self, version: int) -> list[str]:
        """Names of the folders in a version, as of its partitions."""
        fs, jvm = self._fs()
        return [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.version_path(version)))
                if status.isDirectory()]

    def commit(self, df: DataFrame, version: int | None = None, partition_by: str | None = None) -> int:
        """Write ``df`` as ``version`` (default: next number) and return the number.

        With ``partition_by``, each value of that column gets a folder; large
        ones are split over several tasks and files.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite").format(self.fmt)
        if partition_by:
            # Leaves nothing of an unfinished version.
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
        writer.save(self.version_path(version))
        self.written = sorted({*self.written, version})
        return version

    def expire(self, keep: int) -> list[int]:
        """Remove all but the newest ``keep`` versions that this object has written; return those removed.

        The newest version always stays, so ``keep`` is at least 1. What others
        have written stays too.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        fs, jvm = self._fs()
        gone, self.written = self.written[:-keep], self.written[-keep:]
        for version in gone:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.version_path(version)), True)
        return gone
