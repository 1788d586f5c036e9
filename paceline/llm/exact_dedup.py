"""Exact deduplication with a stream's keyed state as the register of known texts.

Every text leaves a compact fingerprint: the digest of its bytes, its
identifier and the file that holds it. A streaming aggregation keeps, for each
digest, the smallest identifier with its locator and the number of copies. Its
state has no watermark, so it never expires, and lies in RocksDB on disk. A
digest seen again is only a hit: the full texts are then compared, and texts
that merely share a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.tables import read, rows_of, stored
from paceline.session import fresh_work_path

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    # Each batch saves what it changed, not the whole state again.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Space set aside for logs would outweigh the state of a small partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def register(fingerprints: DataFrame, state_dir: str, files_per_batch: int = 4096) -> DataFrame:
    """Stream fingerprints into the keyed state below ``state_dir`` and return the state.

    ``fingerprints`` (doc_id, digest, locator) is a table of files; calling
    again with the same folder after more files have landed adds only those.
    Returns digest, first (doc_id, locator) and copies.
    """
    spark = fingerprints.sparkSession
    folder = fingerprints.inputFiles()[0].rpartition("/")[0]
    arriving = (spark.readStream.schema(fingerprints.schema)
                .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    known = arriving.groupBy("digest").agg(F.min(F.struct("doc_id", "locator")).alias("first"),
                                           F.count("*").alias("copies"))
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        (known.writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", state_dir).trigger(availableNow=True)
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(state_dir)
    first, copies = (F.col("value").getField(f.name)
                     for f in state.schema["value"].dataType.fields)
    return state.select("key.digest", first.alias("first"), copies.alias("copies"))


def duplicate_groups(docs: DataFrame, digest=text_digest) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which document stays for its text.

    Returns doc_id, keep_id (the smallest doc_id with an equal text), group_size,
    kept and text_sha256. Texts are equal when the same after
    :func:`normal_text`; null texts, empty ones and ones of white space alone
    follow that rule. Other columns are ignored; an empty table gives no rows.
    Rows that repeat a doc_id count as copies of their own.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("normal"))
    prints = stored(docs.select(
        "doc_id", digest(normal_text(F.col("text"))).alias("digest"),
        F.input_file_name().alias("locator"),
        text_digest(normal_text(F.col("text"))).alias("text_sha256")), "fingerprints")
    keys = prints.select("doc_id", "digest", "text_sha256")
    if not prints.inputFiles() or prints.isEmpty():
        return keys.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), "text_sha256")
    known = register(prints, fresh_work_path(spark, "known-texts"))
    found = keys.join(known.select("digest", "copies", F.col("first.doc_id").alias("keep_id")), "digest")
    alone = found.where("copies = 1").select("doc_id", "keep_id", F.col("copies").alias("group_size"), "text_sha256")

    repeated = stored(found.where("copies > 1").distinct(), "repeated")
    hits = stored(rows_of(texts, repeated.select("doc_id")).join(repeated, "doc_id")
                  .where(digest(F.col("normal")) == F.col("digest")), "hits")
    keepers = (hits.where("doc_id = keep_id").groupBy("digest")
               .agg(F.min("normal").alias("kept_text")))
    # The other text is null but for digests that two texts share.
    checked = hits.join(keepers, "digest").select(
        "doc_id", "digest", "text_sha256",
        F.when(F.col("normal") != F.col("kept_text"), F.col("normal")).alias("other"))
    sizes = (checked.groupBy("digest", "other")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
             .withColumnsRenamed({"digest": "d", "other": "o"}))
    copies = checked.join(sizes, (F.col("digest") == F.col("d")) & F.col("other").eqNullSafe(F.col("o")))
    return (alone.unionByName(copies.select("doc_id", "keep_id", "group_size", "text_sha256"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text a smaller doc_id has too."""
    dropped = duplicate_groups(docs).where("not kept").select("doc_id")
    return rows_of(docs, dropped, "left_anti")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each text of the ``documents`` table."""
    return duplicate_groups(read(spark, base_dir, "documents"))
