"""A web archive that stores each payload once, under its digest.

An archive is a folder with two Parquet tables. ``payloads`` holds the bytes of
every distinct payload under their SHA-256. ``records`` holds, for each record,
its exact WARC header and the digest of its payload. Joining the two gives the
original records back, byte for byte. The first record of a payload is a
``response``; later ones are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.tables import read
from paceline.session import fresh_work_path

_URN = "urn:page:"
_CRLF = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    # 10 hex digits are 8 base-32 digits, four times.
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0")
             for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(least_bytes: int, date: str) -> Column:
    """The WARC header of a record of that date, from page_id, url, first_id, payload_bytes and payload_digest."""
    revisit = (F.col("page_id") != F.col("first_id")) & (F.col("payload_bytes") >= least_bytes)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit(f"<{_URN}"), F.col(page_id).cast("string"), F.lit(">"))

    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        # A header is one line; white space that would break it is written as in a URL.
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"))).otherwise(F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first_id")), line("WARC-Profile", F.lit(_SAME_PAYLOAD))))
        .otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit(_CRLF))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, captured_at: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to a new archive at ``path``.

    The payload is the html in UTF-8; null html is an empty payload and a null
    url leaves its header out. Payloads of fewer than ``least_bytes`` bytes are
    never revisits. All records carry the time ``captured_at`` (with its time
    zone; now, if none is given), as pages say nothing of theirs. Rows that repeat a page_id become records of their own with
    equal headers. Payloads are grouped by their full bytes beside the digest,
    so the write fails if two payloads ever share a digest, rather than lose one.
    """
    spark = pages.sparkSession
    # One value for all tasks, so one that runs again writes the same headers.
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    named = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    (named.groupBy("address", "payload").agg(F.min("page_id").alias("first_id"))
     .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
     .withColumn("payload_digest", base32_sha1(F.col("payload")))
     .write.parquet(os.path.join(path, "payloads")))
    stored = spark.read.parquet(os.path.join(path, "payloads")).drop("payload")
    shared = stored.groupBy("address").count().where("count > 1").first()
    if shared:
        raise ValueError(f"{shared['count']} payloads share the digest {shared['address']}")
    (named.select("page_id", "url", "address").join(stored, "address")
     .select("page_id", "address", _header(least_bytes, date).cast("binary").alias("header"))
     .write.parquet(os.path.join(path, "records")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, its exact header and its full payload.

    Revisits get the payload that they refer to. Reading fails, naming the
    record, where a payload is missing or no longer has its digest.
    """
    records = spark.read.parquet(os.path.join(path, "records"))
    payloads = spark.read.parquet(os.path.join(path, "payloads")).select("address", "payload")
    damage = F.concat(F.lit("the payload of record "), F.col("page_id").cast("string"),
                      F.when(F.col("payload").isNull(), " is missing").otherwise(" differs from its digest"))
    whole = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(F.raise_error(damage))
    return records.join(payloads, "address", "left").select("page_id", "header", whole.alias("payload"))


def warc_bytes(records: DataFrame) -> DataFrame:
    """page_id and the record as a WARC file holds it; revisits carry no payload there."""
    revisit = F.col("header").cast("string").contains(f"{_CRLF}WARC-Type: revisit{_CRLF}")
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat("header", body, F.lit(2 * _CRLF).cast("binary")).alias("record"))


def header_field(name: str) -> Column:
    """The value of a header line; null where the record has no such line."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record.

    Sizes and digests are those of the payloads that come out of the archive.
    """
    path = fresh_work_path(spark, "archive")
    write_archive(read(spark, base_dir, "pages"), path)
    refers = F.regexp_extract(header_field("WARC-Refers-To"), rf"{_URN}(-?\d+)", 1)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), refers.cast("long").alias("refers_to"))
