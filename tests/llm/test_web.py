"""Verdicts on URLs and the archive of pages."""

import base64
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from paceline.llm import url_filter, warc_archive
from paceline.llm.tables import read
from tests.helpers import data_dir

PAGES = "page_id long, url string, html string, verdict string"


def test_rules_and_aliases(spark):
    pages = [
        (1, "http://a.example.net/en/1", None), (2, "https://A.example.NET/de/1?x#y", ""), (3, "http://x.org/fr/2", None),
        (4, "http://example.com/de/", None), (5, "http://notexample.com/de/", None), (6, None, None), (7, "mailto:x", None),
        (8, "http://b.net", None),
        # Aliases of a blocked page: by a redirect, then by a canonical link, then by spelling.
        (10, "http://alias.io/a", '<meta http-equiv="refresh" content="0; url=http://example.com/de/9">'),
        (11, "http://other.io/b", "<link rel='canonical' href='http://alias.io/a'>"), (12, "https://www.other.io/b/", None),
        # A query names a page of its own, which only links join with others.
        (13, "https://www.other.io/b/?q=1", None), (14, "http://s.io/i.php?id=1&p=2", '<link rel="canonical" href="http://example.com/de/7">'),
        (15, "http://s.io/i.php?id=2", None), (16, "http://s.io/i.php?id=3", '<link rel="canonical" href="?id=1&amp;p=2">'),
        # An allowed alias wins over a blocked one.
        (20, "http://mixed.io/a", '<link href="http://example.com/de/8" rel="canonical">'),
        (21, "http://mixed.io/b", '<link rel="canonical" href="/a">'), (22, "http://x.org/fr/3", '<link rel=canonical href=http://mixed.io/b>')]
    table = spark.createDataFrame([(*p, "?") for p in pages], PAGES)
    got = {r.page_id: r for r in url_filter.judge_urls(table, url_filter.page_links(table)).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("org/fr/", "allow"), 4: ("example.com/de/", "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
        10: (None, "block"), 11: (None, "block"), 12: (None, "block"), 13: (None, "allow"),
        14: (None, "block"), 15: (None, "allow"), 16: (None, "block"), 20: (None, "allow"), 21: (None, "allow"), 22: ("org/fr/", "allow")}
    assert (got[2].host, got[2].path, got[6].host, got[7].path) == ("a.example.net", "/de/1", "", "")
    empty = table.limit(0)
    assert url_filter.judge_urls(empty, url_filter.page_links(empty)).count() == 0


def test_links_relative_to_the_page(spark):
    targets = {"b.html": "http://a.io/x/b.html", "../b": "http://a.io/b", "../../../b/./c": "http://a.io/b/c", "?id=2": "http://a.io/x/y?id=2",
               "/r/../s?t=/../u": "http://a.io/s?t=/../u", "//c.io/d": "http://c.io/d", "https://d.io/e": "https://d.io/e",
               "#f": "http://a.io/x/y?q=1#f", ".": "http://a.io/x/"}
    pages = spark.createDataFrame([(i, "http://a.io/x/y?q=1", f'<link rel="canonical" href="{t}">', "?") for i, t in enumerate(targets)], PAGES)
    assert {r.target for r in url_filter.page_links(pages).collect()} == set(targets.values())
    pages = spark.createDataFrame([(1, "http://example.com/en/a", '<link rel="canonical" href="../de/a">', "?"),
                                   (2, "http://a.io", '<link rel="canonical" href="b">', "?")], PAGES)
    links = url_filter.page_links(pages)
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, links).collect()} == {1: "block", 2: "allow"}
    assert "http://a.io/b" in {r.target for r in links.collect()}


def test_archive_round_trip(spark, scratch_dir):
    pages = {5: "<p>é</p>", 2: "<p>é</p>", 3: None, 9: "", 7: "x" * 500_000}
    table = spark.createDataFrame([(i, None if i == 9 else f"http://a/{i}\n", t, "?") for i, t in pages.items()], PAGES)
    warc_archive.write_archive(table, f"{scratch_dir}/a", captured_at=dt.datetime(2025, 3, 1, 9, 30, tzinfo=dt.timezone(dt.timedelta(hours=1))))
    records = warc_archive.read_archive(spark, f"{scratch_dir}/a")
    assert {r.page_id: bytes(r.payload).decode() for r in records.collect()} == {i: t or "" for i, t in pages.items()}
    assert spark.read.parquet(f"{scratch_dir}/a/payloads").count() == 3
    whole = {r.page_id: bytes(r.record) for r in warc_archive.warc_bytes(records).collect()}
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest())
    assert whole[2] == (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 2025-03-01T08:30:00Z\r\nWARC-Target-URI: http://a/2%0A\r\n"
                        b"WARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Length: 9\r\n\r\n" + "<p>é</p>".encode() + b"\r\n\r\n")
    assert b"WARC-Type: revisit" in whole[5] and b"WARC-Refers-To: <urn:page:2>" in whole[5] and whole[5].endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")
    assert b"\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" in whole[5]
    warc_archive.write_archive(table.limit(0), f"{scratch_dir}/none")
    assert warc_archive.read_archive(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("damage, message", [("changed", "record 2 differs from its digest"), ("missing", "record 2 is missing")])
def test_damaged_archives_are_not_read(spark, scratch_dir, damage, message):
    pages = spark.createDataFrame([(1, None, "one", "?"), (2, None, "two", "?")], PAGES)
    warc_archive.write_archive(pages, f"{scratch_dir}/a")
    payloads = spark.read.parquet(f"{scratch_dir}/a/payloads")
    two = F.col("payload") == F.lit(b"two")
    damaged = payloads.where(~two) if damage == "missing" else payloads.withColumn("payload", F.when(two, F.lit(b"too")).otherwise(F.col("payload")))
    damaged.write.parquet(f"{scratch_dir}/b/payloads")
    spark.read.parquet(f"{scratch_dir}/a/records").write.parquet(f"{scratch_dir}/b/records")
    with pytest.raises(Exception, match=message):
        warc_archive.read_archive(spark, f"{scratch_dir}/b").collect()


def test_archived_pages_are_described_by_their_payloads(spark):
    pages = {r.page_id: (r.html or "").encode() for r in read(spark, data_dir("sf0.001"), "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit",
                 None if first[p] == i else first[p]) for i, p in pages.items()}
    assert {tuple(r) for r in warc_archive.archive_pages(spark, data_dir("sf0.001")).collect()} == expected


def test_short_hosts_are_no_spellings_of_each_other(spark):
    hosts = {"www.example.net": "example.net", "m.example.net": "example.net", "m.me": "m.me", "www.me": "www.me", "www.co.": "www.co."}
    got = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        "host", url_filter.usual_address(F.col("host"), F.lit("/a"), F.lit("")).alias("address"))
    assert {r.host: r.address for r in got.collect()} == {h: f"{a}/a" for h, a in hosts.items()}
