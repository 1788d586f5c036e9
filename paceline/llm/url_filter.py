"""URL filter whose block decisions reach every alias of a blocked page.

Pages are aliases of each other when a redirect or a canonical link leads from
one to the other, over any number of steps. A rule that fits a URL decides for
it. A URL that no rule fits takes the decision of its aliases: an explicit
allow among them wins over any block; without either it is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.components import connected_components
from paceline.llm.tables import read, stored


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host in lower case; empty where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _longest_fit(host: Column, path: Column, rules: Sequence[Rule], value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def query_of(url: Column) -> Column:
    """The query with its ``?``; empty where it has no characters."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1), F.lit(""))


def usual_address(host: Column, path: Column, query: Column) -> Column:
    """Where sites redirect the common spellings of one address: no scheme, ``www.`` or ``m.`` before a
    name of two parts or more, fragment, ``.html`` or closing slash. The query stays, as many sites tell their pages apart by it."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.[^.])", ""), F.regexp_replace(path, r"(\.html?|/+)$", ""), query)


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))

    # A last segment of dots names a folder.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/", -1)
    return F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step), "/")


def resolved(source: Column, target: Column) -> Column:
    """The full URL that a link to ``target`` on the page ``source`` leads to."""
    root = F.regexp_extract(source, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_replace(path_of(source), "^$", "/")
    query = F.regexp_extract(source, r"(?s)^[^?#]*(\?[^#]*)", 1)
    own_path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_replace(path, r"[^/]*$", "")
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(source, r"(?s)^(.*?:)//", 1), target))
            .when(target.startswith("#"), F.concat(root, path, query, target))
            .when(target.startswith("?"), F.concat(root, path, target))
            .when(target.startswith("/"), F.concat(root, _without_dots(own_path), rest))
            .otherwise(F.concat(root, _without_dots(F.concat(folder, own_path)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) for every canonical link and redirecting ``meta`` element of the pages."""
    target = F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)))
    found = pages.select(F.col("url").alias("source"), target.alias("target")).where("target != ''")
    return found.withColumn("target", resolved(F.col("source"), F.regexp_replace("target", "(?i)&amp;", "&")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url), with ``links`` (source, target) between URLs.

    Returns page_id, host, path, rule (null where none fits), verdict and
    alias_group (the smallest address of the page's aliases). Of the rules that
    fit, the longest decides. ``rules`` is a configured list that becomes part
    of the plan. Null URLs and ones without ``://`` have an empty host and path
    and no aliases, and are allowed unless a rule fits. Repeated rows are judged
    alike; an empty table gives no rows.
    """
    def addressed(df: DataFrame, url: str) -> DataFrame:
        df = df.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
        return df.withColumn("address", F.when(F.col("host") != "", usual_address(F.col("host"), F.col("path"), query_of(F.col(url)))))

    host, path = F.col("host"), F.col("path")
    judged = addressed(pages.select("page_id", "url"), "url").select(
        "page_id", "host", "path", "address",
        _longest_fit(host, path, rules, lambda r: r.host + r.path).alias("rule"),
        _longest_fit(host, path, rules, lambda r: r.verdict).alias("ruled"))
    judged = stored(judged, "judged-urls")

    ends = addressed(addressed(links, "source").withColumnRenamed("address", "from_address"), "target")
    groups = connected_components(ends, "from_address", "address")
    aliases = judged.join(groups, F.col("address") == F.col("node"), "left").withColumn(
        "alias_group", F.coalesce("component", "address"))
    # The ends of links are judged too: a page can redirect to a blocked address that was never fetched.
    linked = addressed(links.select(F.explode(F.array("source", "target")).alias("url")), "url").select(
        "address", _longest_fit(host, path, rules, lambda r: r.verdict).alias("ruled"))
    ruled = (linked.join(groups, F.col("address") == F.col("node"))
             .select(F.col("component").alias("alias_group"), "ruled")
             .union(aliases.select("alias_group", "ruled")).where("ruled is not null")
             .groupBy("alias_group").agg(F.min("ruled").alias("inherited")))  # allow sorts before block
    return aliases.join(ruled, "alias_group", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"), "alias_group")


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for the URL of every page, aliases found by the links in the pages."""
    pages = read(spark, base_dir, "pages")
    return judge_urls(pages, page_links(pages))
