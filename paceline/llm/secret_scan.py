"""Secrets in texts: known shapes by pattern, others by how random they look.

Every long run of token characters, and every long part of it between slashes,
hyphens and underscores, gets a battery of tests under the smallest
alphabet that holds it (digits, hex, base 32, ... base 64). Uniform use of the
alphabet is a chi-squared test, in the form that counts equal pairs of symbols
and so holds for short strings; a runs test and the serial correlation look at
the order of the symbols. A string that fails one of them is not random. For
the rest, the chance that ordinary writing of the same length repeats its
symbols as rarely is a p-value, and a false-discovery bound over the whole
corpus, for each band of lengths, decides which of them count as secrets.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.tables import read, stored

KINDS = ("assign", "access", "hex", "random")
# The A-Z and a-z of the keywords match each other; no other letters do.
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_ALPHABETS = (string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567",
              string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
              string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/",
              string.digits + string.ascii_letters + "-_", string.digits + string.ascii_letters + "+/-_")
#: The chance that two letters of ordinary prose are equal.
_PROSE_REPEATS = 0.067
#: The false-discovery bound, and the level at which a string fails a test of order.
FALSE_DISCOVERIES = 0.01
_LEVEL = 0.001
_PAIR_LIMIT = 1e-300


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets with a known shape, sorted; kind counts in :data:`KINDS`."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _poisson_up_to(count: int, mean: float) -> float:
    """P(X <= count) for a Poisson variable, from the terms that are large enough to matter."""
    reach = int(12 * math.sqrt(mean)) + 40
    last = min(count, int(mean) + reach)
    first = max(0, min(last, int(mean)) - reach)
    start = first * math.log(mean) - math.lgamma(first + 1) - mean
    steps = np.log(mean / np.arange(first + 1, last + 1))
    return float(min(1.0, np.exp(start + np.cumsum([0.0, *steps])).sum()))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def ordinary_chance(token: str) -> float:
    """The chance that ordinary writing looks as random as ``token``; 1 if a test shows that it isn't random."""
    alphabet = min((a for a in _ALPHABETS if set(token) <= set(a)), key=len)
    codes = np.array([alphabet.index(c) for c in token], dtype=float)
    n, k = len(codes), len(alphabet)
    counts = np.bincount(codes.astype(int))
    equal_pairs, pairs = int((counts * (counts - 1)).sum()) // 2, n * (n - 1) / 2
    if equal_pairs and 1 - _poisson_up_to(equal_pairs - 1, pairs / k) < _LEVEL:
        return 1.0
    high = codes >= k / 2
    ups = int(high.sum())
    if 0 < ups < n:
        mean = 2 * ups * (n - ups) / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = 1 + int((high[1:] != high[:-1]).sum())
        centred = codes - codes.mean()
        serial = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * math.sqrt(n)
        if _two_sided((runs - mean) / spread) < _LEVEL or _two_sided(serial) < _LEVEL:
            return 1.0
    elif n > 10:
        return 1.0
    return max(_poisson_up_to(equal_pairs, pairs * max(_PROSE_REPEATS, 2 / k)), _PAIR_LIMIT)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_RESULT = [("band", pa.int32()), ("chance", pa.int32())]
_TRIED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), *_RESULT, ("around", pa.list_(pa.struct(_RESULT)))]))
#: Parts of a long run: between slashes, and then between any separators.
_PARTS = (re.compile(r"[^/]{20,}"), re.compile(r"[^/_-]{20,}"))


def _tests(text: str, start: int, end: int, known: list[tuple[int, int, int]], around: list[dict], level: int = 0) -> Iterator[dict]:
    """The test of a string and those of its parts, each with the results of the strings ``around`` it."""
    if not any(s < end and start < e for s, _, e in known):
        result = {"band": int(math.log2(end - start)), "chance": math.floor(100 * math.log10(ordinary_chance(text[start:end])))}
        yield {"start": start, "end": end, **result, "around": around}
        around = [*around, result]
    for i in range(level, len(_PARTS)):
        parts = [m.span() for m in _PARTS[i].finditer(text, start, end)]
        if parts != [(start, end)]:
            for part in parts:
                yield from _tests(text, *part, known, around, i + 1)
            return


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, tried = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            spans = base_spans(text)
            known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            tried.append([t for m in _LONG.finditer(text) for t in _tests(text, *m.span(), spans, [])])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, _SPANS), pa.array(tried, _TRIED)],
                                         ["doc_id", "known", "tried"])


def _listed(spans: Column) -> Column:
    """``kind:start:end`` for each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """The secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, how many of each known shape it has, base_sha256 (the hash
    of those spans) and spans (all of them, with the random ones). Spans are
    ``kind:start:end`` in code points, the end exclusive, by start and then by
    kind. A string that overlaps a known shape is not tested again, and of random
    strings within each other the longest counts. Null and
    empty texts have no secrets; repeated rows are scanned alike; an empty table
    gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, known array<struct<start:long,kind:int,end:long>>, "
               "tried array<struct<start:long,end:long,band:int,chance:int,around:array<struct<band:int,chance:int>>>>"), "scanned-texts")
    # Chances are whole hundredths of a decade, so each band has a bounded number of them.
    tried = scanned.select(F.explode("tried").alias("t")).groupBy("t.band", "t.chance").agg(F.count("*").alias("n"))
    rank = F.sum("n").over(Window.partitionBy("band").orderBy("chance"))
    total = F.sum("n").over(Window.partitionBy("band"))
    # chance is rounded down, so its upper end is compared.
    limits = (tried.withColumns({"rank": rank, "total": total})
              .where(F.pow(F.lit(10.0), (F.col("chance") + 1) / 100) <= F.col("rank") * false_discoveries / F.col("total"))
              .groupBy("band").agg(F.max("chance").alias("limit")))
    # One row for each band of lengths.
    bounds = [(row["band"], row["limit"]) for row in limits.collect()]

    def is_random(t: Column) -> Column:
        return reduce(or_, ((t["band"] == band) & (t["chance"] <= limit) for band, limit in bounds), F.lit(False))

    found = F.transform(F.filter("tried", lambda t: is_random(t) & ~F.exists(t["around"], is_random)), lambda t: F.struct(
        t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))

    def count(i: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")

    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", found))).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read(spark, base_dir, "documents"))
