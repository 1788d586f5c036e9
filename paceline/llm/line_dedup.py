"""Removal of passages that repeat across documents: runs of three lines or of fifty words.

Word runs begin and end anywhere. The windows of a text are joined to stretches
that have the least of their shorter runs in common, so equal windows lie in
stretches of one key. Stretches that repeat as a whole are found first, and only
different ones that share a key are compared window by window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.shingles import mix, word_hashes
from paceline.llm.tables import read, rows_of, stored
from paceline.llm.token_blocks import SMALL_CHUNK, text_chunks

WINDOW = 3
WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _covered(codes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which characters belong to the words in ``spans`` (first, last) or to the blanks after them."""
    blank = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.zeros(len(codes), dtype=bool)
    inside = np.zeros(len(starts) + 2, dtype=bool)
    for first, last in spans:
        inside[first + 1:min(last + 2, len(starts) + 1)] = True
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    for first, after in zip(edges[::2], edges[1::2]):
        end = ends[after - 1]
        while end < len(codes) and codes[end] in (9, 32):
            end += 1
        out[starts[first]:end] = True
    return out


def _cut_passages(texts: pd.Series, line_spans: pd.Series, word_spans: pd.Series) -> pd.DataFrame:
    """Each text without the lines and words in its spans (first, last), and how many lines that changed."""
    out = []
    for text, cuts, words in zip(texts, line_spans, word_spans):
        if text is None:
            out.append((None, 0))
            continue
        lines = text.split("\n")
        keep, changed = np.ones(len(lines), dtype=bool), np.zeros(len(lines), dtype=bool)
        for first, last in cuts if cuts is not None else ():
            keep[first:last + 1] = False
        if words is not None:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            covered, at = _covered(codes, words), 0
            for i, line in enumerate(lines):
                part, own = covered[at:at + len(line)], codes[at:at + len(line)]
                at += len(line) + 1
                if keep[i] and part.any():
                    lines[i] = own[~part].tobytes().decode("utf-32-le", "surrogatepass")
                    changed[i], keep[i] = True, bool(lines[i].strip())
        out.append(("\n".join(itertools.compress(lines, keep)), int((changed | ~keep).sum())))
    return pd.DataFrame(out, columns=["text", "removed"])


def _first_places(places: DataFrame) -> DataFrame:
    """The first place (doc_id, at, n) of each key (a, b), and how many places have it."""
    return places.groupBy("a", "b").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"), F.count("*").alias("copies"))


def _later_copies(places: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """(doc_id, first, last) of every one of ``places`` that an earlier one equals.

    A place stands for ``n`` windows of ``size`` units in a row, from ``at`` on.
    """
    later = (places.join(firsts.where("copies > 1").select("a", "b", "first"), ["a", "b"])
             .where(F.struct("doc_id", "at", "n") > F.col("first")))
    free = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.at") + size).otherwise(0)
    return later.select("doc_id", F.greatest("at", free).alias("first"),
                        (F.col("at") + F.col("n") + (size - 2)).alias("last")).where("first <= last")


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first_line, last_line) of every window that an earlier one equals.

    Documents count in the order of their doc_id. Lines are compared without
    the white space at their ends, and windows of blank lines alone are left
    out. Lines of the first occurrence are never covered by a copy that
    overlaps it. Line numbers start at 0.
    """
    # Two independent 64-bit hashes, as one would collide over billions of windows.
    def hashes(value: Column) -> Column:
        return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))

    trimmed = F.transform(_lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \t\r\f\v")))
    lines = docs.select("doc_id", F.transform(trimmed, hashes).alias("lines"))
    starts = F.when(F.size("lines") >= window, F.sequence(F.lit(1), F.size("lines") - (window - 1)))
    blank = hashes(F.array_repeat(hashes(F.lit("")), window))
    keys = F.transform(starts, lambda i: hashes(F.slice("lines", i, window)))
    # Each text is split and hashed once, though its windows are read twice.
    places = stored(lines.select("doc_id", F.posexplode(keys).alias("at", "key")).where(F.col("key") != blank)
                    .select("doc_id", "at", F.lit(1).alias("n"), "key.a", "key.b"), "line-windows")
    return _later_copies(places, _first_places(places), window).withColumnsRenamed({"first": "first_line", "last": "last_line"})


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over each run of ``size`` values, from runs that double in length and may overlap at last."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = join(values[:-step], values[step:])
        length += step
    return values


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return _over(words, size, lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b))


def _stretches(texts: list[np.ndarray], words: int) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, key and hash of each stretch, from the hashes of the words of some texts.

    All texts are worked on at once, as most are too short to be worth a round of calls each.
    """
    sizes = np.array([len(text) for text in texts])
    counts = np.maximum(sizes - (words - 1), 0)
    if not counts.any():
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    joined = np.concatenate(texts)
    # The windows that lie within one text: which text, where in it, and where among all words.
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = at + np.repeat(np.cumsum(sizes) - sizes, counts)
    short = (words + 3) // 4
    least = _over(_run_hashes(joined, short), words - short + 1, np.minimum)[place]
    starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (at[1:] == 0)]))
    # The first and last window of a stretch say all about it as long as they touch.
    since = np.arange(len(least)) - np.repeat(starts, np.diff(starts, append=len(least)))
    starts = np.flatnonzero(since % words == 0)
    n = np.diff(starts, append=len(least))
    whole = _run_hashes(joined, words)
    ends = whole[place[starts + n - 1]] + n.astype(np.uint64)
    return text[starts], at[starts], n, least[starts], mix(mix(whole[place[starts]]) + ends)


def _single_windows(texts: list[np.ndarray], row: np.ndarray, at: np.ndarray, n: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Text, start, 1 and two hashes of each window in some stretches: ``n`` windows from ``at`` on in the text ``row``."""
    sizes = np.array([len(text) for text in texts])
    start = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
    row = np.repeat(row, n)
    # Rows that repeat a doc_id may have shorter texts than the one that the stretches are of.
    there = start <= sizes[row] - words
    row, start = row[there], start[there]
    if not len(row):
        return row, start, start, np.empty(0, np.uint64), np.empty(0, np.uint64)
    joined, place = np.concatenate(texts), (np.cumsum(sizes) - sizes)[row] + start
    # Two independent 64-bit hashes, as one would collide over billions of windows.
    a, b = (_run_hashes(w, words)[place] for w in (joined, mix(joined + np.uint64(1))))
    return row, start, np.ones(len(row), np.int64), a, b


def repeated_words(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, first, last) of runs of ``words`` words or more that repeat an earlier place.

    Words are split at ASCII white space, and A-Z count as a-z. Order and
    overlaps count as in :func:`repeated_lines`; word numbers start at 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, at int, n int, a long, b long"

    def hashed(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """The first row of each chunk of texts, and the hashes of its words."""
        at = 0
        for chunk in text_chunks((text.as_py() for text in texts), SMALL_CHUNK):
            yield at, word_hashes([text.encode("utf-8", "surrogatepass") for text in chunk])
            at += len(chunk)

    def table(ids: pa.Array, rows: np.ndarray, at: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(at, pa.int32()), pa.array(n, pa.int32()),
                                           pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["doc_id", "at", "n", "a", "b"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in hashed(batch.column(1)):
                yield table(batch.column(0).slice(first, len(found)), *_stretches(found, words))

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(2)
            ends = np.cumsum([0, *near.value_lengths().to_pylist()])
            at, n = (near.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
            for first, found in hashed(batch.column(1)):
                own = ends[first:first + len(found) + 1]
                rows, part = np.repeat(np.arange(len(found)), np.diff(own)), slice(own[0], own[-1])
                yield table(batch.column(0).slice(first, len(found)), *_single_windows(found, rows, at[part], n[part], words))

    texts = docs.select("doc_id", "text").where("text is not null")
    found = stored(texts.mapInArrow(stretches, schema), "stretches")
    firsts = stored(_first_places(found), "first-stretches")
    shared = firsts.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
    near = stored(firsts.join(shared, "a").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.at", "first.n")).alias("near")), "shared-stretches")
    places = stored(rows_of(texts, near.select("doc_id")).join(near, "doc_id").select("doc_id", "text", "near")
                    .mapInArrow(single_windows, schema), "word-windows")
    return _later_copies(found, firsts, words).union(_later_copies(places, _first_places(places), words))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the later copies of repeated passages cut out, and removed_lines.

    A passage is a run of ``window`` lines or of :data:`WORDS` words or more;
    the latter may begin and end inside a line. removed_lines counts the lines
    cut in whole or in part. Covered lines and words are merged, so each is cut
    once. Null texts stay null, and texts shorter than both stay as they are. Other columns are kept. Rows that repeat a doc_id
    share the cuts found for any of them; an empty table gives no rows.
    """
    # A document has no more spans than lines and words, so they are no larger than its text by much.
    found = (repeated_lines(docs, window).select("doc_id", F.array("first_line", "last_line").alias("lines"),
                                                 F.lit(None).cast("array<int>").alias("words"))
             .union(repeated_words(docs).select("doc_id", F.lit(None), F.array("first", "last"))))
    spans = stored(found.groupBy("doc_id").agg(F.collect_list("lines").alias("_lines"), F.collect_list("words").alias("_words")),
                   "repeated-spans")
    cut_passages = F.pandas_udf(_cut_passages, "text string, removed int")
    ids = spans.select("doc_id")
    cut = (rows_of(docs, ids).join(spans, "doc_id").withColumn("_cut", cut_passages("text", "_lines", "_words"))
           .withColumns({"text": F.col("_cut.text"), "removed_lines": F.col("_cut.removed")}))
    whole = rows_of(docs, ids, "left_anti").withColumn("removed_lines", F.lit(0))
    return whole.unionByName(cut.select(whole.columns))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
