"""Benchmark items in training texts, also when asked with other numbers or names.

Texts are reduced to templates: numbers, the units after them and names become
typed placeholders. Windows of template words are joined by hash with those of
the benchmark. A stretch of text that holds most windows of an item is then
aligned with it, and its slots are compared: a leak fills them consistently, so
that each value of the item became one value of its own in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.shingles import windows, word_hashes
from paceline.llm.tables import read, rows_of, stored
from paceline.llm.token_blocks import SMALL_CHUNK, text_chunks

WINDOW = 5
PERCENT = 80
_NO_WORDS = np.empty(0, np.uint64)

_NUMBER = r"\d+(?:[.,:/]\d+)*"
# Units of measure, money and time that follow a number.
_UNITS = ("%|mm|cm|m|km|mi|miles?|ft|feet|inch(?:es)?|mg|g|kg|lbs?|pounds?|oz|ml|l|litres?|liters?|s|sec(?:onds?)?|"
          "min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|degrees?|kmh|mph")
# Words that often begin a sentence and are no names; kept, as questions differ by them.
_OPENERS = ("The|An|This|That|These|Those|There|Here|He|She|It|They|We|You|His|Her|Its|Their|Our|My|Your|What|Which|Who|Whom|"
            "Whose|When|Where|Why|How|If|In|On|At|By|For|From|To|Of|With|After|Before|During|Then|And|But|Or|So|As|Is|Are|"
            "Was|Were|Do|Does|Did|Can|Could|Each|Every|All|Some|One|Two|Both|Find|Calculate|Compute|Let|Given|Suppose")
_BEGINS = r"(?:(?<![^\n])|(?<=[.!?:]\s)|(?<=[.!?:][\"')]\s)|(?<=[\"'(“«]))"
# Looking at the first character alone spares most places the rest of the pattern.
_SLOT = re.compile(rf"(?=[A-Z\d$€£])(?:(?P<number>[$€£]?{_NUMBER})(?:\x20?(?P<unit>{_UNITS})(?!\w))?|"
                   rf"(?:(?<=[a-z,;]\x20)|{_BEGINS})(?!(?:{_OPENERS})(?!\w))(?P<name>[A-Z][^\W\d_]+))")
_POINTS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
_MARKS = {"number": "\x01", "unit": "\x02", "name": "\x03"}


def template(text: str) -> bytes:
    """The text with typed placeholders for numbers, units and names, and without ASCII punctuation."""
    def marks(found: re.Match) -> str:
        return " " + " ".join(mark for kind, mark in _MARKS.items() if found[kind]) + " "

    return _SLOT.sub(marks, text).encode("utf-8", "surrogatepass").translate(_POINTS)


_MARK_HASHES = word_hashes([" ".join(_MARKS.values()).encode()])[0]


def slot_values(text: str) -> list[str]:
    """What the placeholders of :func:`template` stand for, in order."""
    return [found[kind].lower() for found in _SLOT.finditer(text) for kind in _MARKS if found[kind]]


def _densest(hits: np.ndarray, reach: int) -> np.ndarray:
    """Those of the sorted ``hits`` that lie in the stretch of ``reach`` places with most of them."""
    ends = np.searchsorted(hits, hits + reach)
    best = int(np.argmax(ends - np.arange(len(hits))))
    return hits[best:ends[best]]


def _aligned(item: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place in the item, place in the text) of equal windows; of several in the item, the one that goes on best."""
    places = defaultdict(list)
    for at, run in enumerate(item.tolist()):
        places[run].append(at)
    shift = None
    for hit, run in zip(hits.tolist(), runs[hits].tolist()):
        known = places[run]
        at = known[0]
        if shift is not None:
            near = bisect_left(known, hit - shift)
            at = min(known[max(near - 1, 0):near + 1], key=lambda x: abs(x - hit + shift))
        shift = hit - at
        yield at, hit


def _slots(words: np.ndarray, text: str) -> dict[int, str]:
    """The value of each placeholder by its place among the words of the template."""
    return dict(zip(np.flatnonzero(np.isin(words, _MARK_HASHES)).tolist(), slot_values(text)))


def _same_question(asked: dict[int, str], given: dict[int, str], places: set[tuple[int, int]], item: np.ndarray, short: bool) -> bool:
    """Whether the slots at aligned ``places`` of an item and a text are filled alike.

    Values may change one to one, and a fifth of them otherwise, as copies have
    slips of their own. At most a quarter of the item's words may be names that
    changed: where all nouns are capitalised, the word that carries a question
    looks like a name. Short items must keep their values.
    """
    pairs = Counter((asked[a], given[b]) for a, b in places if a in asked and b in given)
    changed = {asked[a] for a, b in places if a in asked and b in given and asked[a] != given[b] and item[a] == _MARK_HASHES[-1]}
    if short or len(changed) * 4 > len(item):
        return all(a == b for a, b in pairs)
    there, back = {}, {}
    for (a, b), n in sorted(pairs.items(), key=lambda x: (x[1], x[0])):
        there[a], back[b] = b, a
    return sum(n for (a, b), n in pairs.items() if there[a] == b and back[b] == a) * 5 >= pairs.total() * 4


def _windows_of(items: DataFrame, window: int) -> DataFrame:
    """(item, size, run): the distinct template windows of each item, whose words they take all if it is short."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = word_hashes([template(text.as_py()) for text in batch.column("text")])
            runs = [np.unique(windows(w, window)) for w in words]
            counts = [len(r) for r in runs]
            sizes = np.repeat([min(len(w), window) for w in words], counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("item").to_numpy(), counts)), pa.array(sizes.astype(np.int32)),
                 pa.array(np.concatenate([_NO_WORDS, *runs]).view(np.int64))], ["item", "size", "run"])

    return items.select("item", "text").mapInArrow(cut, "item long, size int, run long")


def _probes(items: DataFrame, window: int, percent: int) -> DataFrame:
    """The rarest windows of each item: so many that a text with ``percent`` per cent of all has one of them."""
    runs = _windows_of(items, window)
    rare = Window.partitionBy("item").orderBy("items", "run")
    return (runs.join(runs.groupBy("run").agg(F.count("*").alias("items")), "run")
            .withColumns({"place": F.row_number().over(rare), "n": F.count("*").over(Window.partitionBy("item"))})
            .where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1).select("item", "size", "run"))


def _probed(texts: DataFrame, probes: DataFrame) -> DataFrame:
    """(doc_id, run): windows of each text that may be among ``probes``.

    A bitmap of the first 24 bits of each probe, 2 MB whatever their number,
    spares the join most other windows.
    """
    first = F.shiftrightunsigned("run", 40)
    maps = probes.groupBy(F.shiftright(first, 15).alias("part")).agg(
        F.bitmap_construct_agg(first.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    sizes = sorted(row[0] for row in probes.select("size").distinct().collect())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((512, 32768), bool)
        for part, bits in maps:
            known[part] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        known = known.reshape(-1)
        for batch in batches:
            at = 0
            for chunk in text_chunks((text.as_py() for text in batch.column("text")), SMALL_CHUNK):
                found = []
                for words in word_hashes([template(text) for text in chunk]):
                    runs = [windows(words, size) for size in sizes if len(words) >= size]
                    found.append(np.unique(np.concatenate([_NO_WORDS, *(r[known[r >> np.uint64(40)]] for r in runs)])))
                rows = np.repeat(np.arange(at, at + len(chunk)), [len(f) for f in found])
                at += len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "run"])

    return texts.mapInArrow(probe, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, run long")


@lru_cache(maxsize=4096)
def _item(text: str, window: int) -> tuple[np.ndarray, np.ndarray, dict[int, str]]:
    """Word hashes, windows and slots of an item."""
    words = word_hashes([template(text)])[0]
    return words, windows(words, window), _slots(words, text)


def _held(text: str, items: list[str], window: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(place in ``items``, shared windows, item's windows) of each item that the text holds."""
    words = word_hashes([template(text)])[0]
    given, runs = _slots(words, text), {}
    for at, asked in enumerate(items):
        item, own, slots = _item(asked, window)
        size = min(window, len(item))
        if size not in runs:
            runs[size] = windows(words, size) if len(words) >= size else _NO_WORDS
        hits = np.flatnonzero(np.isin(runs[size], own))
        if not len(hits):
            continue
        hits = _densest(hits, len(item) * 3 // 2)
        shared, n = len(np.unique(runs[size][hits])), len(np.unique(own))
        if shared * 100 < n * percent:
            continue
        places = {(a + k, b + k) for a, b in _aligned(own, runs[size], hits) for k in range(size)}
        if _same_question(slots, given, places, item, size < window):
            yield at, shared, n


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = PERCENT) -> DataFrame:
    """(doc_id, item_id, shared_windows, item_windows) for each benchmark item that a text holds.

    A text holds an item when a stretch of it, half as long again as the item at
    most, has at least ``percent`` per cent of the item's distinct template
    windows and fills its slots consistently. An item of fewer words than a
    window is one window of its own length and must occur with its own values.
    Null texts and items without words match nothing. Documents that repeat are
    matched alike, items that repeat count once; an empty table on either side
    gives no rows.

    Hashes of the texts' windows are joined with the rarest windows of each
    item. Only texts that have one of these are then compared with the item.
    """
    texts = docs.select("doc_id", "text").where("text is not null")
    items = stored(benchmark.select("item_id", "text").where("text is not null").distinct()
                   .withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    probes = stored(_probes(items, window, percent), "benchmark-windows")
    pairs = _probed(texts, probes).join(probes.select("run", "item"), "run").select("doc_id", "item").distinct()
    candidates = stored(pairs.join(items, "item").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
                        .select("doc_id", F.col("items.item_id").alias("item_ids"), F.col("items.text").alias("items")),
                        "benchmark-candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_ids = batch.column("item_ids")
            for row in range(batch.num_rows):
                found = list(_held(batch.column("text")[row].as_py(), batch.column("items")[row].as_py(), window, percent))
                places, shared, sizes = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([row] * len(found), pa.int64())),
                     item_ids[row].values.take(pa.array(places, pa.int64())), pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                    ["doc_id", "item_id", "shared_windows", "item_windows"])

    kinds = [table.schema[key].dataType.simpleString() for table, key in ((docs, "doc_id"), (benchmark, "item_id"))]
    return texts.join(candidates.withColumnRenamed("doc_id", "_found"), F.col("doc_id").eqNullSafe(F.col("_found"))).select(
        "doc_id", "text", "item_ids", "items").mapInArrow(
        compare, "doc_id {}, item_id {}, shared_windows long, item_windows long".format(*kinds))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return rows_of(docs, find_leaks(docs, benchmark).select("doc_id"), "left_anti")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
