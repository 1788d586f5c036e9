"""Phrases whose words keep company more often than their parts would suggest.

Counts of word sequences live in weighted acyclic automata. A task cuts its
texts into shards, and builds for each shard, from its sorted sequences, one
automaton for each range of prefixes: states whose arcs are equal are registered
once, so common endings take no space of their own. The automata of a range are
then united and their weights summed. Phrases are composed with the united
automata to look up how often their parts occur.

A sequence belongs to the range of its first two words, so no frequent word
gathers in one task. A single word is followed by the empty word.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.tables import read, stored

LONGEST = 3
LEAST = 10
TOP = 2000
_SHARD_BYTES = 1 << 23
_STOPS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"


class Level(NamedTuple):
    """The sequences of one length, in order: the sequence each goes on from, its last word and its count."""

    parent: np.ndarray
    word: np.ndarray
    count: np.ndarray


def _level(parents: np.ndarray, words: np.ndarray, counts: np.ndarray, n_words: int) -> tuple[Level, np.ndarray]:
    """Sum up equal sequences; also says where each of the given ones went."""
    keys, which = np.unique(parents * n_words + words, return_inverse=True)
    return Level(keys // n_words, keys % n_words, np.bincount(which, counts, len(keys)).astype(np.int64)), which


def build_automaton(levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Arcs (word, weight, next state) and where those of each state begin; the last state is where to start.

    State 0 has no arcs. Levels are sorted, so a state is complete as soon as
    its last arc is, and can be registered.
    """
    arcs, sizes, n_states = [], [np.zeros(1, np.int64)], 1
    states = np.zeros(len(levels[-1].word), np.int64)
    for i in range(len(levels) - 1, -1, -1):
        parent, word, count = levels[i]
        held = np.column_stack([word, count, states])
        n = np.bincount(parent, minlength=len(levels[i - 1].word) if i else 1)
        ends, states = np.cumsum(n), np.zeros(len(n), np.int64)
        # Most states have a single arc; equal ones are found all at once.
        one = ends[n == 1] - 1
        _, same = np.unique(held[one, 0] * (held[:, 2].max(initial=0) + 1) + held[one, 2], return_inverse=True)
        _, first, same = np.unique(same * (count.max(initial=0) + 1) + held[one, 1], return_index=True, return_inverse=True)
        states[n == 1] = n_states + same
        arcs.append(held[one[first]])
        sizes.append(np.ones(len(first), np.int64))
        n_states += len(first)

        data, known = held.tobytes(), {}
        several = zip(((ends - n)[n > 1] * 24).tolist(), (ends[n > 1] * 24).tolist())
        states[n > 1] = [known.setdefault(data[a:b], n_states + len(known)) for a, b in several]
        arcs.append(np.frombuffer(b"".join(known), np.int64).reshape(-1, 3))
        sizes.append(np.fromiter(map(len, known), np.int64, len(known)) // 24)
        n_states += len(known)
    return np.concatenate(arcs), np.cumsum(np.concatenate([[0], *sizes]))


def sequences(arcs: np.ndarray, firsts: np.ndarray, depth: int) -> list[Level]:
    """All sequences that an automaton accepts, by length."""
    states, out = np.array([len(firsts) - 2]), []
    for _ in range(depth):
        n = firsts[states + 1] - firsts[states]
        at = np.repeat(firsts[states] - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append(Level(np.repeat(np.arange(len(states)), n), arcs[at, 0], arcs[at, 1]))
        states = arcs[at, 2]
    return out


def look_up(arcs: np.ndarray, firsts: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """The weight of each sequence given by its words, column by column; a negative word ends it. Absent ones weigh 0."""
    n_words = int(max([0, *arcs[:, 0], *(c.max(initial=0) for c in columns)])) + 1
    known = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) * n_words + arcs[:, 0]
    state, weight = np.full(len(columns[0]), len(firsts) - 2), np.zeros(len(columns[0]), np.int64)
    for words in columns:
        on = words >= 0
        key = state * n_words + words
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        found = known[at] == key
        weight = np.where(on, np.where(found, arcs[at, 1], 0), weight)
        state = np.where(on & found, arcs[at, 2], 0)
    return weight


def _ordered(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the number of each given one."""
    words = words.dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return words.dictionary.take(order), rank[words.indices.to_numpy()]


def _words(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a text in byte order, and for each place the number of its word and of its piece."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(_BLANKS)], kinds[list(_STOPS)] = 1, 2
    kind = kinds[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    places = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, _BLANKS + _STOPS))])
    return *_ordered(places), np.cumsum(kind == 2, dtype=np.int32)[starts]


def _ranges(words: pa.Array, first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    sums = np.array([zlib.crc32(word) for word in words.to_pylist()], np.int64)
    return (31 * sums[first] + sums[second]) % ranges


def _range_of(words: Column, ranges: int) -> Column:
    """As :func:`_ranges`, for an array of words."""
    first, second = (F.crc32(F.coalesce(F.get(words, i), F.lit("")).cast("binary")) for i in (0, 1))
    return ((31 * first + second) % ranges).cast("int")


def packed(words: pa.Array, levels: list[Level]) -> bytes:
    """The automaton of some sequences with the words in them, compressed."""
    used = np.zeros(len(words), bool)
    for level in levels:
        used[level.word] = True
    number = np.cumsum(used) - 1
    arcs, firsts = build_automaton([level._replace(word=number[level.word]) for level in levels])
    words = words.take(pa.array(np.flatnonzero(used)))
    columns = [*arcs.T, np.diff(firsts), pc.binary_length(words).to_numpy()]
    narrow = [column.astype(np.min_scalar_type(int(column.max(initial=0)))) for column in columns]
    return zstandard.compress(pickle.dumps((b"".join(words.to_pylist()), narrow)), 1)


def unpacked(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words, arcs and first arcs of :func:`packed`."""
    letters, (*arcs, sizes, lengths) = pickle.loads(zstandard.decompress(data))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.column_stack(arcs).astype(np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def shard_automata(data: bytes, longest: int, ranges: int) -> Iterator[tuple[int, bytes]]:
    """(range, automaton) of the sequences within the pieces of a text."""
    words, at, piece = _words(data)
    if not len(at):
        return
    words, end = pa.concat_arrays([words, pa.array([b""], pa.binary())]), len(words)
    n_words, single = end + 1, np.arange(end)
    goes_on = np.flatnonzero(piece[1:] == piece[:-1])
    first, second = np.concatenate([at[goes_on], single]), np.concatenate([at[goes_on + 1], np.full(end, end)])
    counts = np.concatenate([np.ones(len(goes_on)), np.bincount(at, minlength=end)])
    top, which = _level(_ranges(words, first, second, ranges), first, counts * 0, n_words)
    level, which = _level(which, second, counts, n_words)
    levels = [top, level]
    places, which = goes_on, which[:len(goes_on)]
    for size in range(3, longest + 1):
        longer = np.flatnonzero((places + size - 1 < len(at)) & (piece[np.minimum(places + size - 1, len(at) - 1)] == piece[places]))
        places = places[longer]
        level, which = _level(which[longer], at[places + size - 1], np.ones(len(places)), n_words)
        levels.append(level)

    for key in np.unique(top.parent):
        low, high, part = key, key + 1, []
        for level in levels:
            a, b = np.searchsorted(level.parent, [low, high])
            part.append(Level(level.parent[a:b] - low, level.word[a:b], level.count[a:b]))
            low, high = a, b
        yield int(key), packed(words, part)


def united(automata: list[tuple[pa.Array, np.ndarray, np.ndarray]], longest: int) -> tuple[pa.Array, list[Level]]:
    """The sequences of all automata with their weights summed."""
    words, number = _ordered(pa.concat_arrays([x[0] for x in automata]))
    numbers = np.split(number, np.cumsum([len(x[0]) for x in automata])[:-1])
    parts = [sequences(arcs, firsts, longest) for _, arcs, firsts in automata]
    levels, which = [], np.zeros(len(automata), np.int64)
    for i in range(longest):
        sizes = [1 if not i else len(part[i - 1].word) for part in parts]
        before = np.cumsum(sizes) - sizes
        level, which = _level(
            which[np.concatenate([part[i].parent + at for part, at in zip(parts, before)])],
            np.concatenate([n[part[i].word] for part, n in zip(parts, numbers)]),
            np.concatenate([part[i].count for part in parts]), len(words))
        levels.append(level)
    return words, levels


def _frequent(levels: list[Level], least: int) -> list[Level]:
    """The sequences that occur often enough; what they begin with occurs as often."""
    # Of the first words, those that still begin something.
    keep = np.bincount(levels[1].parent[levels[1].count >= least], minlength=len(levels[0].word)) > 0
    out, number = [Level(*(x[keep] for x in levels[0]))], np.cumsum(keep) - 1
    for level in levels[1:]:
        keep = level.count >= least
        out.append(Level(number[level.parent[keep]], level.word[keep], level.count[keep]))
        number = np.cumsum(keep) - 1
    return out


def count_automata(docs: DataFrame, longest: int, least: int, ranges: int) -> DataFrame:
    """(lang, range, n_words, automaton) of the word sequences of ``docs`` that occur ``least`` times or more."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}

        def built(lang: str) -> Iterator[pa.RecordBatch]:
            # A line break ends a piece, so texts don't run into each other.
            for key, automaton in shard_automata(b"\n".join(held.pop(lang)), longest, ranges):
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang]), "range": pa.array([key], pa.int32()),
                                                  "automaton": pa.array([automaton], pa.binary())})

        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes().lower() if text.is_valid else b""
                held.setdefault(lang, []).append(data)
                sizes[lang] = sizes.get(lang, 0) + len(data) + 1
                if sizes[lang] >= _SHARD_BYTES or sum(sizes.values()) >= 4 * _SHARD_BYTES:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield from built(largest)
        for lang in sizes:
            yield from built(lang)

    def unite(table: pa.Table) -> pa.Table:
        words, levels = united([unpacked(x) for x in table["automaton"].to_pylist()], longest)
        # Single words end with the empty word, which comes first.
        n = int(levels[1].count[levels[1].word == 0].sum()) if words[0].as_py() == b"" else 0
        return pa.table({"lang": table["lang"][:1], "range": table["range"][:1], "n_words": pa.array([n], pa.int64()),
                         "automaton": pa.array([packed(words, _frequent(levels, least))], pa.binary())})

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(shards, "lang string, range int, automaton binary").groupBy("lang", "range")
            .applyInArrow(unite, "lang string, range int, n_words long, automaton binary"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) whose words belong together most.

    A phrase has 2 to ``longest`` words within one piece of text between stops
    and line breaks, and occurs ``a`` >= ``least`` times. Cut in two, with parts
    that occur l and r times, it scores floor(1000000 * a * a / (l * r)); its
    worst cut counts, the earliest of equal ones. Phrases inside a longer one
    that occurs at least half as often are left out. Returns lang, rank, phrase,
    a, l, r, n (words of the language) and score; ties go by a, then by phrase.

    A-Z count as a-z. A null language is ``und``; null texts count as empty.
    Rows that repeat count again. Other columns are ignored; an empty table gives no rows.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    automata = stored(count_automata(docs, longest, least, ranges), "automata")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, automaton in zip(batch["lang"].to_pylist(), batch["automaton"].to_pylist()):
                words, *automaton = unpacked(automaton)
                levels = sequences(*automaton, longest)
                texts = words.take(pa.array(levels[0].word))
                for level in levels[1:]:
                    last = words.take(pa.array(level.word))
                    texts = pc.binary_join_element_wise(texts.take(pa.array(level.parent)), last, b" ")
                    more = pc.not_equal(last, b"")
                    found = texts.filter(more).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found,
                                                      pa.array(level.count).filter(more)], ["lang", "phrase", "a"])

    found = stored(automata.mapInArrow(phrases, "lang string, phrase string, a long"), "phrases")
    words = F.split("phrase", " ")

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    cuts = (found.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .select("*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size(words)).alias("right")))

    def compose(wanted: pa.Table, held: pa.Table) -> pa.Table:
        counts = np.zeros(wanted.num_rows, np.int64)
        for words, *automaton in map(unpacked, held["automaton"].to_pylist()):
            split = [x.encode().split(b" ") for x in wanted["part"].to_pylist()]
            split = [x if len(x) > 1 else [*x, b""] for x in split]
            columns = [pa.array([x[i] if i < len(x) else None for x in split], pa.binary()) for i in range(longest)]
            numbers = [pc.if_else(c.is_valid(), pc.fill_null(pc.index_in(c, words), len(words)), -1).to_numpy() for c in columns]
            counts = counts + look_up(*automaton, [n.astype(np.int64) for n in numbers])
        return pa.table({"lang": wanted["lang"], "part": wanted["part"], "count": counts})

    wanted = (cuts.select("lang", F.explode(F.array("left", "right")).alias("part")).distinct()
              .withColumn("range", _range_of(F.split("part", " "), ranges)))
    counts = stored(wanted.groupBy("lang", "range").cogroup(automata.groupBy("lang", "range"))
                    .applyInArrow(compose, "lang string, part string, count long"), "parts")

    a, l, r = (F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r"))
    scored = (cuts.join(counts.withColumnsRenamed({"part": "left", "count": "l"}), ["lang", "left"])
              .join(counts.withColumnsRenamed({"part": "right", "count": "r"}), ["lang", "right"])
              .select("lang", "phrase", "a", "k", "l", "r", F.call_function("div", a * a * F.lit(1_000_000), l * r).alias("score"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: part(start, size))))
    longer = (found.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
            .select("lang", "phrase", "a", "worst.*"))

    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # Most phrases fall out in parts of a language, so that no task ranks all of them.
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(ranges))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = automata.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(read(spark, base_dir, "documents"))
