"""Removal of byte strings that an earlier document has, by suffix arrays of what repeats.

Documents are packed into blocks. Every window of bytes is filed under the least
hash of the short runs inside it, so equal windows have equal keys wherever they
lie. A first shuffle of the bare keys tells each block which of them others have
too. Only windows under such keys travel, as pieces of text; equal pieces within
a block travel once. A task then builds an enhanced suffix array of the pieces
that share keys, scans its tree of common-prefix intervals with a stack, and
takes those that can't be extended to the left: the maximal repeats, each with
all its occurrences.

Keys that very many pieces share, as at the edges of a passage that every site
carries, are crowded: their windows travel alone, as digests, so no task gathers
their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.shingles import mix
from paceline.llm.tables import LARGE_ROWS, read, stored
from paceline.llm.token_blocks import text_chunks

LENGTH = 50
CROWD = 1 << 14
_RUN = 16
_SLICE = 1 << 17
_BLOCK_BYTES = 1 << 22
_BATCH_BYTES = 1 << 21
_BROADCAST_BYTES = 1 << 25
_BUCKET_BYTES = 1 << 26


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over each run of ``size`` values, from runs that double in length and may overlap at last."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = join(values[:-step], values[step:])
        length += step
    return values


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes."""
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    return mix(_over(letters[codes], size, lambda a, b: a * np.uint64(0x9E3779B97F4A7C15) + b))


def window_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """The key of each window of ``length`` bytes: the least hash of the runs in it."""
    run, found = min(_RUN, length), [np.empty(0, np.uint64)]
    for at in range(0, len(codes) - length + 1, _SLICE):
        found.append(_over(_hashes(codes[at:at + _SLICE + length - 1], run), length - run + 1, np.minimum))
    # Least hashes are small numbers; mixed again, they spread evenly.
    return mix(np.concatenate(found))


def _pieces(codes: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, key) of each run of windows with one key; none crosses a text."""
    keys = window_keys(codes, length)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(keys) + 1, bool)
    for start, end in zip(ends - sizes, ends - length + 1):
        inside[start:max(start, end)] = True
    same = inside[1:-1] & inside[:-2] & (keys[1:] == keys[:-1])
    firsts = np.flatnonzero(inside[:-1] & ~np.concatenate([[False], same])[:len(keys)])
    lasts = np.flatnonzero(inside[:-1] & ~np.concatenate([same, [False]])[:len(keys)])
    # Text that repeats within itself has one key for long; it is cut so that pieces stay short.
    parts = (lasts - firsts) // length + 1
    firsts = np.repeat(firsts, parts) + length * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return firsts, np.minimum(np.repeat(lasts, parts) - firsts + 1, length), keys[firsts]


def _cut(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array([data[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())], pa.binary())


def _earliest(texts: pa.Array, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each distinct text, and for each of them the least value of ``order``."""
    number = texts.dictionary_encode().indices.to_numpy()
    by = np.lexsort((order, number))
    first = np.flatnonzero(np.diff(number[by], prepend=-1))
    return number, order[by][first]


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, texts, offsets) of every maximal repeat of ``least`` bytes or more, with all its occurrences.

    A repeat is maximal when neither all its occurrences go on alike to the
    right nor all to the left. It is meant for many short texts.
    """
    if not texts:
        return
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    width = int(sizes.max(initial=least))
    padded = np.frombuffer(b"".join(t.ljust(2 * width, b"\0") for t in texts), np.uint8)
    counts = np.maximum(sizes - least + 1, 0)
    number = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    rest = sizes[number] - offset
    # Of suffixes that differ only in the padding, the shortest comes first.
    by_rest = np.argsort(rest, kind="stable")
    number, offset, rest = number[by_rest], offset[by_rest], rest[by_rest]
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[number * 2 * width + offset]
    order = np.argsort(windows.view(f"S{width}").ravel(), kind="stable")
    number, offset, rest, windows = number[order], offset[order], rest[order], windows[order]

    differs = windows[1:] != windows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    before = np.where(offset > 0, padded[number * 2 * width + offset - 1].astype(np.int64), -1 - np.arange(len(offset)))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    open_: list[tuple[int, int]] = []  # length of the common prefix, first suffix
    for i, now in enumerate([*common.tolist(), 0], 1):
        first = i - 1
        while open_ and open_[-1][0] > now:
            length, first = open_.pop()
            if changes[i - 1] != changes[first]:
                yield length, number[first:i], offset[first:i]
        if now >= least and (not open_ or open_[-1][0] < now):
            open_.append((now, first))


def _repeated_parts(texts: pa.Array, keys: np.ndarray, docs: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, end) of what an earlier document has, for pieces of text, or digests of such, under their keys."""
    number, first_doc = _earliest(texts, docs)
    later = np.flatnonzero(docs > first_doc[number])
    rows, starts, ends = [later], [np.zeros(len(later), int)], [sizes[later]]

    # Of equal pieces one is enough; alone under its key, it has nothing to be compared with.
    _, one = np.unique(number, return_index=True)
    _, which, members = np.unique(keys[one], return_inverse=True, return_counts=True)
    one = one[members[which] > 1]
    docs_of, covered = first_doc[number[one]], []
    for size, found, at in maximal_repeats(texts.take(pa.array(one)).to_pylist(), length):
        here = docs_of[found]
        late = here > here.min()
        if late.any():
            covered.append((np.full(late.sum(), size), found[late], at[late]))
    if covered:
        size, found, at = map(np.concatenate, zip(*covered))
        # Every place of the first document that has the piece is covered alike.
        held = np.flatnonzero(docs == first_doc[number])
        held = held[np.argsort(number[held], kind="stable")]
        text = number[one][found]
        low, high = np.searchsorted(number[held], text), np.searchsorted(number[held], text, "right")
        n = high - low
        rows.append(held[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)])
        starts.append(np.repeat(at, n))
        ends.append(np.repeat(at + size, n))
    rows, starts, ends = map(np.concatenate, (rows, starts, ends))
    # Repeats within one piece overlap a lot; a gap keeps the places of different pieces apart.
    wide = int(sizes.max(initial=0)) + 1
    starts, ends = _merged(rows * wide + starts, rows * wide + ends)
    return starts // wide, starts % wide, ends - starts // wide * wide


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same places as runs that neither touch nor overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])[:len(starts)]
    return starts[new], ends[np.concatenate([new[1:], [True]])[:len(starts)]]


def _blocks(docs: DataFrame) -> DataFrame:
    """Whole texts as bytes, packed into rows of some megabytes (block, doc_ids, sizes, data)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, at = batch.column(0), 0
            for chunk in text_chunks(batch.column(1).to_pylist(), _BLOCK_BYTES):
                texts = [text.encode("utf-8", "surrogatepass") for text in chunk]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name]), pa.array([ids[at:at + len(texts)].to_pylist()], pa.list_(pa.int64())),
                    pa.array([[len(text) for text in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())],
                    ["block", "doc_ids", "sizes", "data"])
                name, at = name + 1, at + len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "block long, doc_ids array<long>, sizes array<long>, data binary")


def _beside(blocks: DataFrame, found: DataFrame, size) -> DataFrame:
    """``blocks`` with what was found for each; small findings go to the texts, large ones meet them in a shuffle."""
    found = stored(found, "findings")
    total = found.agg(F.sum(size)).first()[0] or 0
    return blocks.join(F.broadcast(found) if total <= _BROADCAST_BYTES else found, "block", "left")


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """The bytes of each text of ``docs`` (doc_id, text) without what earlier documents have.

    A byte goes when it lies in a string of ``length`` bytes that a document with
    a smaller doc_id has too; strings are judged on the texts as they came.
    Returns doc_id, n_bytes, spans (start and end of each run removed) and kept,
    binary, as a cut may fall within a character. doc_id is an integer; a null
    one comes before all others. Rows that repeat a doc_id take nothing from
    each other. Null texts count as empty. Other columns are ignored; an empty
    table gives no rows. Keys that over ``crowd`` pieces share are crowded.
    """
    spark = docs.sparkSession
    blocks = stored(_blocks(docs), "blocks", "zstd", LARGE_ROWS)
    # More text makes more buckets, not larger ones: a task holds all keys of one.
    total = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (n, x) -> n + x)"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // _BUCKET_BYTES))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                row["codes"], row["sizes"] = np.frombuffer(row["data"], np.uint8), np.array(row["sizes"], np.int64)
                yield row

    def ranges(keys: np.ndarray) -> np.ndarray:
        """Where the keys of each bucket begin and end in a sorted array."""
        edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
        return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            keys, counts = np.unique(_pieces(row["codes"], row["sizes"], length)[2], return_counts=True)
            counts, cuts = np.minimum(counts, 65535).astype(np.uint16), ranges(keys)
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                pa.array([counts[a:b].tobytes() for _, a, b in parts], pa.binary())], ["bucket", "block", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in asked["counts"].to_pylist()])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, counts)[which]
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        shared, crowded = ([np.packbits(x).tobytes() for x in np.split(total > n, cuts)] for n in (1, crowd))
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "shared": pa.array(shared, pa.binary()),
                         "crowded": pa.array(crowded, pa.binary())})

    answers = (blocks.mapInArrow(ask, "bucket int, block long, keys binary, counts binary").groupBy("bucket")
               .applyInArrow(answer, "block long, bucket int, shared binary, crowded binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "shared", "crowded")).alias("answers")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            codes, data = row["codes"], row["data"]
            firsts, windows, keys = _pieces(codes, row["sizes"], length)
            known, which = np.unique(keys, return_inverse=True)
            cuts, shared, crowded = ranges(known), np.zeros(len(known), bool), np.zeros(len(known), bool)
            for found in row["answers"] or ():
                a, b = cuts[found["bucket"]], cuts[found["bucket"] + 1]
                for flags, name in ((shared, "shared"), (crowded, "crowded")):
                    flags[a:b] = np.unpackbits(np.frombuffer(found[name], np.uint8), count=b - a)
            ids = np.array([np.iinfo(np.int64).min if x is None else x for x in row["doc_ids"]], np.int64)
            ends, settled = np.cumsum(row["sizes"]), []

            def unsettled(firsts, windows, keys):
                """The pieces without those that an earlier document of the block has, which are covered for sure."""
                docs = ids[np.searchsorted(ends, firsts, "right")]
                texts = _cut(data, firsts, windows + length - 1)
                number, first_doc = _earliest(texts, docs)
                late = docs > first_doc[number]
                settled.append((firsts[late], firsts[late] + windows[late] + length - 1))
                keep = np.flatnonzero(~late)
                return texts.take(pa.array(keep)), firsts[keep], windows[keep], keys[keep], docs[keep]

            take = shared[which]
            texts, firsts, windows, keys, docs = unsettled(firsts[take], windows[take], keys[take])
            many = crowded[np.searchsorted(known, keys)]
            n = windows[many]
            alone = np.repeat(firsts[many], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            each = np.lib.stride_tricks.sliding_window_view(codes, length)[alone] if len(alone) else np.empty((0, length), np.uint8)
            own = _hashes(each.ravel(), length)[::length] if len(alone) else np.empty(0, np.uint64)
            single = unsettled(alone, np.ones(len(alone), int), own)
            digests = pa.array([blake2b(text, digest_size=16).digest() for text in single[0].to_pylist()], pa.binary())
            few = np.flatnonzero(~many)
            sure = _merged(*map(np.concatenate, zip(*settled)))
            for texts, starts, keys, docs, size in (
                    (texts.take(pa.array(few)), firsts[few], keys[few], docs[few], windows[few] + length - 1),
                    (digests, single[1], single[3], single[4], single[2] + length - 1),
                    (pa.nulls(len(sure[0]), pa.binary()), sure[0], mix(sure[0].astype(np.uint64)), sure[0] * 0, sure[1] - sure[0])):
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), texts, pa.array([row["block"]] * len(starts), pa.int64()),
                    pa.array(starts, pa.int64()), pa.array(docs, pa.int64()),
                    pa.array(size, pa.int64())],
                    ["key", "piece", "block", "start", "doc", "size"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def covered(table: pa.Table) -> pa.RecordBatch:
            sure, open_ = table.filter(table["piece"].is_null()), table.filter(table["piece"].is_valid())
            blocks, starts = (open_[name].to_numpy() for name in ("block", "start"))
            row, first, end = _repeated_parts(
                open_["piece"].combine_chunks(), *(open_[name].to_numpy() for name in ("key", "doc", "size")), length)
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([sure["block"].to_numpy(), blocks[row]])),
                pa.array(np.concatenate([sure["start"].to_numpy(), starts[row] + first])),
                pa.array(np.concatenate([sure["size"].to_numpy(), end - first]).astype(np.int64))], ["block", "start", "size"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) >= _BATCH_BYTES:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                # The last key may go on in the next batch.
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield covered(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield covered(pa.Table.from_batches(held))

    def merge(found: pa.Table) -> pa.Table:
        starts = found["start"].to_numpy()
        starts, ends = _merged(starts, starts + found["size"].to_numpy())
        return pa.table({"block": found["block"][:1], "starts": pa.array([starts], pa.list_(pa.int64())),
                         "ends": pa.array([ends], pa.list_(pa.int64()))})

    spans = (_beside(blocks, answers, F.expr("aggregate(answers, 0L, (n, x) -> n + 2 * length(x.shared))"))
             .mapInArrow(send, "key long, piece binary, block long, start long, doc long, size long")
             .repartition(buckets, "key").sortWithinPartitions("key")
             .mapInArrow(compare, "block long, start long, size long")
             .groupBy("block").applyInArrow(merge, "block long, starts array<long>, ends array<long>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            starts, ends = (np.array(row[name] or (), np.int64) for name in ("starts", "ends"))
            after = np.cumsum(row["sizes"])
            before, spans, kept = after - row["sizes"], [], []
            for begin, end in zip(before.tolist(), after.tolist()):
                low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(starts, end)
                # A run may go on in the next text, also past an empty one.
                own = [(max(a, begin), min(b, end)) for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist()) if begin < end]
                edges = [begin, *(x for span in own for x in span), end]
                spans.append([{"start": a - begin, "end": b - begin} for a, b in own])
                kept.append(b"".join(row["data"][a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["sizes"]),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return _beside(blocks, spans, 16 * F.size("starts")).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document earlier ones have, and a digest of the rest."""
    return drop_repeated_strings(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
