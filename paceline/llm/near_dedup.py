"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents meet in a node when their
signatures have the same two minwise tokens at a chosen pair of coordinates.
One common token is not enough: most texts share one with some other text, and
ever more do as a corpus grows. Small nodes are compared exhaustively; large
ones branch again by single tokens.

A large node can also be a large family of near copies, which would never fall
apart. Its members are compared with the most central one on the full sets, and
those that are linked to it are no longer compared with each other. If few are
left, each of them is compared with the whole node. If many are, members that
share a departure from the family's usual signature meet again in a child node.

Every pair found is confirmed on the full sets. Two sets with a similarity of
0.8 share no node to begin with about once in ten million times. In a node where
many members have no link to the centre, pairs without a common departure from
the usual signature can be missed as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.components import connected_components
from paceline.llm.shingles import mix, windows, word_hashes
from paceline.llm.tables import read, rows_of, small_batches, stored
from paceline.llm.token_blocks import SMALL_CHUNK, text_chunks

SHINGLE = 5
PERCENT = 80
_BRANCHES = 3
_SMALL = 32
_COORDINATES = 32
_SAMPLE = 31


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Column 0 and the sorted distinct shingle hashes of the texts in column 1, a chunk at a time."""
    at = 0
    for chunk in text_chunks((text.as_py() for text in batch.column(1)), SMALL_CHUNK):
        hashes = word_hashes([text.encode("utf-8", "surrogatepass") for text in chunk])
        yield batch.column(0).slice(at, len(chunk)), [np.unique(windows(found, words)) for found in hashes]
        at += len(chunk)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of every text; equal sets have equal keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, _COORDINATES + 1, dtype=np.uint64))[:, None] | np.uint64(1)
        for ids, sets in chain.from_iterable(_shingle_sets(batch, words) for batch in batches):
            sizes, keys, signatures = [], [], []
            for found in sets:
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least = np.full(_COORDINATES, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(found), 1 << 14):
                    least = np.minimum(least, (factors * found[i:i + (1 << 14)]).min(axis=1))
                signatures.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, set_key binary, signature array<int>")


def _agreement(a: str, b: str) -> Column:
    """How many coordinates two signatures share."""
    return sum((F.when(F.col(a)[i] == F.col(b)[i], 1).otherwise(0) for i in range(_COORDINATES)), F.lit(0))


def _departure(node: str, draw: int) -> Column:
    """The child node for a random token of ``signature`` that isn't in ``usual``; the same for like documents."""
    tokens = F.transform(F.sequence(F.lit(0), F.lit(_COORDINATES - 1)), lambda i: F.when(
        F.get("signature", i) != F.get("usual", i), F.xxhash64(node, F.lit(draw), i, F.get("signature", i))))
    return F.array_min(tokens)


def _may_be_similar(members: DataFrame, unlinked: DataFrame, percent: int) -> DataFrame:
    """(a, b) for pairs within a node of one of ``members`` (node, id, n, open, signature) and an open one."""
    columns = ("id", "n", "open", "signature")
    return (members.select("node", *(F.col(c).alias(f"{c}_a") for c in columns))
            .join(unlinked.select("node", *(F.col(c).alias(f"{c}_b") for c in columns)), "node")
            .where("id_a < id_b or (id_a > id_b and not open_a)")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .where(_agreement("signature_a", "signature_b") >= percent * _COORDINATES // 100 * 5 // 8)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))


def _between_groups(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends aren't connected by ``links`` yet."""
    groups = stored(connected_components(links, "a", "b"), "groups")
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    return pairs.where("coalesce(a_group, a) != coalesce(b_group, b)").select("a", "b")


def _linked_pairs(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) for similar pairs of ``sets`` (id, n, signature), enough of them to connect each group."""
    chosen = F.array(*(F.xxhash64(F.lit(i), F.col("signature")[i], F.col("signature")[i + 1])
                       for i in range(0, _COORDINATES, 2)))
    nodes = sets.select(F.explode(chosen).alias("node"), "id", F.lit(True).alias("open"))
    pairs, links = [], []
    near_enough = percent * _COORDINATES // 100
    while True:
        # Nodes without an open member hold only documents that are linked to one centre.
        sizes = (nodes.groupBy("node").agg(F.count("*").alias("members"), F.max("open").alias("any"))
                 .where("members > 1 and any").drop("any"))
        held = stored(nodes.join(sizes, "node").join(sets, "id"), "nodes")
        small = held.where(F.col("members") <= _SMALL)
        pairs.append(_may_be_similar(small, small.where("open"), percent))
        large = held.where(F.col("members") > _SMALL)
        if large.isEmpty():
            candidates = stored(reduce(DataFrame.union, pairs).distinct(), "candidates")
            # One pair for each document connects most of a group; then only pairs between groups are left to confirm.
            first = candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
            links.append(stored(similar_pairs(docs, first, words, percent), "links"))
            found = reduce(DataFrame.union, links)
            return found.union(similar_pairs(docs, _between_groups(candidates.join(first, ["a", "b"], "left_anti"), found), words, percent))

        draw = F.xxhash64("id", "node")
        sample = (large.groupBy("node", F.pmod(draw, F.lit(_SAMPLE)).alias("slot"))
                  .agg(F.min_by("signature", draw).alias("signature")))
        usual = sample.groupBy("node").agg(F.array(*(
            F.mode(F.col("signature")[i], True) for i in range(_COORDINATES))).alias("usual"))
        large = stored(large.join(usual, "node").withColumn("agree", _agreement("signature", "usual")), "nodes")

        family = large.where(F.col("agree") >= near_enough * 5 // 8)
        centres = family.groupBy("node").agg(F.max_by("id", F.struct("agree", -F.col("id"))).alias("centre"))
        spokes = stored(family.join(centres, "node").where("id != centre").select(
            "node", "id", F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")), "spokes")
        links.append(stored(similar_pairs(docs, spokes.select("a", "b").distinct(), words, percent), "links"))
        closed = (spokes.join(links[-1], ["a", "b"]).select("node", "id").union(centres.select("node", "centre"))
                  .withColumn("closed", F.lit(True)))
        large = stored(large.drop("open").join(closed, ["node", "id"], "left")
                       .withColumn("open", F.col("closed").isNull()).drop("closed"), "nodes")

        unlinked = large.where("open")
        many = unlinked.groupBy("node").agg((F.count("*") > _SMALL).alias("many"))
        few_left = unlinked.join(many.where("not many"), "node")
        pairs.append(_may_be_similar(large, few_left, percent))
        # Fewer than half of a node share a token that isn't its usual one, so children shrink fast.
        settled = ~F.col("open") & (F.col("agree") >= near_enough)
        children = F.array(_departure("node", 0), *(F.when(~settled, _departure("node", i)) for i in range(1, _BRANCHES)))
        nodes = (large.join(many.where("many"), "node")
                 .select(F.explode(F.array_compact(children)).alias("node"), "id", "open").distinct())


def similar_pairs(docs: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``found`` whose full shingle sets are similar enough."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in chain.from_iterable(_shingle_sets(batch, words) for batch in batches):
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["id", "shingles"])

    ends = found.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = rows_of(docs.select("doc_id", "text"), ends)
    with small_batches(docs.sparkSession):
        sets = stored(texts.mapInArrow(full_sets, f"id {kind}, shingles array<long>"), "shingle-sets")
    both = (found.join(sets.withColumnsRenamed({"id": "a", "shingles": "of_a"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "of_b"}), "b")
            .withColumn("shared", F.size(F.array_intersect("of_a", "of_b"))))
    return both.where(F.col("shared") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("shared")) * percent
                      ).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each row of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept. Two documents are linked when their sets of ``words``-word
    shingles share at least ``percent`` per cent of their union. A text with
    fewer words has them all as its one shingle; null texts and texts without
    words have none and are linked with nothing. Equal sets are joined as one
    first, so copies are never paired. doc_id identifies a row and isn't null;
    other columns are ignored; an empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        all_docs = stored(sketches(docs, words), "sketches")
    copies = all_docs.where("n_shingles > 0")
    sets = stored(copies.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                               F.first("signature").alias("signature")), "sets")
    groups = connected_components(_linked_pairs(docs, sets.drop("set_key"), words, percent), "a", "b")
    of_set = (sets.join(groups, F.col("id") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    grouped = copies.join(of_set, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = all_docs.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, for each group of near copies."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return rows_of(docs, dropped, "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    return near_duplicate_groups(read(spark, base_dir, "documents"), words=2)
