"""Exact copies, near copies and repeated lines, held against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm import exact_dedup, line_dedup, near_dedup, tables
from paceline.llm.components import connected_components

DOCS = "doc_id long, text string, keep_id string, `n` int"


def _table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in texts], DOCS)


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*chain, (5, 9), (9, 5), (7, 9), (3, 3), (None, 5), *[(50, 60 + i) for i in range(30)]],
                                  "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 141)} | {5: 5, 7: 5, 9: 5} | {50: 50} | {60 + i: 50 for i in range(30)}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)],
                         ids=["sha256", "colliding"])
def test_exact_copies(spark, digest):
    texts = [(8, "a  b"), (3, "a\tb"), (5, "a b"), (1, None), (2, ""), (4, " "), (9, "\r\n"), (6, "a b"),
             (7, "x" * 300_000), (10, "x" * 300_000)] + [(i, f"text {i % 20}") for i in range(20, 80)]
    groups = defaultdict(list)
    for i, text in texts:
        groups[" ".join((text or "").replace("\t", " ").replace("\r\n", " ").replace("  ", " ").split(" "))].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = exact_dedup.duplicate_groups(_table(spark, texts), digest)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()} == expected


def test_exact_copies_of_nothing(spark):
    assert exact_dedup.duplicate_groups(_table(spark, [(1, "a")]).limit(0)).count() == 0


def test_register_goes_on_with_files_that_arrive_later(spark, scratch_dir):
    def land(rows):
        spark.createDataFrame(rows, "doc_id long, digest string, locator string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        known = exact_dedup.register(spark.read.parquet(f"{scratch_dir}/in"), f"{scratch_dir}/state")
        return {r.digest: (r["first"].doc_id, r.copies) for r in known.collect()}

    assert land([(5, "a", "f1"), (6, "b", "f1")]) == {"a": (5, 1), "b": (6, 1)}
    assert land([(2, "a", "f2")]) == {"a": (2, 2), "b": (6, 1)}


def _components(texts, words, percent):
    sets, parent = {}, {}
    for i, text in texts:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and shared * 100 >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies(spark, words):
    rng = random.Random(7)
    word = [f"w{i}" for i in range(3000)]
    texts = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, "ONE  two")]
    passage = rng.choices(word, k=40)
    # Families of near copies, one of them larger than a node that is compared exhaustively.
    for family, size in enumerate((2, 3, 80)):
        base = rng.choices(word, k=150)
        for i in range(size):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(150)] = rng.choice(word)
            texts.append((1000 * (family + 1) + i, " ".join(text)))
    # Texts that share a passage but are no copies of each other.
    texts += [(5000 + i, " ".join(passage + rng.choices(word, k=60))) for i in range(60)]
    got = near_dedup.near_duplicate_groups(_table(spark, texts), words)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _components(texts, words, 80)


def test_near_copies_linked_only_through_a_member_of_a_large_family(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(1000)]
    texts = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(60)]
    # Changed copies are near enough to the family, and further changed ones only to the copy that they were made of.
    for i in range(100, 130):
        start = rng.randrange(800)
        changed = [*base[:start], *(f"x{i}-{k}" for k in range(50)), *base[start + 50:]]
        further = [*changed[:start + 50], *(f"y{i}-{k}" for k in range(75)), *changed[start + 125:]]
        texts += [(i, " ".join(changed)), (i + 100, " ".join(further))]
    got = near_dedup.near_duplicate_groups(_table(spark, texts), 2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _components(texts, 2, 80)


def test_texts_with_little_in_common_are_not_compared(spark, monkeypatch):
    draw = random.Random(3)
    texts = [(i, " ".join(f"w{draw.randrange(60)}" for _ in range(40))) for i in range(300)]
    met = []

    def stored(df, name):
        out = tables.stored(df, name)
        if name == "nodes":
            met.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "stored", stored)
    assert near_dedup.near_duplicate_groups(_table(spark, texts), 2).where("kept").count() == len(texts)
    assert sum(met) < len(texts)


def test_near_copies_hold_few_texts_in_memory(spark, monkeypatch):
    shingle_sets = near_dedup._shingle_sets

    def bounded(batch, words):
        assert batch.nbytes < 8 << 20
        yield from shingle_sets(batch, words)

    monkeypatch.setattr(near_dedup, "_shingle_sets", bounded)
    docs = spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(
        F.concat(F.lit("text "), F.col("id") % 100, F.lit(" ")), 12000).alias("text"))
    assert near_dedup.near_duplicate_groups(docs).where("kept").count() == 100


def test_near_copies_of_nothing(spark):
    assert near_dedup.near_duplicate_groups(_table(spark, [(1, "a")]).limit(0)).count() == 0


def test_repeated_lines(spark):
    docs = _table(spark, [
        (1, "a\nb\nc\nd"), (2, "x\na \nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "r\nr\nr\nr\nr"),
        (7, "\n\n\n\n"), (8, "\n\n\n\n"), (9, "p\nb\nc\nd"), (10, "q\n" + "z" * 200_000 + "\nq\nk"),
        (11, "q\n" + "z" * 200_000 + "\nq")])
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect() if r.removed_lines} == {
        2: ("x\ny", 4), 6: ("r\nr\nr", 2), 9: ("p", 3), 11: ("", 3)}
    unchanged = got.where("removed_lines = 0").select(*docs.columns)
    assert unchanged.exceptAll(docs).count() == 0 and got.count() == docs.count()
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_words_within_lines(spark):
    passage = [f"w{i}" for i in range(54)]
    docs = _table(spark, [
        (1, "Before it. " + " ".join(passage) + " after"), (2, "x\nhere " + " ".join(passage[:20]) + "\n" + " ".join(passage[20:]) + " there"),
        (3, "other " + " ".join(passage[:49]) + " end"), (4, " ".join(passage[2:52])), (5, "é " + " ".join(passage * 2) + " z")])
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert got == {1: (texts[1], 0), 2: ("x\nhere \nthere", 2), 3: (texts[3], 0), 4: ("", 1), 5: ("é z", 1)}


def test_repeated_words_are_those_of_a_search_of_all_windows(spark):
    rng, size = random.Random(5), 8
    passages = [rng.choices("abcdefgh", k=rng.randrange(8, 40)) for _ in range(6)] + [["a"] * 60, ["a", "b", "c"] * 20]
    texts = {i: [w for _ in range(rng.randrange(4)) for w in [*rng.choice(passages)[rng.randrange(4):], *rng.choices("ijklmnopq", k=rng.randrange(9))]]
             for i in range(60)}
    first, expected = {}, {i: set() for i in texts}
    for i, words in texts.items():
        for at in range(len(words) - size + 1):
            doc, place = first.setdefault(tuple(words[at:at + size]), (i, at))
            expected[i].update(range(max(at, place + size) if doc == i else at, at + size if (doc, place) != (i, at) else 0))
    got = {i: set() for i in texts}
    for row in line_dedup.repeated_words(_table(spark, [(i, " ".join(t)) for i, t in texts.items()]), size).collect():
        got[row.doc_id].update(range(row.first, row.last + 1))
    assert got == expected and sum(map(len, got.values())) > 500


def test_stretches_of_many_texts_take_no_more_calls_than_those_of_one(monkeypatch):
    draw, calls = np.random.default_rng(5), []
    texts = [draw.integers(0, 1 << 63, n).astype(np.uint64) for n in [0, 49, 50, 51, *draw.integers(0, 400, 300)]]
    alone = [(row, *(int(x) for x in stretch)) for row, text in enumerate(texts)
             for stretch in zip(*line_dedup._stretches([text], 50)[1:])]
    run_hashes = line_dedup._run_hashes
    monkeypatch.setattr(line_dedup, "_run_hashes", lambda *args: calls.append(args) or run_hashes(*args))
    assert [tuple(int(x) for x in stretch) for stretch in zip(*line_dedup._stretches(texts, 50))] == alone
    assert len(calls) == 2
