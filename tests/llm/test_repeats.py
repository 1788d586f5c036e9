"""Strings that repeat across documents, held against brute force."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest

from paceline.llm import repeats
from paceline.llm.repeats import documents_without_repeated_strings, drop_repeated_strings, maximal_repeats
from paceline.llm.tables import LARGE_ROWS, stored
from tests.helpers import data_dir


def _expected(rows, length):
    """doc_id, spans and kept bytes of each row."""
    first = {}
    texts = [(i if i is not None else -1 << 63, (text or "").encode()) for i, text in rows]
    for i, text in sorted(texts):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], i)
    out = []
    for (doc_id, _), (i, text) in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        edges = [k for k in range(len(text) + 1) if (k and gone[k - 1]) != (k < len(text) and gone[k])]
        out.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def _found(df):
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()), key=repr)


def test_maximal_repeats():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab\0", k=rng.randrange(30))).encode() for _ in range(60)]
    expected = set()
    places = {}
    for t, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a + 4, len(text) + 1):
                places.setdefault(text[a:b], []).append((t, a))
    for string, found in places.items():
        left = {texts[t][a - 1] if a else (t, a) for t, a in found}
        right = {texts[t][a + len(string)] if a + len(string) < len(texts[t]) else (t, a) for t, a in found}
        if len(found) > 1 and len(left) > 1 and len(right) > 1:
            expected.add((len(string), frozenset(found)))
    got = [(n, frozenset(zip(t.tolist(), a.tolist()))) for n, t, a in maximal_repeats(texts, 4)]
    assert set(got) == expected and len(got) == len(expected)
    assert list(maximal_repeats([], 4)) == []


@pytest.mark.parametrize("crowd", [1000, 3])
def test_repeated_strings(spark, crowd):
    rng = random.Random(5)

    def words(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    passage, notice = words(170), words(70)
    texts = [None, "", "short", passage[:49], passage[:50], passage[30:90], "a" * 500, "b" + "a" * 400, "ab" * 100, "\0" * 80, "\0" * 60]
    texts += [words(rng.randrange(80)) + notice + words(rng.randrange(80)) for _ in range(40)]
    for _ in range(30):
        copy = list(passage)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(170)] = rng.choice("xyz")
        low = rng.randrange(60)
        texts.append(words(rng.randrange(9)) + "".join(copy)[low:low + rng.randrange(40, 170)])
    rng.shuffle(texts)
    rows = [*enumerate(texts), (3, passage), (3, passage), (None, notice)]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, n_bytes int, `key` string").repartition(5)
    assert _found(drop_repeated_strings(docs, crowd=crowd)) == _expected(rows, 50)


def test_repeated_strings_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert drop_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repeated_strings_of_the_sample_documents(spark, name):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest()) for i, n, spans, kept in _expected(rows, 50)]
    got = documents_without_repeated_strings(spark, data_dir(name))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_large_rows_are_stored_a_few_at_a_time(spark):
    rows = spark.range(0, 30, 1, 1).selectExpr("id", "repeat(cast(id as string), 1000000) as data")
    files = stored(rows, "large", "zstd", LARGE_ROWS)
    assert files.agg({"id": "sum"}).first()[0] == 435
    groups = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in files.inputFiles()]
    sizes = [meta.row_group(i).num_rows for meta in groups for i in range(meta.num_row_groups)]
    assert sum(sizes) == 30 and max(sizes) <= 4


def test_more_text_makes_more_buckets(spark, monkeypatch):
    # A bucket's keys meet in one task, so its size must not follow the corpus.
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 100)
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdefgh", k=60)) + "the same words in every text, long enough to be found twice") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(drop_repeated_strings(docs)) == _expected(rows, 50)
