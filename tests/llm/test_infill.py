"""Infilling examples, held against a plain restatement of the cuts."""

import hashlib
import re

from pyspark.sql import functions as F

from paceline.llm.infill import document_examples, infilling_examples, restored_text
from tests.helpers import data_dir


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_of_odd_texts(spark):
    odd = [None, "", " ", "\n\t ", "one", " one", "one ", "a <P> b", "a<M>", "<P", "<<S x >", "é 😀 b c\x00 d\x1f e",
           "long " * 200_000, " " * 300_000, "x" * 300_000, "tail \n\n"]
    texts = {i: odd[i % len(odd)] for i in range(12 * len(odd))}
    docs = spark.createDataFrame([(i, t, 1, "f") for i, t in texts.items()], "doc_id long, text string, n int, form string")
    made = infilling_examples(docs).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    rows = made.collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: _expected(i, t) for i, t in texts.items()}
    assert all(r.restored == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_examples_of_nothing_and_of_rows_without_an_identifier(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert infilling_examples(docs.limit(0)).count() == 0
    assert infilling_examples(docs).count() == 3 and infilling_examples(docs).distinct().count() == 2


def test_examples_of_the_sample_documents(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for i, text in texts.items():
        *counts, output = _expected(i, text)
        expected[i] = (*counts, digest(output), digest(text or ""))
    assert {r.doc_id: tuple(r)[1:] for r in document_examples(spark, folder).collect()} == expected
