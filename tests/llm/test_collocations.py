"""Phrases and their scores, held against brute force."""

import random
import re
from collections import Counter

import pytest

from paceline.llm.collocations import collocations, document_collocations
from tests.helpers import data_dir


def _expected(rows, longest=3, least=10, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in held.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        best = []
        for p, a in held.items():
            if not inside[p] or 100 * inside[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 2, 30), (2, 5, 7)])
def test_phrases_of_odd_texts(spark, longest, least, top):
    rng = random.Random(2)
    words = ["a", "B", "b", "é", "É", "new", "York", "york", "x\x0by", "\x00", "z z", "9"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "!"])
                                                          for _ in range(rng.randrange(60)))) for _ in range(150)]
    rows += [("en", None), ("xx", ""), ("xx", " \n"), ("en", "new york " * 30_000), ("long", "w" * 200_000)]
    docs = spark.createDataFrame([(i, *row, "p") for i, row in enumerate(rows)], "n int, lang string, text string, phrase string")
    got = collocations(docs.repartition(3), longest, least, top)
    assert sorted(map(tuple, got.collect())) == _expected(rows, longest, least, top)


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert collocations(docs.limit(0)).count() == 0 and collocations(docs).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrases_of_the_sample_documents(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, document_collocations(spark, data_dir(name)).collect())) == _expected(rows)
