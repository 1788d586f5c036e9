"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

One full match of a repeated group splits a whole text into units, a word with
the blanks before it each. The regex library keeps where every repetition
ended, so a match gives the number of units and both cuts at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.tables import read

# Possessive, as no unit ever needs to give back what it took.
UNITS = r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """The units of each text and the code points before its two cuts, drawn by two numbers."""
    import regex

    units, found = regex.compile(UNITS), []
    for text, draws in zip(texts, zip(one, other)):
        ends = units.fullmatch(text).ends(1)
        first, second = sorted(draw % (len(ends) + 1) for draw in draws)
        found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
    return pd.DataFrame(found, columns=["n", "first", "second"])


def _draw(seed: int, i: int) -> Column:
    """The ``i``-th 32-bit number drawn for a document."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * i + 1, 8), 16, 10).cast("long")


def infilling_examples(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` per cent of the texts of ``docs`` (doc_id, text) for infilling.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``: the text as it was, with null lengths. Null texts count as
    empty; empty texts and those that hold a mark already stay plain. Draws
    depend on the seed and doc_id alone, so rows that repeat a doc_id share
    them, as do rows without one. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    plain = (text == "") | text.rlike(_MARKS) | (_draw(seed, 2) % 100 >= percent)
    cut = docs.select(
        "doc_id", text.alias("text"), cuts(text, _draw(seed, 0), _draw(seed, 1)).alias("cut"),
        F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", "cut.n", "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    part = F.split(output, _MARKS, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def document_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    return infilling_examples(read(spark, base_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
