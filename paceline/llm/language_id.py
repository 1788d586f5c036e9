"""Language identification for documents that may mix languages.

The model holds, for each language, the likelihood of every letter trigram.
Expectation-maximisation finds the proportions in which a document's words come
from the languages; a penalised likelihood then decides how many of them the
document really holds. The language with the largest share is its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.tables import read
from paceline.llm.token_blocks import SMALL_CHUNK, text_chunks

UNKNOWN = "und"
_BUCKETS = 1 << 16
_STEPS = 12


class Model(NamedTuple):
    """Languages, and the log-likelihood of each trigram bucket (row) in each of them (column)."""

    languages: list[str]
    log_likelihood: np.ndarray


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, number of the word and number of the text for each trigram of letters.

    A word is a run of letters in lower case between two word ends, so every
    letter is the middle of one trigram.
    """
    texts = [f"{text} ".lower() for text in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    codes = np.where(letters[codes], codes, np.uint32(0)).astype(np.uint64)
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
    middle = np.flatnonzero(codes[1:-1])
    mixed = (codes[middle] * np.uint64(0x9E3779B97F4A7C15) ^ codes[middle + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ codes[middle + 2] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
    word = np.cumsum(codes[middle] == 0) - 1
    return (mixed >> np.uint64(48)).astype(np.int64), word, text[middle]


def train(labelled: DataFrame) -> Model:
    """Learn from every row of ``labelled`` (lang, text); rows with a null in either are left out.

    Trigrams are counted in the tasks and summed by Spark; only the model, whose
    size does not depend on the corpus, reaches the Spark driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = _letter_table(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                held = sums.setdefault(lang, np.zeros(_BUCKETS, np.int64))
                for chunk in text_chunks(texts.tolist(), SMALL_CHUNK):
                    held += np.bincount(_trigrams(chunk, letters)[0], minlength=_BUCKETS)
        for lang, held in sums.items():
            seen = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": held[seen]})

    rows = (labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((_BUCKETS, len(languages)), 0.5)
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(like: np.ndarray, doc: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and the log-likelihood of its words.

    ``like`` has the likelihood of each word (row) in each language, relative to
    the word's best one; words of a document stand together.
    """
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    words = np.diff(first, append=len(doc))[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    at = np.repeat(np.arange(len(first)), words[:, 0])
    for _ in range(_STEPS):
        part = like * share[at]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / words
    return share, np.add.reduceat(np.log((like * share[at]).sum(axis=1)), first)


def _best_fit(like: np.ndarray, doc: np.ndarray, share: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """A log-likelihood that no proportions of languages exceed in each document, from some and their ``fit``.

    The log-likelihood is concave, so its slopes at any point bound it everywhere.
    """
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    words = np.diff(first, append=len(doc))
    at = np.repeat(np.arange(len(first)), words)
    slopes = np.add.reduceat(like / (like * share[at]).sum(axis=1, keepdims=True), first, axis=0) / words[:, None]
    return fit + words * np.log(slopes.max(axis=1))


def language_shares(texts: list[str], model: Model, letters: np.ndarray) -> np.ndarray:
    """The share of each language (column) in each text; all zero for a text without letters."""
    out = np.zeros((len(texts), len(model.languages)))
    bucket, word, text = _trigrams(texts, letters)
    if not len(bucket) or not model.languages:
        return out
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    logs = np.add.reduceat(model.log_likelihood[bucket], starts, axis=0).astype(np.float64)
    # A floor keeps one odd word from ruling out a language by itself.
    like = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30.0))
    doc = text[starts]
    docs, words = np.unique(doc, return_counts=True)
    share, fit = _mixture(like, doc, np.ones((len(docs), like.shape[1])))
    limit = _best_fit(like, doc, share, fit)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(docs), np.inf)
    for size in range(1, like.shape[1] + 1):
        # More languages are tried only where the best fit possible would still pay for them.
        tried = size * np.log(words) - 2 * limit < best
        if not tried.any():
            break
        rows = np.repeat(tried, words)
        # Languages left out keep a trace, so that each word has some likelihood.
        found, fit = _mixture(like[rows], doc[rows], np.where(rank[tried] < size, 1.0, 1e-9))
        cost = size * np.log(words[tried]) - 2 * fit
        better = np.flatnonzero(tried)[cost < best[tried]]
        out[docs[better]] = found[cost < best[tried]]
        best[better] = cost[cost < best[tried]]
    return out


def identify(docs: DataFrame, model: Model, column: str = "identified") -> DataFrame:
    """``docs`` with a struct of lang_pred, its share of the text as score, and the languages found.

    Only the column text is looked at, in full. lang_pred is ``und`` with score
    0 where the text is null or has no letter, or the model knows no language;
    ties go to the language that sorts first. A column of
    ``docs`` named ``column`` is replaced; an empty table gives no rows.
    """
    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, names = _letter_table(), np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            shares = np.concatenate([language_shares(chunk, model, letters)
                                     for chunk in text_chunks(batch.tolist(), SMALL_CHUNK)]
                                    or [np.zeros((0, len(model.languages)))])
            # The last column is one where no language has a share.
            labels = np.column_stack([shares, shares.sum(axis=1) == 0]).argmax(axis=1)
            yield pd.DataFrame({"lang_pred": names[labels], "score": shares.max(axis=1, initial=0).clip(0, 1),
                                "languages": [list(names[:-1][row > 0.01]) for row in shares]})

    return docs.withColumn(column, predict("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the identifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_with_own_labels(docs: DataFrame, column: str = "identified") -> DataFrame:
    """``docs`` (doc_id, text, lang) labelled by a model of those with a lang that are not held out."""
    return identify(docs, train(docs.where(~held_out(F.col("doc_id")))), column)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which some language was found."""
    found = identify_with_own_labels(docs, "_identified")
    return found.where(F.col("_identified.lang_pred") != UNKNOWN).select(*docs.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_with_own_labels(read(spark, base_dir, "documents")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "identified.*")
