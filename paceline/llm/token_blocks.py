"""Token ids of whole documents in files of patched frame-of-reference blocks.

The ids of consecutive documents are cut into blocks. A block stores its
smallest id, then each id's distance from it in as many bits as a set share of
the ids needs; the few that need more are patched from an exception list. A
page holds the blocks of some whole documents with an index of where each block
and each document starts, so a reader can decode any of them alone. Pages are
rows of Parquet files: Spark writes and reads those in any storage, and commits
each task's file once even if the task runs again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, product
from math import ceil
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.tables import read
from paceline.llm.word_ids import cut, remembering
from paceline.session import fresh_work_path

BLOCK = 1024
PAGE = 1 << 18
PERCENTILE = 95
_JOINED = 200
#: Characters in a chunk of texts for work that takes tens of bytes for each.
SMALL_CHUNK = 1 << 18
_HEAD = "<IHHB"  # smallest id, ids, exceptions, bits an id


def pack_block(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block of 1 to 65,535 ids below 2**32."""
    least = int(ids.min())
    far = (ids - least).astype(np.uint32)
    most = ceil((len(far) - 1) * percentile / 100)
    width = int(np.partition(far, most)[most]).bit_length()
    late = np.flatnonzero(far >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(far.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join((struct.pack(_HEAD, least, len(ids), len(late), width),
                     np.packbits(bits).tobytes(),
                     late.astype("<u2").tobytes(), far[late].astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    least, n, late, width = struct.unpack_from(_HEAD, data, start)
    at = start + struct.calcsize(_HEAD)
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    far = bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))
    where = np.frombuffer(data, "<u2", late, at + size)
    far[where] = np.frombuffer(data, "<u4", late, at + size + 2 * late)
    return far + np.uint32(least)


def text_chunks(texts: Iterable[str | None], most_chars: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of whole texts, each of about ``most_chars`` or a single longer text; null is empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= most_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _load(model: str):
    """A tokenizer from JSON text, to which strings of special tokens within a text are ordinary text."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_encoder(path: str) -> Callable[[], Callable[[list[str]], Iterable[list[int]]]]:
    """Makes, in a task, the function that encodes texts by a tokenizers JSON file.

    The file is read here and travels with the tasks.
    """
    with open(path, encoding="utf-8") as file:
        model = file.read()

    def make():
        tokenizer = _load(model)
        return lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    return make


def _ids_of_words(tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words: all their ids one after the other, and where those of each word end.

    Many words go through the library as one text, which saves most of its time.
    Their tokens stand for as many bytes as they have once they are normalised.
    """
    suffix, bytes_of = tokenizer.model.end_of_word_suffix or "", np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        bytes_of[i] = len(token.removesuffix(suffix))

    def lengths(words: list[str]) -> np.ndarray:
        held = pa.array(words, pa.large_string())
        sizes = pc.binary_length(held).to_numpy().copy()
        if tokenizer.normalizer:
            for i in np.flatnonzero(sizes != pc.utf8_length(held).to_numpy()):
                sizes[i] = len(tokenizer.normalizer.normalize_str(words[i]).replace(" ", "").encode())
        return sizes

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = [" ".join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        tokens, ends = np.cumsum(bytes_of[ids]), np.cumsum(lengths(words))
        last = np.searchsorted(tokens, ends, "right")
        if not np.array_equal(np.concatenate([[0], tokens])[last], ends):
            raise ValueError("the tokenizer is not byte-level, or keeps white space")
        return ids, last

    return encode


def _cuts(tokenizer) -> np.ndarray:
    """Between which bytes words can be cut further, as :func:`word_ids.cut` takes them.

    That is before punctuation after an ASCII letter or digit, if the tokenizer
    always takes them apart. There are far fewer words without their punctuation.
    """
    apart = np.zeros((256, 256), bool)
    if tokenizer.pre_tokenizer:
        for a, b in product(ascii_letters + digits, punctuation):
            apart[ord(a), ord(b)] = tokenizer.pre_tokenizer.pre_tokenize_str(a + b + a)[0][1] == (0, 1)
    return apart.ravel()


@lru_cache(maxsize=1)
def _remembering_encoder(model: str) -> Callable[[list[str]], list[np.ndarray]]:
    """The function that encodes texts word by word; later tasks of a Python worker go on with what it knows."""
    tokenizer = _load(model)
    ids_of, apart = remembering(_ids_of_words(tokenizer)), _cuts(tokenizer)

    def encode(texts: list[str]) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words, first = cut(split.flatten(), apart)
        ids, ends = ids_of(words)
        return np.split(ids, ends[first[split.offsets.to_numpy()[1:-1]]])

    return encode


def word_encoder(path: str) -> Callable[[], Callable[[list[str]], Iterable[np.ndarray]]]:
    """As :func:`library_encoder`, for byte-level tokenizers that drop white space.

    No token of theirs spans two words, so each distinct word is encoded once
    and remembered until the memory for words is full.
    """
    with open(path, encoding="utf-8") as file:
        model = file.read()
    return lambda: _remembering_encoder(model)


def write_tokens(docs: DataFrame, path: str, make_encoder, end_id: int) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) in the order of doc_id into a new folder.

    Each document ends with ``end_id``, so null and empty texts have that id
    alone. Rows that repeat a doc_id follow each other; a null doc_id comes
    first; an empty table writes no pages.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = make_encoder(), TaskContext.get().partitionId(), 0
        names: list = []
        found: list[np.ndarray] = []

        def page() -> pa.RecordBatch:
            ids = np.concatenate(found)
            blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([names], pa.list_(kind)),
                pa.array([[len(x) for x in found]], pa.list_(pa.int64())),
                pa.array([starts.tolist()], pa.list_(pa.int64())), pa.array([b"".join(blocks)], pa.binary()),
            ], ["shard", "start", "doc_ids", "doc_tokens", "block_starts", "blocks"])

        kind, size = pa.int64(), 0
        for batch in batches:
            kind, keys, at = batch.column(0).type, batch.column(0).to_pylist(), 0
            for chunk in text_chunks(batch.column(1).to_pylist()):
                for ids in encode(chunk):
                    found.append(np.append(np.asarray(ids, np.uint32), np.uint32(end_id)))
                    names.append(keys[at])
                    at += 1
                    size += len(found[-1])
                    if size >= PAGE:
                        yield page()
                        start, size = start + size, 0
                        names, found = [], []
        if found:
            yield page()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pages, f"shard int, start long, doc_ids array<{doc_id}>, doc_tokens array<long>, "
                        "block_starts array<long>, blocks binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, tokens) of every document; start counts the ids of all documents before it.

    tokens holds the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    doc_id = stored.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each file that a task wrote.
    totals = stored.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, names, sizes, starts, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.concatenate([unpack_block(blocks, at) for at in starts]).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(names), pa.int32()), pa.array(names, batch.column(2).type.value_type),
                    pa.array(start + ends - sizes, pa.int64()),
                    pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                ], ["shard", "doc_id", "start", "tokens"])

    docs = stored.mapInArrow(documents, f"shard int, doc_id {doc_id}, start long, tokens binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "tokens")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to files, read them back and describe each document's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_work_path(spark, "tokens")
    write_tokens(read(spark, base_dir, "documents"), path,
                 word_encoder(os.path.join(folder, "word_bpe_49k.json")), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
