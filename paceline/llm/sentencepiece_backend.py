"""SentencePiece models run by the tokenizers library, in batches over several threads.

The model file is parsed here, and its normaliser, white-space marker, pieces
with their scores and byte fallback are rebuilt as a tokenizers pipeline that
gives the same ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.tables import read
from paceline.llm.word_ids import chunks, cut, offsets_and_bytes, remembering

MARK = "▁"
_JOINED = 200
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6


class Model(NamedTuple):
    """What a model file says: pieces (text, score, type), and how it treats text."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
        yield number, data[at:at + size]
        at += size


def parse_model(data: bytes) -> Model:
    """Read a SentencePiece model file."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return Model(pieces, trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                 bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def build_tokenizer(model: Model):
    """The tokenizers pipeline that encodes texts as the model does, once they have their markers."""
    from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == _UNKNOWN)
    usable = {piece for piece, _, kind in model.pieces if kind in (_NORMAL, _USER)}
    if model.kind == _UNIGRAM:
        # Texts have no spaces left when they are split into pieces, so a space keeps a piece from ever matching.
        never = {_UNKNOWN, _CONTROL, _UNUSED} | (set() if model.byte_fallback else {_BYTE})
        inner = models.Unigram([(" " * (kind in never) + piece, score) for piece, score, kind in model.pieces], unknown,
                               model.byte_fallback)
    elif model.kind == _BPE:
        # A better score merges earlier.
        merges = sorted(((-score, ids[piece], piece[:i], piece[i:]) for piece, score, kind in model.pieces
                         if kind == _NORMAL for i in range(1, len(piece)) if piece[:i] in usable and piece[i:] in usable))
        inner = models.BPE(ids, [(a, b) for _, _, a, b in merges], unk_token=model.pieces[unknown][0], fuse_unk=True,
                           byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(inner)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if steps:
        tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == _USER])
    return tokenizer


def word_pattern(model: Model) -> bytes:
    """Which bytes belong to different words, as :func:`word_ids.cut` takes them, in texts with spaces for markers.

    Those are bytes that no piece holds side by side: no piece then reaches
    beyond a word. Unknown characters in a row are one piece, and sums of scores
    depend on where they begin, so only BPE models with byte fallback have words
    that end elsewhere than at a space.
    """
    apart = np.zeros((256, 256), bool)
    if any(kind == _USER for _, _, kind in model.pieces):
        return apart.tobytes()
    if model.kind == _BPE and model.byte_fallback:
        apart[:] = True
    apart[:, ord(" ")] = True
    apart[ord(" "), ord(" ")] = False
    for piece, _, _ in model.pieces:
        held = piece.replace(MARK, " ").encode()
        for a, b in zip(held, held[1:]):
            # Characters beyond ASCII count as one.
            apart[slice(128, None) if a > 127 else a, slice(128, None) if b > 127 else b] = False
    apart[128:, 128:] = False
    # Spaces before a word belong to it.
    apart[ord(" ")] = False
    return apart.tobytes()


def _ids_of_words(tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words: all their ids one after the other, and where those of each word end.

    Many words go through the library as one text, which saves half of its time.
    A space, which marked words never have, is a token that ends each of them.
    """
    from tokenizers import AddedToken

    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    end = tokenizer.token_to_id(" ")

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = ["".join([word.replace(" ", MARK) + " " for word in words[i:i + _JOINED]]) for i in range(0, len(words), _JOINED)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        ends = np.flatnonzero(ids == end)
        return ids[ids != end], ends - np.arange(len(ends))

    return encode


@lru_cache(maxsize=1)
def _array_encoder(built: str, words: bytes, dummy_prefix: bool) -> Callable[[pa.Array], pa.Array]:
    """The function that encodes large strings as lists; later tasks of a Python worker go on with the words it knows."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_str(built)
    normalizer = tokenizer.normalizer
    if normalizer:
        tokenizer.normalizer = normalizers.Sequence([])
    ids_of, apart = remembering(_ids_of_words(tokenizer)), np.frombuffer(words, bool)

    def encode(texts: pa.Array) -> pa.Array:
        if normalizer:
            texts = pa.array([normalizer.normalize_str(text) for text in texts.to_pylist()], pa.large_string())
        texts = pc.replace_substring(texts, MARK, " ")
        if dummy_prefix:
            texts = pc.replace_substring_regex(texts, r"(?s)\A(.)", r" \1")
        found, first = cut(texts, apart)
        ids, ends = ids_of(found)
        return pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids.view(np.int32)))

    return encode


def batch_encoder(built: str, words: bytes, dummy_prefix: bool) -> Callable[[list[str]], list[list[int]]]:
    """Encodes batches of texts with a serialised tokenizer.

    Each distinct word is encoded once, in batches over several threads, and
    remembered until the memory for words is full.
    """
    encode = _array_encoder(built, words, dummy_prefix)
    return lambda texts: encode(pa.array(texts, pa.large_string())).to_pylist()


def piece_bytes(model: Model) -> list[bytes]:
    """What each id stands for in a decoded text."""
    def stands_for(piece: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(piece[3:5], 16)])
        return {_CONTROL: b"", _UNKNOWN: " \u2047 ".encode()}.get(kind, piece.replace(MARK, " ").encode())

    return [stands_for(piece, kind) for piece, _, kind in model.pieces]


def decode_ids(ids: pa.Array, pieces: pa.Array, dummy_prefix: bool) -> pa.Array:
    """The texts of lists of ids; bytes that are not UTF-8 become replacement characters."""
    ends, held = offsets_and_bytes(pieces.take(ids.values))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [
        None, pa.py_buffer(ends[ids.offsets.to_numpy()]), pa.py_buffer(held)])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.large_string())
    return pc.replace_substring_regex(texts, r"\A ", "") if dummy_prefix else texts


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (doc_id, text) as token ids and back.

    Returns doc_id, ids, decoded and same_text: whether decoding gives the text
    back, which models that normalise text need not do. Null and empty texts
    have no ids and decode to an empty text. Repeated rows are encoded alike;
    an empty table gives no rows. The model file is read once, on the Spark
    driver, and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = parse_model(file.read())
    built, words = build_tokenizer(model).to_str(), word_pattern(model)
    pieces, dummy_prefix = piece_bytes(model), model.dummy_prefix
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_array, stand_for = _array_encoder(built, words, dummy_prefix), pa.array(pieces, pa.large_binary())
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                ids = encode_array(texts)
                decoded = decode_ids(ids, stand_for, dummy_prefix)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), ids, decoded.cast(pa.string()), pc.equal(texts, decoded)],
                    ["doc_id", "ids", "decoded", "same_text"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, decoded string, same_text boolean")


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read(spark, base_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "same_text")
