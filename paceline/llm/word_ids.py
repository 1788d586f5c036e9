"""Token ids of texts, found once for each distinct word.

A word is a stretch of text that a tokenizer encodes alike wherever it stands.
Texts, words and ids stay in Arrow and numpy arrays: as Python objects they
would take ten times the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KNOWN_IDS = 1 << 21


def chunks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Runs of whole texts, each of about ``most_bytes`` or a single longer text; null is empty."""
    texts = texts.fill_null("")
    ends, at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(at, end - at).cast(pa.large_string())
        at = end


def offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes of each text (large strings or binaries) begin and end, and all bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)


def cut(texts: pa.Array, apart: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts one after the other, and where those of each text begin and end.

    ``apart[256 * a + b]`` says whether a word ends between the bytes a and b.
    """
    offsets, data = offsets_and_bytes(texts)
    held = data[offsets[0]:offsets[-1]]
    begins = np.zeros(len(held) + 1, bool)
    begins[1:-1] = apart[(held[:-1].astype(np.uint16) << 8) | held[1:]]
    begins[offsets - offsets[0]] = True
    at = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(held))
    return words, np.searchsorted(at, offsets - offsets[0])


def remembering(ids_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Gives the ids of words one after the other, and where those of each word begin and end.

    ``ids_of`` gives the ids of new words and where those of each word end. They
    are remembered until the memory for words is full.
    """
    # The ids of all known words one after the other, and where those of each word begin.
    known, pool, starts = {}, np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal pool, starts
        if len(pool) > _KNOWN_IDS:
            known.clear()
            pool, starts = pool[:0].copy(), starts[:1].copy()
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in known]
        if new:
            ids, ends = ids_of(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            pool, starts = np.concatenate([pool, ids]), np.concatenate([starts, len(pool) + ends])
        word = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(starts[word + 1] - starts[word])])
        return pool[np.repeat(starts[word] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])], ends

    return encode
