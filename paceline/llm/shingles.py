"""Hashes of the words of many texts at once."""

from __future__ import annotations

import re

import numpy as np

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones share no bits but by chance."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _hashes(data: bytes, up: np.ndarray, down: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hash and start of each word, from sums of letters times powers of a base."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letter[codes] * up[:len(codes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A 64-bit hash for each word of each text, in order.

    A word is a run of bytes without ASCII white space; A-Z count as a-z. Long
    texts are hashed slice by slice, cut between words.
    """
    data = b"\n".join([*texts, b""]).lower()
    longest = min(len(data), _SLICE)
    up, down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    letter = mix(np.arange(1, 257, dtype=np.uint64))
    found, places, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        cut = _SPACE.search(data, min(at + _SLICE, len(data)) - 1)
        end = cut.end() if cut else len(data)
        if end - at > len(up):
            up, down = _powers(_BASE, end - at), _powers(pow(_BASE, -1, 1 << 64), end - at)
        hashes, starts = _hashes(data[at:end], up, down, letter)
        found.append(hashes)
        places.append(starts + at)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(np.concatenate(found), np.searchsorted(np.concatenate(places), ends[:-1])) if texts else []


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words make one run, none makes none."""
    size = min(size, len(words)) or 1
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = mix(out + words[i:i + len(out)])
    return out
