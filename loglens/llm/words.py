"""Words and shingles of many texts at once, as 64-bit hashes.

Works on the UTF-8 bytes of an Arrow string column with a few numpy passes,
so a task hashes tens of megabytes of text a second. A word is a run of bytes
other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes (a longer text is one
# slice), which bounds the memory of the numpy passes.
SLICE_BYTES = 1 << 20

_SEED = np.random.default_rng(20240229)
_CODES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """``text``: index of each word's text; ``start``, ``end``: its bytes in ``data``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES) + 1
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``SLICE_BYTES``: first index, offsets from 0, bytes.

    A null text is an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, int(ends[first]) + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = ends[first : last + 1].astype(np.int64)
        yield first, part - part[0], raw[part[0] : part[-1]]
        first = last


def find_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """The words of consecutive texts, given their offsets in ``data``."""
    n = len(data)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False])) if n else inside
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, hashes, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words and the index of its text, in text order.

    A text with fewer words, but at least one, gives its whole sequence as one
    shingle.
    """
    text, h = words.text, words.hash
    n = len(h)
    value = np.zeros(max(0, n - size + 1), np.uint64)
    for j in range(size if n >= size else 0):
        value = value * _STEP + h[j : n - size + 1 + j]
    whole = text[: len(value)] == text[size - 1 :] if len(value) else np.zeros(0, bool)
    first = np.flatnonzero(np.diff(text, prepend=-1)) if n else np.zeros(0, np.int64)
    count = np.diff(first, append=n)
    short = count < size
    if not short.any():
        return text[: len(value)][whole], mix(value[whole])
    rest = np.zeros(short.sum(), np.uint64)
    at, left = first[short], count[short]
    for j in range(size - 1):
        more = left > j
        rest[more] = rest[more] * _STEP + h[at[more] + j]
    rest = rest + left.astype(np.uint64)
    texts = np.concatenate((text[: len(value)][whole], text[at]))
    order = np.argsort(texts, kind="stable")
    return texts[order], mix(np.concatenate((value[whole], rest)))[order]


def each_text(text: np.ndarray, n_texts: int) -> np.ndarray:
    """Where each text's entries begin in an array ordered by text, with the end appended."""
    return np.searchsorted(text, np.arange(n_texts + 1))
