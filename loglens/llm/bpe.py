"""Byte-level BPE: texts to token ids and back to bytes, with the tiktoken library.

The rank file is read once by the calling process and travels to the workers
with the function, so it may lie on the caller's own disk. tiktoken recurses
over long runs of white space and needs a whole text at once, so long texts
are cut where the split pattern always begins a new match; the ids are those
of the uncut text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space (with the one space that may lead a word) never shares a match
# with what stands before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
LONG_SPACE = 1 << 12

_safe_cut = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
_long_space = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}")
_codecs: dict[str, tiktoken.Encoding] = {}


class Ranks(NamedTuple):
    """The bytes of a ``.tiktoken`` rank file and their digest."""

    content: bytes
    digest: str


def read_ranks(path: str) -> Ranks:
    with open(path, "rb") as file:
        content = file.read()
    return Ranks(content, hashlib.sha256(content).hexdigest())


def codec(ranks: Ranks) -> tiktoken.Encoding:
    """The encoding of a rank file, built once in each Python worker."""
    if ranks.digest not in _codecs:
        lines = (line.split() for line in ranks.content.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        _codecs[ranks.digest] = tiktoken.Encoding(
            ranks.digest, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
        )
    return _codecs[ranks.digest]


def _chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = _safe_cut.search(text, start + CHUNK_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length, without special tokens."""
    if len(text) < LONG_SPACE:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in _long_space.finditer(text):
        for chunk in _chunks(text[start : run.start()]):
            ids += encoding.encode_ordinary(chunk)
        # The pattern leaves the last white space to the word that follows.
        start = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding._encode_single_piece(text[run.start() : start])
    for chunk in _chunks(text[start:]):
        ids += encoding.encode_ordinary(chunk)
    return ids


def encoder(ranks: Ranks) -> Callable[[Column], Column]:
    """A column function: text to ``array<int>`` of token ids. Null and empty texts give none.

    It is marked as nondeterministic only so that Spark keeps its result for
    every later use, and doesn't encode again for each.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = codec(ranks)
        ids = [np.array(encode_text(encoding, t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    return encode.asNondeterministic()


def round_trip(ranks: Ranks) -> Callable[[Column], Column]:
    """A column function: text to ``struct<ids, exact>``, its token ids and whether they decode to the same bytes.

    Encoding and decoding share a worker. A null text counts as empty.
    """

    @F.arrow_udf("struct<ids: array<int>, exact: boolean>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoding = codec(ranks)
        found, exact = [], []
        for text in texts:
            text = text.as_py() or ""
            ids = encode_text(encoding, text)
            found.append(np.array(ids, np.int32))
            exact.append(encoding.decode_bytes(ids) == text.encode())
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
        return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode_and_decode.asNondeterministic()


def decoder(ranks: Ranks) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes they stand for, which need not be valid UTF-8.

    Null ids stay null; an id outside the vocabulary is an error.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoding = codec(ranks)
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        texts = [encoding.decode_bytes(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode
