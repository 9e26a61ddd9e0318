"""Spelling variants: each word's common near word, and the word such chains end at.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Each word's possible edits are looked up in Bloom filters of the whole
vocabulary, one filter for each length of word; only edits that may exist are
shuffled to a join with the vocabulary, which tells the real ones. An edit is known
by its hash, which follows from the word's hash in one step, so no edited word is
ever spelled out.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import mix
from loglens.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
# Bits of the filters for each word, and of all filters together (32 MB). A larger
# vocabulary has fuller filters, which let more edits through to the join.
BITS_PER_WORD = 16
MOST_BITS = 1 << 28
# Words of this many letters and more share a filter.
LONG = 64
# Edits that a task looks up at once.
EDITS = 1 << 20

_STEP = 0xD1342543DE82EF95
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


class Filters(NamedTuple):
    """Blocks of 64 bits; ``first`` and ``size``: those of each length of word."""

    blocks: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their indexes and their characters' codes."""
    length = np.array([len(w) for w in words])
    for n in np.unique(length):
        same = np.flatnonzero(length == n)
        rows = max(1, EDITS // max(1, int(n)))
        for some in np.split(same, range(rows, len(same), rows)):
            joined = "".join([words[i] for i in some]).encode("utf-32-le")
            yield some, np.frombuffer(joined, np.uint32).reshape(len(some), n).astype(np.uint64)


def _hashes(words: pa.Array) -> pa.Array:
    out = np.zeros(len(words), np.uint64)
    for some, codes in _by_length(words.to_pylist()):
        out[some] = (mix(codes) * _powers(codes.shape[1])).sum(1, dtype=np.uint64)
    return pa.array(out.view(np.int64))


def _place(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash among the ``size`` blocks from ``first`` on, and its four bits there."""
    x = mix(hashes)
    block = first + (((x >> np.uint64(32)) * size) >> np.uint64(32))
    bits = np.zeros_like(x)
    for i in range(4):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * i)) & np.uint64(63))
    return block.astype(np.int64), bits


def _filters(vocabulary: DataFrame, counts: dict[int, int]) -> Filters:
    """Filters of all words, filled in Spark; the driver receives one number for each block."""
    size = np.zeros(LONG + 1, np.uint64)
    share = min(1.0, MOST_BITS / (BITS_PER_WORD * max(1, sum(counts.values()))))
    for length, n in counts.items():
        size[length] = int(n * share * BITS_PER_WORD / 64) + 1
    first = np.cumsum(size, dtype=np.uint64) - size

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            block, bits = _place(batch.column("hash").to_numpy().view(np.uint64), first[length], size[length])
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = vocabulary.select("length", "hash").mapInArrow(fill, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(int(size.sum()), np.uint64)
    blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return Filters(blocks, first, size)


def _possible(filters: Filters, length: int, hashes: np.ndarray) -> np.ndarray:
    """Which edits may be words of this length."""
    length = min(length, LONG)
    if not filters.size[length]:
        return np.zeros(0, np.int64)
    block, bits = _place(hashes, filters.first[length], filters.size[length])
    return np.flatnonzero(filters.blocks[block] & bits == bits)


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Edits of words of equal length: the edited word's length, the words' rows and the hashes.

    Of two near words, the longer gives the shorter, or else the one with the later
    letter gives the other. In a run of one letter, only the last is deleted.
    """
    n = codes.shape[1]
    power, letter = _powers(n), mix(alphabet)
    value = mix(codes) * power
    until = np.cumsum(value, 1, dtype=np.uint64)
    total = until[:, -1:]
    last = np.concatenate((codes[:, 1:] != codes[:, :-1], np.ones((len(codes), 1), bool)), 1)
    row, at = np.nonzero(last)
    yield n - 1, row, (until - value + (total - until) * _BACK)[row, at]
    positions = max(1, EDITS // (len(codes) * len(alphabet)))
    for a in range(0, n, positions):
        some = slice(a, a + positions)
        row, at, new = np.nonzero(alphabet < codes[:, some, None])
        yield n, row, total[row, 0] - value[:, some][row, at] + letter[new] * power[some][at]


def _near_words(vocabulary: DataFrame, filters: Filters, alphabet: np.ndarray) -> DataFrame:
    """Each two near words once, as ``a, a_n, b, b_n``."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, codes in _by_length(batch.column("word").to_pylist()):
                rows = max(1, EDITS // (codes.shape[1] * len(alphabet)))
                for i in range(0, len(some), rows):
                    for length, row, hashes in _edits(codes[i : i + rows], alphabet):
                        held = _possible(filters, length, hashes)
                        found = batch.take(pa.array(some[i + row[held]]))
                        yield pa.RecordBatch.from_arrays([pa.array(hashes[held].view(np.int64)), *found.columns], ["hash", "a", "a_n"])

    edits = vocabulary.select("word", "n").mapInArrow(probe, "hash bigint, a string, a_n bigint")
    words = vocabulary.select("hash", F.col("word").alias("b"), F.col("n").alias("b_n"))
    return edits.join(words, "hash").where((F.levenshtein("a", "b", 1) == 1) & ((F.length("a") > F.length("b")) | (F.col("a") > F.col("b")))).drop("hash")


def _ends(forms: DataFrame, most: int, least: int, times: int) -> DataFrame:
    """The word at which each chain of forms ends.

    Every form is at least ``times`` as common as its word, which bounds the length
    of a chain; each step doubles how far the words look ahead.
    """
    links, steps, n = forms.select("word", F.col("form").alias("root")).checkpoint(), 1, least * times * times
    while n <= most:
        steps, n = steps + 1, n * times
    for _ in range((steps - 1).bit_length()):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return links


def word_counts(df: DataFrame, text: str, letters: int) -> DataFrame:
    """``word, n``: how often all texts use each run of at least ``letters`` letters; A-Z count as a-z."""
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0)))
    return df.select(runs.alias("run")).groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")).agg(F.count("*").alias("n"))


def variants(df: DataFrame, text: str, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of at least ``letters`` letters that occurs ``least`` times.

    Of a word's near words, the commonest (of equals, the first in order of
    characters) is its form if it is at least ``times`` as common (``times`` is 2 or
    more). ``root`` is where following forms from the word ends, the word itself if it
    has none. Null texts have no words; other columns than ``text`` don't matter.
    """
    checkpoint_root(df.sparkSession)
    counted = word_counts(df, text, letters).where(F.col("n") >= least)
    vocabulary = counted.select("word", "n", F.least(F.length("word"), F.lit(LONG)).alias("length"), F.arrow_udf(_hashes, "bigint")("word").alias("hash")).checkpoint()
    sizes = vocabulary.groupBy("length").agg(F.count("*"), F.max("n")).collect()
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in used if r.letter), np.uint64)
    near = _near_words(vocabulary, _filters(vocabulary, {r[0]: r[1] for r in sizes}), alphabet)

    sides = F.explode(F.array(*(F.struct(F.col(a).alias("word"), F.struct((-F.col(f"{b}_n")).alias("n"), F.col(b).alias("word")).alias("near")) for a, b in ("ab", "ba"))))
    best = near.select(sides.alias("x")).select("x.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = vocabulary.select("word", "n").join(best, "word", "left").withColumn("common", -F.col("near.n") >= times * F.col("n"))
    formed = known.select(
        "word",
        F.when(F.col("common"), F.col("near.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("common"), -F.col("near.n")).alias("form_n"),
    ).checkpoint()
    roots = _ends(formed.where("form is not null"), max((r[2] for r in sizes), default=0), least, times)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
