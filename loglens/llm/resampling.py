"""Importance resampling: draw the texts that look most like a target.

A text's features are its words and pairs of neighbouring words, hashed into a
fixed number of buckets. A bucket's gain says how much more often the target
uses it than the corpus does, and a text's weight is the mean gain of its
features. Weights come from bit-sliced sums: the counts of a text's buckets and
the gains are both kept as planes of one bit for each bucket, so the whole sum
is a few ANDs and popcounts, each worth a power of two, and is exact. Adding
Gumbel noise to the weights and taking the highest draws without replacement,
in proportion to the exponential of the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.order import PART, earlier_parts, in_ordered_parts
from loglens.llm.words import slices
from loglens.session import checkpoint_root

BUCKETS = 10_000
# Texts whose buckets are counted at once, which bounds the memory of the counts.
TEXTS = 128
# Words of more bytes are hashed one by one.
LONG_WORD = 32

_PLANE_BITS = -(-BUCKETS // 64) * 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters and digits of ASCII, and all bytes of other characters.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# What CRC-32 adds for each value of the lowest byte.
_CRC_STEP = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)


class Features(NamedTuple):
    """Of some consecutive texts: the text and bucket of each feature, and each text's number of words."""

    text: np.ndarray
    bucket: np.ndarray
    n_words: np.ndarray


def _continued_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of what each ``crc`` stands for, followed by the bytes from ``start`` to ``end``."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    state, start, length = ~crc[order], start[order], length[order]
    n_long = np.searchsorted(-length, -LONG_WORD)
    for i in range(n_long):
        state[i] = ~np.uint32(zlib.crc32(data[start[i] : start[i] + length[i]], int(~state[i])))
    for j in range(length[n_long] if n_long < len(length) else 0):
        some = slice(n_long, np.searchsorted(-length, -j))
        state[some] = _CRC_STEP[(state[some] ^ data[start[some] + j]) & 255] ^ (state[some] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def features(offsets: np.ndarray, data: np.ndarray) -> Features:
    """Words and pairs of neighbouring words of consecutive texts, given their offsets in ``data``."""
    data = _LOWER[data]
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    word = _continued_crc(np.zeros(len(start), np.uint32), data, start, end)
    first = np.flatnonzero(text[1:] == text[:-1])
    spaced = _continued_crc(word[first], np.array([32], np.uint8), np.zeros(len(first), np.int64), np.ones(len(first), np.int64))
    pair = _continued_crc(spaced, data, start[first + 1], end[first + 1])
    bucket = np.concatenate((word, pair)) % np.uint32(BUCKETS)
    return Features(np.concatenate((text, text[first])), bucket.astype(np.int64), np.bincount(text, minlength=len(offsets) - 1))


def _parts(texts: pa.Array) -> Iterator[tuple[int, Features]]:
    """Features of at most ``TEXTS`` texts at a time, with the first one's index."""
    for first, offsets, data in slices(texts):
        for i in range(0, len(offsets) - 1, TEXTS):
            some = offsets[i : i + TEXTS + 1]
            yield first + i, features(some - some[0], data[some[0] : some[-1]])


def planes(counts: np.ndarray) -> np.ndarray:
    """Rows of non-negative numbers, one for each bucket, as planes [bit, row, 64 buckets]."""
    some = np.flatnonzero(counts)
    value = counts.ravel()[some]
    place = some // BUCKETS * _PLANE_BITS + some % BUCKETS
    out = []
    for bit in range(int(value.max(initial=0)).bit_length()):
        plane = np.zeros((len(counts), _PLANE_BITS), bool)
        plane.ravel()[place[(value >> bit) & 1 == 1]] = True
        out.append(np.packbits(plane, axis=1).view(np.uint64))
    return np.array(out, np.uint64).reshape(len(out), len(counts), _PLANE_BITS // 64)


def sliced_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The sum of count times gain over all buckets of each row of ``counts``, by AND and popcount of bit planes."""
    total = np.zeros(len(counts), np.int64)
    signed = [(1, planes(np.maximum(gains, 0)[None])), (-1, planes(np.maximum(-gains, 0)[None]))]
    for i, plane in enumerate(planes(counts)):
        for sign, gain_planes in signed:
            for j, gain in enumerate(gain_planes):
                total += sign * (np.bitwise_count(plane & gain).sum(1, dtype=np.int64) << (i + j))
    return total


def bucket_counts(df: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall in each bucket; each task hands on one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, found in _parts(batch.column(0)):
                total += np.bincount(found.bucket, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    rows = df.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, in whole numbers."""
    corpus, target = corpus.astype(float), target.astype(float)
    odds = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigher(gain: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to ``struct<n_words, n_features, weight>``.

    The weight is the mean gain of the text's features, rounded down; a null text,
    and any without a word, has weight 0.
    """

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for first, found in _parts(texts):
            n = len(found.n_words)
            counts = np.bincount(found.text * BUCKETS + found.bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
            size = np.bincount(found.text, minlength=n)
            out[:, first : first + n] = found.n_words, size, sliced_sums(counts, gain) // np.maximum(size, 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_words", "n_features", "weight"])

    return weigh


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise that depends on the row's key and the seed alone, in thousandths, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(df: DataFrame, key: str, text: str, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the texts with at least ``min_words`` words, preferring those like ``target``'s.

    ``target`` holds its texts in a column of the same name. Returns ``key,
    n_features, weight, score, rank`` for every row of ``df``; ``rank`` is null for
    rows not drawn. Equal scores go to the smaller key. A null text has no words;
    rows with a null key share one noise and come first among equal scores; rows
    that repeat a key are drawn one by one, in any order among themselves. An empty
    target makes every gain a matter of the corpus alone.
    """
    weigh = weigher(gains(bucket_counts(df, text), bucket_counts(target, text)))
    weighed = df.select(F.col(key).alias("key"), weigh(text).alias("x")).select("key", "x.*")
    checkpoint_root(df.sparkSession)
    # Ordering reads the scores twice, and the texts only once.
    scored = weighed.withColumn("score", F.col("weight") + _noise("key", seed)).withColumn("open", F.col("n_words") >= min_words).checkpoint()
    # Rows that can be drawn come first, so a row's place among all rows is its rank.
    parts = in_ordered_parts(scored.withColumn("place", F.struct(~F.col("open"), -F.col("score"), "key")), "place")
    sizes = parts.groupBy(PART).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"))
    every = Window.partitionBy()
    sizes = sizes.select(
        PART,
        F.coalesce(F.sum("n").over(earlier_parts()), F.lit(0)).alias("before"),
        F.floor(F.sum("n_open").over(every) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy(PART).orderBy("place"))
    return (
        parts.join(F.broadcast(sizes), PART)
        .withColumn("rank", rank.cast("long"))
        .select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
    )
