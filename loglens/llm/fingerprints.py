"""Threshold-scaled fingerprints: every shingle hash below a fixed fraction of the range.

Fingerprints of any two texts, however unequal in length, sample the same
hashes, so their overlap estimates resemblance and containment, and the
fingerprint of a union is made from the fingerprints of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.native_shingles import shingle_hashes
from loglens.llm.order import PART, in_ordered_parts

SHINGLE_WORDS = 5
# One hash in this many is kept ...
SCALE = 16
# ... and the smallest ones up to this number, so that short texts keep enough to compare.
LEAST = 16

_BELOW = (1 << 63) // SCALE
_LARGEST = (1 << 63) - 1


def sketch(hashes: Column) -> Column:
    """Sorted distinct hashes that a fingerprint keeps. No hashes give an empty one."""

    def kept(h: Column) -> Column:
        below = F.array_distinct(F.filter(h, lambda x: x < _BELOW))
        return F.when(F.size(below) >= LEAST, F.sort_array(below)).otherwise(
            F.slice(F.sort_array(F.array_distinct(h)), 1, LEAST)
        )

    return F.flatten(F.transform(F.array(hashes), kept))


def fingerprint(text: Column) -> Column:
    """The sketch of a text's five-word shingles; equal texts have equal sketches."""
    return sketch(shingle_hashes(text, SHINGLE_WORDS))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two shingle sets together."""
    return sketch(F.concat(a, b))


def _known_up_to(a: Column) -> Column:
    """The largest hash up to which the sketch holds all of its text's hashes."""
    return F.when(F.size(a) < LEAST, F.lit(_LARGEST)).otherwise(F.greatest(F.element_at(a, -1), F.lit(_BELOW - 1)))


def _shared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    limit = F.least(_known_up_to(a), _known_up_to(b))
    both = F.array_intersect(a, b)
    return tuple(F.size(F.filter(x, lambda h: h <= limit)) for x in (both, a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, 0 to 1; two empty ones are alike."""
    both, in_a, in_b = _shared(a, b)
    union = in_a + in_b - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / F.greatest(union, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; all of an empty one's."""
    both, in_a, _ = _shared(a, b)
    return F.when(in_a == 0, F.lit(1.0)).otherwise(both / F.greatest(in_a, F.lit(1)))


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")


def next_in_order(ids: DataFrame, key: str, descending: bool = True) -> DataFrame:
    """Pair each distinct non-null key with the one after it; the last one with the first.

    Neighbours are found inside ranges of keys; one row for each range links the ranges.
    """
    placed = in_ordered_parts(ids.where(F.col(key).isNotNull()).select(key).distinct(), key)
    edge, step = (F.max, F.lag) if descending else (F.min, F.lead)
    ends = placed.groupBy(PART).agg(edge(key).alias("_edge"))
    around = Window.partitionBy()
    links = ends.select(
        PART,
        F.coalesce(step("_edge").over(Window.orderBy(PART)), edge("_edge").over(around)).alias("_beyond"),
    )
    near = step(key).over(Window.partitionBy(PART).orderBy(key))
    return (
        placed.withColumn("_near", near)
        .join(F.broadcast(links), PART)
        .select(key, F.coalesce("_near", "_beyond").alias(f"next_{key}"))
    )
