"""Word shingles of a text column as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def shingle_hashes(text: Column, size: int, separator: str = WHITE_SPACE) -> Column:
    """``array<bigint>``: a non-negative hash of each run of ``size`` words, repeats included.

    Words are lower-cased. A text with fewer words gives its whole sequence as
    one shingle; a null text or one without words gives an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), separator), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def of_words(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(1)))
        runs = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, size)), 1))
        return F.when(F.size(h) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    # A one-element array binds the hashes to a name, so that they are computed once.
    return F.flatten(F.transform(F.array(hashes), of_words))
