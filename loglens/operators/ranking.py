"""Top-k rows per group without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is first cut into this many pieces by a hash of its rows.
SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    rank_col: str = "rank",
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    Two rounds: the top ``k`` of each (group, hash bucket of ``salt_cols``),
    then the top ``k`` of those few candidates per group. A group of any size
    is split over ``salt_buckets`` tasks in the first round, and the second
    round sees at most ``k * salt_buckets`` rows per group. ``order`` must be
    a total order for the result to be repeatable.
    """
    group = list(group)
    order = list(order)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
