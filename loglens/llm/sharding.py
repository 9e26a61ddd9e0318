"""Contiguous shards of near-equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.order import PART, earlier_parts, in_ordered_parts


def shard_by_bytes(df: DataFrame, key: str, size: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Rows are taken in order of ``key`` (nulls first; ties by size), and a row
    goes to the shard in whose equal share of all bytes its middle byte falls.
    So shards are contiguous, and their sizes differ by at most one row's size.
    Prefix sums run inside each range of keys; only one total for each range
    crosses ranges. ``df`` should be narrow: join the result with wide columns
    afterwards. Sizes must be positive; an empty table gives an empty one.
    """
    placed = in_ordered_parts(df, key)
    before = earlier_parts()
    totals = placed.groupBy(PART).agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(
        PART,
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    so_far = Window.partitionBy(PART).orderBy(key, size).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.expr(f"2 * (_bytes_before + _upto) - {size}")
    # Both broadcast tables are small by construction: a row for each part, a row for each shard.
    rows = (
        placed.withColumns({"_upto": F.sum(size).over(so_far), "_nth": F.count(F.lit(1)).over(so_far)})
        .join(F.broadcast(offsets), PART)
        .withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / (2 * F.col("_total")))).cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.col("_nth"))
    )
    first = rows.groupBy("shard").agg(F.min("_row").alias("_first"))
    return rows.join(F.broadcast(first), "shard").select(*df.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
