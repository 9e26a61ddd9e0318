"""Order-dependent computations that stay parallel when one key is huge.

A window partitioned only by file (or application) sends the whole file to
one task. These helpers cut each key's order range into fixed blocks, do the
work per block, and carry the little that crosses a block boundary through a
small per-block table, so one giant file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

# Rows of one key whose line numbers fall in the same block of about a
# million are handled by one task.
LINE_BLOCK = 1 << 20

# So many lines of a file in a row go to the same task where their texts are compared.
NEIGHBOURS = 1000


def preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over rows of the same key that come first.

    Rows are ordered by the numeric ``order_col``, whose values must be unique
    within a key. With ``inclusive`` the row itself counts. NULL values are
    ignored; the result is NULL when nothing qualifies.
    """
    keys = list(keys)
    blk = "_seq_block"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    frame_end = Window.currentRow if inclusive else -1
    in_block = (
        Window.partitionBy(*keys, blk)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    d = d.withColumn("_seq_in_block", F.max(value_col).over(in_block))
    per_block = d.groupBy(*keys, blk).agg(F.max(value_col).alias("_seq_block_max"))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *keys, blk, F.max("_seq_block_max").over(earlier).alias("_seq_before")
    )
    out = d.join(per_block, [*keys, blk], "left")
    return out.withColumn(out_col, F.greatest("_seq_in_block", "_seq_before")).drop(
        blk, "_seq_in_block", "_seq_before"
    )


def prefix_sums(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one in ``order_cols`` order.

    Meant for small tables (one row per block of a larger one). The input is
    written once (so sampling range bounds does not recompute it), then
    range-partitioned and written again (range bounds are sampled per
    exchange, so later steps must read one fixed split); each partition is
    summed in parallel and a table with one total per partition supplies
    the offset of every partition.
    """
    spark = df.sparkSession
    df = materialize(df, "prefix_input")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ordered = ordered.withColumn("_prefix_id", F.monotonically_increasing_id())
    ordered = materialize(
        ordered.withColumn("_prefix_part", F.shiftright("_prefix_id", 33)), "prefix_sums"
    )
    within = Window.partitionBy("_prefix_part").orderBy("_prefix_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ordered = ordered.withColumn("_prefix_within", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    totals = ordered.groupBy("_prefix_part").agg(F.sum(value_col).alias("_prefix_total"))
    before = Window.orderBy("_prefix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_prefix_part", F.coalesce(F.sum("_prefix_total").over(before), F.lit(0)).alias("_prefix_before")
    )
    # One row per range partition: bounded by the partition count, safe to broadcast.
    out = ordered.join(F.broadcast(offsets), "_prefix_part")
    return out.withColumn(out_col, (F.col("_prefix_before") + F.col("_prefix_within")).cast("long")).drop(
        "_prefix_id", "_prefix_part", "_prefix_within", "_prefix_before"
    )


def dense_index(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str,
    block_size: int = LINE_BLOCK,
) -> DataFrame:
    """Number all rows 1..n by (``group_col``, ``order_col``), with no gaps, in parallel.

    ``order_col`` is numeric (a line number). Rows are cut into blocks of
    ``block_size`` order values within their group; a small table of row
    counts per block gets each block's starting offset from ``prefix_sums``,
    and rows are numbered within their block by one window. The full rows
    are shuffled once, by block, so even one huge group spreads over many
    tasks, and nothing but the small block table is written. Rows equal in
    both columns get consecutive numbers in either order.
    """
    blk = "_dense_block"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    counts = d.groupBy(group_col, blk).agg(F.count(F.lit(1)).alias("_dense_rows"))
    starts = prefix_sums(counts, [group_col, blk], "_dense_rows", "_dense_start").drop("_dense_rows")
    in_block = Window.partitionBy(group_col, blk).orderBy(order_col)
    numbered = d.join(starts, [group_col, blk]).withColumn(
        out_col, (F.col("_dense_start") + F.row_number().over(in_block)).cast("long")
    )
    return numbered.drop(blk, "_dense_start")
