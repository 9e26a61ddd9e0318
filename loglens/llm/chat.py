"""Turn logged conversations into training texts.

Chat logs often store a conversation anew after every turn. Only the longest
version is worth keeping: a conversation goes when another one begins with all
of its turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each conversation's distinct turns in order, with a hash of all turns up to each.

    Adds ``nth`` (from 1), ``last`` and ``prefix``, two 64-bit exclusive sums of
    hashes of (place, role, text); so equal beginnings have equal prefixes
    without any task gathering a conversation. Turns are ordered by ``turn``
    (nulls last), then by role and text; a null role or text counts as empty.
    """
    rows = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns({"nth": F.row_number().over(order), "last": F.lead(F.lit(False), 1, True).over(order)})
    one, two = (F.bit_xor(F.xxhash64(F.lit(seed), "nth", "role", "text")).over(so_far) for seed in (1, 2))
    return placed.withColumn("prefix", F.struct(one.alias("a"), two.alias("b")))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies`` of conversations that no longer one begins with.

    Of equal conversations the one with the smallest id stays; ``copies`` says
    how many there were.
    """
    whole = (
        prefixes.where("last")
        .groupBy(F.col("nth").alias("n_turns"), "prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    )
    begun = prefixes.where("not last").select(F.col("nth").alias("n_turns"), "prefix").distinct()
    return whole.join(begun, ["n_turns", "prefix"], "left_anti").select("conv_id", "n_turns", "copies")


def training_conversations(turns: DataFrame) -> DataFrame:
    """One text for each maximal conversation: ``conv_id, n_turns, copies, text``.

    Each turn reads ``<|im_start|>role``, a new line, the text and
    ``<|im_end|>``; the two markers inside a role or text lose their bars, so
    that no text can pose as another turn. An empty table gives an empty one.
    """
    prefixes = prefix_hashes(turns)
    kept = maximal_conversations(prefixes)

    def plain(name: str):
        marked = F.col(name)
        for marker in (TURN_START, TURN_END):
            marked = F.replace(marked, F.lit(marker), F.lit(marker.replace("|", "")))
        return marked

    turn = F.concat(F.lit(TURN_START), plain("role"), F.lit("\n"), plain("text"), F.lit(TURN_END + "\n"))
    texts = prefixes.join(kept, "conv_id").groupBy("conv_id", "n_turns", "copies").agg(F.collect_list(F.struct("nth", turn.alias("turn"))).alias("turns"))
    return texts.select("conv_id", "n_turns", "copies", F.array_join(F.array_sort("turns")["turn"], "").alias("text"))
