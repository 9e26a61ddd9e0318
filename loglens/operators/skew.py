"""Time-skew test: is a mention's time far from the mean time of its group?

Mentions of one task in one 10 s window form a group. A mention is an outlier
when it is more than ``factor`` sample deviations from the group's mean, decided
exactly. One mention gives NULL; two are never flagged. A group is held as ten
counts, one for each second, whatever its size, in tables and in stream state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.seconds import by_second, event_times, far_from_mean, moments, sample_deviation, second_counts
from loglens.functions.times import epoch_seconds

SKEW_WINDOW = 10
# A second's mentions are written out in arrays of at most this length.
_BLOCK = 100_000


def _groups(mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (``keys``, window): counts of its seconds, and their count, sum, squares, mean and deviation."""
    n, total, squares = moments(SKEW_WINDOW)
    counted = mentions.groupBy(F.window("ts", f"{SKEW_WINDOW} seconds").alias("_w"), *keys).agg(*second_counts("ts", SKEW_WINDOW))
    return counted.select(
        "*",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        n.alias("_n"),
        total.alias("_total"),
        squares.alias("_squares"),
        (epoch_seconds(F.col("_w.start")) + total / n).alias("mean_ts"),
        sample_deviation(n, total, squares).alias("stddev_ts"),
    )


def time_stats(mentions: DataFrame, keys: Sequence[str] = ("stage", "task")) -> DataFrame:
    """Per (``keys``, window): sorted mention times in epoch seconds, count, mean, sample deviation."""
    times = F.transform(event_times(F.col("window_start"), SKEW_WINDOW), epoch_seconds)
    return _groups(mentions, keys).select(
        *keys, "window_start", "window_end", times.alias("timestamps"), F.col("_n").alias("mentions"), "mean_ts", "stddev_ts"
    )


def _repeat(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says."""
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _BLOCK).cast("int"))))
    rest = F.least(F.lit(_BLOCK), F.col(times) - F.col("_block").cast("long") * _BLOCK).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), rest)))


def _verdict(second: Column, factor: float) -> Column:
    far = far_from_mean(second, F.col("_n"), F.col("_total"), F.col("_squares"), factor)
    return F.when(F.col("_n") > 1, far)


def skew_verdicts(mentions: DataFrame, keys: Sequence[str] = ("stage", "task"), factor: float = 1.0) -> DataFrame:
    """One row per mention: its epoch time, its group's mean and deviation, and the verdict.

    Works on tables and streams. A stream without a watermark on ``ts`` runs in
    complete mode; with one, a window is emitted once the watermark passes its end.
    """
    seconds = _groups(mentions, keys).select("*", F.inline(by_second(SKEW_WINDOW))).where("events > 0")
    judged = seconds.select(
        *keys,
        "window_start",
        "window_end",
        (epoch_seconds(F.col("window_start")) + F.col("second")).alias("ts_epoch"),
        "mean_ts",
        "stddev_ts",
        _verdict(F.col("second"), factor).alias("outlier"),
        "events",
    )
    return _repeat(judged, "events").drop("events", "_block", "_copy")


def skew_outliers(verdicts: DataFrame) -> DataFrame:
    """Mentions the skew test flags; false and NULL verdicts are left out."""
    return verdicts.where(F.col("outlier"))
