"""Task durations: by tumbling event-time window, or by pairing start and finish.

The windowed rule pairs the first two event times of a task inside a 15 s
window, whatever their status; a task crossing a window boundary gets two
rows without a duration. Status pairing matches each start with the next
finish of the same task across boundaries, up to ``max_duration``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.seconds import event_times, second_counts
from loglens.functions.times import seconds_between

# Seconds of the tumbling event-time window in which a task's first two events
# are paired.
DURATION_WINDOW = 15
DURATION_COLUMNS = [
    "window_start",
    "window_end",
    "stage",
    "task",
    "timestamps",
    "start_time",
    "end_time",
    "duration",
    "outlier",
]


def nonzero_rule(duration: Column) -> Column:
    """The slow-task rule: any non-zero duration; NULL stays NULL."""
    return duration != 0


def windowed_durations(
    events: DataFrame,
    keys: Sequence[str] = ("stage", "task"),
    width: int = DURATION_WINDOW,
) -> DataFrame:
    """One row per (window, ``keys``) with its sorted event times and duration.

    ``start_time`` and ``end_time`` are the first two times; ``duration`` is
    their difference in seconds, NULL without a second event; ``outlier`` is
    the non-zero rule. Rows with a NULL time are ignored. Works on streams
    (with or without a watermark on ``ts``) as well as tables. A group is held
    as one count for each second of its window, however many events it has.
    """
    keys = list(keys)
    grouped = (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", f"{width} seconds").alias("_w"), *keys)
        .agg(*second_counts("ts", width))
        .select("_w", *keys, event_times(F.col("_w.start"), width).alias("timestamps"))
    )
    start = F.get(F.col("timestamps"), 0)
    end = F.get(F.col("timestamps"), 1)
    duration = seconds_between(start, end)
    return grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *keys,
        "timestamps",
        start.alias("start_time"),
        end.alias("end_time"),
        duration.alias("duration"),
        nonzero_rule(duration).alias("outlier"),
    )


def rule_outliers(durations: DataFrame) -> DataFrame:
    """Rows the rule flags; false and NULL verdicts are left out."""
    return durations.where(F.col("outlier"))


def threshold_outliers(durations: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rows whose duration is strictly above ``threshold`` seconds."""
    return durations.where(F.col("duration") > F.lit(float(threshold)))


def status_paired_durations(
    events: DataFrame,
    keys: Sequence[str] = ("stage", "task"),
    max_duration: int = 600,
) -> DataFrame:
    """Pair every distinct start with the earliest finish at or after it.

    One row per distinct (``keys``, start time) of a ``Running`` event;
    ``end_time`` is the first ``Finished`` time of the same task that is at
    or after the start and at most ``max_duration`` seconds later.

    No pairs are enumerated. Events are cut into buckets of ``max_duration``
    seconds; within a bucket a running minimum over descending time gives
    the next finish, and a start whose finish lies in the next bucket takes
    that bucket's first finish from a one-row-per-bucket table.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_seconds("ts") / F.lit(max_duration))
    # One shuffle by (keys, bucket) serves both the de-duplication (its
    # grouping keys include these) and the per-bucket window below.
    ev = (
        events.where(F.col("ts").isNotNull())
        .select(*keys, "status", "ts")
        .withColumn("_bucket", bucket)
        .repartition(*keys, "_bucket")
        .dropDuplicates([*keys, "_bucket", "status", "ts"])
        .withColumn("_finished", (F.col("status") == "Finished").cast("int"))
    )
    # Descending time, finishes before starts at the same time, so the frame
    # up to the current row covers exactly the events at or after it.
    later_first = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col("ts").desc(), F.col("_finished").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finish_ts = F.when(F.col("_finished") == 1, F.col("ts"))
    ev = ev.withColumn("_next_in_bucket", F.min(finish_ts).over(later_first))
    starts = ev.where(F.col("status") == "Running")
    first_finish = (
        ev.where(F.col("_finished") == 1)
        .groupBy(*keys, (F.col("_bucket") - 1).alias("_bucket"))
        .agg(F.min("ts").alias("_next_bucket_first"))
    )
    paired = starts.join(first_finish, [*keys, "_bucket"], "left")
    candidate = F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_first"))
    limit = F.timestamp_add("SECOND", F.lit(max_duration), F.col("ts"))
    end = F.when(candidate <= limit, candidate)
    duration = seconds_between(F.col("ts"), end)
    return paired.select(
        *keys,
        F.col("ts").alias("start_time"),
        end.alias("end_time"),
        duration.alias("duration"),
        nonzero_rule(duration).alias("outlier"),
    )


def unfinished_tasks(paired: DataFrame, keys: Sequence[str] = ("stage", "task")) -> DataFrame:
    """Starts with no finish within the allowed time."""
    return paired.where(F.col("end_time").isNull()).select(*keys, "start_time")
