"""Reports on the log topic itself: delivery delay, partitions, repeats, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import message_pattern
from loglens.functions.times import floor_time, seconds_between


def message_lateness(decoded: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Per event hour: messages, late messages and the largest delay.

    ``decoded`` carries the broker ``timestamp`` and the decoded ``ts``; the
    lag is their difference in seconds and may be negative.
    """
    lag = seconds_between(F.col("ts"), F.col("timestamp"))
    return (
        decoded.where(F.col("ts").isNotNull())
        .withColumn("_lag", lag)
        .groupBy(floor_time(F.col("ts"), 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_lag") > F.lit(late_after)).alias("late_messages"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, time range, NULL keys."""
    return (
        messages.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
        )
        .withColumn(
            "missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
        )
        .select(
            "partition",
            "messages",
            "min_offset",
            "max_offset",
            "missing_offsets",
            "first_time",
            "last_time",
            "null_keys",
        )
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Keyed messages whose exact key and value bytes were sent more than once.

    Grouping is on the bytes; the aggregate is combined map-side, so even a
    message repeated a huge number of times costs one small state per task.
    """
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("value_text"),
            "copies",
            "first_time",
            "last_time",
        )
    )


def late_task_events(events: DataFrame, delay_seconds: float = 600.0, window_seconds: int = 15) -> DataFrame:
    """Task events that reached the topic more than ``delay_seconds`` after their window closed.

    ``events`` carry the message's broker ``timestamp``. The result sizes a
    streaming watermark: a delay below these lateness values drops them.
    """
    window_end = F.timestamp_add(
        "SECOND", F.lit(window_seconds), floor_time(F.col("ts"), window_seconds)
    )
    d = events.where(F.col("ts").isNotNull()).withColumn("window_end", window_end)
    d = d.withColumn("lateness_seconds", seconds_between(F.col("window_end"), F.col("timestamp")))
    return d.where(F.col("lateness_seconds") > F.lit(float(delay_seconds))).select(
        "partition", "offset", "stage", "task", "ts", "window_end", "timestamp", "lateness_seconds"
    )


def distinct_tasks_hourly(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (stage, task) pairs per hour, HyperLogLog++ with error ``rsd``."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(floor_time(F.col("ts"), 3600).alias("hour"))
        .agg(F.approx_count_distinct(F.struct("stage", "task"), rsd).alias("distinct_tasks"))
    )


def retried_tasks(events: DataFrame) -> DataFrame:
    """Tasks started under two or more attempt numbers, with attempt count and start span."""
    started = events.where((F.col("status") == "Running") & F.col("ts").isNotNull())
    split = started.select(
        "stage",
        F.substring_index(F.col("task"), ".", 1).alias("task_index"),
        F.regexp_extract(F.col("task"), r"^[^.]*\.(.*)$", 1).alias("_attempt"),
        "ts",
    )
    return (
        split.groupBy("stage", "task_index")
        .agg(
            F.count_distinct("_attempt").alias("attempts"),
            F.min("ts").alias("first_start"),
            F.max("ts").alias("last_start"),
        )
        .where(F.col("attempts") >= 2)
    )


def error_rate_sliding(
    decoded: DataFrame, size: str = "60 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Records and WARN/ERROR records per component in sliding event-time windows.

    Each record falls in size/slide windows. Works on a stream as well; add a
    watermark on ``ts`` first to bound its state.
    """
    w = F.window("ts", size, slide)
    bad = F.col("level").isin("WARN", "ERROR")
    return (
        decoded.where(F.col("ts").isNotNull())
        .groupBy(w.alias("_w"), "component")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("warn_error"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "component",
            "records",
            "warn_error",
        )
    )


def message_kinds(decoded: DataFrame) -> DataFrame:
    """Each kind of message with its first message and how often it occurs.

    Messages of a component are of one kind when they differ only in words that
    hold a digit, or in white space at the end. The earliest message counts as
    the first, then the lowest partition and offset.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "level", "content")).alias("first")
    return (
        decoded.where("content is not null")
        .groupBy("component", message_pattern(F.col("content")).alias("pattern"))
        .agg(first, F.count(F.lit(1)).alias("messages"))
        .select("component", "pattern", *(f"first.{c}" for c in ("partition", "offset", "timestamp", "level", "content")), "messages")
    )
