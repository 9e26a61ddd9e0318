"""Detector jobs over the log topic: task events, skew, slow tasks, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import floor_time
from loglens.operators.durations import (
    DURATION_COLUMNS,
    DURATION_WINDOW,
    rule_outliers,
    status_paired_durations as pair_by_status,
    threshold_outliers,
    unfinished_tasks as starts_without_finish,
    windowed_durations,
)
from loglens.operators.messages import decode_messages
from loglens.operators.skew import skew_outliers as flagged_mentions
from loglens.operators.skew import skew_verdicts, time_stats
from loglens.operators.tasks import task_events as extract_events
from loglens.operators.tasks import task_mentions as extract_mentions
from loglens.operators.topic_reports import distinct_tasks_hourly, late_task_events as late_events, retried_tasks
from loglens.plans.common import decoded, message_stream, run_append, run_complete
from loglens.session import work_path
from loglens.streaming.runner import read_latest, run_for, start_complete_to_table
from loglens.streaming.settled import run_settled

SKEW_COLUMNS = ["stage", "task", "window_start", "window_end", "ts_epoch", "mean_ts", "stddev_ts", "outlier"]


def _events(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    return extract_events(decoded(spark, data_dir, keep=keep), keep=keep)


def task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running and Finished events with strict ids, status and time, from every message."""
    return _events(spark, data_dir)


def task_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated messages naming a stage and task (loose ids), with their 10 s window."""
    return extract_mentions(decoded(spark, data_dir))


def task_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and 10 s window: mention times, count, mean and sample deviation."""
    return time_stats(task_mentions(spark, data_dir))


def _stream_events(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    stream = decode_messages(message_stream(spark, data_dir), keep=keep)
    return extract_events(stream, keep=keep)


def duration_stream(messages_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Windowed task durations of a message stream (an aggregating stream).

    With ``watermark`` (say ``"10 minutes"``) windows older than that behind
    the newest event time are closed and their state evicted, which a
    long-running stream needs; without it every window stays open and late
    events still update it.
    """
    events = extract_events(decode_messages(messages_stream, keep=()), keep=())
    if watermark:
        events = events.withWatermark("ts", watermark)
    return windowed_durations(events)


def skew_stream(messages_stream: DataFrame, watermark: str | None = None, factor: float = 1.0) -> DataFrame:
    """Skew verdicts of a message stream (an aggregating stream), with or without a watermark."""
    mentions = extract_mentions(decode_messages(messages_stream, keep=()), keep=())
    if watermark:
        mentions = mentions.withWatermark("ts", watermark)
    return skew_verdicts(mentions, factor=factor).select(*SKEW_COLUMNS)


def time_skew_detection(spark: SparkSession, data_dir: str, factor: float = 1.0) -> DataFrame:
    """Skew verdict of every task mention, from the topic read as a stream (complete mode)."""
    return run_complete(skew_stream(message_stream(spark, data_dir), factor=factor), "time_skew")


def watermarked_time_skew(
    spark: SparkSession, data_dir: str, delay: str = "10 minutes", factor: float = 1.0
) -> DataFrame:
    """Skew verdicts emitted once per closed 10 s window, with bounded state.

    The same test as ``time_skew_detection``, but the stream carries a
    watermark ``delay`` behind the newest event time: a window's verdicts
    are appended once the watermark passes its end and its state is then
    dropped, so the stream can run indefinitely. Mentions later than the
    watermark are dropped; windows still open when the input ends are not
    emitted yet.
    """
    return run_append(skew_stream(message_stream(spark, data_dir), delay, factor), "watermarked_skew")


def skew_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the mentions the skew test flags."""
    return flagged_mentions(time_skew_detection(spark, data_dir))


def slow_task_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed task durations with the non-zero rule, from the topic read as a stream."""
    return run_complete(duration_stream(message_stream(spark, data_dir)), "slow_tasks")


def slow_task_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the windowed durations the rule flags, from the topic read as a stream."""
    return run_complete(rule_outliers(duration_stream(message_stream(spark, data_dir))), "slow_task_outliers")


def windowed_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed task durations of the topic as a batch table."""
    return windowed_durations(_events(spark, data_dir))


def threshold_duration_outliers(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Windowed durations strictly longer than ``threshold`` seconds."""
    flagged = threshold_outliers(windowed_task_durations(spark, data_dir), threshold)
    return flagged.select("window_start", "stage", "task", "start_time", "end_time", "duration")


def status_paired_durations(spark: SparkSession, data_dir: str, max_duration: int = 600) -> DataFrame:
    """Durations from each start to its next finish, across window boundaries."""
    return pair_by_status(_events(spark, data_dir), max_duration=max_duration)


def paired_slow_tasks(
    spark: SparkSession, data_dir: str, threshold: float = 1.0, max_duration: int = 600
) -> DataFrame:
    """Slow tasks of any length: status-paired durations strictly above ``threshold`` seconds.

    Windowed durations never time a task that crosses a 15 s boundary, so
    the slowest tasks escape the windowed rule; pairing each start with its
    next finish catches them.
    """
    paired = status_paired_durations(spark, data_dir, max_duration)
    return paired.where(F.col("duration") > F.lit(float(threshold))).select(
        "stage", "task", "start_time", "end_time", "duration"
    )


def unfinished_tasks(spark: SparkSession, data_dir: str, max_duration: int = 600) -> DataFrame:
    """Starts with no finish of the same task within ``max_duration`` seconds."""
    return starts_without_finish(status_paired_durations(spark, data_dir, max_duration))


def late_task_events(spark: SparkSession, data_dir: str, delay_seconds: float = 600.0) -> DataFrame:
    """Task events that reached the topic more than ``delay_seconds`` after their window closed."""
    keep = ("partition", "offset", "timestamp")
    return late_events(_events(spark, data_dir, keep=keep), delay_seconds)


def approx_distinct_tasks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tasks active per hour (HyperLogLog++, 1% relative error)."""
    return distinct_tasks_hourly(_events(spark, data_dir))


def task_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks started under several attempt numbers."""
    return retried_tasks(_events(spark, data_dir))


def stream_task_events(spark: SparkSession, data_dir: str, interval: str = "5 seconds") -> DataFrame:
    """Task events appended as messages arrive, on a 5 s trigger; returns everything appended."""
    return run_append(_stream_events(spark, data_dir), "task_events", processing_time=interval)


def _after(seconds: int, time: Column) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def _arriving_events(messages_stream: DataFrame, due: Column) -> DataFrame:
    """Dated task events with the time their message ``arrived``; those that came after ``due`` are ``late``."""
    events = extract_events(decode_messages(messages_stream, keep=("timestamp",)), keep=("timestamp",))
    return events.where("ts is not null").withColumnRenamed("timestamp", "arrived").withColumn("late", F.col("arrived") > due)


def run_closed_durations(messages_stream: DataFrame, base: str, delay: int = 600) -> DataFrame:
    """Windowed task durations of a message stream, each window once, when it is closed.

    An event is late, and left out, if its own message arrived more than ``delay``
    seconds after the end of its window; no other message can make it late. A
    window is closed, and its state forgotten, once a message has arrived later
    than that. Windows that end less than ``delay`` seconds before the latest
    event time are not returned yet. A further call with the same ``base`` goes on
    where this one stopped.
    """
    until = _after(delay + DURATION_WINDOW, floor_time(F.col("ts"), DURATION_WINDOW))
    events = _arriving_events(messages_stream, until)
    settled = run_settled(events, windowed_durations, _after(delay, F.col("window_end")), until, base)
    # At the end of the input, the event times may have passed windows that the clock has not.
    rows = settled.rows.unionByName(windowed_durations(settled.open))
    return rows.where(_after(delay, F.col("window_end")) <= F.lit(settled.latest)).select(*DURATION_COLUMNS)


def watermarked_stream_durations(spark: SparkSession, data_dir: str, delay: int = 600) -> DataFrame:
    """Windowed durations of the topic read as a stream, each closed window once, late events dropped."""
    return run_closed_durations(message_stream(spark, data_dir), work_path(spark, "closed_durations"), delay)


def run_paired_durations(messages_stream: DataFrame, base: str, max_duration: int = 600, delay: int = 600) -> DataFrame:
    """Start-to-finish durations of a message stream, of any length up to ``max_duration`` seconds.

    Each start is returned once, when no finish in time can arrive any more:
    ``max_duration + delay`` seconds after it. One that has none by then is a task
    that never finished. Events whose message arrived more than ``delay`` seconds
    after them are left out. A further call with the same ``base`` goes on where
    this one stopped.
    """

    def paired(events: DataFrame) -> DataFrame:
        return pair_by_status(events, max_duration=max_duration)

    wait = max_duration + delay
    events = _arriving_events(messages_stream, _after(delay, F.col("ts")))
    return run_settled(events, paired, _after(wait, F.col("start_time")), _after(wait, F.col("ts")), base).rows


def live_paired_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-to-finish durations of the topic read as a stream, with the tasks that never finished."""
    return run_paired_durations(message_stream(spark, data_dir), work_path(spark, "paired_durations"))


def run_durations(messages_stream: DataFrame, base: str, watermark: str | None = None) -> DataFrame:
    """Run the windowed-duration detector over ``messages_stream`` until drained.

    Offsets and aggregation state live in ``<base>/checkpoint``: calling this
    again on the same folder after a stop resumes exactly where it left off,
    so no event is lost or counted twice.
    """
    spark = messages_stream.sparkSession
    stream = duration_stream(messages_stream, watermark)
    table = f"{base}/result"
    run_for(start_complete_to_table(stream, table, f"{base}/checkpoint"))
    return read_latest(spark, table, stream.schema)
