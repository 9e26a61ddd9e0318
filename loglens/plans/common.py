"""Shared inputs of the jobs: tables of a data folder and stream plumbing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.ids import application_of
from loglens.operators.messages import decode_messages
from loglens.operators.parse import parse_logs
from loglens.operators.tasks import task_events_from_files
from loglens.session import materialize, spread, work_path
from loglens.sources.staged import DATASET_SCHEMA
from loglens.sources.tables import read_table, stream_table
from loglens.streaming.runner import (
    read_latest,
    read_result,
    run_for,
    start_append_to_table,
    start_complete_to_table,
)

LOG_LINES = "log_lines"
LOG_MESSAGES = "log_messages"
TASK_BATCHES = "task_batches"
LABELLED_TASKS = "labelled_tasks"

# A task that looks for repeated events holds about this many of them in memory.
EVENTS_OF_A_TASK = 250_000


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, LOG_LINES))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of ``log_lines``."""
    return parse_logs(log_lines(spark, data_dir))


def records_once(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Position and ``fields`` of each record, once though its file was shipped twice.

    Repeats are found among these short rows, so no line's text is shuffled.
    """
    return records(spark, data_dir).select("source_file", "line_no", *fields).distinct()


def file_events(spark: SparkSession, data_dir: str, once: bool = False) -> DataFrame:
    """Task events of the log files, with application, file and position; with ``once`` repeated rows count once."""
    events = task_events_from_files(records(spark, data_dir))
    return events.distinct() if once else events


def once_in_files(events: DataFrame, *fields: str) -> DataFrame:
    """``application`` and ``fields`` of each row, once though its file was shipped twice.

    A 128-bit digest stands for the file and position, as every row is held in memory to find repeats.
    The rows are written once, so that their number says how many tasks share them, whatever
    the session's number of shuffle partitions. Rows that are equal but for ``ts`` stay
    together, so grouping them by time windows needs no further shuffle.
    """
    place = F.unhex(F.md5(F.concat_ws("\n", "source_file", "line_no"))).alias("place")
    rows = materialize(events.select(place, application_of(F.col("source_file")).alias("application"), *fields), "file-events")
    keys = [c for c in rows.columns if c not in ("place", "ts")]
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, rows.count() // EVENTS_OF_A_TASK + 1)
    return rows.repartition(tasks, *keys).distinct().drop("place")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, LOG_MESSAGES))


def decoded(spark: SparkSession, data_dir: str, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    return decode_messages(messages(spark, data_dir), keep=keep)


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``log_messages`` table read as a stream from its first message."""
    return stream_table(spark, data_dir, LOG_MESSAGES, max_files_per_trigger)


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dataset, read with its explicit schema (ids as text)."""
    return spark.read.schema(DATASET_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{LABELLED_TASKS}.parquet")


def task_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TASK_BATCHES)


def run_complete(stream: DataFrame, name: str, seconds: float | None = None) -> DataFrame:
    """Run an aggregating stream in complete mode until drained; return its final result."""
    spark = stream.sparkSession
    base = work_path(spark, name)
    table = f"{base}/result"
    query = start_complete_to_table(stream, table, f"{base}/checkpoint")
    run_for(query, seconds)
    return read_latest(spark, table, stream.schema)


def run_append(stream: DataFrame, name: str, processing_time: str | None = None) -> DataFrame:
    """Run a stateless or watermarked stream in append mode until drained; return all rows."""
    spark = stream.sparkSession
    base = work_path(spark, name)
    table = f"{base}/result"
    if processing_time:
        query = start_append_to_table(
            stream, table, f"{base}/checkpoint", available_now=False, processing_time=processing_time
        )
        query.processAllAvailable()
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    else:
        run_for(start_append_to_table(stream, table, f"{base}/checkpoint"))
    return read_result(spark, table, stream.schema)
