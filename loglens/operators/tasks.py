"""Task events and task mentions found in log records.

A task event is a ``Running task`` or ``Finished task`` line with strict
``number.attempt`` ids; a task mention is any line naming a stage and a task
under looser id patterns. Ids stay text, so ``7.1`` and ``7.10`` differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.ids import (
    LOOSE_STAGE,
    LOOSE_TASK,
    STRICT_STAGE,
    STRICT_TASK,
    application_of,
    first_match,
    is_task_event,
    task_status,
)


def task_events(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns, then ``stage, task, status, ts`` for every task event.

    Case-sensitive: a lower-case ``running task`` is not an event. Rows
    whose stage or task id is missing are dropped; ``ts`` may be NULL.
    """
    content = F.col("content")
    return (
        records.where(is_task_event(content))
        .select(
            *keep,
            first_match(content, STRICT_STAGE).alias("stage"),
            first_match(content, STRICT_TASK).alias("task"),
            task_status(content).alias("status"),
            "ts",
        )
        .where((F.col("stage") != "") & (F.col("task") != ""))
    )


def task_events_from_files(records: DataFrame) -> DataFrame:
    """Task events of parsed log-file records, with the application folder."""
    with_app = records.withColumn("application", application_of(F.col("source_file")))
    return task_events(with_app, keep=("source_file", "line_no", "application"))


def task_mentions(
    records: DataFrame,
    keep: Sequence[str] = ("partition", "offset"),
    window_seconds: int = 10,
) -> DataFrame:
    """Every dated record naming a stage and a task, with its event-time window.

    Uses the loose id patterns and no event filter. ``window_start`` is
    ``ts`` rounded down to a multiple of ``window_seconds`` since the epoch.
    """
    content = F.col("content")
    win = F.window("ts", f"{window_seconds} seconds")
    return (
        records.select(
            *keep,
            first_match(content, LOOSE_STAGE).alias("stage"),
            first_match(content, LOOSE_TASK).alias("task"),
            "ts",
        )
        .where((F.col("stage") != "") & (F.col("task") != "") & F.col("ts").isNotNull())
        .withColumn("_w", win)
        .select(
            *keep,
            "stage",
            "task",
            "ts",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
        )
    )
