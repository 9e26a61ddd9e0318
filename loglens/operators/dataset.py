"""Labelled task datasets: staged micro-batches, their combination and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import floor_time
from loglens.sources.staged import DATASET_SCHEMA

DATASET_COLUMNS = [f.name for f in DATASET_SCHEMA.fields]


def durations_as_dataset(durations: DataFrame) -> DataFrame:
    """Windowed task durations in the dataset's spelling, keyed by ``window_start``."""
    return durations.select(
        "window_start",
        F.col("stage").alias("Stage"),
        F.col("task").alias("Task"),
        F.col("start_time").alias("StartTime"),
        F.col("end_time").alias("EndTime"),
        F.col("duration").alias("Duration"),
        F.col("outlier").alias("Outlier"),
    )


def combine_batches(staged: DataFrame) -> DataFrame:
    """All staged rows with ``batchId`` dropped: a plain union of every batch."""
    return staged.select(*DATASET_COLUMNS)


def latest_staged_rows(staged: DataFrame, window_seconds: int = 15) -> DataFrame:
    """The newest staged state of each (Stage, Task, window): the row of the highest batch.

    Should two rows share that batch, the finished one (non-NULL, later
    ``EndTime``) wins. ``max_by`` is an ordinary aggregate, combined map-side,
    so a task window staged many times costs nothing extra.
    """
    if "window_start" in staged.columns:
        with_window = staged
    else:
        with_window = staged.withColumn(
            "window_start", floor_time(F.col("StartTime"), window_seconds)
        )
    value_cols = ["StartTime", "EndTime", "Duration", "Outlier", "batchId"]
    rank = F.struct(
        F.col("batchId"), F.col("EndTime").isNotNull(), F.col("EndTime")
    )
    latest = with_window.groupBy("Stage", "Task", "window_start").agg(
        F.max_by(F.struct(*value_cols), rank).alias("_row")
    )
    return latest.select(
        "Stage", "Task", "window_start", *[F.col(f"_row.{c}").alias(c) for c in value_cols]
    )


def label_rule_agreement(dataset: DataFrame) -> DataFrame:
    """Confusion table of the dataset's labels against the non-zero-duration rule.

    NULL is a value of its own in both columns.
    """
    return dataset.groupBy(
        F.col("Outlier").alias("label"), (F.col("Duration") != 0).alias("rule_verdict")
    ).agg(F.count(F.lit(1)).alias("rows"))
