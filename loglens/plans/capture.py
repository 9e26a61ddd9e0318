"""Dataset capture jobs: stage the stream's task windows, combine, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.dataset import combine_batches, durations_as_dataset, latest_staged_rows as latest
from loglens.plans.common import message_stream, task_batches
from loglens.plans.detect import duration_stream
from loglens.session import work_path
from loglens.sinks import write_dataset_csv
from loglens.sources.staged import read_dataset_csv, read_staged_batches
from loglens.streaming.capture import capture_paths, export_capture, start_capture
from loglens.streaming.runner import run_for


def latest_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest staged state of each task window in the staging table."""
    return latest(task_batches(spark, data_dir))


def combine_staged_batches(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every row of every ``batchId=N`` folder, with the batch number dropped."""
    return combine_batches(read_staged_batches(spark, staging_dir))


def csv_roundtrip(dataset: DataFrame, export_dir: str, files: int | None = None) -> DataFrame:
    """Export ``dataset`` as CSV with a header, overwriting, and read it back typed."""
    write_dataset_csv(dataset, export_dir, files)
    return read_dataset_csv(dataset.sparkSession, export_dir)


def dataset_csv_roundtrip(spark: SparkSession, staging_dir: str, files: int | None = None) -> DataFrame:
    """The combined staged dataset through CSV and back, losing nothing."""
    dataset = combine_staged_batches(spark, staging_dir)
    return csv_roundtrip(dataset, work_path(spark, "dataset_csv"), files)


def capture_dataset(
    messages_stream: DataFrame,
    base: str,
    run_seconds: float | None = None,
    export_files: int | None = None,
    watermark: str | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Stage the windowed durations of ``messages_stream`` under ``base`` and export them.

    Stops after ``run_seconds`` or when the input is drained. Calling it again
    on the same ``base`` resumes from the checkpoint beside the staging folder,
    with batch numbers continuing; the export keeps each window's latest row,
    so nothing is counted twice. A ``watermark`` bounds the stream's state
    (see ``duration_stream``). By default the available input is drained;
    with ``processing_time`` the capture triggers on that interval until
    ``run_seconds`` have passed.
    """
    spark = messages_stream.sparkSession
    paths = capture_paths(base)
    dataset = durations_as_dataset(duration_stream(messages_stream, watermark))
    query = start_capture(
        dataset,
        paths["staging"],
        paths["checkpoint"],
        available_now=processing_time is None,
        processing_time=processing_time,
    )
    run_for(query, run_seconds)
    return export_capture(spark, paths["staging"], paths["export"], export_files)


def labelled_dataset_capture(spark: SparkSession, data_dir: str, run_seconds: float | None = None) -> DataFrame:
    """The topic turned into a labelled dataset: staged per micro-batch, exported as CSV."""
    return capture_dataset(message_stream(spark, data_dir), work_path(spark, "capture"), run_seconds)
