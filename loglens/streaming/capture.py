"""Capture a labelled task dataset from the log stream.

Each micro-batch's changed task windows (update mode) are staged as Parquet
under ``<staging>/batchId=N``. A replayed batch overwrites its own folder,
so staging is idempotent; the stream's checkpoint sits beside the staging
folder, so a restart continues the batch numbering. The export keeps, per
task window, the row of the latest batch: the window's final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.dataset import DATASET_COLUMNS, latest_staged_rows
from loglens.sinks import write_dataset_csv
from loglens.sources.staged import STAGED_SCHEMA, read_dataset_csv, read_staged_batches


def capture_paths(base: str) -> dict:
    """Staging folder, its checkpoint beside it, and the export folder."""
    base = base.rstrip("/")
    return {
        "staging": f"{base}/staging",
        "checkpoint": f"{base}/staging_checkpoint",
        "export": f"{base}/export",
    }


def start_capture(
    dataset_stream: DataFrame,
    staging_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stage every non-empty micro-batch of the windowed-duration dataset stream."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                out = batch.coalesce(files_per_batch) if files_per_batch else batch
                out.write.mode("overwrite").parquet(f"{staging_dir}/batchId={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        dataset_stream.writeStream.outputMode("update")
        .foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def export_capture(
    spark: SparkSession, staging_dir: str, export_dir: str, files: int | None = None
) -> DataFrame:
    """Combine the staged batches, keep each window's latest row, export CSV, read it back."""
    staged = read_staged_batches(spark, staging_dir, schema=STAGED_SCHEMA)
    latest = latest_staged_rows(staged).select("window_start", *DATASET_COLUMNS)
    write_dataset_csv(latest, export_dir, files)
    return read_dataset_csv(spark, export_dir, schema=STAGED_SCHEMA)
