"""Jobs over the log topic: decoding, quarantine, inspection and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.messages import (
    decode_messages,
    good_messages,
    message_text,
    quarantine_messages,
)
from loglens.operators.topic_reports import (
    error_rate_sliding,
    message_kinds,
    message_lateness as lateness_by_hour,
    partition_summary,
    repeated_messages,
)
from loglens.plans.common import decoded, message_stream, messages, run_append, run_complete
from loglens.session import work_path
from loglens.sinks import write_table
from loglens.sources.staged import path_matches
from loglens.streaming.dedup import dedup_messages
from loglens.streaming.runner import run_for


def decode_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into flat log-record fields; broken ones give NULLs."""
    return decoded(spark, data_dir)


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable or undated messages to a quarantine table, good ones on; return the quarantine."""
    base = work_path(spark, "quarantine")
    msgs = messages(spark, data_dir)
    write_table(quarantine_messages(msgs), f"{base}/quarantine")
    write_table(good_messages(msgs), f"{base}/good")
    return spark.read.parquet(f"{base}/quarantine")


def inspect_message_stream(
    spark: SparkSession, data_dir: str, truncate: bool = True, seconds: float | None = None, rows: int = 20
) -> DataFrame:
    """Show each micro-batch's keys and values as text, from the earliest offset.

    Each batch is printed and also written to ``batch=N`` of a table (a
    replayed batch overwrites its own folder); the job stops after
    ``seconds`` or once the topic is drained, and returns all rows shown.
    """
    base = work_path(spark, "inspect")
    table = f"{base}/shown"
    text = message_text(message_stream(spark, data_dir))

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.show(rows, truncate=truncate)
            batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (
        text.writeStream.outputMode("append")
        .foreachBatch(show_and_keep)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_for(query, seconds)
    if not path_matches(spark, f"{table}/batch=*"):
        return spark.createDataFrame([], text.schema)
    return spark.read.parquet(table).select(*text.columns)


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: messages, those more than a minute late, and the largest delay."""
    return lateness_by_hour(decoded(spark, data_dir, keep=("partition", "offset", "timestamp")))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: count, offset range and gaps, time range, NULL keys."""
    return partition_summary(messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages sent more than once: copies and time span."""
    return repeated_messages(messages(spark, data_dir))


def stream_message_dedup(spark: SparkSession, data_dir: str, horizon: str = "10 minutes") -> DataFrame:
    """The topic as a stream with retried copies dropped, state bounded by a watermark."""
    return run_append(dedup_messages(message_stream(spark, data_dir), horizon), "message_dedup")


def stream_error_rate_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and WARN/ERROR records per component in sliding 1-minute windows, as a stream."""
    stream = decode_messages(message_stream(spark, data_dir), keep=())
    return run_complete(error_rate_sliding(stream), "error_rate")


def first_seen_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each kind of message first appeared on the topic, and how often it occurs, as a stream."""
    stream = decode_messages(message_stream(spark, data_dir), keep=("timestamp", "partition", "offset"))
    return run_complete(message_kinds(stream), "message_kinds")
