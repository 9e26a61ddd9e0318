"""Where results go: topics, Parquet tables, CSV exports and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.sources.staged import CSV_TIMESTAMP_FORMAT


def write_table(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``files`` coalesces to that many files when set."""
    if files:
        df = df.coalesce(files)
    df.write.mode(mode).parquet(path)


def write_dataset_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Export a dataset as CSV with a header line, overwriting the folder.

    NULL becomes an empty field and times keep their offset, so
    ``read_dataset_csv`` gets back exactly what was written. ``files`` sets
    the number of output files; by default every task writes its own.
    """
    if files:
        df = df.coalesce(files)
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def write_messages(
    messages: DataFrame,
    servers: str | None = None,
    topic: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic, or to a folder without a broker.

    The folder form writes Parquet with the same two binary columns, which a
    message file stream can read back.
    """
    payload = messages.select("key", "value")
    if servers and topic:
        payload.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
    elif folder:
        payload.write.mode("overwrite").parquet(folder)
    else:
        raise ValueError("give servers and topic, or a folder")


def show_stream(stream: DataFrame, mode: str = "append", truncate: bool = True, processing_time: str = "5 seconds"):
    """Print each micro-batch of ``stream`` to the console; returns the running query."""
    return (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", str(truncate).lower())
        .trigger(processingTime=processing_time)
        .start()
    )
