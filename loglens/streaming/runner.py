"""Run streaming queries to durable tables.

Every query keeps offsets and state in a checkpoint folder, so a stopped or
failed query resumes where it left off without losing or repeating input.
Results land in Parquet tables in shared storage, not in driver memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.sources.staged import path_matches


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run wrote itself."""
    folder, fs = _hadoop_fs(spark, path)
    fs.delete(folder, True)


def versions_in(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the complete versions ``batch=N`` of a table.

    A version counts once its write has left the success marker Hadoop's
    output committer writes by default.
    """
    pattern, fs = _hadoop_fs(spark, f"{table_path}/batch=*/_SUCCESS")
    found = fs.globStatus(pattern)
    return [int(st.getPath().getParent().getName().split("=", 1)[1]) for st in (found or [])]


def start_batches(
    stream: DataFrame,
    advance: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch and its number to ``advance``; a failed one comes again under the same number."""
    writer = stream.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def start_complete_to_table(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Re-emit the whole aggregate on every trigger, as a new version of a table.

    Trigger N writes ``<table_path>/batch=N`` (a replayed trigger rewrites its
    own version), so readers always find a complete result: the newest
    version with a success marker (see ``read_latest``). Older versions
    written by this run are removed, keeping the newest ``keep_versions``.
    """
    spark = stream.sparkSession
    written: list[int] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep_versions:
            delete_folder(spark, f"{table_path}/batch={written.pop(0)}")

    writer = stream.writeStream.outputMode("complete").foreachBatch(replace).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def start_append_to_table(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append new rows to a Parquet table; the file sink's log makes it exactly-once."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def run_for(query: StreamingQuery, seconds: float | None = None) -> None:
    """Wait for ``query`` to finish, or stop it after ``seconds``; re-raise its failure."""
    if seconds is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(seconds)
        if not finished:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_latest(spark: SparkSession, table_path: str, schema: T.StructType | None) -> DataFrame:
    """The newest complete version written by ``start_complete_to_table``.

    Empty with ``schema`` when there is none yet; ``schema=None`` takes the
    schema from the files.
    """
    versions = versions_in(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema or T.StructType([]))
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_path}/batch={max(versions)}")


def read_result(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The table a query wrote; empty with ``schema`` when no batch had rows.

    A file-sink table is read through its commit log, so files of an
    unfinished batch are never seen.
    """
    if not path_matches(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)
