"""Log messages on a topic: a UTF-8 line id as key and a JSON log record as value.

The columns follow Spark's Kafka source, so a Kafka topic, a Parquet copy of
one and a file stream of such copies are interchangeable inputs. Reading
Kafka needs the ``spark-sql-kafka-0-10`` package on the session's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict:
    """Options that subscribe to ``topic`` from ``starting_offsets``."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options.update({k: str(v) for k, v in extra.items()})
    return options


def read_kafka(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **extra: str
) -> DataFrame:
    """Batch read of everything on the topic from ``starting_offsets``."""
    return spark.read.format("kafka").options(**kafka_options(servers, topic, starting_offsets, **extra)).load()


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **extra: str,
) -> DataFrame:
    """Subscribe to the topic as a stream, from the earliest offset by default."""
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return (
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, topic, starting_offsets, **extra))
        .load()
    )


def stream_message_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files of messages from ``folder``; existing files come first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
