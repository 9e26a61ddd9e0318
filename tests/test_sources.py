"""Reading log files with their positions, Kafka options, and the console sink."""

import os

from loglens.session import work_path
from loglens.sinks import show_stream
from loglens.sources.logs import read_log_directory, read_log_files
from loglens.sources.messages import kafka_options, stream_message_files


def write_tree(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_directory_read_keeps_positions_crlf_and_skips_other_files(spark):
    root = work_path(spark, "t_tree")
    write_tree(
        root,
        {
            "app_1/c_1.log": "first\r\nsecond\r\n\r\nfourth\r\n",
            "app_1/c_1.log.1": "rolled\n",
            "app_1/archive/c_0.log": "archived\n",
            "app_2/c_2.log": "only line without newline",
        },
    )
    rows = read_log_directory(spark, root, strip_prefix="file:" + root).collect()
    got = sorted((r.source_file, r.line_no, r.value) for r in rows)
    assert got == [
        ("/app_1/c_1.log", 1, "first\r"),
        ("/app_1/c_1.log", 2, "second\r"),
        ("/app_1/c_1.log", 3, "\r"),
        ("/app_1/c_1.log", 4, "fourth\r"),
        ("/app_2/c_2.log", 1, "only line without newline"),
    ]


def test_line_numbers_survive_many_splits(spark):
    root = work_path(spark, "t_split")
    lines = [f"line {i:06d} " + "x" * 50 for i in range(20_000)]
    write_tree(root, {"app/big.log": "\n".join(lines) + "\n"})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = read_log_files(spark, os.path.join(root, "app", "big.log"))
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_kafka_options_subscribe_from_earliest():
    opts = kafka_options("broker:9092", "log_ml_topic", maxOffsetsPerTrigger=100)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "log_ml_topic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }


def test_console_sink_prints_and_stops(spark, capfd):
    folder = work_path(spark, "t_console")
    spark.createDataFrame(
        [(b"1", b"{}", "t", 0, 0, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    ).write.parquet(folder)
    query = show_stream(stream_message_files(spark, folder).selectExpr("CAST(key AS STRING) AS k"), truncate=False,
                        processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None
