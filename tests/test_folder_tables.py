"""Inputs that come in other shapes than one clean file."""

import datetime as dt
import json

from loglens.operators import model
from loglens.operators.messages import decode_messages
from loglens.plans import detect
from loglens.session import work_path
from loglens.sources.staged import read_dataset_csv
from loglens.sources.logs import read_log_directory
from loglens.streaming import read_result, run_for, start_append_to_table
from loglens.streaming.dedup import DEDUP_SCHEMA, dedup_messages


def test_streams_read_tables_of_several_files(spark, small_dir):
    folder = work_path(spark, "t_parts")
    spark.read.parquet(f"{small_dir}/log_messages.parquet").repartition(5).write.parquet(f"{folder}/log_messages.parquet")
    for job in (detect.slow_task_detection, detect.stream_task_events):
        parts, single = job(spark, folder), job(spark, small_dir)
        assert single.count() > 0
        assert parts.exceptAll(single).count() == single.exceptAll(parts).count() == 0


def test_dataset_columns_are_matched_by_name(spark):
    path = work_path(spark, "t_csv")
    row = "window_start,Stage,Task,StartTime,EndTime,Duration,Outlier\n2026-03-02T00:00:00.000Z,1.10,2.0,2026-03-02T00:00:01.000Z,,,"
    spark.createDataFrame([(line,) for line in row.split("\n")], "value string").coalesce(1).write.text(path)
    got = read_dataset_csv(spark, path).first()
    assert (got.Stage, got.Task, got.Duration, got.Outlier) == ("1.10", "2.0", None, None)


def test_a_model_of_one_label_scores_rows(spark):
    rows = spark.createDataFrame([(float(i), 0.0) for i in range(20)], "duration double, label double")
    scored = model.predict(model.fit_classifier(rows), rows).select("probability_1", "prediction").distinct()
    assert [tuple(r) for r in scored.collect()] == [(0.0, 0.0)]


def test_text_after_the_object_is_no_record(spark):
    record = json.dumps({"LineId": "1", "DateTime": "2026-03-02T00:00:00", "Level": "INFO", "Component": "A", "Content": "x ] } "})
    values = [record, f"{record}\n ", f"{record} trailing", record + record, f"{record},{record}"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value string")
    got = {r.offset: r.level for r in decode_messages(df.withColumn("value", df.value.cast("binary")), keep=["offset"]).collect()}
    assert got == {0: "INFO", 1: "INFO", 2: None, 3: None, 4: None}


def test_folder_names_are_reported_as_they_are(spark):
    root = work_path(spark, "t_names")
    spark.createDataFrame([("line",)], "value string").coalesce(1).write.text(f"{root}/my app+1")
    got = read_log_directory(spark, root, glob="part-*.txt").first()
    assert "/my app+1/part-" in got.source_file


def test_a_late_message_without_copies_stays(spark):
    folder = work_path(spark, "t_late")
    base = dt.datetime(2026, 3, 2, 12)
    for n, minutes in enumerate((0, 60, 120, 60, 180)):
        row = [(0, n, bytearray(b"k%d" % n), bytearray(b"v"), base + dt.timedelta(minutes=minutes))]
        spark.createDataFrame(row, DEDUP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(DEDUP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    kept = dedup_messages(stream, buckets=8)
    run_for(start_append_to_table(kept, f"{folder}/out", f"{folder}/checkpoint"))
    assert sorted(r.offset for r in read_result(spark, f"{folder}/out", kept.schema).collect()) == [0, 1, 2, 3, 4]
