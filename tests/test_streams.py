"""Streams: restart from a checkpoint, watermarks, dedup across batches, file ingestion."""

import datetime as dt
import json
import os

import pytest

from loglens.operators.durations import windowed_durations
from loglens.operators.messages import decode_messages
from loglens.operators.tasks import task_events
from loglens.plans.capture import capture_dataset
from loglens.plans import detect
from loglens.plans.detect import run_durations
from loglens.session import work_path
from loglens.sources.messages import MESSAGE_SCHEMA, stream_message_files
from loglens.streaming.dedup import dedup_messages
from loglens.streaming.runner import read_result, run_for, start_append_to_table

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def message(offset, content, seconds, broker_seconds=None, key=None, partition=0):
    when = T0 + dt.timedelta(seconds=seconds)
    value = json.dumps(
        {"LineId": str(offset), "DateTime": when.strftime("%Y-%m-%dT%H:%M:%S"), "Level": "INFO",
         "Component": "exec.Runner", "Content": content}
    ).encode()
    broker = T0 + dt.timedelta(seconds=broker_seconds if broker_seconds is not None else seconds)
    return (key if key is not None else str(offset).encode(), value, "log_ml_topic", partition, offset, broker, 0)


def write_arrival(spark, folder, rows, name):
    # One Parquet file per arrival, written beside the watched folder, then moved in whole.
    staging = f"{folder}_incoming_{name}"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


FIRST = [
    message(0, "Running task 1.0 in stage 2.0 (TID 1)", 1),
    message(1, "Running task 2.0 in stage 2.0 (TID 2)", 2),
    message(2, "Finished task 2.0 in stage 2.0 (TID 2)", 2),
]
SECOND = [
    message(3, "Finished task 1.0 in stage 2.0 (TID 1)", 4),
    message(4, "Running task 3.0 in stage 2.0 (TID 3)", 14),
    message(5, "Finished task 3.0 in stage 2.0 (TID 3)", 16),
]


def batch_durations(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return windowed_durations(task_events(decode_messages(df)))


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_duration_stream_restart_neither_loses_nor_doubles(spark):
    folder = work_path(spark, "t_topic")
    base = work_path(spark, "t_durations")
    write_arrival(spark, folder, FIRST, "a")
    first = run_durations(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    assert first.count() == 2
    write_arrival(spark, folder, SECOND, "b")
    final = run_durations(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    again = run_durations(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    cols = ["window_start", "stage", "task", "duration"]
    expected = rows_of(batch_durations(spark, FIRST + SECOND), cols)
    assert rows_of(final, cols) == expected
    assert rows_of(again, cols) == expected


def test_capture_restart_exports_each_window_once(spark):
    folder = work_path(spark, "t_topic")
    base = work_path(spark, "t_capture")
    write_arrival(spark, folder, FIRST, "a")
    capture_dataset(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    write_arrival(spark, folder, SECOND, "b")
    capture_dataset(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    final = capture_dataset(stream_message_files(spark, folder, max_files_per_trigger=1), base)
    got = rows_of(final, ["window_start", "Stage", "Task", "Duration"])
    expected = rows_of(batch_durations(spark, FIRST + SECOND), ["window_start", "stage", "task", "duration"])
    assert got == expected
    staged = spark.read.parquet(f"{base}/staging")
    assert staged.select("batchId").distinct().count() >= 2


def test_capture_without_task_lines_gives_empty_dataset(spark):
    folder = work_path(spark, "t_topic")
    write_arrival(spark, folder, [message(0, "Memory pool ready", 1)], "a")
    out = capture_dataset(stream_message_files(spark, folder), work_path(spark, "t_capture"))
    assert out.count() == 0
    assert out.columns == ["window_start", "Stage", "Task", "StartTime", "EndTime", "Duration", "Outlier"]


def test_watermark_drops_events_that_arrive_too_late(spark):
    folder = work_path(spark, "t_topic")
    # A batch drops rows older than the watermark the previous batch set, so the
    # late finish arrives two batches after the event that moved the watermark.
    write_arrival(spark, folder, FIRST + [message(9, "Running task 8.0 in stage 2.0 (TID 8)", 1800)], "a")
    write_arrival(spark, folder, [message(10, "Running task 9.0 in stage 2.0 (TID 9)", 1801)], "b")
    write_arrival(spark, folder, [message(11, "Finished task 1.0 in stage 2.0 (TID 1)", 3)], "c")
    events = task_events(decode_messages(stream_message_files(spark, folder, max_files_per_trigger=1), keep=()), keep=())
    durations = windowed_durations(events.withWatermark("ts", "10 minutes"))
    base = work_path(spark, "t_watermark")
    run_for(start_append_to_table(durations, f"{base}/out", f"{base}/ck"))
    out = read_result(spark, f"{base}/out", durations.schema)
    task1 = [r for r in out.collect() if r.task == "1.0"]
    assert len(task1) == 1 and task1[0].duration is None


def test_watermark_keeps_mentions_within_its_delay(spark):
    from loglens.plans.common import run_append
    from loglens.plans.detect import skew_stream

    folder = work_path(spark, "t_topic")
    # The third mention is 593 s behind the newest one; the last two only move the watermark.
    for i, (task, second) in enumerate([("1.0", 601), ("1.0", 602), ("2.0", 9), ("1.0", 2000), ("1.0", 2001)]):
        write_arrival(spark, folder, [message(i, f"Running task {task} in stage 2.0 (TID 1)", second)], f"p{i}")
    out = run_append(skew_stream(stream_message_files(spark, folder, max_files_per_trigger=1), "600 seconds"), "t_skew")
    assert sorted((r.task, r.ts_epoch % 10) for r in out.collect()) == [("1.0", 1.0), ("1.0", 2.0), ("2.0", 9.0)]


def test_dedup_keeps_earliest_and_drops_copies_within_horizon(spark):
    folder = work_path(spark, "t_topic")
    same = b"retry-key"
    copy = message(0, "x", 0)[1]
    first = [
        (same, copy, "t", 1, 5, T0 + dt.timedelta(seconds=30), 0),
        (same, copy, "t", 0, 9, T0 + dt.timedelta(seconds=10), 0),
        (None, b"{}", "t", 0, 10, T0, 0),
        (None, b"{}", "t", 0, 11, T0, 0),
    ]
    second = [
        (same, copy, "t", 0, 20, T0 + dt.timedelta(seconds=300), 0),
        (b"other", copy, "t", 0, 21, T0 + dt.timedelta(seconds=301), 0),
    ]
    write_arrival(spark, folder, first, "a")
    write_arrival(spark, folder, second, "b")
    stream = stream_message_files(spark, folder, max_files_per_trigger=1)
    base = work_path(spark, "t_dedup")
    deduped = dedup_messages(stream)
    run_for(start_append_to_table(deduped, f"{base}/out", f"{base}/ck"))
    got = sorted((r.partition, r.offset) for r in read_result(spark, f"{base}/out", deduped.schema).collect())
    assert got == [(0, 9), (0, 10), (0, 11), (0, 21)]


def test_watermarked_capture_still_exports_closed_windows(spark):
    folder = work_path(spark, "t_topic")
    write_arrival(spark, folder, FIRST + SECOND + [message(9, "Running task 8.0 in stage 2.0 (TID 8)", 1800)], "a")
    write_arrival(spark, folder, [message(10, "Running task 9.0 in stage 2.0 (TID 9)", 1801)], "b")
    out = capture_dataset(stream_message_files(spark, folder, max_files_per_trigger=1), work_path(spark, "t_cap"),
                          watermark="10 minutes")
    got = {(r.Task, r.Duration) for r in out.collect()}
    assert {("1.0", 3.0), ("2.0", 0.0)} <= got


SKEW_ROWS = [
    message(20, "Running task 1.0 in stage 4.0 (TID 1)", 0),
    message(21, "Slow shuffle fetch for task 1.0 in stage 4.0", 0),
    message(22, "Finished task 1.0 in stage 4.0 (TID 1)", 3),
    message(23, "Running task 2.0 in stage 4.0 (TID 2)", 5),
    message(24, "Finished task 2.0 in stage 4.0 (TID 2)", 6),
    message(25, "Error while running task 2.0 in stage 4.0", 7),
    message(26, "running task 3 in stage 4.", 9),
]


def test_streaming_skew_over_several_batches_equals_batch(spark):
    from loglens.operators.skew import skew_verdicts
    from loglens.operators.tasks import task_mentions
    from loglens.plans.common import run_complete

    folder = work_path(spark, "t_topic")
    for i in range(0, len(SKEW_ROWS), 3):
        write_arrival(spark, folder, SKEW_ROWS[i:i + 3], f"p{i}")
    stream = decode_messages(stream_message_files(spark, folder, max_files_per_trigger=1), keep=())
    streamed = run_complete(skew_verdicts(task_mentions(stream, keep=())), "t_skew")
    batch = skew_verdicts(task_mentions(decode_messages(spark.createDataFrame(SKEW_ROWS, MESSAGE_SCHEMA))))
    cols = ["stage", "task", "window_start", "ts_epoch", "outlier"]
    assert rows_of(streamed, cols) == rows_of(batch, cols)


def test_captured_dataset_does_not_depend_on_batching(spark):
    rows = FIRST + SECOND + SKEW_ROWS
    one_folder = work_path(spark, "t_topic")
    write_arrival(spark, one_folder, rows, "all")
    many_folder = work_path(spark, "t_topic")
    for i in range(0, len(rows), 2):
        write_arrival(spark, many_folder, rows[i:i + 2], f"p{i:02d}")
    at_once = capture_dataset(stream_message_files(spark, one_folder), work_path(spark, "t_cap"))
    in_pieces = capture_dataset(stream_message_files(spark, many_folder, max_files_per_trigger=1), work_path(spark, "t_cap"))
    cols = ["window_start", "Stage", "Task", "StartTime", "EndTime", "Duration", "Outlier"]
    assert rows_of(at_once, cols) == rows_of(in_pieces, cols)


def test_complete_mode_keeps_newest_versions_and_reads_the_latest(spark):
    from loglens.plans.detect import duration_stream
    from loglens.streaming.runner import read_latest, start_complete_to_table

    folder = work_path(spark, "t_topic")
    rows = FIRST + SECOND
    for i in range(0, len(rows), 2):
        write_arrival(spark, folder, rows[i:i + 2], f"p{i}")
    base = work_path(spark, "t_versions")
    stream = duration_stream(stream_message_files(spark, folder, max_files_per_trigger=1))
    run_for(start_complete_to_table(stream, f"{base}/out", f"{base}/ck"))
    versions = sorted(os.listdir(f"{base}/out"))
    assert versions == ["batch=1", "batch=2"]
    cols = ["window_start", "stage", "task", "duration"]
    assert rows_of(read_latest(spark, f"{base}/out", stream.schema), cols) == rows_of(batch_durations(spark, rows), cols)


def test_run_for_stops_a_continuous_query_after_the_given_time(spark):
    import time

    folder = work_path(spark, "t_topic")
    write_arrival(spark, folder, FIRST, "a")
    base = work_path(spark, "t_timed")
    query = start_append_to_table(
        task_events(decode_messages(stream_message_files(spark, folder), keep=()), keep=()),
        f"{base}/out",
        f"{base}/ck",
        available_now=False,
        processing_time="1 second",
    )
    started = time.monotonic()
    run_for(query, 3)
    assert not query.isActive
    assert time.monotonic() - started >= 3


@pytest.mark.parametrize("run", [detect.run_closed_durations, detect.run_paired_durations])
def test_settled_results_do_not_depend_on_batches_or_restarts(spark, medium_dir, run):
    """One run over the whole topic equals one over many micro-batches, stopped and restarted half way."""
    topic = spark.read.parquet(f"{medium_dir}/log_messages.parquet").select(*MESSAGE_SCHEMA.names)
    # A wrong date far ahead, made up for the test, must not make others late.
    wrong = spark.createDataFrame([message(0, "Running task 1.0 in stage 2.0 (TID 1)", 30_000_000, 0, partition=99)], MESSAGE_SCHEMA)
    whole, parts, base = (work_path(spark, f"t_{name}") for name in ("whole", "parts", "restarted"))
    topic.union(wrong).coalesce(1).write.parquet(whole)
    expected = run(stream_message_files(spark, whole), work_path(spark, "t_at_once"))
    ordered = spark.read.parquet(whole).orderBy("timestamp").collect()
    cut = [ordered[i : i + 2000] for i in range(0, len(ordered), 2000)]
    for half in (cut[:2], cut[2:]):
        for rows in half:
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(parts)
        got = run(stream_message_files(spark, parts, max_files_per_trigger=1), base)
    columns = expected.columns
    assert rows_of(got, columns) == rows_of(expected, columns)
    assert got.count() > 1000
