"""Task runs and message kinds on small hand-built rows."""

import datetime as dt

from loglens.operators.runs import problems_during, task_runs, utilisation
from loglens.operators.topic_reports import message_kinds

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def runs_of(spark):
    events = [
        ("a", "1.0", "1.0", "Finished", at(-5)),
        ("a", "1.0", "1.0", "Running", at(0)),
        ("a", "1.0", "1.0", "Running", at(3)),
        ("a", "1.0", "1.0", "Finished", at(100)),
        ("a", "1.0", "1.0", "Finished", at(200)),
        ("a", "1.0", "2.0", "Running", at(100)),
        ("a", "1.0", "2.0", "Finished", at(100)),
        ("a", "1.0", "3.0", "Running", at(50)),
        ("b", "1.0", "1.0", "Finished", at(0)),
    ]
    # A file shipped twice repeats its rows.
    return task_runs(spark.createDataFrame(events * 2, "source_file string, stage string, task string, status string, ts timestamp"))


def records_of(spark):
    lines = [
        ("a", 1, at(-1), "ERROR"),
        ("a", 2, at(0), "WARN"),
        ("a", 3, at(50), "INFO"),
        ("a", 4, at(100), "ERROR"),
        ("a", 5, at(101), "ERROR"),
        ("b", 1, at(50), "ERROR"),
    ]
    rows = [(*line, None, "text") for line in lines]
    return spark.createDataFrame(rows, "source_file string, line_no long, ts timestamp, level string, component string, content string")


def test_runs_end_at_the_first_finish_not_before_their_start(spark):
    got = {(r.source_file, r.task, r.start_time, r.end_time, r.duration) for r in runs_of(spark).collect()}
    assert got == {("a", "1.0", at(0), at(100), 100.0), ("a", "2.0", at(100), at(100), 0.0)}


def test_problems_on_the_edges_of_a_run_belong_to_it(spark):
    got = sorted((r.task, r.line_no) for r in problems_during(runs_of(spark), records_of(spark)).collect())
    assert got == [("1.0", 2), ("1.0", 4), ("2.0", 4)]


def test_utilisation_counts_both_ends_and_files_without_runs(spark):
    got = {tuple(r) for r in utilisation(runs_of(spark), records_of(spark)).collect()}
    assert got == {("a", 2, 101, 2, 103, 101 / 103), ("b", 0, 0, 0, 1, 0.0)}


def test_kinds_differ_in_words_without_digits(spark):
    rows = [
        ("net", "Got 12 blocks  in 3ms\n ", "INFO", at(5), 1, 7),
        ("net", "Got b7 blocks  in x3", "WARN", at(5), 0, 9),
        ("net", "Got blocks", "INFO", at(9), 0, 1),
        (None, "Got blocks", None, at(1), 0, 2),
        ("net", None, "INFO", at(0), 0, 3),
    ]
    decoded = spark.createDataFrame(rows, "component string, content string, level string, timestamp timestamp, partition int, offset long")
    got = {(r.component, r.pattern, r.offset, r.level, r.messages) for r in message_kinds(decoded).collect()}
    assert got == {("net", "Got # blocks  in #", 9, "WARN", 2), ("net", "Got blocks", 1, "INFO", 1), (None, "Got blocks", 2, None, 1)}
