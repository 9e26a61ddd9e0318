"""Log-health reports on small hand-built records."""

import datetime as dt
import math

import pytest

from loglens.operators.durations import windowed_durations
from loglens.operators.reports import error_bursts, unusual_mixes
from loglens.plans import common
from loglens.plans.common import once_in_files

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_error_bursts_flag_a_spike_and_never_a_lone_minute(spark):
    rows = []
    # With n minutes one spike can be at most (n - 1) / sqrt(n) deviations out, so
    # three deviations need at least eleven minutes.
    for minute in range(30):
        errors = 20 if minute == 7 else 1
        for i in range(errors):
            rows.append(("/logs/app_1/c.log", T0 + dt.timedelta(minutes=minute, seconds=i % 60), "ERROR", "net.Fetch"))
        rows.append(("/logs/app_1/c.log", T0 + dt.timedelta(minutes=minute), "INFO", "net.Fetch"))
    rows += [("/logs/app_1/c.log", T0, "ERROR", "lonely.One")] * 50
    records = spark.createDataFrame(rows, "source_file string, ts timestamp, level string, component string")
    got = [(r.component, r.minute, r.errors, r.records) for r in error_bursts(records).collect()]
    assert got == [("net.Fetch", T0 + dt.timedelta(minutes=7), 20, 21)]


def test_unusual_files_stand_out_by_their_rarest_kind(spark):
    rows = [("a", None, "x")] * 2 + [("a", "n", "y")] * 2 + [("b", None, "x")] * 4
    got = {r.source_file: tuple(r)[1:] for r in unusual_mixes(spark.createDataFrame(rows, "source_file string, component string, pattern string")).collect()}
    assert got["a"] == (4, pytest.approx(0.5 * math.log(0.5 / 0.75) + 0.5 * math.log(0.5 / 0.25)), "n", "y")
    assert got["b"] == (4, pytest.approx(math.log(1 / 0.75)), None, "x")
    alone = unusual_mixes(spark.createDataFrame(rows[:4], "source_file string, component string, pattern string")).first()
    assert (alone.lines, alone.score, alone.top_component) == (4, 0.0, None)


def test_lines_shipped_twice_count_once_and_equal_events_elsewhere_stay(spark):
    rows = [("/logs/app_1/a.log", 1, "7"), ("/logs/app_1/a.log", 1, "7"), ("/logs/app_1/a.log", 2, "7"), ("/logs/app_1/b.log", 1, "7")]
    got = once_in_files(spark.createDataFrame(rows, "source_file string, line_no long, stage string"), "stage")
    assert [tuple(r) for r in got.collect()] == [("app_1", "7")] * 3


def test_more_events_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "EVENTS_OF_A_TASK", 10)
    rows = [("/logs/app_1/a.log", i, "7", f"{i}.0", T0 + dt.timedelta(seconds=i)) for i in range(200)]
    events = spark.createDataFrame(rows * 2, "source_file string, line_no long, stage string, task string, ts timestamp")
    once = common.once_in_files(events, "stage", "task", "ts")
    assert once.rdd.getNumPartitions() == 41
    # Grouping by time windows leaves them where they are.
    durations = windowed_durations(once, keys=("application", "stage", "task"))
    assert durations.rdd.getNumPartitions() == 41
    assert durations.count() == 200
