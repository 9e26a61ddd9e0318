"""Task ids, windowed and paired durations, and the exact skew test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loglens.operators.durations import status_paired_durations, threshold_outliers, windowed_durations
from loglens.operators.skew import skew_verdicts
from loglens.operators.tasks import task_events, task_mentions

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)  # a multiple of 15 s since the epoch


def records_df(spark, rows):
    data = [(0, i, c, t) for i, (c, t) in enumerate(rows)]
    return spark.createDataFrame(data, "partition int, offset bigint, content string, ts timestamp")


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "content, strict, loose",
    [
        ("Running task 1.0 in stage 2.0 (TID 3)", ("2.0", "1.0"), ("2.0", "1.0")),
        ("Running task 1.0 in stage 2.0.", ("2.0", "1.0"), ("2.0.", "1.0")),
        ("Finished task 5 in stage 9.", None, ("9.", "5")),
        ("running task 1.0 in stage 2.0", None, ("2.0", "1.0")),
        ("Slow shuffle fetch for task 4.0 in stage 3.0", None, ("3.0", "4.0")),
        ("Running task 12.0 in stage 3.10 (TID 7)", ("3.10", "12.0"), ("3.10", "12.0")),
    ],
)
def test_strict_and_loose_ids(spark, content, strict, loose):
    recs = records_df(spark, [(content, at(1))])
    events = [(r.stage, r.task) for r in task_events(recs).collect()]
    mentions = [(r.stage, r.task) for r in task_mentions(recs).collect()]
    assert events == ([strict] if strict else [])
    assert mentions == [loose]


def durations_of(spark, events):
    rows = [("1.0", "2.0", status, at(s)) for status, s in events]
    df = spark.createDataFrame(rows, "stage string, task string, status string, ts timestamp")
    return sorted(
        ((r.duration, r.outlier) for r in windowed_durations(df).collect()),
        key=lambda x: (x[0] is None, x),
    )


@pytest.mark.parametrize(
    "events, expected",
    [
        ([("Running", 1), ("Finished", 1)], [(0.0, False)]),
        ([("Running", 1), ("Finished", 2)], [(1.0, True)]),
        ([("Finished", 4), ("Running", 1)], [(3.0, True)]),
        ([("Running", 1)], [(None, None)]),
        ([("Running", 14), ("Finished", 15)], [(None, None), (None, None)]),
        ([("Running", 0), ("Finished", 40)], [(None, None), (None, None)]),
        ([("Running", 1), ("Running", 1), ("Finished", 5)], [(0.0, False)]),
    ],
)
def test_windowed_durations(spark, events, expected):
    assert durations_of(spark, events) == expected


def test_threshold_is_strict(spark):
    rows = [("1.0", t, s, at(x)) for t, s, x in [("a", "Running", 1), ("a", "Finished", 2), ("b", "Running", 1), ("b", "Finished", 3)]]
    df = spark.createDataFrame(rows, "stage string, task string, status string, ts timestamp")
    assert [r.task for r in threshold_outliers(windowed_durations(df), 1.0).collect()] == ["b"]


def brute_force_pairs(rows, max_duration):
    starts = {(s, t, ts) for s, t, st, ts in rows if st == "Running"}
    out = {}
    for s, t, ts in starts:
        ends = [f for s2, t2, st, f in rows if st == "Finished" and (s2, t2) == (s, t) and ts <= f <= ts + dt.timedelta(seconds=max_duration)]
        out[(s, t, ts)] = min(ends) if ends else None
    return out


def test_status_pairing_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        task = f"{rng.randint(0, 3)}.0"
        rows.append(("5.0", task, rng.choice(["Running", "Finished"]), at(rng.randint(0, 4000))))
    rows += [("5.0", "9.0", "Running", at(100)), ("5.0", "9.0", "Finished", at(700))]  # exactly the limit
    rows += [("5.0", "8.0", "Running", at(100)), ("5.0", "8.0", "Finished", at(701))]  # one second over
    rows += [("5.0", "7.0", "Running", at(50)), ("5.0", "7.0", "Finished", at(50))]  # same second
    df = spark.createDataFrame(rows, "stage string, task string, status string, ts timestamp")
    got = {(r.stage, r.task, r.start_time): r.end_time for r in status_paired_durations(df, max_duration=600).collect()}
    assert got == brute_force_pairs(rows, 600)


@pytest.mark.parametrize(
    "seconds, expected",
    [
        ([0], [None]),
        ([1, 1], [False, False]),
        ([0, 9], [False, False]),
        ([0, 1, 2], [False, False, False]),
        ([0, 0, 3], [False, False, True]),
    ],
)
def test_skew_verdicts_exact(spark, seconds, expected):
    rows = [(0, i, "Running task 1.0 in stage 2.0", at(s)) for i, s in enumerate(seconds)]
    mentions = task_mentions(records_df(spark, [(c, t) for _, _, c, t in rows]))
    got = [r.outlier for r in skew_verdicts(mentions).orderBy("ts_epoch").collect()]
    assert got == expected


def test_skew_ties_stay_exact_in_very_large_groups(spark):
    # With a times at 0, one at 1 and a times at 2, the deviation is 1 and every time is a tie or the mean.
    half = 600_000
    second = F.when(F.col("id") < half, 0).when(F.col("id") == half, 1).otherwise(2)
    mentions = spark.range(2 * half + 1).select(F.lit("2.0").alias("stage"), F.lit("1.0").alias("task"), F.timestamp_seconds(second).alias("ts"))
    got = {(r.ts_epoch, r.outlier): r["count"] for r in skew_verdicts(mentions).groupBy("ts_epoch", "outlier").count().collect()}
    assert got == {(0.0, False): half, (1.0, False): 1, (2.0, False): half}
