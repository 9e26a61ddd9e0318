"""Jobs without one exact answer, checked against brute force and stated bounds."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from loglens.plans import detect, files, learning
from tests.frames import duck


def test_distinct_tasks_per_hour_within_five_percent(spark, medium_dir):
    got = {r.hour: r.distinct_tasks for r in detect.approx_distinct_tasks_hourly(spark, medium_dir).collect()}
    events = detect.task_events(spark, medium_dir).where(F.col("ts").isNotNull())
    exact = {
        r.hour: r.n
        for r in events.groupBy(F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count_distinct("stage", "task").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert got[hour] >= 1
        assert abs(got[hour] - n) <= round(0.05 * n), (hour, got[hour], n)


def test_percentiles_within_rank_error(spark, medium_dir):
    durations = files.per_application_task_durations(spark, medium_dir).where(F.col("duration").isNotNull())
    values = {}
    for r in durations.select("application", "stage", "duration").collect():
        values.setdefault((r.application, r.stage), []).append(r.duration)
    got = files.stage_duration_percentiles(spark, medium_dir).collect()
    assert len(got) == len(values)
    for r in got:
        ordered = sorted(values[(r.application, r.stage)])
        n = len(ordered)
        assert r.timed == n
        for q, estimate in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = ordered.index(estimate) + 1
            hi = n - ordered[::-1].index(estimate)
            slack = 0.01 * n
            assert lo <= target + slack and hi >= target - slack, (r, q)


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    return learning.train_duration_model(spark, medium_dir)


def test_training_counts_and_error_bound(spark, medium_dir, trained):
    split = learning.train_test_split(spark, medium_dir)
    assert trained.train_rows == split.where("part = 'train'").count()
    assert trained.test_rows == split.where("part = 'test'").count()
    assert trained.test_error <= 0.03 + 2 / trained.test_rows


def test_split_matches_the_md5_rule(spark, medium_dir):
    con = duck(medium_dir)
    expected = con.sql(
        "SELECT count(*) FILTER (WHERE substr(md5(\"Stage\" || '|' || \"Task\"), 1, 4) < 'cccd') FROM labelled_tasks"
    ).fetchall()[0][0]
    assert learning.train_test_split(spark, medium_dir).where("part = 'train'").count() == expected


def test_predictions_follow_the_labels_rule(spark, medium_dir):
    preds = learning.classifier_predictions(spark, medium_dir).collect()
    agree = sum(1 for r in preds if (r.prediction == 1.0) == (r.duration > 1))
    assert agree >= 0.98 * len(preds)
    assert all(0.0 <= r.probability_1 <= 1.0 for r in preds)
    by_duration = {}
    for r in preds:
        by_duration.setdefault(r.duration, set()).add(r.prediction)
    assert all(len(p) == 1 for p in by_duration.values())


def test_reloaded_model_predicts_identically(spark, medium_dir):
    rows = learning.model_reload_consistency(spark, medium_dir)
    assert rows.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert rows.count() == learning.training_rows(spark, medium_dir).count()


def test_preview_is_first_hundred_in_order(spark, medium_dir):
    preview = learning.prediction_preview(spark, medium_dir).collect()
    assert len(preview) <= 100
    keys = [(r.Stage, r.Task, r.StartTime, r.duration) for r in preview]
    assert keys == sorted(keys)


def test_model_stream_scoring_agrees_with_duration_rule(spark, medium_dir):
    scored = learning.model_stream_scoring(spark, medium_dir)
    rows = scored.collect()
    assert len(rows) == detect.slow_task_detection(spark, medium_dir).count()
    timed = [r for r in rows if r.duration is not None]
    assert all(r.predicted_outlier is None for r in rows if r.duration is None)
    agree = sum(1 for r in timed if r.predicted_outlier == (r.duration > 1))
    assert agree >= 0.98 * len(timed)


def test_captured_labels_are_learned_exactly(spark, medium_dir):
    summary = learning.train_on_captured_dataset(spark, medium_dir).first()
    assert summary.test_error == 0.0
    assert summary.train_rows + summary.test_rows == duckdb.sql(
        f"""SELECT count(*) FROM (SELECT DISTINCT "Stage", "Task",
               time_bucket(INTERVAL 15 SECOND, "StartTime", TIMESTAMPTZ '1970-01-01 00:00:00+00')
            FROM '{medium_dir}/task_batches.parquet')"""
    ).fetchall()[0][0]


def test_staged_scores_follow_the_rule(spark, medium_dir):
    rows = learning.score_staged_durations(spark, medium_dir).collect()
    timed = [r for r in rows if r.Duration is not None]
    assert all(r.predicted_outlier is None for r in rows if r.Duration is None)
    assert sum(1 for r in timed if r.predicted_outlier == (r.Duration > 1)) >= 0.98 * len(timed)


def test_watermarked_skew_emits_closed_windows_whole_and_once(spark, medium_dir):
    watermarked = detect.watermarked_time_skew(spark, medium_dir)
    full = detect.time_skew_detection(spark, medium_dir)
    cols = ["stage", "task", "window_start", "ts_epoch", "mean_ts", "stddev_ts", "outlier"]
    closed = full.join(watermarked.select("stage", "task", "window_start").distinct(), ["stage", "task", "window_start"])
    assert watermarked.select(*cols).exceptAll(closed.select(*cols)).count() == 0
    assert closed.select(*cols).exceptAll(watermarked.select(*cols)).count() == 0
    assert watermarked.count() > 0.9 * full.count()
