"""Staged datasets, CSV export and the duration classifier."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import model as m
from loglens.operators.dataset import combine_batches, latest_staged_rows
from loglens.plans.capture import csv_roundtrip
from loglens.session import work_path
from loglens.sources.staged import DATASET_SCHEMA, read_staged_batches

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

STAGED = "Stage string, Task string, StartTime timestamp, EndTime timestamp, Duration double, Outlier boolean, batchId bigint"


def staged_rows():
    t1 = T0 + dt.timedelta(seconds=1)
    t3 = T0 + dt.timedelta(seconds=3)
    return [
        ("7.1", "0.0", t1, None, None, None, 0),
        ("7.1", "0.0", t1, t3, 2.0, True, 1),
        ("7.10", "0.0", t1, t1, 0.0, False, 1),
        ("7.10", "1.0", T0, None, None, None, 5),
        ("7.10", "1.0", T0, T0, 0.0, False, 5),
    ]


def test_staging_folders_are_discovered_and_combined(spark):
    staging = work_path(spark, "test_staging")
    spark.createDataFrame(staged_rows(), STAGED).write.partitionBy("batchId").parquet(staging)
    staged = read_staged_batches(spark, staging)
    assert sorted(r.batchId for r in staged.collect()) == [0, 1, 1, 5, 5]
    combined = combine_batches(staged)
    assert combined.columns == [f.name for f in DATASET_SCHEMA.fields]
    assert combined.count() == 5


def test_empty_staging_area_gives_empty_dataset(spark):
    staged = read_staged_batches(spark, work_path(spark, "never_written"))
    assert staged.count() == 0
    assert "batchId" in staged.columns


def test_latest_staged_rows_prefers_newest_then_finished(spark):
    latest = latest_staged_rows(spark.createDataFrame(staged_rows(), STAGED))
    got = {(r.Stage, r.Task): (r.Duration, r.batchId) for r in latest.collect()}
    assert got == {("7.1", "0.0"): (2.0, 1), ("7.10", "0.0"): (0.0, 1), ("7.10", "1.0"): (0.0, 5)}


def test_csv_roundtrip_keeps_ids_times_and_nulls(spark):
    dataset = combine_batches(spark.createDataFrame(staged_rows(), STAGED))
    back = csv_roundtrip(dataset, work_path(spark, "test_csv"), files=2)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, dataset.collect()), key=str)
    assert {r.Stage for r in back.collect()} == {"7.1", "7.10"}


def histogram_rows(spark, label_rule):
    durations = [0.0] * 257 + [1.0] * 43 + [3.0] * 5
    rows = [(f"{i % 30}.0", f"{i}.0", T0, d, label_rule(d)) for i, d in enumerate(durations)]
    return spark.createDataFrame(rows, "Stage string, Task string, StartTime timestamp, duration double, label int")


def predictions_for(model, spark, values):
    df = spark.createDataFrame([(v,) for v in values], "duration double")
    return [r.prediction for r in m.predict(model, df).orderBy("duration").collect()]


def test_tree_learns_the_nonzero_rule(spark):
    model = m.fit_classifier(histogram_rows(spark, lambda d: int(d != 0)))
    assert predictions_for(model, spark, [0.0, 0.4, 0.6, 1.0, 3.0]) == [0.0, 0.0, 1.0, 1.0, 1.0]


def test_tree_learns_a_different_threshold(spark):
    model = m.fit_classifier(histogram_rows(spark, lambda d: int(d > 1)))
    assert predictions_for(model, spark, [0.0, 1.0, 1.9, 2.1, 3.0]) == [0.0, 0.0, 0.0, 1.0, 1.0]


def test_training_rows_fill_nulls_with_zero(spark):
    rows = [("1.0", "1.0", T0, None, None, None), ("1.0", "2.0", T0, T0, 3.0, True), ("1.0", "3.0", T0, T0, 1.0, False)]
    df = spark.createDataFrame(rows, DATASET_SCHEMA)
    got = sorted((r.Task, r.label, r.duration) for r in m.training_rows(df).collect())
    assert got == [("1.0", 0, 0.0), ("2.0", 1, 3.0), ("3.0", 0, 1.0)]


def test_split_is_by_task_key_and_repeatable(spark):
    rows = [(f"{i % 7}.0", f"{i % 11}.0", T0, 0, 0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "Stage string, Task string, StartTime timestamp, label int, duration double")
    a = m.with_split(df).groupBy("Stage", "Task").agg(F.count_distinct("part").alias("parts"))
    assert a.where("parts > 1").count() == 0
    one = sorted(map(tuple, m.with_split(df.repartition(5)).collect()), key=str)
    two = sorted(map(tuple, m.with_split(df.coalesce(1)).collect()), key=str)
    assert one == two


def test_null_duration_is_never_scored_an_outlier(spark):
    model = m.fit_classifier(histogram_rows(spark, lambda d: int(d != 0)))
    df = spark.createDataFrame([(None,), (0.0,), (2.0,)], "duration double")
    got = sorted(((r.duration, r.predicted_outlier) for r in m.score_durations(model, df).collect()), key=str)
    assert got == sorted([(None, None), (0.0, False), (2.0, True)], key=str)


def test_saved_model_predicts_the_same(spark):
    model = m.fit_classifier(histogram_rows(spark, lambda d: int(d > 1)))
    path = work_path(spark, "test_model")
    m.save_model(model, path)
    m.save_model(model, path)
    loaded = m.load_model(path)
    values = [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 10.0]
    assert predictions_for(model, spark, values) == predictions_for(loaded, spark, values)


def test_a_bare_saved_tree_loads_as_a_pipeline(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = histogram_rows(spark, lambda d: int(d != 0))
    assembled = VectorAssembler(inputCols=["duration"], outputCol="features").transform(rows)
    tree = DecisionTreeClassifier(labelCol="label").fit(assembled)
    path = work_path(spark, "bare_tree")
    tree.write().overwrite().save(path)
    loaded = m.load_model(path)
    assert predictions_for(loaded, spark, [0.0, 1.0, 3.0]) == [0.0, 1.0, 1.0]


def test_csv_can_be_read_with_inference(spark):
    from loglens.sources.staged import read_dataset_csv

    dataset = combine_batches(spark.createDataFrame(staged_rows(), STAGED))
    path = work_path(spark, "infer_csv")
    csv_roundtrip(dataset, path)
    inferred = read_dataset_csv(spark, path, infer=True)
    assert inferred.count() == dataset.count()
    assert dict(inferred.dtypes)["Duration"] == "double"


def test_classifier_accepts_other_features_and_labels(spark):
    rows = [(float(i % 10), float(i % 3), int(i % 3 == 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "duration double, retries double, failed int")
    model = m.fit_classifier(df, features=("duration", "retries"), label="failed")
    scored = model.transform(df).select("failed", F.col("_prediction").cast("int").alias("p"))
    assert scored.where("failed != p").count() == 0
