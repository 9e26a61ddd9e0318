"""Train, evaluate, persist and apply the duration classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import model as m
from loglens.operators.dataset import label_rule_agreement as confusion, latest_staged_rows as latest
from loglens.operators.durations import DURATION_COLUMNS
from loglens.plans.capture import labelled_dataset_capture
from loglens.plans.common import labelled_dataset, message_stream, run_complete, task_batches
from loglens.plans.detect import duration_stream
from loglens.session import work_path

TRAINING_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("test_error", T.DoubleType()),
    ]
)
PREDICTION_COLUMNS = ["Stage", "Task", "StartTime", "label", "duration", "probability_1", "prediction"]


@dataclass
class TrainedModel:
    model: PipelineModel
    path: str
    train_rows: int
    test_rows: int
    test_error: float
    test: DataFrame


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows as a 0/1 label and a duration, NULLs filled with 0."""
    return m.training_rows(labelled_dataset(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows tagged ``train`` or ``test`` by a hash of the task key."""
    return m.with_split(training_rows(spark, data_dir))


def train_and_save(rows: DataFrame, model_path: str, preview: int = 0) -> TrainedModel:
    """Fit on the ``train`` part, measure the error on ``test``, save the model (overwriting).

    ``rows`` are training rows with ``part``; they are cached for the three
    passes (counts, fit, evaluation) and released afterwards.
    """
    rows = rows.persist()
    try:
        counts = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
        train = rows.where(F.col("part") == "train")
        test = rows.where(F.col("part") == "test")
        model = m.fit_classifier(train)
        predictions = m.predict(model, test)
        error = m.test_error(predictions) if counts.get("test") else float("nan")
        if preview:
            preview_predictions(predictions, preview).show(preview, truncate=False)
        m.save_model(model, model_path)
    finally:
        rows.unpersist()
    return TrainedModel(
        model, model_path, int(counts.get("train", 0)), int(counts.get("test", 0)), error, test
    )


def train_duration_model(spark: SparkSession, data_dir: str, preview: int = 0) -> TrainedModel:
    """Train on the labelled dataset and save the model in the shared folder."""
    path = work_path(spark, "duration_model")
    return train_and_save(train_test_split(spark, data_dir), path, preview)


def _summary(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    row = (trained.train_rows, trained.test_rows, float(trained.test_error))
    return spark.createDataFrame([row], TRAINING_SUMMARY_SCHEMA)


def duration_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree, report train/test sizes and hold-out error, save the model, preview predictions."""
    return _summary(spark, train_duration_model(spark, data_dir, preview=20))


def preview_predictions(predictions: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` predictions in a fixed order, so the preview repeats."""
    order = [
        F.col("Stage").asc_nulls_last(),
        F.col("Task").asc_nulls_last(),
        F.col("StartTime").asc_nulls_last(),
        F.col("duration").asc_nulls_last(),
    ]
    return predictions.orderBy(*order).limit(n).select(
        "Stage", "Task", "StartTime", "label", "duration", "prediction"
    )


def classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows scored by the trained tree: class-1 probability and predicted class."""
    trained = train_duration_model(spark, data_dir)
    return m.predict(m.load_model(trained.path), trained.test).select(*PREDICTION_COLUMNS)


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first 100 hold-out predictions by Stage, Task, StartTime and duration."""
    return preview_predictions(classifier_predictions(spark, data_dir), n)


def model_reload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory model and of the same model saved and loaded back."""
    trained = train_duration_model(spark, data_dir)
    reloaded = m.load_model(trained.path)
    rows = training_rows(spark, data_dir)
    first = m.predict(trained.model, rows).withColumnRenamed("prediction", "_in_memory").drop("probability_1")
    second = m.predict(reloaded, first).drop("probability_1")
    return second.select(
        "Stage",
        "Task",
        "StartTime",
        "duration",
        F.col("_in_memory").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of the dataset's labels against the non-zero rule."""
    return confusion(labelled_dataset(spark, data_dir))


def score_staged_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest staged task windows scored in batch by the saved classifier."""
    trained = train_duration_model(spark, data_dir)
    model = m.load_model(trained.path)
    staged = latest(task_batches(spark, data_dir))
    scored = m.score_durations(model, staged, duration_col="Duration")
    return scored.select("Stage", "Task", "window_start", "Duration", "Outlier", "predicted_outlier")


def train_on_captured_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the captured staging data (labels are the rule's verdicts) and report the error."""
    rows = m.with_split(m.training_rows(latest(task_batches(spark, data_dir))))
    trained = train_and_save(rows, work_path(spark, "captured_model"))
    return _summary(spark, trained)


def score_stream(messages_stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Windowed durations of a message stream, each scored by ``model``."""
    durations = duration_stream(messages_stream).select(*DURATION_COLUMNS)
    return m.score_durations(model, durations)


def model_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every windowed duration of the topic stream with the saved model's verdict."""
    trained = train_duration_model(spark, data_dir)
    model = m.load_model(trained.path)
    return run_complete(score_stream(message_stream(spark, data_dir), model), "model_scoring")


def model_stream_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the stream's windowed durations the saved model calls outliers."""
    trained = train_duration_model(spark, data_dir)
    model = m.load_model(trained.path)
    scored = score_stream(message_stream(spark, data_dir), model)
    return run_complete(scored.where(F.col("predicted_outlier")), "model_outliers")


def retrain(dataset: DataFrame, model_path: str) -> DataFrame:
    """Train on a captured dataset, report the hold-out error, and score its rows with the saved model.

    Without rows in the training part, nothing is trained and every prediction is NULL.
    """
    parts = dataset.withColumn("part", m.split_part())
    if parts.where("part = 'train'").isEmpty():
        return parts.withColumn("predicted_outlier", F.lit(None).cast("boolean"))
    trained = train_and_save(m.with_split(m.training_rows(dataset)), model_path)
    print(f"Error on {trained.test_rows} hold-out rows: {trained.test_error:.4f}")
    return m.score_durations(m.load_model(model_path), parts, duration_col="Duration")


def retrain_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the topic's dataset as CSV, retrain the classifier on that CSV and score every window."""
    return retrain(labelled_dataset_capture(spark, data_dir), work_path(spark, "retrained_model"))
