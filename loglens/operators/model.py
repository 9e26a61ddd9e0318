"""A decision tree that predicts the outlier label from task duration.

Training, evaluation and scoring are MLlib pipeline stages, so scoring runs
in the JVM on tables and streams alike. A NULL duration is filled with 0 to
be scored and its prediction is then masked back to NULL, so an unfinished
task is never called an outlier by the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 80/20 split: a task is in the training part when the first four hex
# digits of md5("<stage>|<task>") sort below this value.
TRAIN_BELOW = "cccd"

_FEATURES = "_features"
_RAW = "_raw_prediction"
_PROBABILITY = "_probability"
_PREDICTION = "_prediction"


def training_rows(dataset: DataFrame) -> DataFrame:
    """A 0/1 ``label`` (1 only for a true verdict) and a ``duration`` with NULL as 0."""
    return dataset.select(
        "Stage",
        "Task",
        "StartTime",
        F.when(F.col("Outlier"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        F.coalesce(F.col("Duration"), F.lit(0.0)).cast("double").alias("duration"),
    )


def split_part(stage: str = "Stage", task: str = "Task"):
    """``train`` or ``test`` from a hash of the task key: repeatable, order-free."""
    digest = F.md5(F.encode(F.concat(F.col(stage), F.lit("|"), F.col(task)), "UTF-8"))
    return F.when(F.substring(digest, 1, 4) < F.lit(TRAIN_BELOW), F.lit("train")).otherwise(
        F.lit("test")
    )


def with_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", split_part())


def duration_classifier(
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    features: tuple[str, ...] = ("duration",),
    label: str = "label",
) -> Pipeline:
    """Assemble ``features`` (task duration by default) into a vector and fit a
    binary decision tree on ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=_FEATURES)
    tree = DecisionTreeClassifier(
        labelCol=label,
        featuresCol=_FEATURES,
        rawPredictionCol=_RAW,
        probabilityCol=_PROBABILITY,
        predictionCol=_PREDICTION,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
    )
    return Pipeline(stages=[assembler, tree])


def fit_classifier(train: DataFrame, **params) -> PipelineModel:
    return duration_classifier(**params).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``probability_1`` and ``prediction`` (1.0 or 0.0).

    A model trained on rows of one label knows no other; its probability of 1 is
    then 0.
    """
    scored = model.transform(rows)
    return scored.withColumn(
        "probability_1", F.coalesce(F.get(vector_to_array(F.col(_PROBABILITY)), F.lit(1)), F.lit(0.0))
    ).withColumn("prediction", F.col(_PREDICTION)).drop(_FEATURES, _RAW, _PROBABILITY, _PREDICTION)


def test_error(predictions: DataFrame) -> float:
    """``1 - accuracy`` of ``prediction`` against ``label``."""
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="accuracy"
    )
    return 1.0 - evaluator.evaluate(predictions)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved duration classifier.

    A pipeline saved by ``save_model`` loads as it is. A bare decision tree
    (saved without its feature assembler) is wrapped into the same pipeline
    shape, assembling ``duration`` into the tree's feature column.
    """
    try:
        return PipelineModel.load(path)
    except Exception:
        tree = DecisionTreeClassificationModel.load(path)
    tree = (
        tree.setRawPredictionCol(_RAW).setProbabilityCol(_PROBABILITY).setPredictionCol(_PREDICTION)
    )
    assembler = VectorAssembler(inputCols=["duration"], outputCol=tree.getFeaturesCol())
    return PipelineModel(stages=[assembler, tree])


def score_durations(
    model: PipelineModel, df: DataFrame, duration_col: str = "duration", out_col: str = "predicted_outlier"
) -> DataFrame:
    """Add the model's verdict as a boolean; NULL where the duration is NULL.

    The input row travels as one struct beside the model's feature column,
    so no input column (``Duration`` included; names are case-insensitive)
    is touched. Works on a streaming DataFrame too: every stage is a
    row-wise transform.
    """
    columns = df.columns
    packed = df.select(
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
        F.coalesce(F.col(duration_col).cast("double"), F.lit(0.0)).alias("duration"),
    )
    scored = model.transform(packed)
    verdict = F.when(F.col(f"_row.{duration_col}").isNotNull(), F.col(_PREDICTION).cast("boolean"))
    return scored.select(*[F.col(f"_row.{c}").alias(c) for c in columns], verdict.alias(out_col))
