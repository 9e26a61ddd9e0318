"""Retraining the duration classifier on what was captured."""

import os

from loglens.operators.model import split_part
from loglens.plans.capture import labelled_dataset_capture
from loglens.plans.learning import retrain, retrain_from_topic
from loglens.session import work_path


def test_retrained_model_agrees_with_the_captured_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = retrain_from_topic(spark, folder)
    rows = scored.collect()
    timed = [r for r in rows if r.Duration is not None]
    assert len(rows) == labelled_dataset_capture(spark, folder).count() and timed
    assert all(r.predicted_outlier is None for r in rows if r.Duration is None)
    assert sum(r.predicted_outlier == r.Outlier for r in timed) >= 0.99 * len(timed)
    assert scored.where(scored.part != split_part()).isEmpty()

    empty = retrain(scored.drop("part", "predicted_outlier").limit(0), work_path(spark, "model"))
    assert empty.isEmpty() and empty.schema.fieldNames() == scored.schema.fieldNames()

    held_out = scored.where("part = 'test'").drop("part", "predicted_outlier")
    untrained = retrain(held_out, work_path(spark, "model")).collect()
    assert len(untrained) == held_out.count() > 0 and all(r.predicted_outlier is None for r in untrained)
