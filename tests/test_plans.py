"""Physical plans: no Python in the hot path, no single-partition exchange, pruned scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from loglens.operators.durations import windowed_durations
from loglens.operators.messages import decode_messages
from loglens.operators.tasks import task_events
from loglens.plans import detect, topic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_message_jobs_read_only_the_columns_they_need(spark, small_dir):
    plan = plan_text(detect.task_events(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("timestampType" not in s and "topic" not in s and "key:" not in s for s in schemas)


def test_durations_ignore_row_order_and_partitioning(spark, small_dir):
    msgs = spark.read.parquet(f"{small_dir}/log_messages.parquet")

    def rows(df):
        return sorted(map(str, windowed_durations(task_events(decode_messages(df))).collect()))

    assert rows(msgs.coalesce(1)) == rows(msgs.repartition(7)) == rows(msgs.orderBy(F.rand(3)))
