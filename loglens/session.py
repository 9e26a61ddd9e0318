"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or models put them
under the folder the cluster names in ``spark.checkpoint.dir``, so that every
executor can reach them and a lost executor's work can be recomputed from
them. Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "loglens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When it is unset on a local session (tests, a laptop), a private
    temporary folder is created and registered; on a cluster an unset value
    is an error, because a machine-local folder would not survive the loss of
    that machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage before running loglens jobs"
            )
        root = tempfile.mkdtemp(prefix="loglens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage at a point that survives executor loss and lets a
    result that several later steps read be computed once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built inside leave no shuffled rows on the executors' disks once they have run.

    Otherwise those rows stay until the driver happens to collect garbage. For
    queries that run once; one that runs again shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before row-wise work.

    A table stored in a few large row groups scans in a few tasks; when that
    is fewer than the cluster's parallelism, a round-robin repartition lets
    every core parse. A large input already has more splits than cores and
    is returned unchanged, so this never adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
