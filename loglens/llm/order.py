"""Order over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

PART = "_part"


def in_ordered_parts(df: DataFrame, key: str) -> DataFrame:
    """The rows with ``_part``, numbered so that every key of a part precedes the next part's.

    Range bounds are sampled anew whenever Spark recomputes the exchange, so the
    parts are written to the shared checkpoint folder before anyone counts them.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(F.col(key)).withColumn(PART, F.spark_partition_id()).checkpoint()


def earlier_parts() -> Window:
    """For a table with one row for each part: the parts before this one."""
    return Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
