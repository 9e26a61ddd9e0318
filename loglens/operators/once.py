"""Evaluate expensive per-row expressions once, even when later steps filter on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, expanded through a one-element generator.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the filter, so a filter on a parsed field
    would parse every row again. Filters on a generator's output are not
    pushed below it, so the expressions above it run once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
