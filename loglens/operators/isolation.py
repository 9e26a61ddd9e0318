"""Outliers by several features at once: a forest of random isolation trees.

A tree splits its sample at random values of random features until rows are
alone. Unusual rows are set apart after few splits. Trees learn from a bounded
sample; every row is scored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 100
# Rows that each tree learns from.
SAMPLE = 256
SEED = 11


def _typical_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean number of splits to set apart one of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n == 2)


def grow(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A tree as rows of (feature or -1, split value, left child, depth of a leaf); the right child follows the left one."""
    limit = int(np.ceil(np.log2(max(len(rows), 2))))
    nodes: list = [None]
    todo = [(0, rows, 0)]
    while todo:
        at, own, depth = todo.pop()
        low, high = own.min(0), own.max(0)
        varied = np.flatnonzero(high > low)
        if depth == limit or not len(varied):
            nodes[at] = (-1, 0.0, at, depth + float(_typical_depth(len(own))))
            continue
        feature = random.choice(varied)
        value = random.uniform(low[feature], high[feature])
        left = own[:, feature] <= value
        nodes[at] = (feature, value, len(nodes), 0.0)
        todo += [(len(nodes), own[left], depth + 1), (len(nodes) + 1, own[~left], depth + 1)]
        nodes += [None, None]
    return np.array(nodes, float)


def scores(trees: Sequence[np.ndarray], sample: int, rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; higher if random splits set it apart sooner."""
    depth = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in trees:
        feature, value, child, leaf = tree.T
        feature, child = feature.astype(int), child.astype(int)
        at = np.zeros(len(rows), int)
        while (inner := feature[at] >= 0).any():
            at = np.where(inner, child[at] + (rows[every, feature[at]] > value[at]), at)
        depth += leaf[at]
    return 2.0 ** -(depth / max(len(trees), 1) / max(float(_typical_depth(sample)), 1))


def isolation_scores(rows: DataFrame, keys: Sequence[str], features: Sequence[str], trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """Add ``score``, between 0 and 1, to rows that ``keys`` name; higher is more unusual.

    The sample is chosen by a hash of the keys, so a second run gives the same
    scores, as do equal features. Every tree also sees the rows with the largest value of
    each feature: an extreme row is set apart from them, even if it is the only one of its kind.
    """
    numbers = [F.col(f).cast("double").alias(f) for f in features]
    # At most trees * sample short rows reach the driver.
    chosen = rows.orderBy(F.xxhash64(*keys), *keys).select(*numbers).limit(trees * sample).toPandas().to_numpy(float)
    largest = [F.max(F.struct(F.col(f).cast("double").alias("most"), *numbers)).alias(f"top_{f}") for f in features]
    top = [[r[f] for f in features] for r in rows.agg(*largest).first() if r is not None]
    random = np.random.default_rng(SEED)
    each = min(sample, len(chosen))
    forest = [grow(np.vstack((random.permutation(chosen)[:each], top)), random) for _ in range(trees if top else 0)]
    learned = each + len(top)

    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(scores(forest, learned, np.stack([c.to_numpy(float) for c in columns], 1)))

    return rows.withColumn("score", F.pandas_udf(score, "double")(*numbers))
