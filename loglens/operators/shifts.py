"""Lasting shifts in how many lines a component writes, found by cumulative sums.

A stretch of time is cut where the running count departs most from a steady rate,
if that is more than chance would do; both parts are then searched likewise. A single
spike barely moves the running count for long, so it causes no cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

SLOT_SECONDS = 600
# The squared departure that counts as a shift, over that of random counts: 1.85 as a fraction, to decide exactly.
LIMIT = (37, 20)

_SHIFTS = "component string, shift_time timestamp, rate_before double, rate_after double"


def shift_points(counts: np.ndarray) -> list[int]:
    """The numbers of leading counts after which the rate shifts, ascending."""
    total = int(counts.sum(dtype=object)) if len(counts) else 0
    # Python's own numbers where 64 bits could overflow.
    kind = np.int64 if max(len(counts), total) * total < 2**62 else object
    counts = counts.astype(kind)
    sums, squares = (np.concatenate((np.zeros(1, kind), np.cumsum(x))) for x in (counts, counts * counts))
    found, todo = [], [(0, len(counts))]
    while todo:
        a, b = todo.pop()
        n, s, q = b - a, int(sums[b] - sums[a]), int(squares[b] - squares[a])
        if n < 2:
            continue
        away = np.abs(n * (sums[a + 1 : b] - sums[a]) - np.arange(1, n).astype(kind) * s)
        k = int(away.argmax())
        if LIMIT[1] * int(away[k]) ** 2 > LIMIT[0] * n * (n * q - s * s):
            cut = a + k + 1
            found.append(cut)
            todo += [(a, cut), (cut, b)]
    return sorted(found)


def rate_shifts(records: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``component, shift_time, rate_before, rate_after`` for records with ``component`` and ``ts``.

    Rates are mean lines for each slot of time, back to the component's previous shift
    and on to its next one. All components are seen over the same time, from the first
    to the last record of any. A component's task gets one number for each slot of time.
    """
    slot = F.floor(F.unix_seconds("ts") / slot_seconds)
    counts = materialize(records.where("ts is not null").groupBy("component", slot.alias("slot")).agg(F.count("*").alias("n")), "slot-counts")
    low, high = counts.agg(F.min("slot"), F.max("slot")).first()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(high - low + 1, np.int64)
        x[rows["slot"] - low] = rows["n"]
        cuts = shift_points(x)
        parts = np.split(x, cuts)
        means = np.array([part.mean() for part in parts])
        times = pd.to_datetime((np.array(cuts, np.int64) + low) * slot_seconds, unit="s", utc=True)
        # A component without a name is one of its own.
        return pd.DataFrame({"component": rows["component"].iloc[0], "shift_time": times, "rate_before": means[:-1], "rate_after": means[1:]})

    return counts.groupBy("component").applyInPandas(shifts, _SHIFTS)
