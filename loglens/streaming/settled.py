"""Results of a stream that are emitted once, when no later message can change them.

Spark's own watermark follows the event times, so one message with a wrong date in
the future makes honest events of all others late. Here the clock is the time at
which messages arrive. Events that a later one may still join are carried from
micro-batch to micro-batch in a table; an operator for tables runs over them and the
new ones, and those of its rows whose time has come are appended to the result.
The state is bounded by what arrives within the longest wait, and grouping and
joining are Spark's ordinary distributed operators.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.streaming.runner import delete_folder, run_for, start_batches, versions_in

# Folders of a run, each with one version for each micro-batch.
_NEW, _OPEN, _ROWS, _CLOCK = "arrived", "open", "rows", "clock"


class Settled(NamedTuple):
    """``rows``: what was emitted so far; ``open``: events still carried; ``latest``: the latest ``ts`` of all events, late ones too."""

    rows: DataFrame
    open: DataFrame
    latest: object


def run_settled(
    events: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    row_until: Column,
    event_until: Column,
    base: str,
    seconds: float | None = None,
) -> Settled:
    """Run ``compute`` over a stream of events until it is drained, or for some seconds.

    ``events`` have ``ts``, ``arrived`` (when the message reached the topic) and
    ``late``; late ones only move the clock. A row of the result is emitted once a
    message has arrived after ``row_until``, and an event is carried until one has
    arrived after ``event_until``. Messages must arrive in about that order: one that
    comes a micro-batch after its row was emitted would start a new row.

    Everything lives under ``base``. Another call with the same folder goes on where
    the last one stopped; a micro-batch that failed is repeated and replaces what it
    left.
    """
    spark = events.sparkSession
    carried = events.drop("late", "arrived")
    clock_schema = "arrived timestamp, ts timestamp"
    written: list[int] = []

    def path(kind: str, batch_id: int) -> str:
        return f"{base}/{kind}/batch={batch_id}"

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = max((v for v in versions_in(spark, f"{base}/{_CLOCK}") if v < batch_id), default=None)
        batch.write.mode("overwrite").parquet(path(_NEW, batch_id))
        new = spark.read.schema(events.schema).parquet(path(_NEW, batch_id))
        times = new.select("arrived", "ts")
        pool = new.where(~F.col("late")).select(*carried.columns)
        if before is not None:
            times = times.union(spark.read.schema(clock_schema).parquet(path(_CLOCK, before)))
            pool = pool.union(spark.read.schema(carried.schema).parquet(path(_OPEN, before)))
        now, latest = times.agg(F.max("arrived"), F.max("ts")).first()
        passed = F.lit(now)
        compute(pool).where(row_until < passed).write.mode("overwrite").parquet(path(_ROWS, batch_id))
        pool.where(~F.coalesce(event_until < passed, F.lit(False))).write.mode("overwrite").parquet(path(_OPEN, batch_id))
        # The clock comes last: its version says that the others are complete.
        spark.createDataFrame([(now, latest)], clock_schema).coalesce(1).write.mode("overwrite").parquet(path(_CLOCK, batch_id))
        delete_folder(spark, path(_NEW, batch_id))
        written.append(batch_id)
        if len(written) > 2:
            delete_folder(spark, path(_OPEN, written.pop(0)))

    run_for(start_batches(events, advance, f"{base}/checkpoint"), seconds)
    done = max(versions_in(spark, f"{base}/{_CLOCK}"), default=None)
    if done is None:
        nothing = spark.createDataFrame([], carried.schema)
        return Settled(compute(nothing), nothing, None)
    rows = spark.read.parquet(f"{base}/{_ROWS}").where(F.col("batch") <= done).drop("batch")
    latest = spark.read.schema(clock_schema).parquet(path(_CLOCK, done)).first().ts
    return Settled(rows, spark.read.schema(carried.schema).parquet(path(_OPEN, done)), latest)
