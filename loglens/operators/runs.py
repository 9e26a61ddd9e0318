"""Task runs inside one executor log file: what happened meanwhile, and how busy the executor was.

A run is a task that the file shows starting and, at the same time or later,
finishing. Each (file, stage, task) has one run at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import seconds_between

RUN_KEYS = ["source_file", "stage", "task"]
# Slot widths in seconds; a run uses the narrowest that is no shorter than itself.
SLOT_SECONDS = [2**6, 2**12, 2**18, 2**24, 2**33]


def task_runs(events: DataFrame, unfinished: bool = False) -> DataFrame:
    """``source_file, stage, task, start_time, end_time, duration`` of every run.

    ``start_time`` is the first start, ``end_time`` the first finish that is not before it.
    With ``unfinished``, tasks that started but have no such finish are kept, without end and duration.
    """
    starts = events.where("status = 'Running'").groupBy(*RUN_KEYS).agg(F.min("ts").alias("start_time"))
    finishes = events.where("status = 'Finished'").select(*RUN_KEYS, "ts")
    if unfinished:
        tasks = starts.join(finishes, RUN_KEYS, "left")
    else:
        tasks = finishes.join(starts, RUN_KEYS).where("ts >= start_time")
    end = F.min(F.when(F.col("ts") >= F.col("start_time"), F.col("ts")))
    runs = tasks.groupBy(*RUN_KEYS, "start_time").agg(end.alias("end_time"))
    return runs.withColumn("duration", seconds_between(F.col("start_time"), F.col("end_time")))


def _slot(ts: Column | str, width: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / width)


def problems_during(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Each run with every WARN or ERROR record of its file from its start to its end.

    Runs and records meet in time slots as wide as the run is long, so a run
    looks into two slots at most, however many records its file holds.
    """
    widths = [F.lit(w).cast("long") for w in SLOT_SECONDS]
    fitting = F.filter(F.array(*widths), lambda w: w >= F.col("duration"))
    slots = F.sequence(_slot("start_time", F.col("width")), _slot("end_time", F.col("width")))
    runs = runs.withColumn("width", F.element_at(fitting, 1)).withColumn("slot", F.explode(slots))
    problems = records.where(F.col("level").isin("WARN", "ERROR")).withColumn("width", F.explode(F.array(*widths)))
    problems = problems.withColumn("slot", _slot("ts", F.col("width")))
    return (
        runs.join(problems, ["source_file", "width", "slot"])
        .where("ts between start_time and end_time")
        .select(*RUN_KEYS, "start_time", "end_time", "duration", "line_no", "ts", "level", "component", "content")
    )


def utilisation(runs: DataFrame, records: DataFrame) -> DataFrame:
    """How much of its logged life each executor spent running tasks, and how many at once at most.

    A run takes up every second from its start to its end, both included. Starts
    and ends are summed by second first, so a file's running total has at most
    one row for each second.
    """
    changes = runs.select(
        "source_file",
        F.inline(
            F.array(
                F.struct(F.unix_seconds("start_time").alias("second"), F.lit(1).alias("change")),
                F.struct((F.unix_seconds("end_time") + 1).alias("second"), F.lit(-1).alias("change")),
            )
        ),
    )
    in_time = Window.partitionBy("source_file").orderBy("second")
    busy = (
        changes.groupBy("source_file", "second")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
        .select(
            "source_file",
            "started",
            F.sum("change").over(in_time).alias("running"),
            (F.lead("second").over(in_time) - F.col("second")).alias("seconds"),
        )
        .groupBy("source_file")
        .agg(
            F.sum("started").alias("tasks"),
            F.sum(F.when(F.col("running") > 0, F.col("seconds"))).alias("busy_seconds"),
            F.max("running").alias("peak_tasks"),
        )
    )
    spans = records.groupBy("source_file").agg((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts")) + 1).alias("span_seconds"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks", "busy_seconds", "peak_tasks")]
    return spans.join(busy, "source_file", "left").select("source_file", *counts, "span_seconds").withColumn(
        "busy_share", F.col("busy_seconds") / F.col("span_seconds")
    )
