"""Alarms for executors that stop logging, raised by a timer instead of their next line.

Each log file has its own state: when it was last written to, and which of its tasks
started and finished. A timer on the event time goes off when all other files have
moved on for long enough, so an executor that never writes again is noticed too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.functions.ids import STRICT_STAGE, STRICT_TASK, first_match, is_task_event, task_status

# Lines of nodes whose clock was reset say nothing about silence.
FIRST_DATE = "2000-01-01 00:00:00+00:00"

_STATE = "last bigint, raised boolean, running array<string>, finished array<string>"
_ALARM = "source_file string, last bigint, unfinished_tasks bigint"


def _watch(timeout: int, delay: int):
    """The grouped function; times are whole seconds."""

    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, raised, running, finished = state.get if state.exists else (None, True, [], [])
        # When each task first started and finished; those of earlier batches did before any new line.
        started, ended = dict.fromkeys(running, -1), dict.fromkeys(finished, -1)
        seconds = np.array([] if last is None else [last], np.int64)
        for chunk in chunks:
            seconds = np.union1d(seconds, chunk["second"])
            for status, first in (("Running", started), ("Finished", ended)):
                for task, second in chunk[chunk["status"] == status].groupby("task")["second"].min().items():
                    first[task] = min(second, first.get(task, second))
        silent = list(seconds[:-1][np.diff(seconds) > timeout])
        if state.hasTimedOut:
            silent.append(last)
        elif raised and last in silent:
            silent.remove(last)
        begin = np.array(list(started.values()), np.int64)
        end = np.array([ended.get(task, np.iinfo(np.int64).max) for task in started], np.int64)
        unfinished = [int(((begin <= second) & (end > second)).sum()) for second in silent]
        state.update((int(seconds[-1]), state.hasTimedOut, [t for t in started if t not in ended], list(ended)))
        if not state.hasTimedOut:
            state.setTimeoutTimestamp(int(seconds[-1] + timeout - delay) * 1000 + 500)
        yield pd.DataFrame({"source_file": key[0], "last": silent, "unfinished_tasks": unfinished}).astype({"last": "int64", "unfinished_tasks": "int64"})

    return watch


def silence_alarms(records: DataFrame, timeout: int = 600, delay: int = 1) -> DataFrame:
    """``source_file, last_seen, alarm_time, unfinished_tasks``: one row each time a file is silent for more than ``timeout`` seconds.

    ``records`` is a stream of parsed log lines about in order of ``ts``; lines more
    than ``delay`` seconds (less than ``timeout``) older than what earlier
    micro-batches brought are dropped. The alarm comes as soon as any file's time is
    more than ``timeout`` seconds after ``last_seen``. ``unfinished_tasks`` tells an
    executor that hangs from an idle one: its tasks that have started by then and not
    finished. Repeated lines change nothing.
    """
    content = F.col("content")
    stage, task = first_match(content, STRICT_STAGE), first_match(content, STRICT_TASK)
    named = is_task_event(content) & (stage != "") & (task != "")
    lines = (
        records.where(F.col("ts") >= F.lit(FIRST_DATE).cast("timestamp"))
        .withWatermark("ts", f"{delay} seconds")
        .select("source_file", "ts", F.unix_seconds("ts").alias("second"), F.when(named, task_status(content)).alias("status"), F.concat_ws(" ", stage, task).alias("task"))
    )
    alarms = lines.groupBy("source_file").applyInPandasWithState(_watch(timeout, delay), _ALARM, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    last_seen = F.timestamp_seconds("last")
    return alarms.select("source_file", last_seen.alias("last_seen"), F.timestamp_add("SECOND", F.lit(timeout), last_seen).alias("alarm_time"), "unfinished_tasks")
