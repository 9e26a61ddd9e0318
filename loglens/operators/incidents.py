"""Incidents: bursts of warnings and errors that overlap across an application's executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.ids import application_of
from loglens.operators.sequence import preceding_max

# Bursts of one application that start in the same stretch of this many seconds are handled by one task.
_STRETCH = 1 << 17


def bursts(problems: DataFrame, gap_seconds: int = 60, least_lines: int = 3) -> DataFrame:
    """``source_file, first_second, last_second, lines`` of runs of lines less than ``gap_seconds`` apart.

    Lines are counted by second first, so one file's task gets a row for each second at most.
    """
    # Spark also joins lines that are exactly one gap apart.
    session = F.session_window("ts", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (
        problems.groupBy("source_file", "ts")
        .agg(F.count("*").alias("n"))
        .groupBy("source_file", session.alias("session"))
        .agg(F.unix_seconds(F.min("ts")).alias("first_second"), F.unix_seconds(F.max("ts")).alias("last_second"), F.sum("n").alias("lines"))
        .where(F.col("lines") >= least_lines)
        .drop("session")
    )


def error_incidents(records: DataFrame, gap_seconds: int = 60, least_lines: int = 3) -> DataFrame:
    """Bursts of WARN and ERROR lines, joined where they share a second with another one of their application.

    A chain of overlaps is one incident. ``first_file`` had the earliest burst. An
    incident begins where a burst starts after all earlier ones have ended. That is
    looked up among the distinct starts of an application's bursts, in stretches of time, so one
    busy application is spread over several tasks.
    """
    problems = records.where(F.col("level").isin("WARN", "ERROR"))
    found = bursts(problems, gap_seconds, least_lines).withColumn("application", application_of(F.col("source_file")))
    starts = found.groupBy("application", "first_second").agg(F.max("last_second").alias("end"))
    starts = preceding_max(starts, ["application"], "first_second", "end", "end_before", _STRETCH)
    opens = F.col("end_before").isNull() | (F.col("end_before") < F.col("first_second"))
    starts = starts.withColumn("opening", F.when(opens, F.col("first_second")))
    starts = preceding_max(starts, ["application"], "first_second", "opening", "incident", _STRETCH, inclusive=True)
    return (
        found.join(starts.select("application", "first_second", "incident"), ["application", "first_second"])
        .groupBy("application", "incident")
        .agg(
            F.max("last_second").alias("end"),
            F.count("*").alias("bursts"),
            F.count_distinct("source_file").alias("files"),
            F.sum("lines").alias("problem_lines"),
            F.min(F.struct("first_second", "source_file"))["source_file"].alias("first_file"),
        )
        .select(
            "application",
            F.timestamp_seconds("incident").alias("incident_start"),
            F.timestamp_seconds("end").alias("incident_end"),
            "bursts",
            "files",
            "problem_lines",
            "first_file",
        )
    )
