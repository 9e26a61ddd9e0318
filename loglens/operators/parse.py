"""Turn raw log lines into records, report the rest, and number the records.

A line is accepted when it has at least four space-separated tokens and its
first two tokens are a real ``yy/MM/dd HH:mm:ss`` time. Everything else -- a
stack frame, an exception header, a banner, an empty line -- is rejected
with a reason, never silently lost: accepted plus rejected lines are exactly
the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import component_of, content_of, line_time, tokens
from loglens.operators.once import evaluate_once
from loglens.operators.sequence import dense_index

RECORD_FIELDS = ["ts", "level", "component", "content"]


def classify_lines(
    lines: DataFrame, value_col: str = "value", keep: Sequence[str] | None = None
) -> DataFrame:
    """``keep`` columns (all by default) plus ``ts, level, component, content, reason``.

    ``reason`` is NULL for an accepted line, ``short`` for fewer than four
    tokens (empty lines included) and ``bad_time`` otherwise.

    Each line's fields are built once as a struct and expanded by a
    generator. Spark does not push a filter on generated columns below the
    generator, so filtering the result (accepted or rejected) does not parse
    every line a second time inside the filter.
    """
    keep = list(lines.columns if keep is None else keep)
    toks = tokens(F.col(value_col))
    count = F.size(toks)
    expanded = evaluate_once(
        lines.select(
            *[F.col(c) for c in keep],
            F.when(count >= 4, line_time(F.col(value_col))).alias("ts"),
            F.get(toks, 2).alias("level"),
            component_of(toks).alias("component"),
            content_of(toks).alias("content"),
            count.alias("_tokens"),
        )
    )
    reason = F.when(F.col("_tokens") < 4, F.lit("short")).when(F.col("ts").isNull(), F.lit("bad_time"))
    return expanded.withColumn("reason", reason).drop("_tokens")


def parse_logs(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Accepted lines as records: ``keep`` columns, then ``ts, level, component, content``.

    Tolerant: lines without a valid date are dropped (see ``rejected_lines``).
    """
    return (
        classify_lines(lines, keep=keep)
        .where(F.col("reason").isNull())
        .select(*keep, *RECORD_FIELDS)
    )


def rejected_lines(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no", "value")) -> DataFrame:
    """Lines that ``parse_logs`` skips, unchanged, with the reason."""
    return classify_lines(lines, keep=keep).where(F.col("reason").isNotNull()).select(*keep, "reason")


def number_lines(records: DataFrame, group: str = "source_file", position: str = "line_no") -> DataFrame:
    """Give records dense ids from 1 in (file path, position) order.

    Ids continue from file to file (paths in binary order) and skip nothing;
    repeated rows take consecutive ids. The numbering runs in parallel (see
    ``dense_index``).
    """
    numbered = dense_index(records, group, position, "line_id")
    return numbered.select("line_id", *records.columns)


def first_bad_line(lines: DataFrame) -> tuple | None:
    """``(line_no, value, reason)`` of the lowest-numbered rejected line, or None.

    A distributed aggregate: only one row reaches the driver.
    """
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    row = bad.agg(
        F.min_by(F.struct("line_no", "value", "reason"), F.col("line_no")).alias("first")
    ).first()
    if row is None or row["first"] is None:
        return None
    first = row["first"]
    return first["line_no"], first["value"], first["reason"]


class BadLogLine(ValueError):
    """A strictly parsed log file held a line that is not a dated record."""


def parse_strict(file_lines: DataFrame) -> DataFrame:
    """Parse one file's lines strictly: any rejected line fails the job.

    The check runs before any output is produced, and the error quotes the
    first bad line. On success every line becomes a record, numbered from 1
    by position (identical repeated rows take consecutive numbers).
    """
    bad = first_bad_line(file_lines)
    if bad is not None:
        line_no, value, reason = bad
        raise BadLogLine(f"line {line_no} is not a dated log record ({reason}): {value!r}")
    records = parse_logs(file_lines, keep=("source_file", "line_no"))
    return number_lines(records).select("line_id", *RECORD_FIELDS)
