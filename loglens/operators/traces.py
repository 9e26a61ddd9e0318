"""Multi-line events: undated stack-trace lines joined to the record they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ids import application_of
from loglens.functions.parsing import strip_cr
from loglens.operators.parse import RECORD_FIELDS, classify_lines
from loglens.operators.reports import unique_lines
from loglens.operators.sequence import LINE_BLOCK, preceding_max
from loglens.session import materialize


def assemble_stack_traces(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Attach each non-empty rejected line to the nearest earlier accepted line of its file.

    Repeated lines count once. ``tasks`` tasks share the lines, whose text is shuffled
    once: most records are followed by another one and own nothing, so they are dropped
    where they are. The last record of a part of a file is kept, as it may own lines of
    the next part. What is left is written once. There, every line's owner
    is the latest accepted line at or before it -- a running maximum over line
    numbers, computed block by block, so a very long file is spread over many
    tasks. One grouping by owner then carries both the record (the accepted
    line owns itself) and its attached lines, with no join back. Rejected
    lines before a file's first record belong to nothing. One row per record
    with at least one attached line: the record, ``trace`` (attached lines in
    order, without CR, joined by newlines) and ``trace_lines``.
    """
    classified = classify_lines(lines).withColumn("_accepted", F.col("reason").isNull())
    text = F.when(~F.col("_accepted"), strip_cr(F.col("value"))).alias("_text")
    classified = classified.select("source_file", "line_no", *RECORD_FIELDS, "_accepted", text)
    classified = unique_lines(classified.where(F.col("_accepted") | (F.col("_text") != "")), tasks)
    followed = F.lead("_accepted", 1, False).over(Window.partitionBy("source_file", "part").orderBy("line_no"))
    kept = classified.withColumn("_followed", followed).where(~(F.col("_accepted") & F.col("_followed")))
    kept = materialize(kept.drop("part", "_followed"), "stack-traces")
    owned = preceding_max(
        kept.withColumn("_owner_value", F.when(F.col("_accepted"), F.col("line_no"))),
        ["source_file"], "line_no", "_owner_value", "_owner", LINE_BLOCK, inclusive=True,
    )
    relevant = owned.where(F.col("_owner").isNotNull())
    part = F.when(~F.col("_accepted"), F.struct(F.col("line_no").alias("n"), F.col("_text").alias("t")))
    record = F.struct(*[F.col(c).alias(c) for c in RECORD_FIELDS])
    grouped = relevant.groupBy("source_file", F.col("_owner").alias("line_no")).agg(
        F.max_by(record, F.col("_accepted").cast("int")).alias("_record"),
        F.array_sort(F.collect_list(part)).alias("_parts"),
    )
    return grouped.where(F.size("_parts") > 0).select(
        "source_file",
        "line_no",
        *[F.col(f"_record.{c}").alias(c) for c in RECORD_FIELDS],
        F.array_join(F.transform("_parts", lambda p: p["t"]), "\n").alias("trace"),
        F.size("_parts").cast("int").alias("trace_lines"),
    )


def exception_summary(traces: DataFrame) -> DataFrame:
    """Exception types per application: the first trace line up to its first colon."""
    first_line = F.substring_index(F.col("trace"), "\n", 1)
    head = F.substring_index(first_line, ":", 1)
    exception = F.regexp_replace(head, r"^\s+|\s+$", "")
    return (
        traces.select(
            application_of(F.col("source_file")).alias("application"),
            exception.alias("exception"),
            "source_file",
        )
        .groupBy("application", "exception")
        .agg(F.count(F.lit(1)).alias("traces"), F.count_distinct("source_file").alias("files"))
    )
