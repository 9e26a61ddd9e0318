"""Executor log files: one row per physical line, with its file and position.

A log tree looks like ``<root>/<application>/<container>.log``. Only files
named ``*.log`` directly inside an application folder are log files to read;
rolled files (``*.log.1``) and sub-folders such as ``archive/`` are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# A scanned file: /logs/<application>/<file>.log with no further slash.
_SCANNED = r"^/logs/[^/]+/[^/]+\.log\z"


def is_scanned_log_file(source_file: Column) -> Column:
    return source_file.rlike(_SCANNED)


def scan_log_directory(lines: DataFrame) -> DataFrame:
    """Keep the lines of ``*.log`` files that sit directly in an application folder.

    Works on a table of lines whose ``source_file`` is rooted at ``/logs/``;
    the filter is a plain predicate, so it reaches a Parquet scan.
    """
    return lines.where(is_scanned_log_file(F.col("source_file")))


def _with_line_numbers(raw: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 without a global sort.

    The text source reads each file split in order, and
    ``monotonically_increasing_id`` counts rows within a Spark partition, so a
    line's position in its split is its id minus the split's smallest id. A
    small per-split table of counts, summed over earlier splits of the same
    file, turns that into a position in the file.
    """
    splits = raw.groupBy("source_file", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return raw.join(splits, ["source_file", "_block"]).select(
        "source_file",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("long").alias("line_no"),
        "value",
    )


def _source_file(strip_prefix: str | None) -> Column:
    # Spark reports the path as a URI, in which a space reads %20 and a plus sign is itself.
    uri = F.col("_metadata.file_path")
    path = F.when(uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    if strip_prefix:
        rest = F.substring(path, len(strip_prefix) + 1, 1 << 30)
        return F.when(path.startswith(strip_prefix), rest).otherwise(path)
    return path


def read_log_files(
    spark: SparkSession, paths: str | list[str], strip_prefix: str | None = None
) -> DataFrame:
    """Read log files (paths or globs) as ``source_file, line_no, value``.

    Lines are split on ``\\n`` only, so a CRLF file keeps its ``\\r``.
    ``strip_prefix`` removes a storage prefix from the reported path.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            _source_file(strip_prefix).alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        )
    )
    return _with_line_numbers(raw)


def read_log_directory(
    spark: SparkSession, logs_root: str, glob: str = "*.log", strip_prefix: str | None = None
) -> DataFrame:
    """Read every file matching ``glob`` directly inside each application folder.

    The path glob stops at depth two, so files in sub-folders are never listed.
    """
    return read_log_files(spark, f"{logs_root.rstrip('/')}/*/{glob}", strip_prefix)


def stream_log_directory(
    spark: SparkSession,
    logs_root: str,
    glob: str = "*.log",
    max_files_per_trigger: int | None = 1,
    strip_prefix: str | None = None,
) -> DataFrame:
    """Watch application folders for new log files; each new file is read once.

    Positions within a file are not known to a file stream, so the result has
    ``source_file`` and ``value`` only.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(f"{logs_root.rstrip('/')}/*/{glob}").select(
        _source_file(strip_prefix).alias("source_file"), "value"
    )
