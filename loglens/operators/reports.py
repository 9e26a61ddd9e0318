"""Health and trend reports over parsed log records and task events.

Inputs are the outputs of ``parse_logs`` and ``task_events_from_files``.
Reports that must not count a line twice expect each line once (files shipped
twice repeat every row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ids import (
    CANCELLED_PREFIX,
    FAILED_PREFIX,
    STRICT_STAGE,
    STRICT_TASK,
    application_of,
    first_match,
    is_task_event,
    task_status,
)
from loglens.functions.seconds import far_from_mean
from loglens.functions.times import floor_time, seconds_between
from loglens.operators.ranking import top_k_per_group
from loglens.operators.sequence import NEIGHBOURS, preceding_max
from loglens.session import materialize

_CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def unique_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (source_file, line_no), with its ``part``: rows equal in both are copies.

    ``tasks`` tasks share the lines, by default as many as a shuffle has. Those with the same ``source_file`` and ``part``, which
    are neighbours in their file, are in the same task.
    """
    parts = lines.withColumn("part", F.floor(F.col("line_no") / NEIGHBOURS))
    place = ["source_file", "part"]
    parts = parts.repartition(tasks, *place) if tasks else parts.repartition(*place)
    return parts.dropDuplicates([*place, "line_no"])


def application_health(records: DataFrame) -> DataFrame:
    """Per application: accepted lines, time span, task starts and finishes, failures, cancellations.

    Task events are recognised by the same rules as in ``task_events``. A line
    counts once, however often its file was shipped.
    """
    content = F.col("content")
    event = (
        is_task_event(content)
        & (first_match(content, STRICT_STAGE) != "")
        & (first_match(content, STRICT_TASK) != "")
    )
    status = task_status(content)
    marked = records.select(
        "source_file",
        "line_no",
        "ts",
        (event & (status == "Running")).alias("running"),
        (event & (status == "Finished")).alias("finished"),
        content.startswith(FAILED_PREFIX).alias("failed"),
        content.startswith(CANCELLED_PREFIX).alias("cancelled"),
    )
    return (
        marked.distinct()
        .groupBy(application_of(F.col("source_file")).alias("application"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if("running").alias("running_events"),
            F.count_if("finished").alias("finished_events"),
            F.count_if("failed").alias("failed_lines"),
            F.count_if("cancelled").alias("cancelled_lines"),
        )
    )


def clock_reset_files(records: DataFrame) -> DataFrame:
    """Files with dated lines from before 2000: a node whose clock was reset."""
    old = F.col("ts") < F.to_timestamp(F.lit(_CLOCK_RESET_BEFORE + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return (
        records.groupBy("source_file")
        .agg(
            F.count_if(old).alias("old_lines"),
            F.min(F.when(old, F.col("ts"))).alias("min_ts"),
            F.max(F.when(old, F.col("ts"))).alias("max_ts"),
            F.count(F.lit(1)).alias("total_lines"),
        )
        .where(F.col("old_lines") > 0)
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files some of whose lines occur more than once: shipped more than once."""
    per_line = lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_line.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("_copies").alias("copies"))
        .where(F.col("copies") > 1)
    )


def component_volume(records: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` components by record count, with rank and share of all records.

    The total is a scalar subquery over the components' counts, and ranking
    runs on the ``top`` rows that Spark's take-ordered step keeps from each
    partition.
    """
    counts = records.groupBy("component").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    leaders = counts.orderBy(F.col("lines").desc(), F.col("component").asc()).limit(top)
    ranked = leaders.withColumn(
        "rank",
        F.row_number()
        .over(Window.orderBy(F.col("lines").desc(), F.col("component").asc()))
        .cast("int"),
    )
    return ranked.select("rank", "component", "lines", (F.col("lines") / total).alias("share"))


def activity_sessions(records: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Per file, runs of activity separated by at least ``gap_seconds`` of silence.

    Spark's session windows give exactly this rule: a session goes on while
    the next record is less than ``gap_seconds`` after the previous one, and
    ends ``gap_seconds`` after its last record. The sessions of one file are
    merged in one task, which gets at most one row for each distinct time.

    Spark joins two records into one session when the gap is at most the
    session gap; the rule here is strictly less than ``gap_seconds``, so the
    gap given to Spark is one microsecond shorter (times are whole
    microseconds) and that microsecond is added back to the session end.
    """
    session = F.session_window("ts", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (
        records.where(F.col("ts").isNotNull())
        .groupBy("source_file", session.alias("_s"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "source_file",
            F.col("_s.start").alias("session_start"),
            F.timestamp_add("MICROSECOND", F.lit(1), F.col("_s.end")).alias("session_end"),
            "lines",
        )
    )


def out_of_order_records(records: DataFrame) -> DataFrame:
    """Records older than some earlier record of the same file, and by how much."""
    d = records.withColumn("_us", F.unix_micros("ts"))
    d = preceding_max(d, ["source_file"], "line_no", "_us", "_prev_us", 1 << 20)
    late = d.where(F.col("_us") < F.col("_prev_us"))
    prev = F.timestamp_micros("_prev_us")
    return late.select(
        "source_file",
        "line_no",
        "ts",
        prev.alias("prev_max_ts"),
        (F.unix_seconds(prev) - F.unix_seconds("ts")).alias("lag_seconds"),
    )


def level_counts_hourly(records: DataFrame) -> DataFrame:
    """Records per application, hour and level (case-sensitive)."""
    return records.groupBy(
        application_of(F.col("source_file")).alias("application"),
        floor_time(F.col("ts"), 3600).alias("hour"),
        "level",
    ).agg(F.count(F.lit(1)).alias("lines"))


def failure_report(records: DataFrame) -> DataFrame:
    """Failed and cancelled task attempts per application, first time and line count.

    A line counts once, however often its file was shipped.
    """
    content = F.col("content")
    fate = F.when(content.startswith(FAILED_PREFIX), F.lit("failed")).when(
        content.startswith(CANCELLED_PREFIX), F.lit("cancelled")
    )
    d = records.select(
        "source_file",
        "line_no",
        application_of(F.col("source_file")).alias("application"),
        first_match(content, STRICT_STAGE).alias("stage"),
        first_match(content, STRICT_TASK).alias("task"),
        fate.alias("fate"),
        "ts",
    ).where(F.col("fate").isNotNull() & (F.col("stage") != "") & (F.col("task") != ""))
    return d.distinct().groupBy("application", "stage", "task", "fate").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("lines")
    )


def task_lifecycle(events: DataFrame) -> DataFrame:
    """Per application and task: event counts, first start, first finish, elapsed seconds.

    No windows are involved, so long tasks get their full elapsed time.
    """
    running = F.col("status") == "Running"
    finished = F.col("status") == "Finished"
    summary = (
        events.where(F.col("ts").isNotNull())
        .groupBy("application", "stage", "task")
        .agg(
            F.count_if(running).alias("running_events"),
            F.count_if(finished).alias("finished_events"),
            F.min(F.when(running, F.col("ts"))).alias("first_running"),
            F.min(F.when(finished, F.col("ts"))).alias("first_finished"),
        )
    )
    elapsed = seconds_between(F.col("first_running"), F.col("first_finished"))
    return summary.withColumn(
        "elapsed", F.when(F.col("first_finished") >= F.col("first_running"), elapsed)
    )


def finished_per_minute(events: DataFrame) -> DataFrame:
    """Finished tasks per log file and minute: executor throughput."""
    return (
        events.where((F.col("status") == "Finished") & F.col("ts").isNotNull())
        .groupBy("source_file", floor_time(F.col("ts"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("finished"))
    )


def cross_app_collisions(events: DataFrame, window_seconds: int = 15) -> DataFrame:
    """Task windows where equal ids from different applications would merge."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(floor_time(F.col("ts"), window_seconds).alias("window_start"), "stage", "task")
        .agg(
            F.count_distinct("application").alias("applications"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("applications") >= 2)
    )


def hourly_outliers(durations: DataFrame) -> DataFrame:
    """Per application and hour: task windows, rule outliers and unfinished windows."""
    return durations.groupBy(
        "application", floor_time(F.col("window_start"), 3600).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("outlier")).alias("outliers"),
        F.count_if(F.col("duration").isNull()).alias("unfinished"),
    )


def stage_summary(durations: DataFrame) -> DataFrame:
    """Per application and stage: windows, timed windows, mean and longest duration, outliers."""
    return durations.groupBy("application", "stage").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count("duration").alias("timed"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
        F.count_if(F.col("outlier")).alias("outliers"),
    )


def stage_percentiles(durations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p95 and p99 duration per application and stage.

    ``percentile_approx`` merges fixed-size sketches across tasks, so a huge
    stage costs no more memory than a small one; its rank error is about
    ``1 / accuracy`` of the group size.
    """
    timed = durations.where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("application", "stage").agg(
        F.count(F.lit(1)).alias("timed"), q.alias("_q")
    ).select(
        "application",
        "stage",
        "timed",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def slowest_tasks(durations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` longest timed task windows of every application and stage."""
    timed = durations.where(F.col("duration").isNotNull())
    order = [F.col("duration").desc(), F.col("task").asc(), F.col("window_start").asc()]
    top = top_k_per_group(timed, ["application", "stage"], order, k, ["task", "window_start"])
    return top.select(
        "application", "stage", F.col("rank").cast("int").alias("rank"), "task", "window_start", "duration"
    )


def stage_zscore_outliers(durations: DataFrame, factor: int = 1) -> DataFrame:
    """Timed windows more than ``factor`` sample deviations from their stage's mean.

    Stage statistics are a partial aggregate joined back to the rows, which are
    written once for both. Only the statistics are held in memory to join them.
    Durations are whole seconds, so the comparison is exact.
    """
    keys = ["application", "stage"]
    timed = durations.where(F.col("duration").isNotNull()).select(*keys, "task", "window_start", "duration")
    timed = materialize(timed, "timed-windows")
    d = timed.withColumn("_d", F.col("duration").cast("long"))
    stats = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_d").alias("_s"),
        F.sum(F.col("_d") * F.col("_d")).alias("_q"),
        F.avg("duration").alias("mean_duration"),
        F.stddev_samp("duration").alias("stddev_duration"),
    )
    j = d.join(stats.hint("shuffle_hash"), keys)
    flagged = far_from_mean(F.col("_d"), F.col("_n"), F.col("_s"), F.col("_q"), factor)
    return j.where(F.col("stddev_duration").isNotNull() & flagged).select(
        *keys, "task", "window_start", "duration", "mean_duration", "stddev_duration"
    )


def error_bursts(records: DataFrame, factor: int = 3) -> DataFrame:
    """Minutes in which a component wrote unusually many WARN/ERROR records.

    Per application, component and minute, count the records and the WARN or
    ERROR ones. A minute is a burst when its count is above the component's
    mean per-minute count by more than ``factor`` sample deviations, over the
    minutes in which the component wrote anything. The test is exact in
    integer arithmetic; components with one active minute have no deviation
    and no bursts. Per-minute counts are a map-side combined aggregate and
    the component statistics are joined back to them, so a very busy
    component costs one small row per minute.
    """
    keys = ["application", "component"]
    per_minute = records.groupBy(
        application_of(F.col("source_file")).alias("application"),
        "component",
        floor_time(F.col("ts"), 60).alias("minute"),
    ).agg(
        F.count_if(F.col("level").isin("WARN", "ERROR")).alias("errors"),
        F.count(F.lit(1)).alias("records"),
    )
    x = F.col("errors").cast("decimal(19,0)")
    stats = per_minute.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(x).alias("_s"),
        F.sum(x * x).alias("_q"),
        F.avg("errors").alias("mean_errors"),
        F.stddev_samp("errors").alias("stddev_errors"),
    )
    above = F.col("_n") * x > F.col("_s")
    far = far_from_mean(x, F.col("_n"), F.col("_s"), F.col("_q"), factor)
    return (
        per_minute.join(stats, keys)
        .where((F.col("_n") > 1) & above & far)
        .select(*keys, "minute", "errors", "records", "mean_errors", "stddev_errors")
    )


def unusual_mixes(kinds: DataFrame) -> DataFrame:
    """How far each file's mix of message kinds departs from that of all files.

    ``kinds`` has one row per line: ``source_file, component, pattern``. The
    score is the relative entropy of the file's mix to the common one: 0 for the
    common mix, higher for a more unusual one. The top kind adds most to it.
    """
    kind = ["component", "pattern"]
    counts = kinds.groupBy("source_file", *kind).agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("source_file").agg(F.sum("n").alias("lines"))
    common = counts.groupBy(*kind).agg(F.sum("n").alias("n_all"))
    total = counts.agg(F.sum("n").alias("all_lines"))  # one row
    same_kind = F.col("a.component").eqNullSafe(F.col("b.component")) & F.col("a.pattern").eqNullSafe(F.col("b.pattern"))
    shares = counts.alias("a").join(common.alias("b"), same_kind).select("a.*", "n_all").join(files, "source_file").join(F.broadcast(total))
    share = F.col("n") / F.col("lines")
    gain = share * F.log(share / (F.col("n_all") / F.col("all_lines")))
    score = F.sum("gain")
    return (
        shares.withColumn("gain", gain)
        .groupBy("source_file", "lines")
        .agg(
            F.when(F.abs(score) <= 1e-12, 0.0).otherwise(score).alias("score"),
            F.min(F.struct((-F.col("gain")).alias("less"), *kind)).alias("top"),
        )
        .select("source_file", "lines", "score", F.col("top.component").alias("top_component"), F.col("top.pattern").alias("top_pattern"))
    )
