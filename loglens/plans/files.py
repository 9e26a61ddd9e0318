"""Jobs over raw log files: per-application detection and log-health reports.

Keying by application keeps equal stage and task ids of different
applications apart. Reports that count lines read each (file, position)
once, since some files were shipped twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import message_pattern
from loglens.functions.times import floor_time
from loglens.operators import incidents, kinds, reports, runs, shifts, slow_stages
from loglens.operators.durations import status_paired_durations, windowed_durations
from loglens.operators.isolation import isolation_scores
from loglens.operators.parse import parse_logs
from loglens.operators.skew import skew_verdicts
from loglens.operators.tasks import task_events_from_files as events_of, task_mentions
from loglens.operators.templates import message_templates as templates_of
from loglens.operators.traces import assemble_stack_traces, exception_summary as exceptions_of
from loglens.operators.reports import unique_lines
from loglens.plans.common import file_events, log_lines, once_in_files, records, records_once
from loglens.session import materialize
from loglens.streaming.runner import read_result, run_for, start_append_to_table
from loglens.streaming.silence import silence_alarms

APP_DURATION_COLUMNS = [
    "application",
    "window_start",
    "stage",
    "task",
    "timestamps",
    "start_time",
    "end_time",
    "duration",
    "outlier",
]

# A task that looks for repeated lines holds about this many of them in memory.
LINES_OF_A_TASK = 200_000

# Nodes whose clock was reset write earlier times; in seconds since the epoch.
YEAR_2000 = 946_684_800


def _tasks(spark: SparkSession, lines: DataFrame) -> int:
    """How many tasks share ``lines`` to find repeated ones."""
    return max(spark.sparkContext.defaultParallelism, lines.count() // LINES_OF_A_TASK + 1)


def task_events_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running and Finished events of every parsed log line, with the application."""
    return file_events(spark, data_dir).select(
        "source_file", "line_no", "application", "stage", "task", "status", "ts"
    )


def per_application_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed task durations keyed by application, stage and task."""
    events = once_in_files(file_events(spark, data_dir), "stage", "task", "ts")
    durations = windowed_durations(events, keys=("application", "stage", "task"))
    return durations.select(*APP_DURATION_COLUMNS)


def per_application_paired_durations(spark: SparkSession, data_dir: str, max_duration: int = 600) -> DataFrame:
    """Start-to-finish durations from log files, pairing only within an application.

    Each distinct start is paired with the next finish of the same
    application, stage and task within ``max_duration`` seconds, across
    window boundaries. Equal events are one start or finish, so rows of a file
    shipped twice need no removal before.
    """
    events = file_events(spark, data_dir)
    return status_paired_durations(events, keys=("application", "stage", "task"), max_duration=max_duration)


def per_application_skew_detection(spark: SparkSession, data_dir: str, factor: float = 1.0) -> DataFrame:
    """Time-skew verdict of every task mention, grouped with the application in the key."""
    mentions = task_mentions(records(spark, data_dir), keep=("source_file", "line_no"))
    mentions = once_in_files(mentions, "stage", "task", "ts")
    verdicts = skew_verdicts(mentions, keys=("application", "stage", "task"), factor=factor)
    return verdicts.select(
        "application", "stage", "task", "window_start", "ts_epoch", "mean_ts", "stddev_ts", "outlier"
    )


def application_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: lines, time span, task starts and finishes, failures, cancellations."""
    return reports.application_health(records(spark, data_dir))


def clock_reset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with dated lines before 2000: their node's clock was reset."""
    return reports.clock_reset_files(records_once(spark, data_dir, "ts"))


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose lines appear more than once: shipped twice."""
    return reports.duplicate_files(log_lines(spark, data_dir))


def component_volume(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The components writing the most records, ranked, with their share."""
    return reports.component_volume(records_once(spark, data_dir, "component"), top)


def container_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Each file's activity split into sessions by a minute of silence."""
    return reports.activity_sessions(records_once(spark, data_dir, "ts"), gap_seconds)


def cross_app_task_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 s task windows where ids of different applications would merge."""
    return reports.cross_app_collisions(file_events(spark, data_dir, once=True))


def stack_trace_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the undated stack-trace lines that follow them."""
    lines = log_lines(spark, data_dir)
    return assemble_stack_traces(lines, _tasks(spark, lines))


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception types in assembled stack traces, per application."""
    return exceptions_of(stack_trace_assembly(spark, data_dir))


def executor_task_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tasks per log file and minute."""
    return reports.finished_per_minute(file_events(spark, data_dir, once=True))


def hourly_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task windows, rule outliers and unfinished windows per application and hour."""
    return reports.hourly_outliers(per_application_task_durations(spark, data_dir))


def log_level_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per application, hour and level."""
    return reports.level_counts_hourly(records_once(spark, data_dir, "ts", "level"))


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written after newer records of the same file, with the lag."""
    return reports.out_of_order_records(records_once(spark, data_dir, "ts"))


def slowest_tasks_per_stage(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three longest timed windows of each application and stage."""
    return reports.slowest_tasks(per_application_task_durations(spark, data_dir), k)


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 duration per application and stage."""
    return reports.stage_percentiles(per_application_task_durations(spark, data_dir))


def stage_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, timed windows, mean and longest duration, outliers per application and stage."""
    return reports.stage_summary(per_application_task_durations(spark, data_dir))


def stage_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations more than one sample deviation from their stage's mean."""
    return reports.stage_zscore_outliers(per_application_task_durations(spark, data_dir))


def task_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and cancelled task attempts per application."""
    return reports.failure_report(records(spark, data_dir))


def task_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First start, first finish, event counts and elapsed time of every task."""
    return reports.task_lifecycle(file_events(spark, data_dir, once=True))


def error_bursts(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Minutes in which a component's WARN/ERROR count is far above its own norm."""
    return reports.error_bursts(records_once(spark, data_dir, "ts", "component", "level"), factor)


def _task_runs(spark: SparkSession, data_dir: str, unfinished: bool = False) -> DataFrame:
    """Runs of all tasks. Their events are written once, as starts and finishes are looked up apart."""
    events = materialize(file_events(spark, data_dir).select(*runs.RUN_KEYS, "status", "ts"), "task-events")
    return runs.task_runs(events, unfinished)


def slow_task_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and errors that an executor logged while one of its slow tasks ran."""
    slow = _task_runs(spark, data_dir).where("duration != 0")
    problems = records(spark, data_dir).where(F.col("level").isin("WARN", "ERROR"))
    return runs.problems_during(slow, problems.select("source_file", "line_no", "ts", "level", "component", "content").distinct())


def executor_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each executor's logged life with a task running, and its peak number of tasks at once."""
    return runs.utilisation(_task_runs(spark, data_dir), records(spark, data_dir))


def unusual_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each log file's mix of messages departs from that of all files."""
    lines = records(spark, data_dir).select("source_file", "line_no", "component", message_pattern(F.col("content")).alias("pattern"))
    return reports.unusual_mixes(lines.distinct())


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The templates behind the log messages of each component, and how many lines each has."""
    return templates_of(records_once(spark, data_dir, "component", "content"))


def _kinds_once(spark: SparkSession, data_dir: str, tasks: int, *fields: str) -> DataFrame:
    """Position, component, message pattern and ``fields`` of each record, once, shared by ``tasks`` tasks."""
    pattern = message_pattern(F.col("content")).alias("pattern")
    return unique_lines(records(spark, data_dir).select("source_file", "line_no", *fields, "component", pattern), tasks)


def unusual_log_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of log files whose messages follow each other in an unusual order."""
    pattern = message_pattern(F.col("content")).alias("pattern")
    return kinds.unusual_sequences(records(spark, data_dir).select("source_file", "line_no", "component", pattern))


def failure_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of messages that are more common in the minute before an error than at other times."""
    tasks = _tasks(spark, log_lines(spark, data_dir))
    return kinds.failure_precursors(_kinds_once(spark, data_dir, tasks, "ts", "level"), together=("source_file", "part"), tasks=tasks)


def component_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which a component's message rate changed for good; lines of nodes whose clock was reset don't count."""
    lines = records_once(spark, data_dir, "ts", "component")
    return shifts.rate_shifts(lines.where(F.unix_seconds("ts") >= YEAR_2000))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of warnings and errors that overlap across an application's executors, as incidents."""
    return incidents.error_incidents(records_once(spark, data_dir, "ts", "level"))


def task_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the tasks of each stage run, with unfinished ones counted for as long as they were seen."""
    return slow_stages.survival_curves(_task_runs(spark, data_dir, unfinished=True), records(spark, data_dir))


def stage_straggler_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each stage waited for its last tasks, and whether the last one started late or ran long."""
    return slow_stages.straggler_cost(task_lifecycle(spark, data_dir).where(F.unix_seconds("first_running") >= YEAR_2000))


def slow_task_commonalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """What slow tasks have in common: traits that they have more often than all tasks."""
    return slow_stages.slow_task_traits(_task_runs(spark, data_dir))


def duration_quantile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of task durations by day, week and four weeks, from one stored summary for each day."""
    summaries = materialize(slow_stages.daily_summaries(_task_runs(spark, data_dir)), "duration-summaries")
    return slow_stages.quantile_history(summaries)


def unusual_executor_periods(spark: SparkSession, data_dir: str, seconds: int = 600) -> DataFrame:
    """Ten minutes of an executor's log at a time, scored by how unusual their numbers of lines, kinds, problems and tasks are."""
    lines = records(spark, data_dir)
    period = ["source_file", "period_start"]
    started, finished = (F.count_if(F.col("status") == s) for s in ("Running", "Finished"))
    # Digests stand for the texts of messages, which are long.
    kind = F.md5(F.concat_ws("\n", "component", message_pattern(F.col("content")))).alias("kind")
    events = events_of(lines).select("source_file", "line_no", "status", "ts").distinct()
    tasks = events.groupBy("source_file", floor_time(F.col("ts"), seconds).alias("period_start")).agg(started.alias("started"), finished.alias("finished"))
    by_kind = (
        lines.select("source_file", "line_no", floor_time(F.col("ts"), seconds).alias("period_start"), "level", kind)
        .distinct()
        .groupBy(*period, "kind")
        .agg(F.count("*").alias("lines"), F.count_if(F.col("level").isin("WARN", "ERROR")).alias("problems"))
    )
    counts = by_kind.groupBy(*period).agg(F.sum("lines").alias("lines"), F.count("*").alias("kinds"), F.sum("problems").alias("problems"))
    counts = counts.join(tasks, period, "left").fillna(0, ["started", "finished"])
    features = ["lines", "kinds", "problems", "started", "finished"]
    return isolation_scores(materialize(counts.select(*period, *features), "executor-periods"), period, features)


def run_silence_alarms(lines: DataFrame, base: str, timeout: int = 600) -> DataFrame:
    """Alarms for executors that stopped logging, from a stream of raw log lines about in order of time.

    Runs until the stream is drained and returns all alarms so far. A further call
    with the same ``base`` goes on where this one stopped.
    """
    alarms = silence_alarms(parse_logs(lines), timeout)
    run_for(start_append_to_table(alarms, f"{base}/alarms", f"{base}/checkpoint"))
    return read_result(lines.sparkSession, f"{base}/alarms", alarms.schema)
