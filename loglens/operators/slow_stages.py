"""What makes stages and tasks slow: survival curves, stragglers, common traits and quantiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ids import application_of
from loglens.functions.times import seconds_between, utc_wall_clock
from loglens.session import materialize

TRAITS = ["application", "source_file", "stage", "attempt", "hour"]
# Size of a day's summary: quantiles of any number of merged days are off by well under 1 % of the ranks.
SUMMARY_SIZE = 1000
PERIODS = (1, 7, 28)


def survival_curves(tasks: DataFrame, records: DataFrame) -> DataFrame:
    """Per application and stage, the share of tasks that run longer than each duration that occurs.

    ``tasks`` comes from ``task_runs`` with unfinished tasks. These count as running
    for as long as their file goes on, and say nothing about later times (the
    Kaplan-Meier estimate). Tasks are counted by duration first, so a stage's task gets a row for
    each different duration.
    """
    stage = ["application", "stage"]
    last = records.groupBy("source_file").agg(F.max("ts").alias("last_seen"))
    seen = F.coalesce("duration", seconds_between(F.col("start_time"), F.col("last_seen")))
    counts = (
        tasks.join(last, "source_file")
        .groupBy(application_of(F.col("source_file")).alias("application"), "stage", seen.alias("seconds"))
        .agg(F.count("*").alias("n"), F.count("duration").alias("finished"))
    )
    longest_first = Window.partitionBy(*stage).orderBy(F.desc("seconds"))
    in_time = Window.partitionBy(*stage).orderBy("seconds")
    stays = 1 - F.col("finished") / F.col("at_risk")
    survival = F.product(stays).over(in_time)
    return (
        counts.withColumn("at_risk", F.sum("n").over(longest_first))
        .withColumn("survival", survival)
        .where("finished > 0")
        .select(*stage, F.col("seconds").alias("duration"), "at_risk", "finished", "survival")
    )


def straggler_cost(tasks: DataFrame, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """How long each stage waited for its last tasks after ``share`` of them had finished, and why.

    ``tasks`` comes from ``task_lifecycle``; only timed ones count. The very last
    task either waited long for its start or ran long. Finishes are counted by
    time, so no stage's tasks are sorted in one place.
    """
    stage = ["application", "stage"]
    tasks = tasks.where("elapsed is not null")
    latest = F.struct((-F.unix_micros("first_finished")).alias("finish"), (-F.col("elapsed")).alias("elapsed"), "task", "first_running")
    stages = tasks.groupBy(*stage).agg(
        F.count("*").alias("tasks"), F.min("first_running").alias("stage_start"), F.max("first_finished").alias("stage_end"), F.min(latest).alias("last")
    )
    so_far = F.sum("n").over(Window.partitionBy(*stage).orderBy("first_finished"))
    finished = tasks.groupBy(*stage, "first_finished").agg(F.count("*").alias("n")).withColumn("so_far", so_far)
    mostly = (
        finished.join(stages.select(*stage, "tasks"), stage)
        .where(F.col("so_far") * share[1] >= F.col("tasks") * share[0])
        .groupBy(*stage)
        .agg(F.min("first_finished").alias("mostly_done"))
    )
    tail = seconds_between(F.col("mostly_done"), F.col("stage_end"))
    whole = seconds_between(F.col("stage_start"), F.col("stage_end"))
    return stages.join(mostly, stage).select(
        *stage,
        "tasks",
        "stage_start",
        "stage_end",
        "mostly_done",
        tail.alias("tail_seconds"),
        F.when(whole == 0, 0.0).otherwise(tail / F.nullif(whole, F.lit(0.0))).alias("tail_share"),
        F.col("last.task").alias("last_task"),
        seconds_between(F.col("stage_start"), F.col("last.first_running")).alias("last_task_wait"),
        (-F.col("last.elapsed")).alias("last_task_elapsed"),
    )


def slow_task_traits(runs: DataFrame, least_percent: int = 1) -> DataFrame:
    """Combinations of application, file, stage, attempt and hour that slow runs have more often than all runs.

    A NULL trait matches anything. Returned is every combination with at least
    ``least_percent`` of the slow runs and a ``lift`` above 1, unless leaving out one of its
    traits gives the same runs.

    Slow runs choose the combinations first. Each set of traits splits the slow runs,
    so at most 100 / ``least_percent`` of its combinations are frequent; this small
    table is sent to all tasks, which count all runs for it.
    """
    traits = runs.select(
        application_of(F.col("source_file")).alias("application"),
        "source_file",
        "stage",
        F.substring_index("task", ".", -1).alias("attempt"),
        F.hour(utc_wall_clock(F.col("start_time"))).alias("hour"),
        (F.col("duration") != 0).cast("long").alias("slow"),
    )
    counts = materialize(traits.groupBy(*TRAITS).agg(F.count("*").alias("runs"), F.sum("slow").alias("slow_runs")), "run-traits")
    total = counts.agg(F.sum("runs").alias("all_runs"), F.sum("slow_runs").alias("all_slow"))  # one row
    frequent = (
        counts.where("slow_runs > 0")
        .cube(*TRAITS)
        .agg(F.sum("slow_runs").alias("slow_runs"), F.grouping_id().alias("left_out"))
        .join(F.broadcast(total))
        .where(F.col("slow_runs") * 100 >= F.col("all_slow") * least_percent)
    )
    wanted = F.broadcast(frequent.select(*[F.col(t).alias(f"of_{t}") for t in TRAITS], "left_out", "slow_runs", "all_runs", "all_slow"))
    # Each run meets the combinations of every set of traits once.
    bits = [1 << i for i in reversed(range(len(TRAITS)))]
    sets = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(2 ** len(TRAITS) - 1).cast("long")))
    masked = [F.when(F.col("left_out").bitwiseAND(bit) == 0, F.col(t)).alias(t) for t, bit in zip(TRAITS, bits)]
    met = counts.select(*TRAITS, "runs", sets.alias("left_out")).select(*masked, "runs", "left_out")
    same = F.col("met.left_out") == F.col("wanted.left_out")
    for trait in TRAITS:
        same &= F.col(trait).eqNullSafe(F.col(f"of_{trait}"))
    keep = [*TRAITS, "wanted.left_out", "slow_runs", "all_runs", "all_slow"]
    found = materialize(met.alias("met").join(wanted.alias("wanted"), same).groupBy(*keep).agg(F.sum("runs").alias("runs")), "frequent-traits")
    # A frequent combination stays so without one of its traits.
    wider = found.select(*[F.col(t).alias(f"of_{t}") for t in TRAITS], F.col("left_out").alias("wider_left_out"), F.col("runs").alias("wider_runs"))
    n_left_out = F.bit_count("left_out")
    covers = (F.col("runs") == F.col("wider_runs")) & (F.bit_count("wider_left_out") == n_left_out + 1) & (F.bit_count("wider_left_out") < len(TRAITS))
    for trait, bit in zip(TRAITS, bits):
        covers &= (F.col("wider_left_out").bitwiseAND(bit) != 0) | F.col(trait).eqNullSafe(F.col(f"of_{trait}"))
    # Products of counts may exceed 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("runs", "slow_runs", "all_runs", "all_slow")}
    lift = (F.col("slow_runs") / F.col("runs")) / (F.col("all_slow") / F.col("all_runs"))
    return (
        found.where((n_left_out < len(TRAITS)) & (wide["slow_runs"] * wide["all_runs"] > wide["runs"] * wide["all_slow"]))
        .join(wider, covers, "left_anti")
        .select(*TRAITS, "runs", "slow_runs", lift.alias("lift"))
    )


def daily_summaries(runs: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``day, runs, summary``: a mergeable sketch of the durations of the runs that ended on each UTC date."""
    day = utc_wall_clock(F.col("end_time")).cast("date")
    return runs.groupBy(day.alias("day")).agg(F.count("*").alias("runs"), F.kll_sketch_agg_double("duration", F.lit(size)).alias("summary"))


def quantile_history(summaries: DataFrame, periods: tuple[int, ...] = PERIODS, size: int = SUMMARY_SIZE) -> DataFrame:
    """Median, 95th and 99th percentile of the durations in the ``periods`` (in days) up to each day, from ``daily_summaries``."""
    ends = summaries.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, periods))).alias("days"))
    # Each summary is sent to the periods that it belongs to.
    last = ends.select("last_day", "days", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("back"))
    parts = last.select("last_day", "days", F.date_sub("last_day", F.col("back")).alias("day")).join(summaries, "day")
    merged = parts.groupBy("last_day", "days").agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("summary", F.lit(size)).alias("summary"))
    quantiles = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))]
    return merged.select("last_day", "days", "runs", *quantiles)
