"""Kinds of log messages in context: unusual orders of messages, and what comes before errors.

Two lines are of one kind if their component and message pattern are equal
(see ``message_pattern``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sequence import LINE_BLOCK
from loglens.session import materialize

# Transitions that are scored together.
STRETCH = 100
# A transition is common if it makes more than one in this many of all.
COMMON = 10_000
# An error is foreshadowed by lines up to this many seconds before it.
FORERUNNER_SECONDS = 60
# A stretch of time in which errors are looked up is this many times as long.
SPANS = 60


def unusual_sequences(lines: DataFrame, length: int = STRETCH, span: int = LINE_BLOCK) -> DataFrame:
    """How unusual the order of messages is, for every ``length`` transitions of each file.

    ``lines`` has ``source_file, line_no, component, pattern``; repeated rows count once. A transition leads
    from one line's kind to the next one's; its probability is its share of all
    transitions from that kind, in all files. A stretch's score is the mean of
    their negative logarithms. Files with one line have no transitions and give no row.

    Files are cut after every ``span`` line numbers, so a huge file is spread over many
    tasks; each part gets its first predecessor and its place from a table with
    a row for each part. Kinds are known by a 128-bit hash, so no text is shuffled.
    Common transitions, of which there are ``COMMON`` at most, get their probability where
    they are, so one that makes a large share of all lines is not gathered in one task.
    """
    part = ["source_file", "part"]
    kind = F.md5(F.concat_ws("\n", F.coalesce("component", F.lit("\t")), "pattern"))
    lines = lines.select("source_file", F.floor(F.col("line_no") / span).alias("part"), "line_no", F.unhex(kind).alias("kind"))
    lines = materialize(lines.repartition(*part).dropDuplicates([*part, "line_no"]), "message-kinds")
    in_part = Window.partitionBy(*part).orderBy("line_no")
    earlier = Window.partitionBy("source_file").orderBy("part")
    parts = (
        lines.groupBy(*part)
        .agg(F.count("*").alias("n"), F.max_by("kind", "line_no").alias("last"))
        .select(
            *part,
            F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lag("last").over(earlier).alias("last_before"),
        )
    )
    moves = (
        lines.select("*", F.lag("kind").over(in_part).alias("previous"), F.row_number().over(in_part).alias("n"))
        .join(parts, part)
        .select(
            "source_file",
            "line_no",
            "kind",
            F.coalesce("previous", "last_before").alias("previous"),
            # The second line of a file makes its first transition.
            (F.floor((F.col("before") + F.col("n") - 2) / length) + 1).alias("block"),
        )
        .where("previous is not null")
    )
    moves = materialize(moves, "message-moves")
    counts = moves.groupBy("previous", "kind").agg(F.count("*").alias("together"))
    totals = counts.groupBy("previous").agg(F.sum("together").alias("total"))
    chance = (F.col("together") / F.col("total")).alias("chance")
    chances = materialize(counts.join(totals, "previous").select("previous", "kind", "together", chance), "message-chances")
    is_common = F.col("together") * COMMON > moves.count()
    common, rare = (chances.where(c).drop("together") for c in (is_common, ~is_common))
    pair, common = ["previous", "kind"], F.broadcast(common)
    return (
        moves.join(common, pair)
        .unionByName(moves.join(common, pair, "left_anti").join(rare, pair))
        .groupBy("source_file", "block")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("transitions"),
            F.avg(F.abs(F.log("chance"))).alias("score"),
            F.min(F.struct("chance", "line_no"))["line_no"].alias("rarest_line_no"),
        )
    )


def failure_precursors(lines: DataFrame, seconds: int = FORERUNNER_SECONDS, together: Sequence[str] = ("source_file",), tasks: int | None = None) -> DataFrame:
    """Kinds of messages that some executor logged shortly before an error, and how typical they are of that time.

    ``lines`` has ``source_file, ts, level, component, pattern``, each line once. A line is a
    forerunner if its file has an ERROR line later than it by at most ``seconds``.
    ``lift`` is the kind's share of all forerunners over its share of all lines.

    Lines are counted by second first, apart for each value of ``together``. If ``lines`` is
    partitioned by these columns, only the counts are shuffled, to ``tasks`` tasks. Each second
    looks for errors ahead within its own stretch of time; errors early in a stretch are also
    shown to the one before. So no table of the seconds before errors is made or sent to all tasks.
    """
    second, stretch = F.unix_seconds("ts"), seconds * SPANS
    is_error = F.col("level") == "ERROR"
    counted = lines.groupBy(*dict.fromkeys(["source_file", *together]), second.alias("second"), "component", "pattern").agg(F.count("*").alias("n"), F.count_if(is_error).alias("errors"))
    own = F.floor(F.col("second") / stretch)
    is_early = (F.col("errors") > 0) & (F.col("second") - own * stretch < seconds)
    stretches = F.when(is_early, F.array(own, own - 1)).otherwise(F.array(own))
    shown = counted.select("source_file", "second", "component", "pattern", "n", "errors", F.explode(stretches).alias("stretch"))
    place = ["source_file", "stretch"]
    shown = shown.repartition(tasks, *place) if tasks else shown.repartition(*place)
    ahead = Window.partitionBy(*place).orderBy("second").rangeBetween(1, seconds)
    marked = shown.withColumn("ahead", F.max("errors").over(ahead) > 0).where(F.col("stretch").eqNullSafe(own))
    kinds = marked.groupBy("component", "pattern").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("ahead"), F.col("n"))), F.lit(0)).alias("forerunners")
    )
    kinds = materialize(kinds, "kinds-before-errors")  # read twice
    total = kinds.agg(F.sum("lines").alias("all_lines"), F.sum("forerunners").alias("all_forerunners"))  # one row
    lift = (F.col("forerunners") / F.col("all_forerunners")) / (F.col("lines") / F.col("all_lines"))
    return kinds.where("forerunners > 0").join(F.broadcast(total)).select("component", "pattern", "lines", "forerunners", lift.alias("lift"))
