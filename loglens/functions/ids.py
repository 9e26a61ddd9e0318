"""Stage, task and application identifiers found in log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict ids: a stage or task id is number.attempt, as in "task 12.0 in stage 3.0".
STRICT_STAGE = r"in stage ([0-9]+\.[0-9]+)"
STRICT_TASK = r"task ([0-9]+\.[0-9]+)"

# Loose ids: any run of digits and full stops, so "task 3" gives "3" and
# "stage 7." gives "7.".
LOOSE_STAGE = r"in stage ([0-9.]+)"
LOOSE_TASK = r"task ([0-9.]+)"

# Markers of the two task events that bound a task's run.
RUNNING_MARKER = "Running task"
FINISHED_MARKER = "Finished task"

# Content prefixes of a failed and of a cancelled task attempt.
FAILED_PREFIX = "Error while running task "
CANCELLED_PREFIX = "Cancelled task "

_APPLICATION = r"/logs/([^/]*)/"


def first_match(text: Column, pattern: str) -> Column:
    """The first capture of ``pattern`` in ``text``; ``""`` when absent (case-sensitive)."""
    return F.regexp_extract(text, pattern, 1)


def is_task_event(content: Column) -> Column:
    return content.contains(RUNNING_MARKER) | content.contains(FINISHED_MARKER)


def task_status(content: Column) -> Column:
    """``Running`` when the text has the running marker, else ``Finished``."""
    return F.when(content.contains(RUNNING_MARKER), F.lit("Running")).otherwise(
        F.lit("Finished")
    )


def application_of(source_file: Column) -> Column:
    """The application folder: the name between ``/logs/`` and the next slash."""
    return F.regexp_extract(source_file, _APPLICATION, 1)
