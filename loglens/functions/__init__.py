"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from loglens.functions.ids import (
    LOOSE_STAGE,
    LOOSE_TASK,
    STRICT_STAGE,
    STRICT_TASK,
    application_of,
    first_match,
    task_status,
)
from loglens.functions.parsing import (
    component_of,
    content_of,
    line_time,
    strip_cr,
    token_count,
    tokens,
)
from loglens.functions.times import (
    epoch_micros,
    epoch_seconds,
    floor_time,
    iso_utc_text,
    parse_iso_time,
    seconds_between,
)

__all__ = [
    "LOOSE_STAGE",
    "LOOSE_TASK",
    "STRICT_STAGE",
    "STRICT_TASK",
    "application_of",
    "component_of",
    "content_of",
    "epoch_micros",
    "epoch_seconds",
    "first_match",
    "floor_time",
    "iso_utc_text",
    "line_time",
    "parse_iso_time",
    "seconds_between",
    "strip_cr",
    "task_status",
    "token_count",
    "tokens",
]
