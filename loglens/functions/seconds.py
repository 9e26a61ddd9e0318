"""Event times of short windows as one count per second, and exact tests on them.

Log times are whole seconds, so the counts of a window's seconds say all that a
list of its times would, in a row that does not grow with the number of events.
Windows are aligned to the epoch.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _count(second: int) -> Column:
    return F.col(f"_at_{second}")


def second_counts(ts: str, width: int) -> list[Column]:
    """Aggregates that count the events in each second of a window of ``width`` seconds."""
    second = F.pmod(F.unix_seconds(ts), F.lit(width))
    return [F.count_if(second == i).alias(f"_at_{i}") for i in range(width)]


def by_second(width: int) -> Column:
    """The counts as an array of (second, events)."""
    return F.array(*[F.struct(F.lit(i).cast("long").alias("second"), _count(i).alias("events")) for i in range(width)])


def event_times(window_start: Column, width: int) -> Column:
    """Every event time of a window, oldest first."""
    return F.concat(
        *[F.array_repeat(F.timestamp_add("SECOND", F.lit(i), window_start), _count(i).cast("int")) for i in range(width)]
    )


def moments(width: int) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of the events' seconds within the window."""
    return tuple(sum((_count(i) * i**power for i in range(1, width)), _count(0) * 0**power) for power in (0, 1, 2))


def sample_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation; NULL for a single value."""
    n = n.cast(_WHOLE)
    spread = n * squares.cast(_WHOLE) - total.cast(_WHOLE) * total.cast(_WHOLE)
    return F.sqrt(F.try_divide(spread.cast("double"), (n * (n - 1)).cast("double")))


def far_from_mean(x: Column, n: Column, total: Column, squares: Column, factor: float) -> Column:
    """Whether ``|x - mean| > factor * sample deviation``, of ``n`` whole numbers with this sum and sum of squares.

    Decided in whole numbers, ``(n*x - total)^2 * (n-1) > factor^2 * n * (n*squares - total^2)``,
    so ties never flip on rounding. With values below a minute, 38 digits are
    enough for a hundred billion of them.
    """
    share = Fraction(str(factor))
    above, below = (F.lit(part**2).cast(_WHOLE) for part in (share.numerator, share.denominator))
    x, n, total, squares = (c.cast(_WHOLE) for c in (x, n, total, squares))
    distance = n * x - total
    return below * (distance * distance * (n - 1)) > above * (n * (n * squares - total * total))
