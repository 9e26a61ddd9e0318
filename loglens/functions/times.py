"""Time arithmetic that does not depend on the session time zone.

Log times carry no zone and are UTC by convention. Spark's timestamp
rendering and zone-less parsing follow ``spark.sql.session.timeZone``, so the
helpers here go through epoch microseconds and ``TIMESTAMP_NTZ`` instead,
which gives the same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# yyyy-MM-dd, then T or a space, then HH:mm:ss, then an optional zone.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(.*)$"
_ZONE = r"^ ?[A-Za-z+\-].*$"


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, fractions kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double; NULL when either is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round down to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_wall_clock(ts: Column) -> Column:
    """The instant as a zone-less ``TIMESTAMP_NTZ`` holding its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, no zone, for whole-second times."""
    return F.translate(utc_wall_clock(ts).cast("string"), " ", "T")


def parse_iso_time(text: Column) -> Column:
    """Read ``yyyy-MM-dd[T ]HH:mm:ss[zone]`` as an instant; no zone means UTC.

    Anything else, including impossible dates, gives NULL; nothing raises.
    """
    date_part = F.regexp_extract(text, _ISO, 1)
    time_part = F.regexp_extract(text, _ISO, 2)
    zone = F.regexp_extract(text, _ISO, 3)
    with_zone = F.concat(date_part, F.lit("T"), time_part, F.when(zone == "", F.lit("Z")).otherwise(zone))
    ok = text.rlike(_ISO) & ((zone == "") | zone.rlike(_ZONE))
    return F.when(ok, with_zone.try_cast("timestamp"))
