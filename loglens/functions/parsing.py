"""Structure one raw log line: ``yy/MM/dd HH:mm:ss LEVEL Component: content``.

A line is split on single spaces, so runs of spaces give empty tokens and
survive inside the content. The first two tokens carry the time at one-second
resolution and no zone; it is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of leading tokens that carry fields; everything after the fourth
# space stays together as the content.
FIELD_TOKENS = 5

# The first two tokens of a dated line: yy/MM/dd HH:mm:ss, each field one or
# two digits.
_STAMP = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
# A pattern's end also matches before one of these.
_LINE_ENDS = "\n\r\u0085\u2028\u2029"

# Two-digit years from this value up are read as 19xx, below it as 20xx,
# the same pivot as the C library's strptime.
CENTURY_PIVOT = 69


def strip_cr(value: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF endings keep it)."""
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)


def tokens(value: Column) -> Column:
    """Split a line (without its CR) into at most five tokens on single spaces."""
    return F.split(strip_cr(value), " ", FIELD_TOKENS)


def token_count(toks: Column) -> Column:
    return F.size(toks)


def line_time(value: Column) -> Column:
    """The UTC timestamp in the first two tokens of a line, or NULL.

    The two tokens must read ``yy/MM/dd HH:mm:ss`` with one or two digits per
    field and form a real calendar date and time; impossible dates
    (30 February) and out-of-range clock fields give NULL. Years at or above
    the pivot are 19xx. The whole stamp is rewritten as a UTC time and read by
    one cast, so a line is searched by a pattern once and the session time zone
    plays no part.
    """
    stamp = F.substring_index(strip_cr(value), " ", 2)
    one_digit_year = F.substring(stamp, 2, 1) == "/"
    century = F.when(one_digit_year, "200").when(stamp >= str(CENTURY_PIVOT), "19").otherwise("20")
    utc = F.concat(century, F.translate(stamp, "/" + _LINE_ENDS, "-"), F.lit("Z"))
    return F.when(stamp.rlike(_STAMP), utc.try_cast("timestamp"))


def component_of(toks: Column) -> Column:
    """Token 4 minus its last character, whatever that character is."""
    comp = F.get(toks, 3)
    return F.left(comp, F.greatest(F.length(comp) - 1, F.lit(0)))


def content_of(toks: Column) -> Column:
    """Tokens 5 onward joined by single spaces; empty when there are four tokens."""
    return F.coalesce(F.get(toks, 4), F.lit(""))


def message_pattern(content: Column) -> Column:
    """The text without white space at its end, and with ``#`` for each word that holds a digit."""
    return F.regexp_replace(F.rtrim(content, F.lit(" \t\r\n")), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
