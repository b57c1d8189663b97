"""Column expressions that type and normalize raw accident text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen, and each gives null, never an error, for text it cannot read, whether
or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.columns import as_column

# A decimal number with an optional exponent, white space around it allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A date, optionally followed by a space or 'T' and a time with an optional
# fraction, with white space around it: space, tab, line feed, carriage return,
# form feed and vertical tab.
TIMESTAMP_TEXT = (
    r"^[ \t\n\r\f\x0B]*(\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)?)[ \t\n\r\f\x0B]*\z"
)


def parse_double(col: Column | str) -> Column:
    """Read text as the decimal number it spells, nearest double; null otherwise.

    White space around the number is ignored and no range is checked, so
    ``' -84.5 '`` gives -84.5 and ``'999'`` gives 999.0, while ``'n/a'``,
    empty text, words, ``NaN`` and infinities give null.
    """
    return F.regexp_extract(as_column(col), DECIMAL_TEXT, 1).try_cast("double")


def parse_severity(col: Column | str) -> Column:
    """Read severity text as a decimal number truncated toward zero to an int.

    ``' 3 '`` gives 3, ``'2.7'`` 2 and ``'1e1'`` 10. Numbers beyond the int
    range, ``NaN``, words and empty text give null; classes outside 1 to 4 are
    kept as they are.
    """
    return parse_double(col).try_cast("int")


def parse_timestamp(col: Column | str) -> Column:
    """Read start-time text as a UTC wall-clock timestamp, with no format string.

    Accepted is ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
    ``HH:mm:ss`` with an optional fraction; fraction digits beyond six are cut,
    a date alone means midnight and surrounding white space is ignored.
    Impossible dates, other layouts, words and empty text give null. The
    result does not depend on the session time zone.
    """
    text = F.regexp_extract(as_column(col), TIMESTAMP_TEXT, 1)
    # A text of neither form is empty here, and its zone alone is no timestamp.
    zone = F.when(F.length(text) == 10, F.lit(" 00:00:00Z")).otherwise(F.lit("Z"))
    return F.concat(text, zone).try_cast("timestamp")


def has_clock(col: Column | str) -> Column:
    """Whether start-time text states a time of day, not a date alone."""
    return F.length(F.regexp_extract(as_column(col), TIMESTAMP_TEXT, 1)) > 10


def normalize_text(col: Column | str) -> Column:
    """Trim plain U+0020 spaces at both ends, then lower-case every letter.

    Tabs, no-break spaces and inner spaces stay; text of spaces only gives ''.
    """
    return F.lower(F.trim(as_column(col), F.lit(" ")))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp."""
    seconds = F.unix_seconds(as_column(ts))
    return F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")


def date_parts(ts: Column | str) -> list[Column]:
    """Calendar year, month and day of month of a timestamp, in UTC.

    Computed from the epoch, so neither the session time zone nor daylight
    saving changes them.
    """
    day = utc_day(ts)
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    ]
