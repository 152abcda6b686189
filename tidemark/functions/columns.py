"""Built-in column expressions for decoding, tokenizing and log-line parsing.

All of these stay inside the JVM and whole-stage code generation: no Python
UDF is involved.  Each takes and returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A log line: 19 characters of time text, one whitespace character, a run of
# upper-case ASCII letters (the level), then anything up to the very end.  The
# match covers the whole value: ``.`` excludes line terminators and ``\z`` is
# the absolute end, so a trailing newline or a stack trace does not match.
LOG_LINE_PATTERN = r"^(.{19})\s([A-Z]+).*\z"

# Time text accepted by the parser: yyyy-MM-dd HH:mm:ss with year 0001-9999,
# month 01-12, day 01-31 and a clock time 00:00:00-23:59:59 or exactly 24:00:00.
TIME_TEXT_PATTERN = (
    r"^(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) "
    r"(([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)\z"
)


def decode_utf8(col: Column) -> Column:
    """Bytes to text as UTF-8; each ill-formed byte sequence becomes U+FFFD.

    A plain cast would keep invalid bytes and ``decode`` raises on them.
    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(col.cast("string"))


def tokens(text: Column) -> Column:
    """Split on single U+0020 spaces, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, the empty string gives one empty token
    and a value of only spaces gives none.  Tabs, newlines and other spaces are
    ordinary characters.  ``rtrim`` removes only U+0020.
    """
    trimmed = F.rtrim(text)
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def log_level(value: Column) -> Column:
    """The level of a whole-line match, '' when the line does not match."""
    return F.regexp_extract(value, LOG_LINE_PATTERN, 2)


def log_time_text(value: Column) -> Column:
    """The first 19 characters of a matching line, else null.

    Taken with ``substring`` rather than a second regex group so that filter
    push-down copies one cheap expression instead of another regex.
    """
    return F.when(log_level(value) != "", F.substring(value, 1, 19))


def log_message(value: Column) -> Column:
    """What follows the level of a matching line, unchanged and possibly empty, else null."""
    level = log_level(value)
    return F.when(level != "", F.substr(value, F.length(level) + 21))


def log_time_parses(value: Column) -> Column:
    """Whether the first 19 characters parse as a time (see ``parse_log_time``).

    A cheap pattern test to filter on: filters are pushed below projections,
    so filtering on the parsed time itself would parse every line twice.
    """
    return F.substring(value, 1, 19).rlike(TIME_TEXT_PATTERN)


def parse_log_time(value: Column) -> Column:
    """Parse the first 19 characters as a zone-less date and time, else null.

    Lenient like the usual calendar resolver: a day past the end of the month
    becomes the month's last day and 24:00:00 is midnight of the next day.  The
    result is a TIMESTAMP_NTZ built from date parts, so it is the same in every
    session time zone, including clock times skipped by daylight saving.
    """
    s = F.substring(value, 1, 19)
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 6, 2).cast("int")
    day = F.substring(s, 9, 2).cast("int")
    hour = F.substring(s, 12, 2).cast("int")
    minute = F.substring(s, 15, 2).cast("int")
    second = F.substring(s, 18, 2).cast("int")
    first_of_month = F.make_date(year, month, F.lit(1))
    date = F.least(F.date_add(first_of_month, day - 1), F.last_day(first_of_month))
    stamp = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second)
    return F.when(log_time_parses(value), stamp)


def minute_floor(t: Column) -> Column:
    """Floor a TIMESTAMP_NTZ to its minute without any time-zone conversion."""
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), t))


def window_floor(t: Column, minutes: int) -> Column:
    """Floor a TIMESTAMP_NTZ to a multiple of ``minutes`` since its midnight."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("window length must be a positive divisor of 1440 minutes")
    of_day = F.hour(t) * 60 + F.minute(t)
    start = F.floor(of_day / minutes).cast("int") * minutes
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), start, F.lit(0))


def floor_timestamp(ts: Column, seconds: float) -> Column:
    """Floor an instant (TIMESTAMP) to a multiple of ``seconds`` since the epoch.

    Integer microsecond arithmetic, independent of the session time zone.
    """
    step = int(round(seconds * 1_000_000))
    if step <= 0:
        raise ValueError("interval must be positive")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def epoch_seconds_ntz(t: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less time read as UTC."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date"))
    return (days.cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
            + F.extract(F.lit("SECOND"), t).cast("double"))
