"""Parsing and formatting of instants, dates, durations and local clocks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of an instant: ISO with 'Z' or a +HHMM/-HHMM offset, and
# 'yyyy-MM-dd HH:mm:ss' with no zone, which means UTC.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXX"
NAIVE_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_UTC_OUTPUT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# German weekday names, Monday first, as holiday pages write them.
GERMAN_WEEKDAYS = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c, colon_offsets: bool = False) -> Column:
    """Text to a UTC instant; anything not in an accepted form (or impossible) is null.

    Offsets are written +0100; with ``colon_offsets`` also +01:00.

    The naive form gets an explicit 'Z' before parsing, so the result never
    depends on the session time zone.
    """
    c = _col(c)
    sep = F.substring(c, 11, 1)
    # Cheap shape checks first, so each text reaches at most the one parser it can match.
    iso = F.when(sep == "T", F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN)))
    if colon_offsets:
        iso = F.when((sep == "T") & (F.length(c) == 25), F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN + "X"))).otherwise(iso)
    naive = F.when((sep == " ") & (F.length(c) == 19),
                   F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(NAIVE_PATTERN + "X")))
    return F.coalesce(iso, naive)


def parse_naive_utc(c) -> Column:
    """Only the naive 'yyyy-MM-dd HH:mm:ss' form, read as UTC."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(NAIVE_PATTERN + "X"))


def format_iso_utc(c) -> Column:
    """Instant to '2015-01-01T00:00:00Z' text (the session clock is UTC)."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), ISO_UTC_OUTPUT)


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text with an explicit zone."""
    return F.to_timestamp(F.lit(text.replace("Z", "+0000")), ISO_OFFSET_PATTERN)


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_weekday(c) -> Column:
    """Day of week of the UTC date, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(c))


def utc_hour(c) -> Column:
    return F.hour(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_month(c) -> Column:
    return F.month(F.to_utc_timestamp(_col(c), F.current_timezone()))


def local_wall_clock(c, tz) -> Column:
    """The wall clock of an instant in zone ``tz`` (a column or a zone name)."""
    tz = F.lit(tz) if isinstance(tz, str) else tz
    return F.from_utc_timestamp(F.to_utc_timestamp(_col(c), F.current_timezone()), tz)


def seconds_of_day(wall) -> Column:
    """3600*hour + 60*minute + second of a wall-clock timestamp (fraction cut off)."""
    wall = _col(wall)
    return F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)


def format_hms(seconds) -> Column:
    """Seconds of day to zero-padded HH:MM:SS, wrapping at 86,400."""
    s = F.pmod(_col(seconds).cast("long"), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                           (F.pmod(s, F.lit(3600)) / 60).cast("int"), F.pmod(s, F.lit(60)))


def parse_duration_minutes(c) -> Column:
    """'H:MM' (white space around ignored) to minutes; any other form, or more minutes than fit, gives null."""
    t = F.regexp_replace(_col(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")
    ok = t.rlike(r"^[0-9]+:[0-9]+$")
    hours = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("int")
    minutes = F.split_part(t, F.lit(":"), F.lit(2)).try_cast("int")
    return F.when(ok, F.try_add(F.try_multiply(hours, F.lit(60)), minutes))


def german_weekday_name(date_col) -> Column:
    """German weekday name of a date."""
    return F.get(F.array(*[F.lit(n) for n in GERMAN_WEEKDAYS]), F.weekday(_col(date_col)))
