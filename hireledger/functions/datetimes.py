"""ISO-8601 validation and timestamp parsing for reports.

Datetimes are stored as strings. Ingest accepts any ISO-8601 date or date-time, but only the common
extended format yields a *hire time*; a hire dated ``20210727`` is stored but never counted. Spark's
built-in cast is too lenient for some inputs and too strict for others under either rule, so the
formats are defined explicitly here. Nothing in this module depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.rules import column_rule

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_WEEK = r"W(?:0[1-9]|[1-4]\d|5[0-3])"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"


def _calendar_date_pattern(sep: str) -> str:
    month_and_day = (
        rf"(?:0[1-9]|1[0-2]){sep}(?:0[1-9]|1\d|2[0-8])"
        rf"|(?:0[13-9]|1[0-2]){sep}(?:29|30)"
        rf"|(?:0[13578]|1[02]){sep}31"
    )
    return rf"(?:\d{{4}}{sep}(?:{month_and_day})|{_LEAP_YEAR}{sep}02{sep}29)"


# The last two days of the last week of 9999 fall in the year 10000.
_WEEK_DATE = (
    rf"\d{{4}}(?:-{_WEEK}(?:-[1-7])?|{_WEEK}[1-7]?)(?<!9999-W52-[67]|9999W52[67])"
)
_DATE = rf"(?:{_calendar_date_pattern('-')}|{_calendar_date_pattern('')}|{_WEEK_DATE})"
_SECONDS = rf"{_MINUTE_OR_SECOND}(?:[.,]\d++)?"
_TIME = rf"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_SECONDS})?|{_MINUTE_OR_SECOND}(?:{_SECONDS})?)?"
_ISO_DATETIME_PATTERN = rf"(?s)\A(?!0000){_DATE}(?:.{_TIME}(?:[+-]{_TIME})?)?\z"

_EXTENDED_TIME = rf"{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.\d++)?)?"
_ZONE = rf"(?:Z|[+-](?:0\d|1[0-4]):{_MINUTE_OR_SECOND})"
_HIRE_TIME_PATTERN = (
    rf"\A(?!0000){_calendar_date_pattern('-')}(?:[T ]{_EXTENDED_TIME}{_ZONE}?)?\z"
)


@column_rule
def is_iso(text: Column) -> Column:
    """Check that ``text`` is a valid ISO-8601 date with optional time and offset; never null."""
    well_formed = F.replace(text, F.lit("Z"), F.lit("+00:00")).rlike(
        _ISO_DATETIME_PATTERN
    )
    december_28 = F.make_date(
        F.substring(text, 1, 4).try_cast("int"), F.lit(12), F.lit(28)
    )
    week_exists = ~text.contains("W53") | (F.weekofyear(december_28) == 53)
    # Fast path: nearly all values use the hire time format, which is cheaper to match.
    return (
        F.when(text.rlike(_HIRE_TIME_PATTERN), True)
        .when(well_formed, week_exists)
        .otherwise(False)
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


def _parse_local_date(text: Column) -> Column:
    return F.substring(text, 1, 10).try_cast("date")


def _local_epoch_seconds(text: Column) -> Column:
    days = F.unix_date(_parse_local_date(text)).cast("bigint")
    hhmm_seconds = (
        _parse_two_digits(text, 12) * SECONDS_PER_HOUR
        + _parse_two_digits(text, 15) * 60
    )
    seconds = F.when(
        F.substring(text, 17, 1) == ":", _parse_two_digits(text, 18)
    ).otherwise(0)
    return days * SECONDS_PER_DAY + F.when(
        F.octet_length(text) > 10, hhmm_seconds + seconds
    ).otherwise(0)


def _offset_seconds(text: Column) -> Column:
    seconds = (
        _parse_two_digits(text, -5) * SECONDS_PER_HOUR
        + _parse_two_digits(text, -2) * 60
    )
    sign = F.substring(text, -6, 1)
    no_offset = text.endswith("Z") | (F.octet_length(text) == 10)
    return (
        F.when(no_offset, 0)
        .when(sign == "+", seconds)
        .when(sign == "-", -seconds)
        .otherwise(0)
    )


def _to_utc_timestamp(text: Column) -> Column:
    return F.timestamp_seconds(_local_epoch_seconds(text) - _offset_seconds(text))


@column_rule
def hire_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM[:SS[.f]][Z|(+|-)HH:MM]]`` as a timestamp, or return null.

    The offset is applied and defaults to UTC. Fractional seconds are truncated.
    """
    return F.when(text.rlike(_HIRE_TIME_PATTERN), _to_utc_timestamp(text))


@column_rule
def wall_time(text: Column) -> Column:
    """Parse the hire time ignoring its offset, treating the local wall-clock time as UTC."""
    return F.when(
        text.rlike(_HIRE_TIME_PATTERN), F.timestamp_seconds(_local_epoch_seconds(text))
    )


@column_rule
def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


@column_rule
def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


@column_rule
def utc_text(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC as ``YYYY-MM-DD HH:MM:SS``."""
    since_epoch = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(timestamp)
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.replace(timestamp_ntz.cast("string"), F.lit("+"))


@column_rule
def utc_month(timestamp: Column) -> Column:
    """Format the UTC month of ``timestamp`` as ``YYYY-MM``."""
    return F.replace(
        F.substring_index(utc_date(timestamp).cast("string"), "-", 2), F.lit("+")
    )


@column_rule
def hire_day(text: Column) -> Column:
    """Return the UTC date of the hire time."""
    day = F.when(text.endswith("Z"), _parse_local_date(text)).otherwise(
        utc_date(_to_utc_timestamp(text))
    )
    return F.when(text.rlike(_HIRE_TIME_PATTERN), day)


@column_rule
def wall_day(text: Column) -> Column:
    """Return the local date, or null if ``text`` is not in the hire time format."""
    return F.when(text.rlike(_HIRE_TIME_PATTERN), _parse_local_date(text))
