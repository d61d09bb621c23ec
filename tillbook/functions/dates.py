"""Date parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Point-of-sale date formats, each mapped to (full-match regex, ISO date replacement).
POS_DATE_FORMATS = {
    "yyyy-MM-dd": (rf"\A({_ISO_DATE})\z", "$1"),
    "yyyy-MM-dd HH:mm:ss": (rf"\A({_ISO_DATE}) {_TIME}\z", "$1"),
    "dd/MM/yyyy": (rf"\A([0-9]{{2}})/([0-9]{{2}})/({_YEAR})\z", "$3-$2-$1"),
    "yyyyMMdd": (rf"\A({_YEAR})([0-9]{{2}})([0-9]{{2}})\z", "$1-$2-$3"),
}

_SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid.

    A bare cast would also accept ``2026``, ``2026-1-5`` and trailing characters.
    """
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_pos_date(text: Column, date_format: str) -> Column:
    """Parse a date in the given ``POS_DATE_FORMATS`` format, returning null if invalid."""
    pattern, replacement = POS_DATE_FORMATS[date_format]
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, replacement).try_cast("date"),
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def first_whole_day(instant: Column | str) -> Column:
    """Return the first UTC day that starts at or after a timestamp."""
    return F.date_add(utc_day(F.timestamp_micros(F.unix_micros(instant) - 1)), 1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_partition_key(day: Column | str) -> Column:
    """Return the yyyyMM partition key used by stored tables, or 0 for a null date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def month_day_label(day: Column) -> Column:
    """Format a date as MM-dd for a chart axis."""
    return F.substring(day.cast("string"), -5, 5)
