"""Date and time arithmetic on epoch seconds, always in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

HOURS_PER_DAY = DAY // HOUR
DAYS_PER_WEEK = WEEK // DAY
HOURS_PER_WEEK = WEEK // HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LENIENT_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?Z?\z"
)
_STRICT_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch_seconds(value: date | datetime) -> int:
    """Convert a date (at midnight) or datetime to epoch seconds, treating naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return int((value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp())


def epoch_to_date(seconds: int) -> date:
    """Convert epoch seconds to a date, clamped to Python's supported date range."""
    ordinal = date(1970, 1, 1).toordinal() + seconds // DAY
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal()))


def is_plausible_epoch(seconds: Column) -> Column:
    """Check that epoch seconds fall in 2000-2099, which rules out 0, -1 and millisecond values."""
    return seconds.between(
        epoch_seconds(date(2000, 1, 1)), epoch_seconds(date(2100, 1, 1)) - 1
    )


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing a time."""
    return F.floor(seconds / period_seconds)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Extract the hour of day (0-23) from epoch seconds."""
    return (F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def hour_start(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the hour."""
    return F.timestamp_seconds(period_index(seconds, HOUR) * HOUR)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday number (0 is Monday)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.fraction]]`` as a UTC timestamp.

    Accepts a ``T`` separator and a trailing ``Z``. Returns null for any other format and for
    invalid dates or times.
    """
    without_zone = F.substring_index(text, "Z", 1)
    suffix = F.when(
        F.length(without_zone) == len("yyyy-MM-dd HH:mm"), ":00Z"
    ).otherwise("Z")
    return F.when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        F.concat(without_zone, suffix).try_cast("timestamp_ltz"),
    )


def parse_timestamp_strict(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null for anything else."""
    return F.when(
        text.rlike(_STRICT_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )
