"""Time-of-day and date arithmetic. All times are wall-clock and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    lpad,
    sequence,
    substring_index,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
)

from ringtally.functions.numbers import integer_divide

HOUR = 3_600
DAY = 86_400

_CLOCK_TIME = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_clock_time(text: Column) -> Column:
    """Return whether the string is exactly H:M:S, with one or two digits per field and at most 23:59:59."""
    return text.rlike(_CLOCK_TIME)


def parse_clock_time(text: Column) -> Column:
    """Parse an H:M:S string into seconds since midnight, returning null for invalid input."""
    hours = substring_index(text, ":", 1).cast("int")
    minutes = substring_index(substring_index(text, ":", 2), ":", -1).cast("int")
    seconds = substring_index(text, ":", -1).cast("int")
    return when(is_clock_time(text), hours * HOUR + minutes * 60 + seconds)


def hour_of(second: Column) -> Column:
    """Return the hour (0 to 23) of a time given in seconds since midnight."""
    return integer_divide(second, HOUR).cast("int")


def format_clock_12h(second: Column) -> Column:
    """Format seconds since midnight as a 12-hour time such as '09:05 AM'; midnight is '12:00 AM'."""
    hours = lpad(((hour_of(second) + 11) % 12 + 1).cast("string"), 2, "0")
    minutes = lpad(integer_divide(second % HOUR, 60).cast("string"), 2, "0")
    return concat(
        hours, lit(":"), minutes, when(second < DAY // 2, " AM").otherwise(" PM")
    )


def format_clock_24h(second: Column) -> Column:
    """Format seconds since midnight as HH:MM:SS."""
    hours, minutes, seconds = (
        lpad(part.cast("string"), 2, "0")
        for part in (hour_of(second), integer_divide(second % HOUR, 60), second % 60)
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def to_epoch_seconds(day: Column, second: Column) -> Column:
    """Convert a date and a time of day to wall-clock epoch seconds, which are cheap to sort and subtract."""
    return unix_date(day).cast("long") * DAY + second


def to_timestamp_ntz(epoch_seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a TIMESTAMP_NTZ."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '1' SECOND") * epoch_seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` (both TIMESTAMP_NTZ), rounded down."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def weekday_of(day: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return weekday(day) + 1


def month_start(day: Column) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(
        transform(
            sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
        )
    )
