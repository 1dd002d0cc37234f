"""Date and time helpers that are independent of the session time zone.

Capture times are wall-clock timestamps without a time zone. Spark's formatting and difference functions
convert such values through the session time zone, where daylight saving can shift them, so these
helpers use plain arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTHS = "January February March April May June July August September October November December".split()


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def wall_seconds(moment: Column) -> Column:
    """Convert a wall-clock timestamp to seconds since 1970-01-01 00:00:00."""
    return (moment - _epoch()).cast("long")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert seconds to a wall-clock timestamp; the inverse of :func:`wall_seconds`."""
    return _epoch() + F.make_dt_interval(secs=seconds)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock minutes from ``start`` to ``end``."""
    return F.floor((end - start).cast("long") / 60)


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to a wall-clock timestamp in ``time_zone``, truncated to the second."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), from_wall_seconds(F.unix_seconds(instant))
    )


def local_date(moment: Column) -> Column:
    """Return the date of a wall-clock timestamp."""
    return moment.cast("date")


def local_time_of_day(moment: Column) -> Column:
    """Format a wall-clock timestamp as ``HH:mm:ss``."""
    return F.substring(F.substring_index(moment.cast("string"), " ", -1), 1, 8)


def utc_hour(instant: Column) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return local_date(from_wall_seconds(F.unix_seconds(instant)))


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or wall-clock timestamp."""
    return F.trunc(local_date(moment), "month")


def month_number(day: Column) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def weekday_name(day: Column) -> Column:
    """Return the full English name of a date's weekday."""
    return F.lit(WEEKDAYS)[F.weekday(day)]


def month_name(day: Column) -> Column:
    """Return the full English name of a date's month."""
    return F.lit(MONTHS)[F.month(day) - 1]


def format_stamp(moment: Column) -> Column:
    """Format a wall-clock timestamp as ``YYYY-MM-DD_HH-MM``, the format used to name stored snapshots."""
    return F.translate(F.substring(moment.cast("string"), 1, 16), " :", "_-")


def format_instant(instant: Column, time_zone: str) -> Column:
    """An instant as clocks in ``zone`` showed it, with their offset: ``2024-09-21 10:09:41+03:00``."""
    offset_minutes = (
        (wall_seconds(to_local_time(instant, time_zone)) - F.unix_seconds(instant)) / 60
    ).cast("int")
    local_time = from_wall_seconds(
        F.unix_micros(instant).cast("decimal(19, 0)") / 1_000_000 + offset_minutes * 60
    )
    offset_hours = (F.abs(offset_minutes) / 60).cast("int")
    offset = F.format_string(
        "%s%02d:%02d",
        F.when(offset_minutes < 0, "-").otherwise("+"),
        offset_hours,
        F.abs(offset_minutes) % 60,
    )
    return F.concat(local_time.cast("string"), offset)
