"""UTC date parts and durations.

All calculations use epoch time, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(micros: Column, period_micros: int) -> Column:
    """Floor-divide using integer arithmetic, since doubles can lose microsecond precision."""
    divisor = lit(period_micros)
    return call_function("div", micros - pmod(micros, divisor), divisor)


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of `timestamp` as YYYY-MM."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def after(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp` as elapsed time, unaffected by DST transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return micros_between(start, end) / SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in signed, fractional minutes."""
    return micros_between(start, end) / MINUTE
