"""Clock times in hhmm format: 905 is 09:05, 0 is the start of the day and 2400 is the end."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import pmod, when

from airside.functions.arithmetic import quotient
from airside.functions.columns import as_column

MINUTES_PER_DAY = 1440

# Clock times have no date. A time up to this many minutes before another is treated as earlier;
# anything further back is assumed to be on the next day.
MAX_MINUTES_EARLY = 180


def fractional_hours(hhmm: Column | str, strict_boundary: bool = True) -> Column:
    """Convert hhmm to fractional hours as a 32-bit float, without validation: 930 gives 9.5.

    The published figures treat every value up to and including 100 as minutes, so 01:00 gives
    1.6666666. ``strict_boundary=False`` converts it to 1.0 and affects no other value.
    """
    time_col = as_column(hhmm)
    has_hour = time_col > 100 if strict_boundary else time_col >= 100
    hour = when(has_hour, quotient(time_col, 100)).otherwise(0)
    minutes = when(has_hour, time_col % 100).otherwise(time_col)
    # Spark divides in double precision. Cast each term before adding to get the 32-bit result.
    return hour.cast("float") + (minutes.cast("float") / 60).cast("float")


def is_clock_time(hhmm: Column | str) -> Column:
    """Return whether the value is a valid hhmm time, or null for null input."""
    time_col = as_column(hhmm)
    return time_col.between(0, 2400) & (time_col % 100 < 60)


def are_clock_times(*columns: str) -> Column:
    """Return whether all columns hold valid hhmm times.

    Filter on this instead of null-checking a derived value: this predicate is pushed down to the
    scan, whereas the optimizer would inline the whole derived expression into the filter.
    """
    return reduce(and_, map(is_clock_time, columns))


def minute_of_day(hhmm: Column | str) -> Column:
    """Return minutes since midnight (0 to 1440), or null for an invalid time."""
    time_col = as_column(hhmm)
    return when(
        is_clock_time(time_col),
        quotient(time_col, 100).cast("int") * 60 + time_col % 100,
    )


def minutes_to_hhmm(minutes: Column) -> Column:
    """Convert minutes since midnight to hhmm (0 to 2359), wrapping at day boundaries."""
    wrapped_minutes = pmod(minutes, MINUTES_PER_DAY)
    return (quotient(wrapped_minutes, 60) * 100 + wrapped_minutes % 60).cast("int")


def hour_of_day(hhmm: Column | str) -> Column:
    """Return the hour (0 to 23, with 2400 as hour 0), or null for an invalid time."""
    return when(is_clock_time(hhmm), quotient(hhmm, 100).cast("int") % 24)


def minutes_after(hhmm: Column | str, base: Column | str) -> Column:
    """Return the minutes from ``base`` to ``hhmm`` (-180 to 1259), handling midnight rollover."""
    shifted = minute_of_day(hhmm) - minute_of_day(base) + MAX_MINUTES_EARLY
    return pmod(shifted, MINUTES_PER_DAY) - MAX_MINUTES_EARLY
