"""Column expressions for two measures of flight lateness.

The *naive* flags compare fractional hours and ignore midnight rollover: a flight due at 23:50
that arrives at 00:10 is not late. They are the published metric. The *delays* are in minutes,
handle midnight rollover and ignore invalid times. All are null if an input time is missing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from airside.functions.clock import fractional_hours, minute_of_day, minutes_after
from airside.functions.columns import as_column
from airside.functions.dates import midnight_epoch_minute

# Industry standard: a flight is delayed if it is at least this many minutes late.
DELAY_THRESHOLD = 15

DELAY_BANDS = ["on_time", "1_14", "15_59", "60_plus"]

# Taxi times above this many minutes are recording errors.
MAX_TAXI_MINUTES = 300


def is_late() -> Column:
    """Flag flights that arrived later than scheduled, ignoring midnight rollover."""
    return fractional_hours("arr_time") > fractional_hours("crs_arr_time")


def is_longer() -> Column:
    """Flag flights that exceeded their scheduled gate-to-gate time, ignoring midnight rollover."""
    return fractional_hours("arr_time") - fractional_hours(
        "dep_time"
    ) > fractional_hours("crs_arr_time") - fractional_hours("crs_dep_time")


def departure_delay() -> Column:
    return minutes_after("dep_time", "crs_dep_time")


def arrival_delay() -> Column:
    return minutes_after("arr_time", "crs_arr_time")


def delay_band(delay: Column | str) -> Column:
    """Bucket a delay in minutes into one of ``DELAY_BANDS``. Null input returns null."""
    minutes = as_column(delay)
    return (
        when(minutes <= 0, "on_time")
        .when(minutes < 15, "1_14")
        .when(minutes < 60, "15_59")
        .when(minutes >= 60, "60_plus")
    )


def scheduled_span() -> Column:
    """Return minutes between the scheduled local times; negative for short westbound flights."""
    return minutes_after("crs_arr_time", "crs_dep_time")


def scheduled_departure() -> Column:
    """Return the scheduled departure in origin-local epoch minutes. Requires ``flight_date``."""
    return midnight_epoch_minute("flight_date") + minute_of_day("crs_dep_time")


def has_plausible_taxi_out() -> Column:
    return (col("taxi_out") > 0) & (col("taxi_out") <= MAX_TAXI_MINUTES)


def lateness_counts(late_col: str = "late") -> list[Column]:
    """Return aggregates counting flights with a non-null late flag and flights flagged late."""
    return [
        count(late_col).alias("judged_count"),
        count_if(late_col).alias("late_count"),
    ]
