"""Derived time and lateness columns for each flight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    grouping,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
    when,
)

from airside.functions.clock import MINUTES_PER_DAY, fractional_hours, minute_of_day
from airside.functions.dates import flight_date, midnight_epoch_minute, utc_timestamp
from airside.functions.lateness import arrival_delay, departure_delay
from airside.operators.lookups import with_utc_offsets
from airside.schema import FLIGHT_KEY

HHMM_COLUMNS = ["crs_dep_time", "dep_time", "crs_arr_time", "arr_time"]
DERIVED_COLUMNS = [
    *(f"{name}_f" for name in HHMM_COLUMNS),
    "crs_total_time",
    "actual_total_time",
    "late",
    "longer_tt",
]


def with_hours(
    flights: DataFrame, *columns: str, strict_boundary: bool = True
) -> DataFrame:
    """Add a ``<column>_f`` column in fractional hours for each given hhmm column."""
    return flights.withColumns(
        {f"{name}_f": fractional_hours(name, strict_boundary) for name in columns}
    )


def prepare(flights: DataFrame, strict_boundary: bool = True) -> DataFrame:
    """Add four fractional-hour columns, scheduled and actual durations, and two naive lateness flags.

    ``late`` is 1 if the flight arrived after its scheduled time and ``longer_tt`` is 1 if it took
    longer than scheduled. Otherwise they are 0, or null if a time is missing. Midnight rollover and
    time zones are not handled, so an overnight flight has a negative duration. See
    ``fractional_hours`` for ``strict_boundary``.
    """
    durations = {
        "crs_total_time": col("crs_arr_time_f") - col("crs_dep_time_f"),
        "actual_total_time": col("arr_time_f") - col("dep_time_f"),
    }
    flags = {
        "late": (col("arr_time_f") > col("crs_arr_time_f")).cast("int"),
        "longer_tt": (col("actual_total_time") > col("crs_total_time")).cast("int"),
    }
    flights_with_hours = with_hours(
        flights, *HHMM_COLUMNS, strict_boundary=strict_boundary
    )
    return flights_with_hours.withColumns(durations).withColumns(flags)


def describe(df: DataFrame, columns: list[str], by: str | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max in a single pass.

    Returns one row per numeric column. If ``by`` names a string column, statistics are computed for
    each of its values, plus an 'all' group covering every row.
    """
    summaries = []
    for name in columns:
        value = col(name).cast("double")
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                avg(value).alias("mean_value"),
                stddev_samp(value).alias("stddev_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    summary_array = array(*summaries).alias("summaries")
    if by is None:
        return df.agg(summary_array).select(inline("summaries"))
    group_label = when(grouping(by) == 0, col(by)).otherwise("all").alias("scope")
    group_stats = df.rollup(by).agg(summary_array, group_label)
    return group_stats.select(col("scope").alias(by), inline("summaries"))


def compute_delay_minutes(flights: DataFrame) -> DataFrame:
    """Compute each flight's delays in minutes and both lateness flags, handling midnight rollover."""
    delays = flights.select(
        *FLIGHT_KEY,
        departure_delay().alias("dep_delay"),
        arrival_delay().alias("arr_delay"),
    )
    return delays.withColumns(
        {
            "arrived_late": (col("arr_delay") > 0).cast("int"),
            "took_longer": (col("arr_delay") > col("dep_delay")).cast("int"),
        }
    )


def with_utc_schedule(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``starts`` and ``ends``, the scheduled departure and arrival in UTC epoch minutes.

    ``ends`` is the first occurrence of the scheduled local arrival time at or after departure.
    Each column is null if a date, time or UTC offset it depends on is missing or invalid.
    """
    departure_utc = (
        midnight_epoch_minute(flight_date())
        + minute_of_day("crs_dep_time")
        - col("origin_offset")
    )
    arrival_time_of_day_utc = minute_of_day("crs_arr_time") - col("dest_offset")
    duration = pmod(arrival_time_of_day_utc - col("starts"), MINUTES_PER_DAY)
    return (
        with_utc_offsets(flights, airports)
        .withColumn("starts", departure_utc)
        .withColumn("ends", col("starts") + duration)
    )


def build_utc_timeline(
    flights: DataFrame, airports: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each flight's key, ``extra_columns``, UTC gate timestamps and elapsed minutes."""
    actual_departure = col("starts") + departure_delay()
    actual_arrival = col("ends") + arrival_delay()
    return with_utc_schedule(flights, airports).select(
        *FLIGHT_KEY,
        *extra_columns,
        utc_timestamp("starts").alias("sched_dep"),
        utc_timestamp("ends").alias("sched_arr"),
        utc_timestamp(actual_departure).alias("actual_dep"),
        utc_timestamp(actual_arrival).alias("actual_arr"),
        (col("ends") - col("starts")).cast("int").alias("sched_minutes"),
        (actual_arrival - actual_departure).cast("int").alias("actual_minutes"),
    )
