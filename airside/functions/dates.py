"""Flight date and timestamp expressions, all independent of the session time zone.

Times are computed as whole minutes since 1970-01-01 00:00 and converted to timestamps last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from airside.functions.clock import MINUTES_PER_DAY
from airside.functions.columns import as_column

UNKNOWN = "unknown"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _has_iso_shape(date_str: Column) -> Column:
    """Reject non-yyyy-MM-dd formats that Spark's cast accepts, such as "2024-3-7" or "2024-03-7 ".

    The cast itself validates the digits. A regex would cost several times as much as the scan.
    """
    return (
        (octet_length(date_str) == 10)
        & (date_str >= "0001")
        & (substring(date_str, 5, 1) == "-")
        & (substring(date_str, 8, 1) == "-")
        & substring(date_str, 10, 1).between("0", "9")
    )


def flight_date() -> Column:
    """Parse ``fl_date`` as a date, or null if it is not a valid yyyy-MM-dd date."""
    date_str = col("fl_date")
    return when(_has_iso_shape(date_str), date_str.try_cast("date"))


def with_flight_date(flights_df: DataFrame) -> DataFrame:
    """Add the parsed ``flight_date`` column and drop flights without a valid date."""
    return (
        flights_df.filter(_has_iso_shape(col("fl_date")))
        .withColumn("flight_date", col("fl_date").try_cast("date"))
        .filter(col("flight_date").isNotNull())
    )


def flight_month() -> Column:
    """Return the yyyy-MM part of ``fl_date``, or 'unknown' if the date is invalid."""
    return when(flight_date().isNotNull(), substring("fl_date", 1, 7)).otherwise(
        UNKNOWN
    )


def flight_day() -> Column:
    """Return ``fl_date`` unchanged, or 'unknown' if the date is invalid."""
    return when(flight_date().isNotNull(), col("fl_date")).otherwise(UNKNOWN)


def month_number(month: Column | str) -> Column:
    """Convert a yyyy-MM month to a sequential month index."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def midnight_epoch_minute(date: Column | str) -> Column:
    """Return the start of a date in epoch minutes."""
    return unix_date(date).cast("long") * MINUTES_PER_DAY


def epoch_day(epoch_minute: Column | str) -> Column:
    """Convert epoch minutes to whole days since 1970-01-01."""
    return floor(as_column(epoch_minute) / MINUTES_PER_DAY)


def local_timestamp(epoch_minute: Column | str) -> Column:
    """Convert local epoch minutes to a timestamp without time zone."""
    return timestamp_add(
        "MINUTE", epoch_minute, lit("1970-01-01").cast("timestamp_ntz")
    )


def local_minute(timestamp: Column | str) -> Column:
    """Convert a local timestamp to epoch minutes. Inverse of ``local_timestamp``."""
    since_epoch = as_column(timestamp) - lit("1970-01-01").cast("timestamp_ntz")
    return since_epoch.cast("interval minute").cast("long")


def utc_timestamp(epoch_minute: Column | str) -> Column:
    return timestamp_seconds(as_column(epoch_minute) * 60)


def utc_date(timestamp: Column | str) -> Column:
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))
