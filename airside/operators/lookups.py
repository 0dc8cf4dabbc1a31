"""Join flights to lookup tables of ``code`` and ``description``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from airside.distributed.broadcast import broadcast_if_small

# Maps each coded flight column to its lookup table and the output column for the description.
LABEL_LOOKUPS = {
    "day_of_week": ("weekday_codes", "dow"),
    "month": ("month_codes", "month_name"),
    "quarter": ("quarter_codes", "quarter_name"),
    "airline_id": ("airline_codes", "airline_name"),
    "origin_airport_id": ("airport_codes", "origin_name"),
    "dest_airport_id": ("airport_codes", "dest_name"),
}


def join_lookup(
    df: DataFrame,
    join_key: str,
    lookup: DataFrame,
    output_col: str,
    value_col: str = "description",
) -> DataFrame:
    """Left join a lookup's ``value_col`` as ``output_col``. Null or unmatched codes get null."""
    entries = lookup.select(
        col("code").alias("_code"), col(value_col).alias(output_col)
    )
    joined = df.join(broadcast_if_small(entries), col(join_key) == col("_code"), "left")
    return joined.drop("_code")


def with_labels(
    df: DataFrame, lookups: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    """Add descriptions for the given coded columns, using the tables named in ``LABEL_LOOKUPS``."""
    for column in columns:
        table, output_col = LABEL_LOOKUPS[column]
        df = join_lookup(df, column, lookups[table], output_col)
    return df


def with_utc_offsets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_offset`` and ``dest_offset``: local time minus UTC, in minutes."""
    offsets = airports.select(
        "code", col("utc_offset_minutes").cast("long").alias("offset")
    )
    flights = join_lookup(
        flights, "origin_airport_id", offsets, "origin_offset", "offset"
    )
    return join_lookup(flights, "dest_airport_id", offsets, "dest_offset", "offset")


def compute_lookup_coverage(
    flights: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Count flights per coded column and code, and mark each code as matched, unlisted or unused.

    A null code is reported as missing.
    """
    flight_codes = flights.unpivot(
        [], list(LABEL_LOOKUPS), "column_name", "code"
    ).withColumn("used", lit(True))
    lookup_codes = [
        lookups[table].select(lit(column), "code", lit(False))
        for column, (table, _) in LABEL_LOOKUPS.items()
    ]
    flight_count = count_if("used")
    coverage = (
        when(col("code").isNull(), "missing")
        .when(flight_count == count("*"), "unlisted")
        .when(flight_count == 0, "unused")
        .otherwise("matched")
    )
    return (
        reduce(DataFrame.union, lookup_codes, flight_codes)
        .groupBy("column_name", "code")
        .agg(coverage.alias("coverage"), flight_count.alias("flight_count"))
    )
