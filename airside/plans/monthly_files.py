"""Jobs that process the monthly CSV files.

A dataset stores the files in ``flight_lines``, one row per line. These jobs restore the files
they need and then process them like any other delivery directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.operators import inference, ingest
from airside.operators.lookups import LABEL_LOOKUPS
from airside.operators.preparation import prepare, with_hours
from airside.operators.punctuality import count_by_airline
from airside.sources.csv_tables import write_lookup
from airside.sources.datasets import load
from airside.sources.deliveries import read_lines, restore_files
from airside.sources.scratch import new_scratch_path
from airside.workflows import (
    audit_lines,
    describe_delivery,
    label_from_files,
    label_weekdays,
    pair_files,
    union_files,
)

APRIL = "2024-04"
TIME_COLUMNS = [
    "crs_dep_time",
    "dep_time",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
]


def restore_delivery(spark: SparkSession, data_dir: str, month: str = "") -> str:
    """Restore the CSV files for one or all months to a scratch directory and return its path."""
    delivery_dir = new_scratch_path(spark, "delivery")
    lines = load(spark, data_dir, "flight_lines")
    restore_files(lines.filter(col("file_name").startswith(month)), delivery_dir)
    return delivery_dir


def _read_delivery_lines(
    spark: SparkSession, data_dir: str, month: str = ""
) -> DataFrame:
    return read_lines(spark, restore_delivery(spark, data_dir, month), month)


def _write_lookup_file(spark: SparkSession, data_dir: str, column: str) -> str:
    table, _ = LABEL_LOOKUPS[column]
    lookup_dir = new_scratch_path(spark, table)
    write_lookup(load(spark, data_dir, table), lookup_dir)
    return lookup_dir


def monthly_files_to_flight_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the monthly files, prepare and pair their flights, and write the pairs to CSV."""
    out_dir = out_dir or new_scratch_path(spark, "pairs")
    return pair_files(spark, restore_delivery(spark, data_dir), out_dir).pairs


def monthly_files_to_weekday_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pairs, register the prepared flights as a SQL view, and add weekday names."""
    out_dir = out_dir or new_scratch_path(spark, "pairs")
    paired = pair_files(spark, restore_delivery(spark, data_dir), out_dir)
    return label_weekdays(
        paired.prepared, _write_lookup_file(spark, data_dir, "day_of_week")
    )


def monthly_files_to_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the delivered flights with weekday, month and quarter names from the lookup files."""
    flights = ingest.parse_flights(_read_delivery_lines(spark, data_dir)).drop(
        "file_name"
    )
    code_cols = ["day_of_week", "month", "quarter"]
    return label_from_files(
        flights,
        {column: _write_lookup_file(spark, data_dir, column) for column in code_cols},
    )


def union_monthly_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files with and without headers into one typed table with a source file column."""
    out_dir = out_dir or new_scratch_path(spark, "lines")
    return ingest.load_lines(_read_delivery_lines(spark, data_dir), out_dir).flights


def april_file_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, month: str = APRIL
) -> DataFrame:
    """Prepare the flights in one month's delivery, quarantining malformed lines."""
    out_dir = out_dir or new_scratch_path(spark, "lines")
    loaded = ingest.load_lines(_read_delivery_lines(spark, data_dir, month), out_dir)
    return prepare(loaded.flights.drop("file_name"))


def april_departure_hours(
    spark: SparkSession, data_dir: str, month: str = APRIL
) -> DataFrame:
    """Return the scheduled departure times in one month's files, as HHMM and in hours."""
    flights = ingest.parse_flights(_read_delivery_lines(spark, data_dir, month))
    return with_hours(flights.select("crs_dep_time"), "crs_dep_time")


def april_airline_counts(
    spark: SparkSession, data_dir: str, month: str = APRIL
) -> DataFrame:
    """Count flights per airline in one month's files."""
    return count_by_airline(
        ingest.parse_flights(_read_delivery_lines(spark, data_dir, month))
    )


def time_columns_preview(
    spark: SparkSession, data_dir: str, month: str = APRIL
) -> DataFrame:
    """Return the time columns of five arbitrary flights from one month's files."""
    return (
        ingest.parse_flights(_read_delivery_lines(spark, data_dir, month))
        .select(TIME_COLUMNS)
        .limit(5)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their location and reason, and reconcile line counts."""
    out_dir = out_dir or new_scratch_path(spark, "audit")
    return audit_lines(load(spark, data_dir, "flight_lines"), out_dir).quarantine


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema and report it alongside the merged schema of all files."""
    return inference.infer_file_schemas(load(spark, data_dir, "flight_lines"))


def unite_inferred_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the files with inferred types into the united_files view and describe each column."""
    return union_files(spark, restore_delivery(spark, data_dir)).columns


def describe_delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each derived column, per delivery month and overall."""
    return describe_delivery(_read_delivery_lines(spark, data_dir))
