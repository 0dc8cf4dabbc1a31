"""Jobs that export flights to CSV and read them back as a downstream consumer would.

CSV does not distinguish empty strings from nulls, so empty strings are read back as null.
"""

from pyspark.sql import DataFrame, SparkSession

from airside.schema import FLIGHT_SCHEMA
from airside.sources.csv_tables import read_csv, write_csv
from airside.sources.datasets import load
from airside.sources.scratch import new_scratch_path


def export_with_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export flights with a header row and read them back with the declared schema."""
    return _round_trip_csv(load(spark, data_dir, "flights"), out_dir, header=True)


def export_without_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export flights without a header row and read them back by column position."""
    return _round_trip_csv(load(spark, data_dir, "flights"), out_dir, header=False)


def _round_trip_csv(flights: DataFrame, out_dir: str | None, header: bool) -> DataFrame:
    out_dir = out_dir or new_scratch_path(flights.sparkSession, "export")
    write_csv(flights, out_dir, header)
    return read_csv(
        flights.sparkSession, out_dir, FLIGHT_SCHEMA, header, line_breaks=True
    )
