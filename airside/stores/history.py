"""Flight history table with exactly-once ingestion of delivered files."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from airside.functions.dates import flight_month
from airside.operators.ingest import (
    REJECTED_SCHEMA,
    classify_lines,
    select_flights,
    select_rejects,
    resolve_headers,
)
from airside.schema import FLIGHT_TYPES, TEXT, build_schema
from airside.sources.deliveries import parse_delivery_month, list_files, read_files
from airside.sources.scratch import cached
from airside.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_FILE_PREFIX = "file:"


class FlightHistory:
    """Flights tagged with their ``source``, partitioned by flight month (not delivery month).

    File names are recorded in the same commit as their rows, so the list of loaded files is
    always consistent with the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = build_schema(**FLIGHT_TYPES, source=TEXT, flight_month=TEXT)
        self.flights = StoredTable(spark, f"{path}/flights", schema, "flight_month")
        self.rejected = StoredTable(spark, f"{path}/rejected", REJECTED_SCHEMA)

    def start_with(self, flights: DataFrame) -> None:
        """Seed the table with historical flights. Repeated calls are no-ops."""
        history = flights.withColumns(
            {"source": lit("history"), "flight_month": flight_month()}
        )
        self.flights.append(history, "history")

    def loaded_files(self) -> set[str]:
        """Return the names of the files committed to both the flights and rejected tables."""
        return _get_loaded_files(self.flights) & _get_loaded_files(self.rejected)

    def load(self, input_dir: str) -> dict[str, int]:
        """Ingest new files by delivery month and return each month's malformed line count."""
        loaded = self.loaded_files()
        files_by_month: dict[str, dict[str, str]] = {}
        for name, path in list_files(self.spark, input_dir).items():
            if name not in loaded:
                files_by_month.setdefault(parse_delivery_month(name), {})[name] = path
        return {
            month: self._load_month(month, files)
            for month, files in sorted(files_by_month.items())
        }

    def summary(self) -> DataFrame:
        """Count total and departed flights per flight month and source."""
        return (
            self.flights.read()
            .groupBy("flight_month", "source")
            .agg(
                count("*").alias("flight_count"), count("dep_time").alias("flown_count")
            )
        )

    def _load_month(self, month: str, files: dict[str, str]) -> int:
        with cached(classify_lines(read_files(self.spark, files.values()))) as lines:
            # Write the flights first so that a single scan populates the cache. Resolving headers
            # starts three concurrent scans, each of which would parse any uncached lines.
            extra_columns = {"source": col("file_name"), "flight_month": flight_month()}
            _append_missing_files(
                self.flights, select_flights(lines).withColumns(extra_columns), files
            )
            _append_missing_files(
                self.rejected, select_rejects(resolve_headers(lines)), files
            )
        rejected_lines = self.rejected.read_inputs(
            _FILE_PREFIX + name for name in files
        )
        malformed_count = rejected_lines.filter(col("file_name").isin(*files)).count()
        log.info(
            "%s: loaded %d files, set %d malformed lines aside",
            month,
            len(files),
            malformed_count,
        )
        return malformed_count


def _append_missing_files(
    table: StoredTable, df: DataFrame, files: Collection[str]
) -> None:
    """Append rows from files not yet in the table. An interrupted run may have loaded some."""
    loaded = _get_loaded_files(table).intersection(files)
    if missing := [_FILE_PREFIX + name for name in files if name not in loaded]:
        table.append(df.filter(~col("file_name").isin(loaded)), *missing)


def _get_loaded_files(table: StoredTable) -> set[str]:
    return {
        name.removeprefix(_FILE_PREFIX)
        for name in table.inputs()
        if name.startswith(_FILE_PREFIX)
    }
