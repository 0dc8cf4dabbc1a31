"""Streaming jobs that ingest delivered flight files and compute flight pairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airside.operators.ingest import (
    REJECTED_SCHEMA,
    classify_lines,
    select_flights,
    select_rejects,
    resolve_headers,
)
from airside.operators.preparation import prepare
from airside.schema import FLIGHT_TYPES, TEXT, build_schema
from airside.sources.datasets import create_empty_dataframe
from airside.sources.deliveries import restore_files, stream_lines
from airside.sources.scratch import cached
from airside.sources.stored_table import StoredTable
from airside.stores.pairs import SavedPairs
from airside.streaming.job import StreamJob


class PreparedFiles(StreamJob):
    """Parses a stream of raw lines into prepared flights and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        empty_df = create_empty_dataframe(
            spark, build_schema(file_name=TEXT, **FLIGHT_TYPES)
        )
        self.flights = StoredTable(spark, f"{path}/flights", prepare(empty_df).schema)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", REJECTED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(classify_lines(batch_df)) as lines:
            self.flights.append(prepare(select_flights(lines)), batch_name)
            self.quarantine.append(select_rejects(resolve_headers(lines)), batch_name)

    def backfill(self, archived_lines: DataFrame) -> None:
        """Restore the original files from archived lines and replay them through the job."""
        self._work_off(
            partial(restore_files, archived_lines), partial(stream_lines, self.spark)
        )

    def read(self) -> DataFrame:
        return self.flights.read()

    def quarantined(self) -> DataFrame:
        """Return all quarantined lines with their source file and rejection reason."""
        return self.quarantine.read()


class LivePairs(StreamJob):
    """Appends each flight pair as soon as both of its flights have been ingested."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.saved = SavedPairs(spark, path)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.saved.extend(batch_df, batch_name)

    def read(self) -> DataFrame:
        return self.saved.read()
