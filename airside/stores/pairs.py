"""Persisted flight pairs, updated incrementally as flight records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airside.operators.ingest import parse_flights
from airside.operators.pairs import (
    PAIR_KEY,
    PAIR_TYPES,
    PAIRABLE_SCHEMA,
    compute_incremental_pairs,
    select_pairable_flights,
)
from airside.operators.preparation import with_hours
from airside.schema import INT, LONG, SCHEDULED_TIMES, TEXT, build_schema
from airside.sources.bucketed_table import BucketedTable
from airside.sources.deliveries import list_files, read_files
from airside.sources.stored_table import StoredTable


class SavedPairs:
    """An append-only store of the pairs among all flights ingested so far.

    Any flight may pair with any later one, so state can never be evicted. However, pairing depends
    only on a flight's schedule, which repeats weekly. History is therefore stored as flight counts
    per schedule, bucketed by the pair key. It grows with the number of distinct schedules rather
    than with time, and is never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = build_schema(day_of_week=INT, **PAIR_TYPES, flights=LONG)
        self.schedules = BucketedTable(spark, f"{path}/schedules", schema, PAIR_KEY)
        self.pairs = StoredTable(
            spark, f"{path}/pairs", build_schema(**PAIR_TYPES, new_side=TEXT)
        )
        if self.pairs.inputs() and not self.schedules.inputs():
            raise ValueError(
                f"{path} holds pairs without their schedules; pair into a new folder"
            )

    def extend(self, flights: DataFrame, *inputs: str) -> DataFrame:
        """Ingest a batch of flights from the named inputs and return the pairs it produced."""
        self._pair_latest_batch()
        self.schedules.compact(_sum_flight_counts)
        schedules = select_pairable_flights(
            with_hours(flights, *SCHEDULED_TIMES)
        ).withColumn("flights", lit(1))
        self.schedules.append(_sum_flight_counts(schedules), *inputs)
        self._pair_latest_batch()
        return self.pairs.read_inputs(inputs)

    def extend_from_files(self, input_dir: str) -> DataFrame:
        """Ingest the directory's new CSV files and return the pairs produced by all of its files."""
        files = {
            f"file:{name}": path
            for name, path in list_files(self.spark, input_dir).items()
        }
        new_inputs = sorted(files.keys() - self.schedules.inputs())
        if new_inputs:
            self.extend(
                parse_flights(read_files(self.spark, map(files.get, new_inputs))),
                *new_inputs,
            )
        else:
            self._pair_latest_batch()
        return self.pairs.read_inputs(files)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("new_side")

    def _pair_latest_batch(self) -> None:
        """Pair a committed but unpaired batch with itself and with all earlier batches.

        This also runs before a new batch is committed, in case a run failed between the two steps.
        """
        if pending := sorted(self.schedules.inputs() - self.pairs.inputs()):
            history = self.schedules.read_inputs(pending, others=True)
            self.pairs.append(
                compute_incremental_pairs(history, self.schedules.read_inputs(pending)),
                *pending,
            )


def _sum_flight_counts(schedules: DataFrame) -> DataFrame:
    return schedules.groupBy(PAIRABLE_SCHEMA.names).agg(
        F.sum("flights").alias("flights")
    )
