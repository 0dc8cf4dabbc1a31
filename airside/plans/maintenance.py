"""Jobs that incrementally update stored tables.

Rerunning a job with the same ``out_dir`` resumes interrupted work and processes any new files
or amendments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.operators.amendments import build_flight_versions
from airside.plans.monthly_files import restore_delivery
from airside.sources.batches import BATCH_COLUMN, assign_batches_by_hash, fingerprint
from airside.sources.datasets import load, save
from airside.sources.scratch import new_scratch_path
from airside.stores.amended import AmendedFlights, DailyLateness
from airside.stores.history import FlightHistory
from airside.stores.pairs import SavedPairs


def append_monthly_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append delivered files to the history and count rows by month and source."""
    history = FlightHistory(spark, out_dir or new_scratch_path(spark, "history"))
    history.start_with(load(spark, data_dir, "flights"))
    history.load(restore_delivery(spark, data_dir))
    return history.summary()


def extend_flight_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append pairs involving newly delivered flights to the store and return the new pairs."""
    pair_store = SavedPairs(spark, out_dir or new_scratch_path(spark, "saved-pairs"))
    pair_store.extend(load(spark, data_dir, "flights"), "history")
    return pair_store.extend_from_files(restore_delivery(spark, data_dir))


def merge_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the flights, merge corrections and deletes in batches, and return the table."""
    table = AmendedFlights(spark, out_dir or new_scratch_path(spark, "amended"))
    table.start_with(load(spark, data_dir, "flights"))
    amendments = assign_batches_by_hash(
        load(spark, data_dir, "flight_amendments"), ["amendment_id"], batches
    )
    input_fingerprint = fingerprint(amendments, "amendment_id")
    for batch_no in range(batches):
        table.apply(
            amendments.filter(col(BATCH_COLUMN) == batch_no),
            f"{input_fingerprint}-{batch_no}-of-{batches}",
        )
    if table.needs_compacting():
        table.compact()
    return table.read()


def flight_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every flight version with its validity interval (SCD Type 2) to a new directory."""
    flights = load(spark, data_dir, "flights")
    changes = load(spark, data_dir, "flight_amendments")
    return save(
        build_flight_versions(flights, changes),
        out_dir or new_scratch_path(spark, "versions"),
    )


def restate_daily_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored daily aggregates after amendments and return the changed rows."""
    flights = load(spark, data_dir, "flights")
    daily_lateness = DailyLateness(
        spark, out_dir or new_scratch_path(spark, "daily-lateness")
    )
    daily_lateness.publish(flights)
    amendments = load(spark, data_dir, "flight_amendments")
    return daily_lateness.restate(
        flights, amendments, fingerprint(amendments, "amendment_id")
    )
