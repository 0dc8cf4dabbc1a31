"""Jobs that prepare, label and pair the records in the flights table."""

from pyspark.sql import DataFrame, SparkSession

from airside.functions.clock import fractional_hours
from airside.operators import lookups, pairs, preparation
from airside.operators.estimates import sample_flights
from airside.operators.preparation import prepare
from airside.schema import FLIGHT_KEY
from airside.sources.csv_tables import write_csv
from airside.sources.datasets import load, load_lookups
from airside.sources.scratch import new_scratch_path
from airside.workflows import register_prepared_view


def flights_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hours, total times and lateness flags, and register the prepared_flights view."""
    return register_prepared_view(prepare(load(spark, data_dir, "flights")))


def hhmm_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduled departures to hours, as published and with the 01:00 boundary corrected."""
    return load(spark, data_dir, "flights").select(
        *FLIGHT_KEY,
        "crs_dep_time",
        fractional_hours("crs_dep_time").alias("published_hours"),
        fractional_hours("crs_dep_time", strict_boundary=False).alias(
            "corrected_hours"
        ),
    )


def describe_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each derived column."""
    prepared = prepare(load(spark, data_dir, "flights"))
    return preparation.describe(prepared, preparation.DERIVED_COLUMNS)


def flight_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's delay minutes, with lateness flags that handle midnight rollover."""
    return preparation.compute_delay_minutes(load(spark, data_dir, "flights"))


def flight_utc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's gate times to UTC timestamps and compute elapsed times."""
    flights = load(spark, data_dir, "flights")
    airports = load(spark, data_dir, "airport_codes")
    return preparation.build_utc_timeline(flights, airports)


def label_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with weekday, month, quarter, airline and airport names."""
    flights = load(spark, data_dir, "flights")
    return lookups.with_labels(
        flights, load_lookups(spark, data_dir), *lookups.LABEL_LOOKUPS
    )


def same_flight_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join arrivals to departures later in the day on weekday, aircraft and flight number."""
    return pairs.pair_flights(prepare(load(spark, data_dir, "flights")))


def flight_pairs_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary flight pairs."""
    return pairs.take_pairs(prepare(load(spark, data_dir, "flights")), 10)


def pairs_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all flight pairs to CSV with a header and read them back."""
    out_dir = out_dir or new_scratch_path(spark, "pairs")
    write_csv(same_flight_pairs(spark, data_dir), out_dir)
    return pairs.read_pairs(spark, out_dir)


def saved_pairs_gap_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the hours between arrival and paired departure per airline from the pairs CSV."""
    return pairs.summarise_pair_gaps(pairs_csv_roundtrip(spark, data_dir, out_dir))


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of flight pairs per airline without materialising them."""
    return pairs.estimate_pair_counts(prepare(load(spark, data_dir, "flights")))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% sample of flights, stratified by airline and lateness."""
    return sample_flights(load(spark, data_dir, "flights"))
