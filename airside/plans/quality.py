"""Data quality jobs for flight records."""

from pyspark.sql import DataFrame, SparkSession

from airside import workflows
from airside.operators import lookups, punctuality, quality, recovery, suppliers
from airside.operators.ingest import parse_flights
from airside.sources.datasets import load, load_lookups
from airside.sources.scratch import new_scratch_path


def validate_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the flights into a clean and a quarantine table and count violations by rule."""
    out_dir = out_dir or new_scratch_path(spark, "validated")
    return workflows.validate(load(spark, data_dir, "flights"), out_dir)


def dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per flight, with counts of its source records and versions."""
    return quality.dedupe_flights(load(spark, data_dir, "flights"))


def clean_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish amended, validated and deduplicated flights with repaired tail numbers."""
    flights = load(spark, data_dir, "flights")
    changes = load(spark, data_dir, "flight_amendments")
    return workflows.publish_clean(
        flights, changes, out_dir or new_scratch_path(spark, "clean")
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes missing from the lookup tables and lookup entries that no flight uses."""
    return lookups.compute_lookup_coverage(
        load(spark, data_dir, "flights"), load_lookups(spark, data_dir)
    )


def late_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the naive late flag is wrong for each airline."""
    return punctuality.audit_late_flag(load(spark, data_dir, "flights"))


def tail_number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt tail numbers to their corrected values."""
    return suppliers.tail_number_repairs(load(spark, data_dir, "flights"))


def missing_tail_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing tail numbers from gaps in each aircraft's daily itinerary."""
    return recovery.missing_tail_numbers(load(spark, data_dir, "flights"))


def clock_time_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct missing or invalid actual times from the taxi times."""
    return recovery.find_clock_time_repairs(load(spark, data_dir, "flights"))


def airport_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's UTC offset from the schedule, to fill in and validate the lookup."""
    flights = load(spark, data_dir, "flights")
    airports = load(spark, data_dir, "airport_codes")
    return recovery.infer_airport_time_zones(flights, airports)


def carrier_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each airline's carrier code history and identify shared codes."""
    return suppliers.carrier_code_history(load(spark, data_dir, "flights"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each delivered file's delays and cancellations against historical data."""
    delivered = parse_flights(load(spark, data_dir, "flight_lines"))
    return suppliers.delivery_drift(delivered, load(spark, data_dir, "flights"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency and duplicate deliveries per airline."""
    return suppliers.compute_feed_health(load(spark, data_dir, "flight_feed"))
