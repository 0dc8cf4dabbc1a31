"""Reports on airports and the route network."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import airports, durations, estimates, network
from airside.operators.aircraft import turnarounds
from airside.sources.datasets import load, save
from airside.sources.scratch import new_scratch_path


def taxi_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of taxi-out and taxi-in time per airport."""
    return durations.compute_taxi_percentiles(load(spark, data_dir, "flights"))


def departure_queue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi-out time by the number of aircraft already taxiing at the airport."""
    return airports.compute_taxi_out_by_queue_length(load(spark, data_dir, "flights"))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per airport and day."""
    return airports.find_peak_hours(load(spark, data_dir, "flights"))


def airport_stand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft scheduled to park at each airport, overnight and at the daily peak."""
    return airports.compute_stand_demand(turnarounds(load(spark, data_dir, "flights")))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airline and airport."""
    return airports.count_connections(load(spark, data_dir, "flights"))


def next_flight_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next flight operated on each cancelled flight's route, with the wait time."""
    return airports.find_replacement_flights(load(spark, data_dir, "flights"))


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per airport and month, and estimate distinct aircraft counts from them."""
    sketches = estimates.build_aircraft_sketches(load(spark, data_dir, "flights"))
    return estimates.estimate_distinct_aircraft(
        save(sketches, out_dir or new_scratch_path(spark, "sketches"))
    )


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all flights."""
    return estimates.find_busy_routes(load(spark, data_dir, "flights"))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of operated flights."""
    return network.airport_rank(load(spark, data_dir, "flights"))


def route_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the routes each airline opened, resumed, kept or dropped from month to month."""
    return network.detect_route_changes(load(spark, data_dir, "flights"))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths, in legs, between the airports in each airline's network."""
    return network.fewest_legs(load(spark, data_dir, "flights"))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival at each airport from the busiest airport, per day."""
    return network.compute_earliest_arrivals(load(spark, data_dir, "flights"))
