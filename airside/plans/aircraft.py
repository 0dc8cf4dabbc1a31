"""Reports that track individual aircraft."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import aircraft
from airside.sources.datasets import load


def through_flight_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intermediate stops of flights that continue under the same flight number."""
    return aircraft.find_through_stops(load(spark, data_dir, "flights"))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled ground time between each aircraft's consecutive legs."""
    return aircraft.turnarounds(load(spark, data_dir, "flights"))


def aircraft_daily_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports that each aircraft visited on each day, in order."""
    return aircraft.daily_itineraries(load(spark, data_dir, "flights"))


def aircraft_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft scheduled on overlapping flights, a sign of incorrect tail numbers."""
    flights = load(spark, data_dir, "flights")
    airports = load(spark, data_dir, "airport_codes")
    return aircraft.double_bookings(flights, airports)


def delay_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delay propagates to the aircraft's next departure, per airline."""
    return aircraft.delay_carry_over(load(spark, data_dir, "flights"))


def knock_on_delay_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights that started a delay chain, with their downstream delay."""
    return aircraft.find_delay_chain_roots(load(spark, data_dir, "flights"))


def aircraft_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of aircraft that are used interchangeably."""
    return aircraft.aircraft_pools(load(spark, data_dir, "flights"))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days, legs and hours flown per aircraft and month."""
    flights = load(spark, data_dir, "flights")
    airports = load(spark, data_dir, "airport_codes")
    return aircraft.compute_utilisation(flights, airports)
