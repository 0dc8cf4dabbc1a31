"""Metrics from sketches and other summaries whose size does not grow with the number of flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    xxhash64,
)

from airside.distributed.percentiles import histogram, histogram_size, percentiles
from airside.distributed.sampling import stratified_sample
from airside.functions.dates import with_flight_date
from airside.functions.lateness import arrival_delay, is_late
from airside.operators.durations import PERCENTILES
from airside.schema import ROUTE_KEY

# 2**13 registers: a sketch of at most about 4 kB, with a standard error of about 1.2%.
SKETCH_PRECISION = 13


def build_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Build a flight count and a HyperLogLog sketch of tail numbers per origin and month."""
    # Hash first, because the sketch would ignore an empty tail number.
    sketch = hll_sketch_agg(xxhash64("tail_num"), SKETCH_PRECISION)
    return (
        with_flight_date(flights.filter(col("tail_num").isNotNull()))
        .groupBy("origin_airport_id", substring("fl_date", 1, 7).alias("period"))
        .agg(count("*").alias("flight_count"), sketch.alias("sketch"))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per origin from sketches, by month and over 'all' months.

    Multiple sketches for the same airport and month, such as from separate loads, are merged.
    """
    periods = explode(array(col("period"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("origin_airport_id", "period")
        .agg(
            F.sum("flight_count").alias("flight_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
    )


def compute_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute arrival delay percentiles per airline and origin, and per airline (null origin).

    Delays have only 1440 possible values, so a histogram is smaller than a quantile sketch of
    useful accuracy, merges just as easily, and is exact.
    """
    keys = ["airline_id", "origin_airport_id"]
    counts = (
        histogram(flights, keys, arrival_delay())
        .withColumn("origin_airport_id", explode(array("origin_airport_id", lit(None))))
        .groupBy(*keys, "value")
        .agg(histogram_size().alias("frequency"))
    )
    flight_count = histogram_size().alias("flight_count")
    return percentiles(counts, keys, PERCENTILES, flight_count, bounded=True)


def find_busy_routes(flights: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all flights.

    Each task shuffles one partial count per route. That is no more data than a frequent-items
    sketch of this accuracy would shuffle, and the counts are exact.
    """
    route_counts = flights.groupBy(ROUTE_KEY).agg(count("*").alias("flight_estimate"))
    total = route_counts.agg(F.sum("flight_estimate")).scalar()
    return route_counts.filter(col("flight_estimate") * one_in >= total)


def sample_flights(flights: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by airline and status (late, on time or unknown)."""
    flagged = flights.withColumn("late", is_late().cast("int"))
    return stratified_sample(flagged, ["airline_id", "late"], one_in, seed)
