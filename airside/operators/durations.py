"""Flight duration metrics: schedule padding, taxi times and delay correlations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    inline,
    lit,
    pmod,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from airside.distributed.percentiles import (
    histogram,
    histogram_mean,
    histogram_size,
    percentiles,
)
from airside.functions.arithmetic import is_finite, varies
from airside.functions.clock import MINUTES_PER_DAY, are_clock_times, minute_of_day
from airside.functions.lateness import MAX_TAXI_MINUTES, arrival_delay, departure_delay
from airside.operators.lookups import with_utc_offsets
from airside.schema import GATE_TIMES, ROUTE_KEY

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def compute_schedule_padding(flights: DataFrame) -> DataFrame:
    """Compute the minutes by which flights overrun their scheduled duration, per airline and route.

    Negative values indicate padding. Adding ``p90_overrun`` to the schedule covers 90% of flights.
    """
    keys = ["airline_id", *ROUTE_KEY]
    return percentiles(
        histogram(flights, keys, arrival_delay() - departure_delay()),
        keys,
        {"median_overrun": 50, "p90_overrun": 90},
        histogram_size().alias("flight_count"),
        F.sum(when(col("value") > 0, col("frequency")).otherwise(0)).alias(
            "longer_count"
        ),
        histogram_mean().alias("mean_overrun"),
        bounded=True,
    )


def compute_taxi_percentiles(flights: DataFrame) -> DataFrame:
    """Compute mean taxi time and exact percentiles per airport and direction ('out' or 'in')."""

    def build_movement(airport_col: str, direction: str):
        return struct(
            col(airport_col).alias("airport_id"),
            lit(direction).alias("direction"),
            col(f"taxi_{direction}").alias("minutes"),
        )

    movements = flights.select(
        inline(
            array(
                build_movement("origin_airport_id", "out"),
                build_movement("dest_airport_id", "in"),
            )
        )
    ).filter((col("minutes") >= 0) & is_finite("minutes"))
    keys = ["airport_id", "direction"]
    return percentiles(
        histogram(movements, keys, col("minutes")),
        keys,
        PERCENTILES,
        histogram_size().alias("value_count"),
        histogram_mean().alias("mean_minutes"),
        bounded=False,
    )


def delay_by_phase(flights: DataFrame) -> DataFrame:
    """Break down each airline's mean arrival delay into four phases that sum to it.

    Taxi delay is measured against the airport's median. ``en_route`` is the residual: airborne
    delay minus schedule padding, so it is usually negative.
    """
    valid_flights = flights.filter(
        are_clock_times(*GATE_TIMES)
        & col("taxi_out").between(0, MAX_TAXI_MINUTES)
        & col("taxi_in").between(0, MAX_TAXI_MINUTES)
    )
    route_totals = valid_flights.groupBy("airline_id", *ROUTE_KEY).agg(
        F.count("*").alias("flights"),
        F.sum(arrival_delay()).alias("arrival"),
        F.sum(departure_delay()).alias("gate"),
        F.sum("taxi_out").alias("out"),
        F.sum("taxi_in").alias("in"),
    )
    taxi_stats = compute_taxi_percentiles(valid_flights)
    for airport_col, direction in zip(ROUTE_KEY, ("out", "in")):
        medians = taxi_stats.filter(col("direction") == direction).select(
            "airport_id", "p50"
        )
        route_totals = (
            route_totals.join(medians.toDF(airport_col, "usual"), airport_col)
            .withColumn(direction, col(direction) - col("usual") * col("flights"))
            .drop("usual")
        )
    count = F.sum("flights")
    arrival, gate, taxi_out, taxi_in = (
        F.sum(name) / count for name in ("arrival", "gate", "out", "in")
    )
    return route_totals.groupBy("airline_id").agg(
        count.alias("flight_count"),
        arrival.alias("mean_arr_delay"),
        gate.alias("at_gate"),
        taxi_out.alias("taxiing_out"),
        (arrival - gate - taxi_out - taxi_in).alias("en_route"),
        taxi_in.alias("taxiing_in"),
    )


def compute_delay_correlations(flights: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of arrival delay with each of four factors, per airline."""
    factors = ["dep_delay", "taxi_out", "taxi_in", "distance"]
    delays = flights.withColumns(
        {"arr_delay": arrival_delay(), "dep_delay": departure_delay().cast("double")}
    )
    summaries = []
    for factor in factors:
        is_valid = is_finite(factor) & col("arr_delay").isNotNull()
        x = when(is_valid, col(factor))
        y = when(is_valid, col("arr_delay"))
        # Spark's built-in corr() fails on a constant column in ANSI mode.
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        summaries.append(
            struct(
                lit(factor).alias("factor"),
                F.count(x).alias("value_count"),
                when(varies(x) & varies(y), correlation).alias("correlation"),
            )
        )
    return (
        delays.groupBy("airline_id")
        .agg(array(*summaries).alias("summaries"))
        .select("airline_id", inline("summaries"))
        .filter(col("value_count") > 0)
    )


def fit_air_time_regression(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Fit a least-squares regression of air time in minutes on distance for each airline."""
    landing_utc = minute_of_day("wheels_on") - col("dest_offset")
    takeoff_utc = minute_of_day("wheels_off") - col("origin_offset")
    minutes = col("air_minutes")
    miles = col("distance")
    slope = when(varies(miles), try_divide(covar_pop(minutes, miles), var_pop(miles)))
    r_squared = try_divide(slope * slope * var_pop(miles), var_pop(minutes))
    return (
        with_utc_offsets(flights.filter((miles > 0) & is_finite(miles)), airports)
        .withColumn("air_minutes", pmod(landing_utc - takeoff_utc, MINUTES_PER_DAY))
        .filter(minutes.isNotNull())
        .groupBy("airline_id")
        .agg(
            F.count("*").alias("flight_count"),
            (avg(minutes) - slope * avg(miles)).alias("intercept_minutes"),
            slope.alias("minutes_per_mile"),
            when(varies(minutes), r_squared).alias("r_squared"),
        )
    )
