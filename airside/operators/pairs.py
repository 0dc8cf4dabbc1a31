"""Pair arrivals with departures later in the day that share an aircraft and flight number.

Two flights form a pair if they match on weekday, airline, tail number and flight number, and the
first is scheduled to arrive at an earlier time of day than the second is scheduled to depart.
Dates and airports are not part of the join key, an overnight flight pairs with itself, and
duplicate flights produce duplicate pairs.

Flights must be prepared (see ``preparation.prepare``).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    posexplode,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from airside.distributed.skew import (
    find_hot_groups,
    join_many_to_many,
    join_in_tiles,
    repeat_rows,
)
from airside.schema import INT, LONG, TEXT, build_schema
from airside.sources.csv_tables import read_csv, fill_null_strings
from airside.sources.scratch import materialize

PAIR_KEY = ["day_of_week", "airline_id", "tail_num", "fl_num"]
ARRIVAL_COLUMNS = ["dest_airport_id", "crs_arr_time_f"]
DEPARTURE_COLUMNS = ["origin_airport_id", "crs_dep_time_f"]

PAIR_TYPES = {
    "airline_id": LONG,
    "fl_num": LONG,
    "tail_num": TEXT,
    "dest_airport_id": LONG,
    "crs_arr_time_f": FloatType(),
    "origin_airport_id": LONG,
    "crs_dep_time_f": FloatType(),
}
PAIR_SCHEMA = build_schema(**PAIR_TYPES)
PAIRABLE_SCHEMA = build_schema(day_of_week=INT, **PAIR_TYPES)


def select_pairable_flights(prepared_flights: DataFrame) -> DataFrame:
    """Select the columns needed for pairing and drop rows with a null in the join key."""
    return prepared_flights.select(PAIRABLE_SCHEMA.names).dropna(subset=PAIR_KEY)


def pair_flights(prepared_flights: DataFrame) -> DataFrame:
    """Return all flight pairs using a skew-aware self-join."""
    flights = select_pairable_flights(prepared_flights)
    is_hot_key = find_hot_groups(flights, PAIR_KEY, quadratic=True)
    arrivals = flights.select(*PAIR_KEY, *ARRIVAL_COLUMNS)
    # Use a sort-merge join: both sides grow with the history, so neither is worth broadcasting.
    departures = flights.select(*PAIR_KEY, *DEPARTURE_COLUMNS).hint("merge")
    join_condition = col("crs_arr_time_f") < col("crs_dep_time_f")
    return join_many_to_many(
        arrivals, departures, PAIR_KEY, join_condition, is_hot_key
    ).select(PAIR_SCHEMA.names)


def take_pairs(prepared_flights: DataFrame, limit: int) -> DataFrame:
    """Return ``limit`` arbitrary pairs, or all if there are fewer, without running the full join.

    One aggregation with a map-side combine finds keys that have a pair. For each such key, joining
    the ``limit`` earliest arrivals to the ``limit`` latest departures yields at least that many
    pairs, or all of the key's pairs.
    """
    flights = select_pairable_flights(prepared_flights)
    has_pair = (F.min("crs_arr_time_f") < F.max("crs_dep_time_f")).alias("has_pair")
    keys = flights.groupBy(PAIR_KEY).agg(has_pair).filter("has_pair").limit(limit)
    candidates = materialize(
        flights.join(broadcast(keys), PAIR_KEY, "left_semi"), "preview"
    )

    def select_top_per_key(columns: list[str], order_by: Column) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(PAIR_KEY).orderBy(order_by))
            .alias("place")
        )
        return candidates.select(*PAIR_KEY, *columns, row_number).filter(
            col("place") <= limit
        )

    arrivals = select_top_per_key(ARRIVAL_COLUMNS, asc_nulls_last("crs_arr_time_f"))
    departures = select_top_per_key(
        DEPARTURE_COLUMNS, desc_nulls_last("crs_dep_time_f")
    )
    pairs = arrivals.join(departures, PAIR_KEY).filter(
        "crs_arr_time_f < crs_dep_time_f"
    )
    return pairs.select(PAIR_SCHEMA.names).limit(limit)


def compute_incremental_pairs(
    existing_flights: DataFrame, new_flights: DataFrame
) -> DataFrame:
    """Return the additional pairs created by adding ``new_flights`` to ``existing_flights``.

    Both inputs are ``select_pairable_flights`` rows with a ``flights`` column counting the flights
    that each row represents. ``new_side`` indicates which flight is new: 'arrival', 'departure' or
    'both'. A single join matches each new schedule to all schedules with the same key and checks
    both directions. Existing flights are scanned once, never joined to each other, and not shuffled
    if they are bucketed by the pair key.
    """
    is_new = col("is_new")
    all_flights = existing_flights.withColumn("is_new", lit(False)).union(
        new_flights.withColumn("is_new", lit(True))
    )
    value_columns = [*ARRIVAL_COLUMNS, *DEPARTURE_COLUMNS, "flights"]
    added = new_flights.select(
        *PAIR_KEY, *(col(name).alias(f"added_{name}") for name in value_columns)
    )

    matches_as_departure = col("crs_arr_time_f") < col("added_crs_dep_time_f")
    # Two new flights are joined twice, once in each role, so check one direction to avoid duplicates.
    matches_as_arrival = ~is_new & (col("added_crs_arr_time_f") < col("crs_dep_time_f"))
    is_pair = matches_as_departure | matches_as_arrival
    is_hot_key = find_hot_groups(new_flights, PAIR_KEY, quadratic=True)
    joined = all_flights.join(
        added if is_hot_key is None else added.filter(~is_hot_key), PAIR_KEY
    ).filter(is_pair)
    if is_hot_key is not None:
        joined = joined.unionByName(
            join_in_tiles(
                all_flights.filter(is_hot_key),
                added.filter(is_hot_key),
                PAIR_KEY,
                is_pair,
            )
        )

    added_is_arrival = col("added_is_arrival")
    endpoint_columns = {
        name: when(use_added, col(f"added_{name}")).otherwise(col(name))
        for use_added, names in (
            (added_is_arrival, ARRIVAL_COLUMNS),
            (~added_is_arrival, DEPARTURE_COLUMNS),
        )
        for name in names
    }
    new_side = (
        when(added_is_arrival, "arrival").when(is_new, "both").otherwise("departure")
    )
    pair_count = col("flights") * col("added_flights")
    pairs_with_counts = (
        joined.withColumn("added_is_arrival", explode(lit([False, True])))
        .filter(
            when(added_is_arrival, matches_as_arrival).otherwise(matches_as_departure)
        )
        .withColumns(endpoint_columns)
        .select(
            *PAIR_SCHEMA.names, new_side.alias("new_side"), pair_count.alias("copies")
        )
    )
    return repeat_rows(pairs_with_counts, col("copies")).drop("copies")


def estimate_pair_counts(prepared_flights: DataFrame) -> DataFrame:
    """Count flights and estimate the number of pairs per airline without running the join.

    Each departure pairs with all earlier arrivals that share its key, so the count is a running sum
    over the key's distinct schedules. Keys are hashed to 64 bits, and hash collisions are the only
    source of error. Sampling would be cheaper but could miss a hot key that accounts for most of
    the pairs.
    """
    has_complete_key = col("day_of_week").isNotNull() & col("tail_num").isNotNull()
    has_complete_key &= col("airline_id").isNotNull() & col("fl_num").isNotNull()
    schedules = prepared_flights.groupBy(
        "airline_id",
        when(has_complete_key, xxhash64(*PAIR_KEY)).alias("key"),
        when(has_complete_key, col("crs_arr_time_f")).alias("arrives"),
        when(has_complete_key, col("crs_dep_time_f")).alias("departs"),
    ).count()
    exploded_times = posexplode(array("departs", "arrives")).alias("end", "hour")
    events = schedules.select("airline_id", "key", "count", exploded_times)
    is_departure = col("end") == 0
    has_time = col("hour").isNotNull()
    # Departures sort before arrivals on ties, because equal times do not form a pair.
    cumulative_window = (
        Window.partitionBy("key", "airline_id")
        .orderBy("hour", "end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_arrivals = F.sum(
        when(~is_departure & has_time, col("count")).otherwise(0)
    ).over(cumulative_window)
    pair_count = F.sum(
        when(is_departure & has_time, col("arrived") * col("count")).otherwise(0)
    )
    overflow_error = raise_error("an airline has more pairs than a bigint can count")
    estimate = when(pair_count < 2.0**63, pair_count.cast("long")).otherwise(
        overflow_error
    )
    return (
        events.withColumn("arrived", cumulative_arrivals.cast("double"))
        .groupBy("airline_id")
        .agg(
            F.sum(when(is_departure, col("count"))).alias("flight_count"),
            estimate.alias("pair_estimate"),
        )
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pairs from CSV, preserving the values exactly as they were written."""
    return fill_null_strings(read_csv(spark, path, PAIR_SCHEMA, line_breaks=True))


def summarise_pair_gaps(pairs: DataFrame) -> DataFrame:
    """Aggregate arrival-to-departure gaps in hours, by airline and by whether the airports match."""
    gap_hours = col("crs_dep_time_f").cast("double") - col("crs_arr_time_f").cast(
        "double"
    )
    same_airport = col("dest_airport_id") == col("origin_airport_id")
    return pairs.groupBy("airline_id", same_airport.alias("same_airport")).agg(
        count("*").alias("pair_count"),
        count_distinct("tail_num").alias("aircraft_count"),
        F.min(gap_hours).alias("min_gap_hours"),
        avg(gap_hours).alias("mean_gap_hours"),
        F.max(gap_hours).alias("max_gap_hours"),
    )
