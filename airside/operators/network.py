"""Graph analysis of the route network.

Flights are first aggregated to routes or schedule slots, whose count does not grow with traffic.
The graph searches then run as iterative joins, materializing the result of each iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    substring,
    trunc,
    when,
    zeroifnull,
)

from airside.distributed.broadcast import broadcast_if_small
from airside.distributed.linear import solve_fixed_point
from airside.distributed.skew import join_many_to_one, shuffle_partition_count
from airside.functions.clock import are_clock_times, minute_of_day
from airside.functions.dates import with_flight_date
from airside.functions.lateness import scheduled_span
from airside.operators.airports import MIN_CONNECTION
from airside.schema import ROUTE_KEY, SCHEDULED_TIMES
from airside.sources.scratch import materialize

_AIRPORT_DAY_KEY = ["fl_date", "airport_id"]


def _filter_flown_between_airports(flights: DataFrame) -> DataFrame:
    origin, dest = map(col, ROUTE_KEY)
    return flights.filter(col("dep_time").isNotNull() & (origin != dest))


def airport_rank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by departed flights. Scores sum to 1.

    The rank of a dangling node is distributed uniformly, like the teleport probability. It therefore
    only affects the scale of the solution, and is handled by normalizing the scores at the end.
    """
    routes = materialize(
        _filter_flown_between_airports(flights).groupBy(ROUTE_KEY).count(), "routes"
    )
    routes = routes.toDF("column", "row", "flights")
    departures = routes.groupBy("column").agg(F.sum("flights").alias("departures"))
    weight = (damping * col("flights") / col("departures")).alias("weight")
    scores = solve_fixed_point(
        routes.join(departures, "column").select("*", weight), tolerance / 2
    )
    total_score = scores.agg(F.sum("value")).first()[0] or 1.0
    return scores.join(
        departures.withColumnRenamed("column", "id"), "id", "left"
    ).select(
        col("id").alias("airport_id"),
        zeroifnull("departures").alias("departure_count"),
        (col("value") / total_score).alias("score"),
    )


def detect_route_changes(flights: DataFrame) -> DataFrame:
    """Classify each airline's routes as opened, resumed, kept or dropped in each month.

    Flight counts are deduplicated and include cancellations. The first month in the data is omitted
    because it has no baseline, and no routes are reported as dropped after the last month.
    """
    origin, dest = map(col, ROUTE_KEY)
    airline_route_key = ["airline_id", *ROUTE_KEY]
    month = col("month")
    flight_count = col("count")
    monthly_counts = materialize(
        with_flight_date(flights.filter(origin != dest))
        .groupBy(*airline_route_key, trunc("flight_date", "month").alias("month"))
        .agg(count_distinct("flight_date", "fl_num").alias("count")),
        "route-months",
    )
    first_month, last_month = monthly_counts.agg(
        F.min(month).cast("string"), F.max(month).cast("string")
    ).first()

    route_window = Window.partitionBy(airline_route_key).orderBy(month)
    previous_active_month = lag(month).over(route_window)
    next_month = add_months(month, 1)
    is_consecutive = previous_active_month == add_months(month, -1)
    status = (
        when(is_consecutive, "kept")
        .when(previous_active_month.isNull(), "opened")
        .otherwise("resumed")
    )
    zero = lit(0).cast("long")
    previous_count = when(
        is_consecutive, lag(flight_count).over(route_window)
    ).otherwise(zero)
    active_row = struct(month, status, flight_count, previous_count)
    is_active_next_month = lead(month).over(route_window).eqNullSafe(next_month)
    dropped_row = when(
        ~is_active_next_month, struct(next_month, lit("dropped"), zero, flight_count)
    )
    row_type = "struct<month: date, route_status: string, flight_count: long, previous_count: long>"
    return (
        monthly_counts.select(
            *airline_route_key,
            array(active_row.cast(row_type), dropped_row.cast(row_type)).alias(
                "changes"
            ),
        )
        .select(*airline_route_key, inline("changes"))
        .filter((month > lit(first_month)) & (month <= lit(last_month)))
        .withColumn("month", substring(month.cast("string"), 1, 7))
        .withColumnRenamed("month", "flight_month")
    )


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between airports within each airline's network.

    Each iteration joins the longest known shortest paths to all known paths, doubling the search depth.
    """
    path_key = ["airline_id", "from_airport_id", "to_airport_id"]
    routes = (
        _filter_flown_between_airports(flights)
        .select("airline_id", *ROUTE_KEY)
        .distinct()
        .toDF(*path_key)
    )
    paths = materialize(routes.withColumn("leg_count", lit(1)), "paths")
    search_depth = 1
    while not (frontier := paths.filter(col("leg_count") == search_depth)).isEmpty():
        prefixes = frontier.select(
            "airline_id", "from_airport_id", col("to_airport_id").alias("via")
        )
        suffixes = paths.withColumnRenamed("from_airport_id", "via")
        extended_paths = (
            prefixes.repartition(
                shuffle_partition_count(prefixes), "airline_id", "from_airport_id"
            )
            .join(broadcast_if_small(suffixes), ["airline_id", "via"])
            .filter(col("from_airport_id") != col("to_airport_id"))
            .select(*path_key, (col("leg_count") + search_depth).alias("leg_count"))
        )
        min_leg_count = F.min("leg_count").alias("leg_count")
        paths = materialize(
            paths.unionByName(extended_paths).groupBy(path_key).agg(min_leg_count),
            "paths",
        )
        search_depth *= 2
    return paths


def compute_earliest_arrivals(flights: DataFrame) -> DataFrame:
    """Compute the earliest local arrival minute from the busiest airport, per day and destination.

    Itineraries use that day's schedule across all airlines and allow 30 minutes per connection. The
    search is seeded with direct flights. A leg that arrives after the earliest direct flight to its
    destination cannot improve the result, so most of a dense schedule is pruned before the shuffle.
    """
    departure_minute = minute_of_day("crs_dep_time")
    legs = (
        with_flight_date(flights)
        .filter(are_clock_times(*SCHEDULED_TIMES))
        .withColumns(
            {
                "departs": departure_minute,
                "arrives": departure_minute + scheduled_span(),
            }
        )
        .withColumnRenamed("dest_airport_id", "airport_id")
        .select(*_AIRPORT_DAY_KEY, "origin_airport_id", "departs", "arrives")
    )
    earliest_arrival = F.min("arrives").alias("arrives")
    routes = materialize(
        legs.groupBy(*_AIRPORT_DAY_KEY, "origin_airport_id").agg(
            earliest_arrival, count("*").alias("count")
        ),
        "routes",
    )
    departure_counts = routes.groupBy("origin_airport_id").agg(
        F.sum("count").alias("count")
    )
    busiest_airport = departure_counts.orderBy(
        desc("count"), "origin_airport_id"
    ).first()
    hub_id = lit(busiest_airport.origin_airport_id if busiest_airport else None)
    from_hub = col("origin_airport_id") == hub_id
    to_hub = col("airport_id") == hub_id

    direct_routes = routes.filter(from_hub & ~to_hub)
    best_arrivals = materialize(
        direct_routes.select(*_AIRPORT_DAY_KEY, col("arrives").alias("arrival_minute")),
        "arrivals",
    )
    candidate_legs = materialize(
        join_many_to_one(
            legs.filter(~from_hub & ~to_hub), best_arrivals, _AIRPORT_DAY_KEY, "left"
        )
        .filter(coalesce(col("arrives") < col("arrival_minute"), lit(True)))
        .groupBy(*_AIRPORT_DAY_KEY, "origin_airport_id", "departs")
        .agg(earliest_arrival),
        "shortcuts",
    )
    frontier = best_arrivals
    while not frontier.isEmpty():
        frontier_origins = frontier.withColumnRenamed("airport_id", "origin_airport_id")
        onward_legs = candidate_legs.join(
            broadcast_if_small(frontier_origins), ["fl_date", "origin_airport_id"]
        )
        can_connect = col("departs") >= col("arrival_minute") + MIN_CONNECTION
        best_arrivals = materialize(
            _update_best_arrivals(best_arrivals, onward_legs.filter(can_connect)),
            "arrivals",
        )
        frontier = best_arrivals.filter("improved")
    return best_arrivals.drop("improved")


def _update_best_arrivals(
    best_arrivals: DataFrame, onward_legs: DataFrame
) -> DataFrame:
    """Merge onward legs into the earliest known arrivals, flagging new or changed rows as ``improved``."""
    previous_arrivals = best_arrivals.select(
        *_AIRPORT_DAY_KEY, col("arrival_minute").alias("before")
    )
    previous_best = F.min("before")
    new_best = least(previous_best, F.min("arrives"))
    return (
        previous_arrivals.unionByName(
            onward_legs.select(*_AIRPORT_DAY_KEY, "arrives"), allowMissingColumns=True
        )
        .groupBy(_AIRPORT_DAY_KEY)
        .agg(
            new_best.alias("arrival_minute"),
            (~new_best.eqNullSafe(previous_best)).alias("improved"),
        )
    )
