"""Aircraft rotation analyses. Tail numbers are matched exactly; duplicate rows are ignored."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from airside.distributed.components import connected_components
from airside.distributed.ordered import GroupWindows, apply_over_ordered_groups
from airside.distributed.skew import (
    find_hot_groups,
    join_many_to_many,
    join_many_to_one,
)
from airside.functions.clock import are_clock_times, is_clock_time, minute_of_day
from airside.functions.dates import with_flight_date, local_timestamp, utc_timestamp
from airside.functions.lateness import (
    DELAY_THRESHOLD,
    arrival_delay,
    delay_band,
    departure_delay,
    scheduled_departure,
    scheduled_span,
)
from airside.operators.preparation import build_utc_timeline, with_utc_schedule
from airside.schema import GATE_TIMES, ROUTE_KEY, SCHEDULED_TIMES
from airside.sources.scratch import materialize

AIRCRAFT_DAY = ["tail_num", "fl_date"]
FLOWN_LEG = [
    "crs_dep_time",
    "airline_id",
    "fl_num",
    *ROUTE_KEY,
    "dep_delay",
    "arr_delay",
]

# Time bucket size in minutes for the overlap join. Only legs that share a bucket are compared.
_OVERLAP_PERIOD = 360


def _filter_known_aircraft(flights: DataFrame) -> DataFrame:
    return flights.filter(col("tail_num").isNotNull())


def _filter_departed(flights: DataFrame) -> DataFrame:
    return _filter_known_aircraft(flights).filter(col("dep_time").isNotNull())


def _continues_previous_leg() -> Column:
    """Check whether a leg's origin is the previous leg's destination; null for the first leg."""
    return col("origin_airport_id") == col("previous.dest_airport_id")


def _join_leg_pairs(
    legs: DataFrame, join_keys: list[str], condition: Column, is_hot: Column | None
) -> DataFrame:
    """Self-join legs (struct ``a``) to their matches (``b``) on ``join_keys`` and ``condition``."""
    right_legs = legs.withColumnRenamed("a", "b").hint("merge")
    return join_many_to_many(
        legs, right_legs, join_keys, condition, is_hot, keep_repeats=False
    )


def turnarounds(flights: DataFrame) -> DataFrame:
    """Pair each aircraft's consecutive scheduled legs and compute the ground time between them.

    Times are local. ``ground_minutes`` is null where the next leg starts at another airport.
    """
    order_by = ["departs", "arrives", *ROUTE_KEY]
    known_aircraft = _filter_known_aircraft(flights)
    legs = (
        with_flight_date(known_aircraft)
        .filter(are_clock_times(*SCHEDULED_TIMES))
        .withColumn("departs", scheduled_departure())
        .withColumn("arrives", col("departs") + scheduled_span())
        .select("tail_num", *order_by)
    )

    def with_next_leg(df: DataFrame, windows: GroupWindows) -> DataFrame:
        df = windows.with_previous(df, "arrives", "dest_airport_id")
        ground_minutes = col("departs") - col("previous.arrives")
        return (
            windows.with_running_sums(df, position=lit(1))
            .filter(col("position") > 1)
            .select(
                "tail_num",
                (col("position") - 1).cast("int").alias("leg_no"),
                col("previous.dest_airport_id").alias("arrival_airport_id"),
                local_timestamp("previous.arrives").alias("arrives_at"),
                col("origin_airport_id").alias("next_origin_id"),
                local_timestamp("departs").alias("next_departs_at"),
                when(_continues_previous_leg(), ground_minutes).alias("ground_minutes"),
            )
        )

    return apply_over_ordered_groups(
        legs, ["tail_num"], order_by, with_next_leg, source=known_aircraft
    )


def daily_itineraries(flights: DataFrame) -> DataFrame:
    """Return the airports that each aircraft visited on each day, joined by '>'.

    The output is one value per aircraft and day, so its distinct legs are collected into one row.
    """
    departed = _filter_departed(flights).filter(is_clock_time("crs_dep_time"))
    daily_legs = departed.groupBy(AIRCRAFT_DAY).agg(
        sort_array(collect_set(struct("crs_dep_time", *ROUTE_KEY))).alias("legs")
    )
    legs = col("legs")

    def get_leg_stops(leg, index):
        is_continuation = (
            leg["origin_airport_id"] == get(legs, index - 1)["dest_airport_id"]
        )
        endpoints = array(leg["origin_airport_id"], leg["dest_airport_id"])
        return when(is_continuation, array(leg["dest_airport_id"])).otherwise(endpoints)

    stops = col("stops")
    return daily_legs.withColumn(
        "stops", flatten(transform(legs, get_leg_stops))
    ).select(
        *AIRCRAFT_DAY,
        array_join(stops.cast("array<string>"), ">").alias("itinerary"),
        size(legs).alias("leg_count"),
        (size(stops) - size(legs) - 1).alias("break_count"),
        (element_at(stops, 1) == element_at(stops, -1)).alias("round_trip"),
    )


def double_bookings(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find all pairs of departed legs of the same aircraft whose scheduled times overlap."""

    def to_bucket(minute: Column) -> Column:
        return floor(minute / _OVERLAP_PERIOD)

    start, end = col("starts"), col("ends")
    buckets = when(end > start, sequence(to_bucket(start), to_bucket(end - 1)))
    bucketed_legs = with_utc_schedule(_filter_departed(flights), airports).select(
        "tail_num",
        explode(buckets).alias("period"),
        struct(start, end, "airline_id", "fl_num").alias("a"),
    )
    join_keys = ["tail_num", "period"]
    # Two legs may share several buckets. Match them only in the one where the later leg starts.
    overlap_condition = (
        (col("a") < col("b"))
        & (col("b.starts") < col("a.ends"))
        & (to_bucket(greatest("a.starts", "b.starts")) == col("period"))
    )
    is_hot = find_hot_groups(
        _filter_known_aircraft(flights), ["tail_num"], quadratic=True, per=["fl_date"]
    )
    return (
        _join_leg_pairs(bucketed_legs, join_keys, overlap_condition, is_hot)
        .distinct()
        .select(
            "tail_num",
            col("a.airline_id").alias("first_airline_id"),
            col("a.fl_num").alias("first_fl_num"),
            utc_timestamp("a.starts").alias("first_start"),
            col("b.airline_id").alias("second_airline_id"),
            col("b.fl_num").alias("second_fl_num"),
            utc_timestamp("b.starts").alias("second_start"),
            (least("a.ends", "b.ends") - col("b.starts"))
            .cast("int")
            .alias("overlap_minutes"),
        )
    )


def find_through_stops(flights: DataFrame) -> DataFrame:
    """Find stops where a flight lands and continues with the same date, number and aircraft."""
    join_keys = ["fl_date", "airline_id", "fl_num", "tail_num"]
    origin, dest = map(col, ROUTE_KEY)
    departure_minute = minute_of_day("crs_dep_time").alias("departs")
    leg = struct(origin, dest, departure_minute, scheduled_span().alias("span"))
    legs = (
        with_flight_date(_filter_known_aircraft(flights).filter(origin != dest))
        .filter(are_clock_times(*SCHEDULED_TIMES))
        .select(*join_keys, leg.alias("a"))
    )
    stop = col("a.dest_airport_id")
    ground_minutes = col("b.departs") - col("a.departs") - col("a.span")
    is_continuation = (
        (col("b.origin_airport_id") == stop)
        & (ground_minutes > 0)
        & (col("a") != col("b"))
    )
    is_hot = find_hot_groups(_filter_known_aircraft(flights), join_keys, quadratic=True)
    return (
        _join_leg_pairs(legs, join_keys, is_continuation, is_hot)
        .select(
            *join_keys,
            col("a.origin_airport_id").alias("from_airport_id"),
            stop.alias("stop_airport_id"),
            col("b.dest_airport_id").alias("to_airport_id"),
            ground_minutes.alias("ground_minutes"),
        )
        .distinct()
    )


def _apply_per_aircraft_day(
    flights: DataFrame, func: Callable[[DataFrame, GroupWindows], DataFrame]
) -> DataFrame:
    """Apply ``func`` to the legs with both delays known, ordered within each aircraft and day."""
    known_aircraft = _filter_known_aircraft(flights)
    legs = (
        known_aircraft.filter(are_clock_times(*GATE_TIMES))
        .withColumns({"dep_delay": departure_delay(), "arr_delay": arrival_delay()})
        .select(*AIRCRAFT_DAY, *FLOWN_LEG)
    )
    return apply_over_ordered_groups(
        legs, AIRCRAFT_DAY, FLOWN_LEG, func, source=known_aircraft
    )


def delay_carry_over(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airline and the arrival delay band of the previous leg."""

    def select_turnarounds(legs: DataFrame, windows: GroupWindows) -> DataFrame:
        return (
            windows.with_previous(legs, "dest_airport_id", "arr_delay")
            .filter(_continues_previous_leg())
            .select(
                "airline_id", col("previous.arr_delay").alias("inbound"), "dep_delay"
            )
        )

    return (
        _apply_per_aircraft_day(flights, select_turnarounds)
        .groupBy("airline_id", delay_band("inbound").alias("inbound_band"))
        .agg(
            count("*").alias("turn_count"),
            avg("inbound").alias("mean_inbound_delay"),
            avg("dep_delay").alias("mean_outbound_delay"),
            count_if(col("dep_delay") >= DELAY_THRESHOLD).alias("delayed_count"),
        )
    )


def find_delay_chain_roots(flights: DataFrame) -> DataFrame:
    """Find legs that start a delay chain within an aircraft's day and total their knock-on delays.

    A leg inherits a delay if the aircraft reached its origin delayed and it then departs delayed.
    """

    def aggregate_chains(legs: DataFrame, windows: GroupWindows) -> DataFrame:
        inbound_late = _continues_previous_leg() & (
            col("previous.arr_delay") >= DELAY_THRESHOLD
        )
        inherits_delay = coalesce(
            inbound_late & (col("dep_delay") >= DELAY_THRESHOLD), lit(False)
        )
        is_root = ~col("inherits")
        legs = windows.with_previous(legs, "dest_airport_id", "arr_delay")
        legs = legs.withColumn("inherits", inherits_delay)
        legs = windows.with_running_sums(
            legs, position=lit(1), chain=is_root.cast("int")
        )

        def get_root_value(column: str) -> Column:
            return F.max(when(is_root, col(column)))

        return (
            legs.groupBy(*AIRCRAFT_DAY, "chain")
            .agg(
                get_root_value("position").cast("int").alias("leg_no"),
                get_root_value("airline_id").alias("airline_id"),
                get_root_value("fl_num").alias("fl_num"),
                get_root_value("origin_airport_id").alias("origin_airport_id"),
                get_root_value("arr_delay").alias("root_arr_delay"),
                count_if("inherits").cast("int").alias("knock_on_legs"),
                F.sum(when(~is_root, col("dep_delay"))).alias("knock_on_minutes"),
            )
            .filter(col("knock_on_legs") > 0)
            .drop("chain")
        )

    return _apply_per_aircraft_day(flights, aggregate_chains)


def compute_utilisation(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute days flown, leg count and block (gate-to-gate) hours per aircraft and month.

    Only legs with a known, positive actual duration are included. Legs with the same actual
    departure time are deduplicated, keeping the longest.
    """
    timeline = build_utc_timeline(_filter_departed(flights), airports, "tail_num")
    legs = timeline.groupBy(*AIRCRAFT_DAY, "actual_dep").agg(
        F.max("actual_minutes").alias("block")
    )
    days_flown = count_distinct("fl_date")
    return (
        legs.filter(col("block") > 0)
        .groupBy("tail_num", substring("fl_date", 1, 7).alias("flight_month"))
        .agg(
            days_flown.alias("days_flown"),
            count("*").alias("leg_count"),
            (F.sum("block") / 60).alias("block_hours"),
            (F.sum("block") / 60 / days_flown).alias("hours_per_day"),
        )
    )


def aircraft_pools(flights: DataFrame) -> DataFrame:
    """Group aircraft into pools: connected components linked by a shared airline flight number.

    The pool ID is the smallest tail number in the pool.
    """
    service_key = ["airline_id", "fl_num"]
    assignments = materialize(
        _filter_known_aircraft(flights).select(*service_key, "tail_num").distinct(),
        "uses",
    )
    # Linking each aircraft to one anchor per service connects them without generating all pairs.
    anchors = assignments.groupBy(service_key).agg(F.min("tail_num").alias("b"))
    edges = join_many_to_one(
        assignments, anchors, service_key, "inner"
    ).withColumnRenamed("tail_num", "a")
    components = connected_components(edges).withColumnRenamed("node", "tail_num")
    members = materialize(
        assignments.select("tail_num")
        .distinct()
        .join(components, "tail_num", "left")
        .withColumn("component", coalesce("component", "tail_num")),
        "members",
    )
    pools = members.groupBy("component").agg(
        F.min("tail_num").alias("pool_id"), count("*").alias("pool_size")
    )
    return join_many_to_one(members, pools, ["component"], "inner").drop("component")
