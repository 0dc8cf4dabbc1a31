"""Time-based airport traffic metrics.

These metrics compare each flight with others close to it in time, so a self-join would be quadratic
in a hub's traffic. Instead, flights are aggregated to per-minute counts and processed with
cumulative sums. Windows are partitioned by day or month, and only summaries cross partitions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    desc_nulls_first,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from airside.distributed.skew import estimate_group_sizes, join_many_to_one, spread
from airside.functions.clock import MINUTES_PER_DAY, are_clock_times, is_clock_time
from airside.functions.dates import (
    with_flight_date,
    epoch_day,
    flight_date,
    local_minute,
    local_timestamp,
)
from airside.functions.lateness import (
    arrival_delay,
    departure_delay,
    has_plausible_taxi_out,
    scheduled_departure,
    scheduled_span,
)
from airside.schema import DEPARTURE_TIMES, FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import materialize

# Minimum and maximum passenger connection time, in minutes.
MIN_CONNECTION, MAX_CONNECTION = 30, 180
_CONNECTION_SPAN = MAX_CONNECTION - MIN_CONNECTION + 1


def _with_departure_minute(flights: DataFrame) -> DataFrame:
    scheduled = with_flight_date(flights).filter(is_clock_time("crs_dep_time"))
    return scheduled.withColumn("minute", scheduled_departure())


def _cumulative_sum(
    value: Column | str, keys: list[str], offset_minutes: int = 0
) -> Column:
    """Sum ``value`` within each group up to ``offset_minutes`` after each row's ``minute``.

    Subtracting two cumulative sums takes one pass, whereas a sliding frame is recomputed per row.
    """
    window = Window.partitionBy(keys).orderBy("minute")
    frame = window.rangeBetween(Window.unboundedPreceding, offset_minutes)
    return coalesce(F.sum(value).over(frame), lit(0))


def _event_struct(**fields: Column | int) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def find_peak_hours(flights: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per origin and local day.

    Ties go to the earliest window.
    """
    airport_day = ["day", "origin_airport_id"]
    minute, day = col("minute"), col("day")
    minute_counts = (
        _with_departure_minute(flights).groupBy("origin_airport_id", "minute").count()
    )
    # Minutes just after midnight also fall in the previous day's last windows.
    days = explode(sequence(epoch_day(minute - 59), epoch_day(minute)))
    hour_count = _cumulative_sum("count", airport_day, 59) - _cumulative_sum(
        "count", airport_day, -1
    )
    # Scale the count so that the start minute only breaks ties.
    earliest_peak = max_by(minute, col("in_hour") * MINUTES_PER_DAY - minute)
    return (
        minute_counts.withColumn("day", days)
        .withColumn("in_hour", hour_count)
        .filter(day == epoch_day(minute))
        .groupBy("origin_airport_id", day)
        .agg(
            date_from_unix_date(day.cast("int")).alias("local_date"),
            local_timestamp(earliest_peak).alias("peak_start"),
            F.max("in_hour").alias("peak_count"),
            F.sum("count").alias("day_count"),
        )
        .drop("day")
    )


def compute_taxi_out_by_queue_length(flights: DataFrame) -> DataFrame:
    """Compute mean taxi-out time by origin and number of aircraft already taxiing there."""
    departures = (
        with_flight_date(flights)
        .filter(has_plausible_taxi_out() & are_clock_times(*DEPARTURE_TIMES))
        .withColumn("off_gate", scheduled_departure() + departure_delay())
    )
    off_gate = col("off_gate")
    taxi_out = col("taxi_out")
    takeoff = off_gate + ceil(taxi_out)
    zero = lit(0.0)
    midnight = epoch_day(takeoff) * MINUTES_PER_DAY
    events = array(
        _event_struct(minute=off_gate, started=1, change=1, taxi=taxi_out),
        # An aircraft that taxis across midnight is added to the next day's queue as well.
        when(
            off_gate < midnight,
            _event_struct(minute=midnight, started=0, change=1, taxi=zero),
        ),
        _event_struct(minute=takeoff, started=0, change=-1, taxi=zero),
    )
    minute_totals = (
        departures.select("origin_airport_id", inline(events))
        .filter(col("minute").isNotNull())
        .groupBy("origin_airport_id", "minute")
        .agg(*(F.sum(name).alias(name) for name in ("started", "change", "taxi")))
        .withColumn("day", epoch_day("minute"))
    )
    started = col("started")
    taxiing_count = _cumulative_sum("change", ["day", "origin_airport_id"])
    return (
        minute_totals.withColumn("queue_length", taxiing_count - started)
        .filter(started > 0)
        .groupBy("origin_airport_id", "queue_length")
        .agg(
            F.sum(started).alias("flight_count"),
            (F.sum("taxi") / F.sum(started)).alias("mean_taxi_out"),
        )
    )


def compute_stand_demand(turnarounds: DataFrame) -> DataFrame:
    """Compute scheduled parking stand demand per airport and local day with a movement.

    An aircraft occupies a stand from its arrival until its next departure from that airport, even
    across several days; see ``aircraft.turnarounds``. ``overnight_count`` is the number of aircraft
    parked at the start of the day and ``peak_count`` is the maximum parked at once.
    """
    ground_intervals = turnarounds.filter(col("ground_minutes") > 0).select(
        col("arrival_airport_id").alias("airport_id"),
        local_minute("arrives_at").alias("arrives"),
        local_minute("next_departs_at").alias("departs"),
    )
    endpoints = array(
        _event_struct(minute=col("arrives"), change=1, arrivals=1),
        _event_struct(minute=col("departs"), change=-1, arrivals=0),
    )
    events = materialize(ground_intervals, "stays").select(
        "airport_id", inline(endpoints)
    )
    events = events.withColumn("day", epoch_day("minute"))
    airport_day = ["day", "airport_id"]

    def sum_by_minute(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("change", "arrivals"))
        return df.groupBy(*airport_day, "minute").agg(*sums)

    # Pre-aggregate skewed days before each lands in a single task. The daily aggregations and
    # window then share one shuffle.
    is_skewed, row_count = estimate_group_sizes(events, airport_day)
    if is_skewed is not None:
        events = events.filter(~is_skewed).unionByName(
            sum_by_minute(events.filter(is_skewed))
        )
    daily_totals = (
        sum_by_minute(spread(events, airport_day, row_count))
        .withColumn("gained", _cumulative_sum("change", airport_day))
        .groupBy(airport_day)
        .agg(
            F.sum("arrivals").alias("arrival_count"),
            F.sum("change").alias("change"),
            greatest(F.max("gained"), lit(0)).alias("most_gained"),
        )
    )
    end_of_day_count = F.sum("change").over(
        Window.partitionBy("airport_id").orderBy("day")
    )
    overnight_count = end_of_day_count - col("change")
    return daily_totals.select(
        "airport_id",
        date_from_unix_date(col("day").cast("int")).alias("local_date"),
        "arrival_count",
        overnight_count.alias("overnight_count"),
        (overnight_count + col("most_gained")).alias("peak_count"),
    )


def count_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled and broken connections per airline and airport.

    An arrival connects to the same airline's departures 30 to 180 minutes later, excluding those
    back to its origin. A connection is broken if the actual arrival leaves under 30 minutes, or if
    the arrival time is unknown.
    """
    station = ["airline_id", "airport_id"]
    station_day = [*station, "day"]

    def add_arrival_counts(events: DataFrame) -> DataFrame:
        route_counts = _with_connecting_arrival_counts(
            events, [*station_day, "other"], "due_from_there", "absent_from_there"
        )
        return _with_connecting_arrival_counts(
            route_counts.drop("other"), station_day, "due", "absent"
        )

    counts = reduce(
        DataFrame.unionByName,
        map(add_arrival_counts, _build_partitioned_events(flights)),
    )
    departures = col("leaving")
    return (
        counts.groupBy(station)
        .agg(
            F.sum(departures * (col("due") - col("due_from_there"))).alias(
                "connection_count"
            ),
            F.sum(departures * (col("absent") - col("absent_from_there"))).alias(
                "broken_count"
            ),
        )
        .filter(col("connection_count") > 0)
        .withColumn("broken_share", try_divide("broken_count", "connection_count"))
    )


def _with_connecting_arrival_counts(
    events: DataFrame, keys: list[str], scheduled_col: str, missed_col: str
) -> DataFrame:
    """Add per-group counts of arrivals scheduled to connect at each minute and those that miss."""
    # Spark sorts fastest when the first sort column distinguishes the groups.
    window_keys = ["_group", *keys]
    ready_count = _cumulative_sum("ready", window_keys) - _cumulative_sum(
        "ready", window_keys, -_CONNECTION_SPAN
    )
    return (
        events.withColumn("_group", xxhash64(*keys))
        .withColumns(
            {
                scheduled_col: ready_count,
                missed_col: _cumulative_sum("held_up", window_keys),
            }
        )
        .drop("_group")
    )


def _build_partitioned_events(flights: DataFrame) -> list[DataFrame]:
    """Build connection events in disjoint parts, co-located by airline, airport and day.

    Events are generated after the shuffle. When an airline's whole day fits in one partition, each
    flight is shuffled once for both its airports. Only large airlines are also split by airport.
    """
    station = ["airline_id", "airport_id"]
    station_day = [*station, "day"]

    def repartition(df: DataFrame, keys: list[str], endpoint_count: int) -> DataFrame:
        # Size partitions by event count: a flight's two endpoints produce up to three events.
        return spread(df, keys, endpoint_count * 3 // 2)

    week = trunc(flight_date(), "week").alias("week")
    airport = explode(array(*ROUTE_KEY)).alias("airport_id")
    traffic = flights.select("airline_id", "fl_date", week, airport)
    # Estimate sizes per week, so that partitions hold dozens of whole days and stay balanced.
    is_large, row_count = estimate_group_sizes(traffic, ["airline_id"], per=["week"])
    legs = _build_connection_legs(flights)
    small_airline_legs = legs if is_large is None else legs.filter(~is_large)
    parts = [
        _build_connection_events(
            _extract_leg_endpoints(
                repartition(small_airline_legs, ["airline_id", "day"], row_count)
            )
        )
    ]
    if is_large is None:
        return parts

    endpoints = _extract_leg_endpoints(legs.filter(is_large))
    is_skewed, row_count = estimate_group_sizes(
        traffic.filter(is_large), station, per=["fl_date"]
    )
    unskewed = endpoints if is_skewed is None else endpoints.filter(~is_skewed)
    parts.append(
        _build_connection_events(repartition(unskewed, station_day, row_count))
    )
    # Pre-aggregating by minute costs a shuffle, which is only worthwhile for skewed days.
    if is_skewed is not None:
        by_minute = _build_connection_events(endpoints.filter(is_skewed)).groupBy(
            *station_day, "other", "minute"
        )
        sums = (F.sum(name).alias(name) for name in ("leaving", "ready", "held_up"))
        parts.append(spread(by_minute.agg(*sums), station_day, row_count))
    return parts


def _build_connection_legs(flights: DataFrame) -> DataFrame:
    """Return each flight's departure time, earliest connection time and clamped delay (``lost``).

    A connection belongs to the ``day`` of the arrival's ``ready_at``, so a departure shortly after
    midnight appears under two days. Times are minutes from the start of the row's day.
    """
    delay = coalesce(arrival_delay(), lit(_CONNECTION_SPAN))
    departs_at = col("minute")
    ready_at = col("ready_at")
    day_start = col("day") * MINUTES_PER_DAY
    days = array(
        epoch_day(departs_at - _CONNECTION_SPAN + 1),
        epoch_day(departs_at),
        epoch_day(ready_at),
    )
    return (
        _with_departure_minute(flights)
        .filter(is_clock_time("crs_arr_time"))
        .withColumn("ready_at", departs_at + scheduled_span() + MIN_CONNECTION)
        .withColumn("day", explode(array_distinct(days)))
        .select(
            "day",
            "airline_id",
            *ROUTE_KEY,
            (departs_at - day_start).alias("departs"),
            (ready_at - day_start).alias("ready_at"),
            greatest(least(delay, lit(_CONNECTION_SPAN)), lit(0)).alias("lost"),
        )
    )


def _extract_leg_endpoints(legs: DataFrame) -> DataFrame:
    """Explode legs into the departures and arrivals for their day. Only arrivals have ``lost``."""
    departs_at = col("departs")
    ready_at = col("ready_at")
    origin, dest = map(col, ROUTE_KEY)
    departure = _event_struct(
        airport_id=origin, other=dest, minute=departs_at, lost=lit(None)
    )
    arrival = _event_struct(
        airport_id=dest, other=origin, minute=ready_at, lost=col("lost")
    )
    last_minute = MINUTES_PER_DAY - 1
    endpoints = array(
        when(departs_at.between(0, last_minute + _CONNECTION_SPAN - 1), departure),
        when(ready_at.between(0, last_minute), arrival),
    )
    return legs.select("day", "airline_id", inline(endpoints)).filter(
        col("minute").isNotNull()
    )


def _build_connection_events(endpoints: DataFrame) -> DataFrame:
    """Convert leg endpoints into connection events by airport and ``minute``.

    A flight counts as ``leaving`` at its departure, as ``ready`` at its earliest scheduled
    connection time, and as ``held_up`` from then until its passengers can actually connect.
    """
    minute, delay = col("minute"), col("lost")
    departure = _event_struct(minute=minute, leaving=1, ready=0, held_up=0)
    arrival = _event_struct(
        minute=minute, leaving=0, ready=1, held_up=(delay > 0).cast("int")
    )
    delay_end = _event_struct(minute=minute + delay, leaving=0, ready=0, held_up=-1)
    events = array(
        when(delay.isNull(), departure).otherwise(arrival), when(delay > 0, delay_end)
    )
    keys = ["day", "airline_id", "airport_id", "other"]
    return endpoints.select(*keys, inline(events)).filter(minute.isNotNull())


def find_replacement_flights(flights: DataFrame) -> DataFrame:
    """For each cancellation, find the next scheduled flight on its route that departed and arrived.

    Ties within a minute are broken by lowest airline ID, then lowest flight number.
    """
    is_cancelled = col("dep_time").isNull()
    date = date_from_unix_date(epoch_day("minute").cast("int"))
    # A null next_airline_id marks a cancellation. Only cancellations carry the full flight key.
    slots = (
        _with_departure_minute(flights.dropna(subset=ROUTE_KEY))
        .filter(is_cancelled | col("arr_time").isNotNull())
        .select(
            when(is_cancelled, struct("fl_date", "airline_id", "fl_num")).alias(
                "stranded"
            ),
            *ROUTE_KEY,
            when(~is_cancelled, col("airline_id")).alias("next_airline_id"),
            col("fl_num").alias("next_fl_num"),
            "minute",
            trunc(date, "month").alias("period"),
        )
    )
    route_period = [*ROUTE_KEY, "period"]
    flights_with_month = flights.withColumn("period", trunc(flight_date(), "month"))
    is_skewed, row_count = estimate_group_sizes(flights_with_month, route_period)
    period_slots = slots
    # Pre-aggregating by minute and partitioning by day is only worthwhile for skewed months.
    if is_skewed is not None:
        by_minute = slots.filter(is_skewed).groupBy(
            *ROUTE_KEY, "minute", "next_airline_id"
        )
        daily_slots = by_minute.agg(
            F.min("next_fl_num").alias("next_fl_num")
        ).withColumn("period", date)
        period_slots = slots.filter(~is_skewed).unionByName(
            daily_slots, allowMissingColumns=True
        )
    # Period sizes vary widely, so target half-full partitions.
    period_matches = materialize(
        _find_next_flights_in_period(spread(period_slots, route_period, 2 * row_count)),
        "cancelled",
    )

    # Pre-aggregation drops the flight keys, so recover them from the input.
    keyed_slots = period_matches
    if is_skewed is not None:
        keyed_slots = period_matches.unionByName(
            slots.filter(is_skewed), allowMissingColumns=True
        )
    cancellations = keyed_slots.dropna(subset="stranded").select(
        "stranded.*", *ROUTE_KEY, "minute", "in_period"
    )
    return (
        join_many_to_one(
            cancellations,
            _find_next_flown_slots(period_matches),
            [*ROUTE_KEY, "minute"],
            "left",
        )
        .withColumn("next", coalesce("in_period", "next"))
        .select(
            *FLIGHT_KEY,
            "dest_airport_id",
            "next.next_airline_id",
            "next.next_fl_num",
            (col("next.minute") - col("minute")).alias("wait_minutes"),
        )
    )


def _reverse_time_window(*keys: str) -> WindowSpec:
    """Return a window in descending time order.

    Cancellations sort first within their minute, so they only see strictly later flights.
    """
    order = map(desc_nulls_first, ["minute", "next_airline_id", "next_fl_num"])
    return Window.partitionBy(*keys).orderBy(*order)


def _last_non_null(value: Column | str, window: WindowSpec) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value, ignorenulls=True).over(frame)


def _find_next_flights_in_period(slots: DataFrame) -> DataFrame:
    """Return each period's cancellations and earliest slot, with the next flight ``in_period``.

    If a cancellation has no match or no flight key, one slot in that minute is flagged with
    ``asks`` for lookup in the second pass.
    """
    window = _reverse_time_window(*ROUTE_KEY, "period")
    is_flown = col("next_airline_id").isNotNull()
    flown_slot = when(is_flown, struct("next_airline_id", "next_fl_num", "minute"))
    is_resolved = col("in_period").isNotNull() & col("stranded").isNotNull()
    return (
        slots.select(
            "*",
            _last_non_null(flown_slot, window).alias("in_period"),
            lag("minute").over(window).eqNullSafe(col("minute")).alias("same_minute"),
            lead("minute").over(window).isNull().alias("ends_walk"),
        )
        .filter(~is_flown | col("ends_walk"))
        .withColumn("asks", ~is_flown & ~is_resolved & ~col("same_minute"))
        .drop("period", "same_minute")
    )


def _find_next_flown_slots(period_matches: DataFrame) -> DataFrame:
    """Find the ``next`` flown slot for each route and minute flagged with ``asks``.

    This second pass spans the whole route, but needs only each period's earliest slot and the
    cancellations with no later flight in their period.
    """
    is_matched = col("in_period").isNotNull() & ~col("ends_walk")
    return (
        period_matches.filter(col("asks") | col("ends_walk"))
        .withColumn("settled_on", when(is_matched, epoch_day("minute")))
        .withColumn(
            "next",
            _last_non_null("in_period", _reverse_time_window(*ROUTE_KEY, "settled_on")),
        )
        .filter("asks")
        .select(*ROUTE_KEY, "minute", "next")
    )
