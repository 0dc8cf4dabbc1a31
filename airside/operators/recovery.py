"""Infer missing or invalid values from related data.

These functions propose values without applying them, and only where the data determines the value
unambiguously or by a clear vote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    floor,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from airside.distributed.ordered import GroupWindows, apply_over_ordered_groups
from airside.distributed.percentiles import histogram, percentiles
from airside.distributed.skew import find_hot_groups, join_many_to_many
from airside.functions.arithmetic import rate, varies
from airside.functions.clock import minutes_to_hhmm, is_clock_time, minute_of_day
from airside.functions.lateness import MAX_TAXI_MINUTES, scheduled_span
from airside.operators.lookups import join_lookup
from airside.schema import FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import materialize

# Maps each taxi duration column to its start and end time columns.
TAXI_ENDPOINT_COLUMNS = {
    "taxi_out": ("dep_time", "wheels_off"),
    "taxi_in": ("wheels_on", "arr_time"),
}

# Nearly all UTC offsets differ by a multiple of this many minutes.
UTC_OFFSET_STEP_MINUTES = 30

_DAILY_ROUTE_KEY = ["airline_id", "fl_date", *ROUTE_KEY]


def find_clock_time_repairs(flights: DataFrame) -> DataFrame:
    """Derive missing or invalid actual times from a taxi duration and its other endpoint.

    Without these times, a completed flight counts as cancelled or diverted, or has no known delay.
    """

    def build_repair(
        target_column: str, source_column: str, taxi_column: str, sign: int
    ) -> Column:
        taxi_minutes = when(
            col(taxi_column).between(1, MAX_TAXI_MINUTES),
            F.round(taxi_column).cast("int"),
        )
        inferred_time = minutes_to_hhmm(
            minute_of_day(source_column) + taxi_minutes * sign
        )
        return struct(
            lit(target_column).alias("column_name"),
            col(target_column).alias("reported_time"),
            when(minute_of_day(target_column).isNull(), inferred_time).alias(
                "repaired_time"
            ),
        )

    repairs = []
    has_one_invalid_endpoint = lit(False)
    for taxi_column, (start, end) in TAXI_ENDPOINT_COLUMNS.items():
        repairs += [
            build_repair(start, end, taxi_column, -1),
            build_repair(end, start, taxi_column, 1),
        ]
        has_one_invalid_endpoint |= is_clock_time(start).eqNullSafe(
            True
        ) != is_clock_time(end).eqNullSafe(True)
    return (
        flights.filter(has_one_invalid_endpoint)
        .select(*FLIGHT_KEY, inline(array(*repairs)))
        .filter(col("repaired_time").isNotNull())
    )


def missing_tail_numbers(flights: DataFrame) -> DataFrame:
    """Infer missing tail numbers of departed flights from gaps in aircraft rotations.

    A gap occurs when an aircraft arrives at one airport and next departs from another on the same
    day. A flight on that route matches if it is scheduled between that arrival and departure. The
    tail number is inferred only if the match between flight and gap is one-to-one.
    """
    departure_minute = minute_of_day("crs_dep_time")
    departed = flights.filter(
        col("dep_time").isNotNull() & is_clock_time("crs_dep_time")
    )
    departed = departed.withColumns(
        {"departs": departure_minute, "lands": departure_minute + scheduled_span()}
    )
    has_tail = col("tail_num") != ""
    missing_tails = departed.filter(col("tail_num").isNull() | ~has_tail)

    # Join on distinct times only, so the cost per route does not grow with its traffic.
    slot_key = [*_DAILY_ROUTE_KEY, "departs", "lands"]
    gap_key = [*_DAILY_ROUTE_KEY, "opens", "closes"]
    slots = materialize(
        missing_tails.groupBy(*slot_key, "crs_dep_time").agg(
            _single_value_or_null("fl_num")
        ),
        "nameless",
    )
    gaps = _find_rotation_gaps(departed.filter(has_tail)).groupBy(gap_key)
    gaps = gaps.agg(when(count("*") == 1, F.min("tail_num")).alias("tail_num"))
    is_within_gap = (col("opens") <= col("departs")) & (col("lands") <= col("closes"))
    is_hot_key = find_hot_groups(slots, _DAILY_ROUTE_KEY, quadratic=True)
    matches = materialize(
        join_many_to_many(slots, gaps, _DAILY_ROUTE_KEY, is_within_gap, is_hot_key),
        "fits",
    )

    def select_unique_matches(keys: list[str]) -> DataFrame:
        unique_match = when(count("*") == 1, first(struct(matches.columns))).alias(
            "only"
        )
        return matches.groupBy(keys).agg(unique_match).select("only.*").dropna()

    one_to_one_matches = select_unique_matches(slot_key).join(
        select_unique_matches(gap_key), matches.columns, "left_semi"
    )
    return one_to_one_matches.select(
        *FLIGHT_KEY, "dest_airport_id", "crs_dep_time", "tail_num"
    )


def _single_value_or_null(column_name: str) -> Column:
    """Aggregate a column to the group's only distinct value, or null if there are several."""
    return when(~varies(column_name), F.min(column_name)).alias(column_name)


def _find_rotation_gaps(flights: DataFrame) -> DataFrame:
    """Find legs missing from each aircraft's daily rotation and the interval each must fall within."""
    aircraft_day_key = ["tail_num", "airline_id", "fl_date"]
    sort_columns = ["departs", *ROUTE_KEY, "lands"]

    def build_gaps(legs: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_previous(legs, "lands", "dest_airport_id").select(
            *aircraft_day_key,
            col("previous.dest_airport_id").alias("origin_airport_id"),
            col("origin_airport_id").alias("dest_airport_id"),
            col("previous.lands").alias("opens"),
            col("departs").alias("closes"),
        )

    origin, dest = map(col, ROUTE_KEY)
    candidate_gaps = apply_over_ordered_groups(
        flights.select(*aircraft_day_key, *sort_columns),
        aircraft_day_key,
        sort_columns,
        build_gaps,
    )
    return candidate_gaps.filter(origin != dest)


def infer_airport_time_zones(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer each airport's UTC offset from the schedule and return it alongside the listed offset.

    Flight time is roughly equal in both directions, so the local-time durations differ by twice the
    difference in offsets. Each neighbouring airport with a listed offset and flights in both
    directions casts one vote, and ties go to the higher offset. The result can fill in the missing
    offsets that leave UTC times null.

    Winds and uneven schedule padding can shift a single vote by half an hour, so use
    ``neighbour_count`` and ``agreement`` to gauge confidence. Airports with no votes are omitted.
    """
    origin, dest = map(col, ROUTE_KEY)
    duration_counts = histogram(
        flights.filter(origin != dest), ROUTE_KEY, scheduled_span()
    )
    median_durations = materialize(
        percentiles(duration_counts, ROUTE_KEY, {"span": 50}, bounded=True), "spans"
    )
    round_trips = median_durations.toDF("neighbour", "airport_id", "there").join(
        median_durations.toDF("airport_id", "neighbour", "back"),
        ["airport_id", "neighbour"],
    )
    offset_diff = (
        floor((col("there") - col("back")) / 2 / UTC_OFFSET_STEP_MINUTES + 0.5)
        * UTC_OFFSET_STEP_MINUTES
    )
    inferred_offsets = (
        join_lookup(round_trips, "neighbour", airports, "offset", "utc_offset_minutes")
        .filter(col("offset").isNotNull())
        .groupBy("airport_id", (col("offset") + offset_diff).alias("vote"))
        .count()
        .groupBy("airport_id")
        .agg(
            max_by("vote", struct("count", "vote")).alias("implied_offset"),
            F.sum("count").alias("neighbour_count"),
            rate(F.max("count"), F.sum("count")).alias("agreement"),
        )
    )
    return join_lookup(
        inferred_offsets, "airport_id", airports, "listed_offset", "utc_offset_minutes"
    )
