"""Check recovered values against ground truth that the tests mask beforehand."""

import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from airside.operators import recovery
from airside.operators.suppliers import with_repaired_tails
from airside.schema import FLIGHT_KEY
from airside.sources.datasets import load
from tests.helpers import make_flight, make_dataframe, collect_sorted_rows


def flight_sample_predicate(num_buckets: int):
    return pmod(xxhash64(*FLIGHT_KEY), num_buckets) == 0


def make_leg(
    tail_num: str | None, origin: int, dest: int, departs: int, **overrides
) -> dict:
    """Build a one-hour flight record with optional field overrides."""
    route = {"origin_airport_id": origin, "dest_airport_id": dest}
    times = {"crs_dep_time": departs, "crs_arr_time": departs + 100}
    return make_flight(tail_num=tail_num, **route, **times) | overrides


def test_time_repair_handles_midnight_and_skips_unrecoverable_values(spark):
    flights = [
        make_flight(fl_num=1, dep_time=None, wheels_off=5),
        make_flight(fl_num=2, wheels_on=2358, arr_time=9999),
        make_flight(fl_num=3, dep_time=None, wheels_off=None),
        make_flight(fl_num=4, dep_time=975, taxi_out=float("nan")),
        make_flight(fl_num=5, wheels_off=1500),
    ]
    repairs = recovery.find_clock_time_repairs(make_dataframe(spark, flights))
    assert collect_sorted_rows(
        repairs, "fl_num", "column_name", "reported_time", "repaired_time"
    ) == [
        (1, "dep_time", None, 2355),
        (2, "arr_time", 9999, 3),
    ]


@pytest.mark.parametrize(
    ("departures", "expected"),
    [
        ([601, 1100, 1100, 1759], [1100]),
        ([959, 1000, 1701], [1000]),
        ([1700], [1700]),
        ([1100, 1400], []),
    ],
)
def test_tail_inference_requires_exactly_one_flight_within_gap(
    spark, departures, expected
):
    with_tail = [make_leg("A", 1, 2, 600, crs_arr_time=1000), make_leg("A", 3, 1, 1800)]
    without_tail = [make_leg(None, 2, 3, dep_time) for dep_time in departures] + [
        make_leg(None, 3, 2, 1200)
    ]
    inferred_df = recovery.missing_tail_numbers(
        make_dataframe(spark, with_tail + without_tail)
    )
    assert collect_sorted_rows(inferred_df, "crs_dep_time", "tail_num") == [
        (dep_time, "A") for dep_time in expected
    ]


def test_tail_inference_skips_ambiguous_matches(spark):
    with_tail = [
        make_leg("A", 1, 2, 600),
        make_leg("A", 3, 1, 1200),
        make_leg("B", 1, 2, 900),
        make_leg("B", 3, 1, 1800),
    ]
    with_tail += [
        make_leg("C", 1, 4, 600),
        make_leg("C", 5, 6, 1200),
        make_leg("C", 7, 1, 1800),
    ]
    ambiguous_legs = [make_leg(None, 4, 5, 800, fl_num=fl_num) for fl_num in (1, 2)]
    without_tail = [
        make_leg(None, 2, 3, 1030),
        *ambiguous_legs,
        make_leg("", 6, 7, 1500),
    ]
    inferred_df = recovery.missing_tail_numbers(
        make_dataframe(spark, with_tail + without_tail)
    )
    assert collect_sorted_rows(inferred_df, "crs_dep_time", "tail_num") == [(1500, "C")]


def test_corrupted_tail_numbers_are_restored(spark, sample_dir):
    flights = load(spark, sample_dir, "flights")
    frequent_tails = (
        flights.groupBy("airline_id", "tail_num").count().filter("count > 100")
    )
    clean_df = flights.join(frequent_tails, ["airline_id", "tail_num"], "left_semi")
    # These corruptions are synthetic.
    tail = col("tail_num")
    corruptions = [
        tail.substr(2, 9),
        tail.substr(1, 5),
        lower(tail),
        concat(tail, lit(" (wet)")),
    ]
    corrupted = get(array(corruptions), pmod(xxhash64(*FLIGHT_KEY), 200).cast("int"))
    rows = clean_df.withColumns({"true": tail, "damaged": corrupted})
    repaired_df = with_repaired_tails(
        rows.withColumn("tail_num", coalesce("damaged", tail))
    )
    rows = collect_sorted_rows(repaired_df, "true", "damaged", "tail_num")
    assert all(actual in (expected, corrupted) for expected, corrupted, actual in rows)
    restored_flags = [
        actual == expected for expected, corrupted, actual in rows if corrupted
    ]
    assert (
        len(restored_flags) > 300 and sum(restored_flags) / len(restored_flags) > 0.95
    )


def test_masked_tail_numbers_are_recovered(spark, sample_dir):
    flights = load(spark, sample_dir, "flights")
    masked_df = flights.withColumn(
        "tail_num", when(~flight_sample_predicate(20), col("tail_num"))
    )
    inferred_df = recovery.missing_tail_numbers(masked_df).filter(
        flight_sample_predicate(20)
    )
    inferred, ground_truth = (
        set(collect_sorted_rows(df, *FLIGHT_KEY, "tail_num"))
        for df in (inferred_df, flights)
    )
    assert len(inferred) > 300
    assert len(inferred & ground_truth) / len(inferred) > 0.95


@pytest.mark.parametrize("shift", [-180, 0, 90])
def test_infers_time_zone_from_round_trip(spark, shift):
    def make_scheduled_leg(origin: int, dest: int, minutes: int) -> dict:
        hour, minute = divmod(9 * 60 + minutes, 60)
        return make_leg("A", origin, dest, 900) | {"crs_arr_time": hour * 100 + minute}

    flights = make_dataframe(
        spark,
        [
            make_scheduled_leg(1, 2, 130 + shift),
            make_scheduled_leg(2, 1, 115 - shift),
            make_scheduled_leg(1, 3, 60),
        ],
    )
    airport_codes = [{"code": 1, "description": "One", "utc_offset_minutes": -300}]
    zones = recovery.infer_airport_time_zones(
        flights, make_dataframe(spark, airport_codes, "airport_codes")
    )
    assert collect_sorted_rows(zones) == [(2, -300 + shift, 1, 1.0, None)]


def test_inferred_time_zones_match_lookup_table(spark, sample_dir):
    flights, airports = (
        load(spark, sample_dir, name) for name in ("flights", "airport_codes")
    )
    zones = recovery.infer_airport_time_zones(flights, airports).dropna()
    offsets = collect_sorted_rows(zones, "implied_offset", "listed_offset")
    assert len(offsets) > 30
    assert (
        sum(inferred == expected for inferred, expected in offsets) / len(offsets)
        > 0.95
    )
