"""Tests for reports, using small inputs whose results can be verified by hand."""

from datetime import date

import pytest

from airside.operators import (
    aircraft,
    airports,
    durations,
    suppliers,
    timetable,
    trends,
)
from tests.helpers import make_flight, make_dataframe, make_message, collect_sorted_rows


def test_repairs_only_unambiguous_tail_numbers(spark):
    # These malformed tail numbers are synthetic.
    tail_numbers = [
        "n123ab",
        "N123AB ",
        'N129CD, "leased"',
        "N123",
        "N123A",
        "N12",
        "129CD",
        "123",
    ]
    tail_numbers += ["N123AB", "N129CD"] * 20
    flights = [make_flight(tail_num=tail) for tail in [*tail_numbers, "n9", "", None]]
    flights.append(make_flight(airline_id=2, tail_num="n129cd"))
    repairs = suppliers.tail_number_repairs(make_dataframe(spark, flights))
    assert collect_sorted_rows(repairs, "tail_num", "repaired_tail_num", "damage") == [
        ("129CD", "N129CD", "cut"),
        ("N123", "N123AB", "cut"),
        ("N123A", "N123AB", "cut"),
        ("N123AB ", "N123AB", "blank"),
        ('N129CD, "leased"', "N129CD", "remark"),
        ("n123ab", "N123AB", "case"),
    ]


def test_valid_tail_numbers_are_not_repaired(spark):
    flight_counts = {
        "N123AB": 500,
        "N123ABX": 1,
        "N900ZZ": 200,
        "N900ZZ-OLD": 1,
        "N77": 300,
        "N771": 300,
    }
    flights = [
        make_flight(tail_num=tail)
        for tail, count in flight_counts.items()
        for _ in range(count)
    ]
    assert suppliers.tail_number_repairs(make_dataframe(spark, flights)).isEmpty()


def test_detects_drift_in_file_with_shifted_times(spark):
    history_df = make_dataframe(
        spark, [make_flight()] * 80 + [make_flight(arr_time=1020)] * 20
    )
    shifted_df = history_df.withColumn("arr_time", history_df.arr_time + 100)
    delivered_df = history_df.selectExpr("*", "'usual' AS file_name").union(
        shifted_df.selectExpr("*", "'shifted'")
    )
    drift_by_file = {
        row.file_name: row
        for row in suppliers.delivery_drift(delivered_df, history_df).collect()
    }
    assert drift_by_file["usual"].drift == 0
    assert (
        drift_by_file["shifted"].drift > 1
        and drift_by_file["shifted"].most_changed == "60_plus"
    )


def test_feed_health_deduplicates_messages(spark):
    late = make_message(1, "departed", 0, sent=130)
    early = make_message(2, "departed", 10, sent=0)
    health = suppliers.compute_feed_health(
        make_dataframe(spark, [late, late, late, early], "flight_feed")
    )
    assert collect_sorted_rows(health) == [(1, "departed", 2, 2, 1, 1, 60.0, 130.0)]


def test_reverting_schedule_starts_new_period(spark):
    flights = [
        make_flight(fl_date="2024-01-01", arr_time=1015),
        make_flight(fl_date="2024-01-05"),
        make_flight(fl_date="2024-01-06", crs_dep_time=845),
        make_flight(fl_date="2024-01-07", arr_time=None),
    ]
    periods = timetable.find_timetable_periods(make_dataframe(spark, flights))
    assert collect_sorted_rows(
        periods, "period_no", "crs_dep_time", "last_date", "delayed_share"
    ) == [
        (1, 900, date(2024, 1, 5), 0.5),
        (2, 845, date(2024, 1, 6), 0.0),
        (3, 900, date(2024, 1, 7), None),
    ]


def test_phase_delays_sum_to_arrival_delay(spark):
    delayed_flight = make_flight(
        airline_id=2, dep_time=920, taxi_out=25.0, taxi_in=7.0, arr_time=1030
    )
    phases = durations.delay_by_phase(
        make_dataframe(spark, [make_flight(), make_flight(), delayed_flight])
    )
    assert collect_sorted_rows(phases) == [
        (1, 2, 0, 0, 0, 0, 0),
        (2, 1, 30, 20, 15, -7, 2),
    ]


def test_utilisation_handles_time_zones_and_duplicates(spark):
    airport_codes = [
        {"code": code, "description": "", "utc_offset_minutes": offset}
        for code, offset in [(1, -300), (2, -420)]
    ]
    flights = [
        make_flight(),
        make_flight(),
        make_flight(fl_date="2024-01-02"),
        make_flight(dep_time=None),
    ]
    utilisation = aircraft.compute_utilisation(
        make_dataframe(spark, flights),
        make_dataframe(spark, airport_codes, "airport_codes"),
    )
    assert collect_sorted_rows(utilisation) == [("N1", "2024-01", 2, 2, 6.0, 3.0)]


def test_stand_demand_includes_aircraft_parked_for_multiple_days(spark):
    return_leg = {"origin_airport_id": 2, "dest_airport_id": 1, "crs_dep_time": 1200}
    flights = [
        make_flight(tail_num="A"),
        make_flight(
            tail_num="A", fl_date="2024-01-09", crs_arr_time=1300, **return_leg
        ),
        make_flight(tail_num="B", fl_date="2024-01-05"),
        make_flight(
            tail_num="B", fl_date="2024-01-05", crs_arr_time=1300, **return_leg
        ),
    ]
    assert collect_sorted_rows(
        airports.compute_stand_demand(
            aircraft.turnarounds(make_dataframe(spark, flights))
        )
    ) == [
        (2, date(2024, 1, 1), 1, 0, 1),
        (2, date(2024, 1, 5), 1, 1, 2),
        (2, date(2024, 1, 9), 0, 1, 1),
    ]


def test_departure_queue_spans_midnight(spark):
    def make_departure(day: int, dep_time: int, taxi_out: float) -> dict:
        return make_flight(
            fl_date=f"2024-01-0{day}",
            crs_dep_time=dep_time,
            dep_time=dep_time,
            taxi_out=taxi_out,
        )

    flights = [
        make_departure(1, 2340, 20.0),
        make_departure(1, 2350, 30.0),
        make_departure(2, 0, 4.0),
    ]
    flights.append(make_departure(2, 20, 8.0))
    assert collect_sorted_rows(
        airports.compute_taxi_out_by_queue_length(make_dataframe(spark, flights))
    ) == [
        (1, 0, 2, 14.0),
        (1, 1, 2, 17.0),
    ]


def test_route_mix_shift_is_not_attributed_to_performance(spark):
    def make_month_flights(
        fl_date: str, on_time_count: int, late_count: int
    ) -> list[dict]:
        late_route_flight = make_flight(
            fl_date=fl_date, dest_airport_id=3, arr_time=1100
        )
        return [make_flight(fl_date=fl_date)] * on_time_count + [
            late_route_flight
        ] * late_count

    flights = (
        make_month_flights("2023-12-31", 3, 1)
        + make_month_flights("2024-01-01", 1, 3)
        + make_month_flights("2024-03-01", 1, 1)
    )
    changes = trends.decompose_lateness_changes(make_dataframe(spark, flights))
    assert collect_sorted_rows(changes) == [(1, "2024-01", 0.75, 0.25, 0.0, 0.5)]


def test_correlated_delays_widen_margin_of_error(spark):
    flights = [make_flight()] * 50 + [
        make_flight(fl_date="2024-01-02", arr_time=1100)
    ] * 50
    margins = trends.compute_lateness_margins(
        make_dataframe(spark, [*flights, make_flight(airline_id=2)])
    )
    two_day_row, one_day_row = collect_sorted_rows(
        margins, "airline_id", "margin", "naive_margin"
    )
    assert two_day_row == pytest.approx((1, 0.98, 0.098))
    assert one_day_row == (2, None, 0.0)
