"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timezone

import pytest

from airside.distributed import skew
from airside.plans.catalog import JOBS
from tests.helpers import make_flight, collect_sorted_rows, write_dataset

DAY, NEXT_DAY = "2024-01-01", "2024-01-02"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        job: str, flights: list[dict], *columns: str, **tables
    ) -> list[tuple]:
        data_dir = write_dataset(tmp_path, flights=flights, **tables)
        return collect_sorted_rows(JOBS[job](spark, data_dir), *columns)

    return run_report


@pytest.fixture(params=[skew.HOT_GROUP_ROWS, 6, 1])
def any_density(request, monkeypatch):
    """Vary the skew threshold so that no groups, larger groups, or all multi-row groups are hot."""
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", request.param)


def make_leg(
    origin: int, dest: int, departs: int = 900, arrives: int = 1000, **overrides
) -> dict:
    """Build an on-time flight record, then apply any field overrides."""
    times = {"crs_dep_time": departs, "dep_time": departs}
    times |= {"crs_arr_time": arrives, "arr_time": arrives}
    return (
        make_flight(origin_airport_id=origin, dest_airport_id=dest, **times) | overrides
    )


def make_arrivals(late_count: int, on_time_count: int, **overrides) -> list[dict]:
    return [make_flight(arr_time=1001, **overrides)] * late_count + [
        make_flight(**overrides)
    ] * on_time_count


def test_connection_window_is_30_to_180_minutes_across_midnight(report):
    inbound = [
        make_leg(1, 2, 2200, 2330, arr_time=2331),
        make_leg(4, 2, 2200, 2330, arr_time=None),
    ]
    outbound = [
        make_leg(2, 3, 2359, 100),
        make_leg(2, 3, 2400, 100),
        make_leg(2, 3, 1, 100, fl_date=NEXT_DAY),
    ]
    outbound += [
        make_leg(2, 3, departs, 400, fl_date=NEXT_DAY) for departs in (230, 231)
    ]
    return_leg = make_leg(2, 1, 100, 200, fl_date=NEXT_DAY)
    competitor_leg = make_leg(2, 3, 100, 200, fl_date=NEXT_DAY, airline_id=2)
    # The first inbound flight misses the shortest of its three connections; the second misses all four.
    assert report(
        "airport_connections", [*inbound, *outbound, return_leg, competitor_leg]
    ) == [(1, 2, 7, 5, 5 / 7)]


def test_connection_window_includes_upper_bound_on_next_day(report, any_density):
    # Both connection windows open at 23:59. The second flight is westbound, so in local time
    # it arrives the day before it departs.
    inbound = [
        make_leg(1, 2, 2200, 2329),
        make_leg(4, 2, 229, 2329, fl_date=NEXT_DAY, arr_time=159),
    ]
    outbound = [
        make_leg(2, 3, departs, 400, fl_date=NEXT_DAY) for departs in (228, 229, 230)
    ]
    assert report("airport_connections", inbound + outbound) == [(1, 2, 4, 1, 1 / 4)]


def test_connections_count_duplicates_and_group_null_ids(report, any_density):
    flights = [
        make_leg(1, 2, arr_time=1001),
        make_leg(1, 2, arr_time=950),
        make_leg(2, 3, 1030, 1200),
    ] * 3
    flights += [
        make_leg(1, 2, airline_id=None),
        make_leg(2, None, 1100, 1200, airline_id=None),
    ]
    flights += [make_leg(1, None, arr_time=975), make_leg(None, 3, 1100, 1200)]
    flights += [
        make_leg(1, 2, fl_date=None),
        make_leg(1, 2, None),
        make_leg(2, 3, 1100, None),
    ]
    assert report("airport_connections", flights) == [
        (None, 2, 1, 0, 0.0),
        (1, None, 1, 1, 1.0),
        (1, 2, 18, 9, 0.5),
    ]


def test_empty_input_returns_no_connections(report):
    assert report("airport_connections", []) == []


def test_peak_hour_excludes_window_end_and_breaks_ties_by_earliest_start(report):
    today = [make_leg(1, 2, departs) for departs in (800, 859, 900, 2301, 2330, 2400)]
    tomorrow = [make_leg(1, 2, departs, fl_date=NEXT_DAY) for departs in (1, 500, 500)]
    assert report("airport_peak_hour", today + tomorrow) == [
        (1, date(2024, 1, 1), datetime(2024, 1, 1, 23, 1), 3, 5),
        (1, date(2024, 1, 2), datetime(2024, 1, 2, 0, 0), 2, 4),
    ]


def test_replacement_must_depart_strictly_later_and_arrive(report):
    cancelled = [
        make_leg(1, 2, 2300, dep_time=None),
        make_leg(1, 2, 900, dep_time=None, fl_date=NEXT_DAY),
    ]
    ineligible = [
        make_leg(1, 2, 2300, fl_num=2),
        make_leg(1, 2, 2310, arr_time=None),
        make_leg(2, 1, 2320),
    ]
    tied = [
        make_leg(1, 2, 2400, airline_id=3),
        make_leg(1, 2, 2400, airline_id=2, fl_num=9),
    ]
    tied += [make_leg(1, 2, 0, fl_date=NEXT_DAY, airline_id=2, fl_num=8)]
    assert report("next_flight_after_cancellation", cancelled + ineligible + tied) == [
        (DAY, 1, 1, 1, 2, 2, 8, 60),
        (NEXT_DAY, 1, 1, 1, 2, None, None, None),
    ]


def test_replacement_matches_across_months_and_for_duplicate_cancellations(
    report, any_density
):
    def make_dated_leg(day: str, departs: int, **overrides) -> dict:
        return make_leg(1, 2, departs, fl_date=day, **overrides)

    operated = [
        make_dated_leg(DAY, 900),
        make_dated_leg(DAY, 1000, fl_num=2),
        make_dated_leg("2024-01-31", 2400, fl_num=3),
    ]
    operated += [make_dated_leg("2024-04-01", 0, fl_num=4)] * 2
    times = [("2023-12-31", 2300), (DAY, 900), (DAY, 1000), ("2024-01-31", 2400)]
    times += [("2024-03-31", 2300), ("2024-04-01", 0)]
    cancelled = [make_dated_leg(day, departs, dep_time=None) for day, departs in times]
    expected = [
        ("2023-12-31", 1, 600),
        (DAY, 2, 60),
        (DAY, 3, 30 * 1440 + 840),
        ("2024-01-31", 4, 60 * 1440),
        ("2024-03-31", 4, 60),
        ("2024-04-01", None, None),
    ]
    columns = ["fl_date", "next_fl_num", "wait_minutes"]
    actual = report(
        "next_flight_after_cancellation", operated + cancelled * 2, *columns
    )
    assert actual[::2] == actual[1::2] == expected


def test_replacement_requires_route_and_airline_but_not_flight_number(
    report, any_density
):
    cancelled = [make_leg(1, 2, 800, dep_time=None, airline_id=None, fl_num=None)]
    cancelled += [
        make_leg(1, 2, 1000, dep_time=None),
        make_leg(None, 2, 800, dep_time=None),
    ]
    cancelled += [
        make_leg(1, 2, None),
        make_leg(1, 2, 800, dep_time=None, fl_date=None),
    ]
    operated = [
        make_leg(1, 2, 900, airline_id=None),
        make_leg(None, 2, 900),
        make_leg(1, 2, 1000, fl_num=7),
    ]
    operated += [make_leg(1, 2, departs, fl_num=None) for departs in (1000, 1100)]
    operated += [make_leg(1, 2, 1100, airline_id=2)]
    assert report("next_flight_after_cancellation", cancelled + operated) == [
        (DAY, None, None, 1, 2, 1, 7, 120),
        (DAY, 1, 1, 1, 2, 1, None, 60),
    ]


@pytest.mark.parametrize("flights", [[], [make_flight()]])
def test_returns_no_replacements_without_cancellations(report, flights):
    assert report("next_flight_after_cancellation", flights) == []


def test_double_booking_requires_at_least_one_minute_of_overlap(report):
    airports = [
        {"code": n, "description": "", "utc_offset_minutes": 60 * (n - 1)}
        for n in (1, 2)
    ]
    # In UTC: 22:00 to 23:00, 23:00 to 00:30, and 00:29 to 01:00.
    legs = [make_leg(1, 2, 2200, 2400), make_leg(2, 1, 2400, 30, fl_num=2)]
    legs += [make_leg(1, 2, 29, 200, fl_num=3, fl_date=NEXT_DAY)] * 2
    first_departure = datetime(2024, 1, 1, 23, tzinfo=timezone.utc)
    second_departure = datetime(2024, 1, 2, 0, 29, tzinfo=timezone.utc)
    assert report("aircraft_double_bookings", legs, airport_codes=airports) == [
        ("N1", 1, 2, first_departure, 1, 3, second_departure, 1)
    ]


def test_itinerary_counts_discontinuities_and_skips_cancelled_legs(report):
    legs = [
        make_leg(1, 2, 0),
        make_leg(1, 2, 0),
        make_leg(3, 4, 900),
        make_leg(2, 5, 900),
        make_leg(4, 1, 2400),
    ]
    legs += [make_leg(7, 8, 1200, dep_time=None), make_leg(1, 2, 0, fl_date=NEXT_DAY)]
    assert report("aircraft_daily_itinerary", legs) == [
        ("N1", DAY, "1>2>5>3>4>1", 4, 1, True),
        ("N1", NEXT_DAY, "1>2", 1, 0, False),
    ]


def test_through_flight_stop_requires_at_least_one_minute_and_same_date(report):
    legs = [
        make_leg(1, 2, 900, 1000),
        make_leg(2, 3, 1000, 1100),
        *[make_leg(2, 4, 1001, 1100)] * 2,
    ]
    legs += [
        make_leg(2, 5, 1100, 1200, tail_num="N2"),
        make_leg(2, 5, 1100, 1200, fl_date=NEXT_DAY),
    ]
    legs += [make_leg(6, 1, 2300, 30)]
    assert report("through_flight_stops", legs) == [(DAY, 1, 1, "N1", 1, 2, 4, 1)]


def make_rotation(*delays: tuple[int, int]) -> list[dict]:
    """Build connected legs three hours apart with the given departure and arrival delays."""

    def to_hhmm(hour: int, minutes: int = 0) -> int:
        return (hour + minutes // 60) * 100 + minutes % 60

    return [
        make_leg(n, n + 1, to_hhmm(3 * n), to_hhmm(3 * n + 1))
        | {
            "dep_time": to_hhmm(3 * n, dep_delay),
            "arr_time": to_hhmm(3 * n + 1, arr_delay),
        }
        for n, (dep_delay, arr_delay) in enumerate(delays)
    ]


def test_delay_propagation_buckets_start_at_1_15_and_60_minutes(report):
    legs = make_rotation(
        (0, 0), (2, 1), (14, 14), (15, 15), (20, 59), (40, 60), (55, 90)
    )
    assert report("delay_carry_over", [*legs, make_leg(20, 21, 2300, 2330)]) == [
        (1, "15_59", 2, 37.0, 30.0, 2),
        (1, "1_14", 2, 7.5, 14.5, 1),
        (1, "60_plus", 1, 60.0, 55.0, 1),
        (1, "on_time", 1, 0.0, 2.0, 0),
    ]


def test_knock_on_delay_requires_15_minute_arrival_and_departure_delays(report):
    legs = make_rotation((0, 15), (15, 30), (20, 14), (40, 40), (14, 25), (16, 99))
    disconnected_leg = make_leg(20, 21, 2200, 2300, dep_time=2250)
    columns = ["leg_no", "root_arr_delay", "knock_on_legs", "knock_on_minutes"]
    actual = report("knock_on_delay_roots", [*legs, disconnected_leg], *columns)
    assert actual == [(1, 15, 2, 35), (5, 25, 1, 16)]


def test_chronically_late_streak_spans_year_boundary_and_ends_at_missing_month(report):
    monthly_counts = {"2023-12": (6, 4), "2024-01": (11, 0), "2024-03": (6, 5)}
    monthly_counts |= {"2024-04": (5, 5), "2024-05": (9, 0)}
    flights = [
        row
        for month, counts in monthly_counts.items()
        for row in make_arrivals(*counts, fl_date=f"{month}-15")
    ]
    assert [row[4:] for row in report("chronically_late_flights", flights)] == [
        ("2023-12", "2024-01", 2, 21, 17),
        ("2024-03", "2024-03", 1, 11, 6),
    ]


def test_disruption_days_break_ties_by_date_and_exclude_average_days(report):
    daily_counts = {1: (1, 1), 2: (0, 6), 3: (1, 0), 4: (2, 1), 5: (1, 0), 6: (2, 0)}
    flights = [
        row
        for day, counts in daily_counts.items()
        for row in make_arrivals(*counts, fl_date=f"2024-01-0{day}")
    ]
    flights += [make_flight(fl_date="2024-01-06", dep_time=None, arr_time=None)]
    flights += make_arrivals(1, 1, origin_airport_id=9)
    assert report("airport_disruption_days", flights) == [
        (1, 1, date(2024, 1, 6), 3, 3, 1.5),
        (1, 2, date(2024, 1, 3), 1, 1, 0.5),
        (1, 3, date(2024, 1, 4), 3, 2, 1.5),
    ]


def test_worst_routes_require_ten_flights_and_break_ties_by_count_then_id(report):
    route_counts = {
        2: (9, 0),
        3: (5, 5),
        4: (10, 10),
        5: (5, 5),
        6: (6, 4),
        7: (1, 9),
        8: (0, 10),
    }
    flights = [
        row
        for dest, counts in route_counts.items()
        for row in make_arrivals(*counts, dest_airport_id=dest)
    ]
    flights.append(make_flight(dest_airport_id=2, arr_time=None))
    actual = report(
        "worst_routes_per_airline", flights, "route_rank", "dest_airport_id"
    )
    assert actual == [(1, 6), (2, 4), (3, 3), (4, 5), (5, 7)]


def test_tied_airlines_share_rank_and_only_consecutive_months_are_compared(report):
    flights = make_arrivals(1, 1, fl_date="2023-12-31") + make_arrivals(
        0, 1, fl_date="2024-02-29"
    )
    flights += make_arrivals(2, 2, fl_date="2023-12-01", airline_id=2)
    flights += make_arrivals(1, 0, fl_date="2023-12-01", airline_id=3) + make_arrivals(
        0, 1, airline_id=3
    )
    assert report("airline_monthly_ranking", flights) == [
        ("2023-12", 1, 2, 0.5, 1, None, None),
        ("2023-12", 2, 4, 0.5, 1, None, None),
        ("2023-12", 3, 1, 1.0, 3, None, None),
        ("2024-01", 3, 1, 0.0, 1, 1.0, 3),
        ("2024-02", 1, 1, 0.0, 1, None, None),
    ]


def test_rolling_late_rate_window_spans_seven_calendar_days(report):
    flights = make_arrivals(2, 0, fl_date="2024-02-24") + make_arrivals(
        0, 2, fl_date="2024-03-01"
    )
    flights += make_arrivals(1, 1, fl_date="2024-03-02")
    actual = report(
        "rolling_late_rate", flights, "flight_date", "judged_7d", "late_rate_7d"
    )
    assert [row[1:] for row in actual] == [(2, 1.0), (4, 0.5), (4, 0.25)]


def test_route_competitors_match_on_direction_and_use_15_minute_delay_threshold(report):
    airline_flights = [
        make_flight(arr_time=1014),
        make_flight(arr_time=1015),
        make_flight(arr_time=None),
    ]
    other_airline_flights = [
        make_flight(airline_id=2, arr_time=1100),
        make_leg(2, 1, airline_id=3),
    ]
    assert report("route_rivals", airline_flights + other_airline_flights) == [
        (1, 2, 1, 1, 3, 0.75, 0.5, 1.0),
        (1, 2, 2, 1, 1, 0.25, 1.0, 0.5),
    ]


def test_carrier_code_reused_by_another_airline_is_flagged_as_shared(report):
    flights = [
        make_flight(),
        make_flight(fl_date=NEXT_DAY, carrier="BB"),
        make_flight(fl_date="2024-02-30"),
    ]
    flights += [
        make_flight(fl_date="2024-03-01", carrier=None),
        make_flight(fl_date=NEXT_DAY, airline_id=2),
    ]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert report("carrier_code_history", flights) == [
        (1, "AA", first_day, first_day, 1, False, True),
        (1, "BB", second_day, second_day, 1, True, False),
        (2, "AA", second_day, second_day, 1, True, True),
    ]


def test_route_is_dropped_and_resumed_across_missing_month(report):
    days = ["2023-11-30", "2023-12-01", "2023-12-01", "2023-12-31", "2024-02-29"]
    flights = [make_flight(fl_date=day) for day in days]
    flights += [
        make_leg(2, 1, fl_date="2024-02-01", dep_time=None),
        make_leg(3, 3, fl_date="2024-05-01"),
    ]
    assert [row[1:] for row in report("route_network_changes", flights)] == [
        (1, 2, "2023-12", "kept", 2, 1),
        (1, 2, "2024-01", "dropped", 0, 2),
        (1, 2, "2024-02", "resumed", 1, 0),
        (2, 1, "2024-02", "opened", 1, 0),
    ]
