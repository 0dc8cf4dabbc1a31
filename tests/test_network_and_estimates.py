"""Check results that cannot be expressed in SQL against directly computed solutions."""

import math
from collections import Counter

import numpy as np
import pytest
from airside.operators import estimates, network
from airside.plans.airports import approx_distinct_aircraft
from airside.plans.flights import (
    flight_pairs_preview,
    same_flight_pairs,
    stratified_flight_sample,
)
from airside.sources.datasets import load
from tests.helpers import (
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
)


def make_leg(origin: int, dest: int, **overrides) -> dict:
    return make_flight(origin_airport_id=origin, dest_airport_id=dest, **overrides)


def assert_is_page_rank(ranks_df, flights, rtol: float) -> None:
    rows = collect_sorted_rows(
        flights, "origin_airport_id", "dest_airport_id", "dep_time"
    )
    routes = [
        (origin, dest)
        for origin, dest, dep_time in rows
        if origin != dest and dep_time is not None
    ]
    ids = sorted({airport for route in routes for airport in route})
    adjacency = np.zeros((len(ids), len(ids)))
    for origin, dest in routes:
        adjacency[ids.index(origin), ids.index(dest)] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(ids)
    )
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition.T, np.full(len(ids), 0.15 / len(ids))
    )
    airports, departures, scores = zip(*collect_sorted_rows(ranks_df))
    assert (list(airports), list(departures)) == (ids, out_degree.ravel().tolist())
    np.testing.assert_allclose(scores, expected, rtol=rtol)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_pagerank_matches_exact_solution(spark, request, dataset):
    flights = load(spark, request.getfixturevalue(dataset), "flights")
    assert_is_page_rank(network.airport_rank(flights), flights, 1e-10)


def test_pagerank_handles_chain_ending_in_dangling_node(spark):
    chain = [make_leg(n, n + 1) for n in range(10, 22)]
    flights = make_dataframe(
        spark,
        [
            make_leg(1, 2),
            make_leg(1, 2),
            make_leg(1, 3),
            make_leg(2, 3),
            make_leg(4, 4),
            *chain,
        ],
    )
    assert_is_page_rank(network.airport_rank(flights), flights, 1e-10)


def test_shortest_paths_have_no_depth_limit(spark):
    cycle_df = make_dataframe(spark, [make_leg(n, (n + 1) % 21) for n in range(21)])
    expected = [(1, a, b, (b - a) % 21) for a in range(21) for b in range(21) if a != b]
    assert collect_sorted_rows(network.fewest_legs(cycle_df)) == expected


def test_earliest_arrival_can_use_more_legs(spark):
    def make_scheduled_leg(origin, dest, dep_time, arr_time):
        return make_leg(origin, dest, crs_dep_time=dep_time, crs_arr_time=arr_time)

    timetable = [
        make_scheduled_leg(1, 4, 2300, 100),
        make_scheduled_leg(1, 2, 600, 700),
        make_scheduled_leg(1, 2, 800, 900),
        make_scheduled_leg(2, 3, 730, 800),
        make_scheduled_leg(2, 5, 729, 800),
        make_scheduled_leg(3, 4, 900, 1000),
        make_scheduled_leg(4, 6, 2400, 30),
    ]
    arrivals = network.compute_earliest_arrivals(make_dataframe(spark, timetable))
    expected = [(2, 420), (3, 480), (4, 600), (6, 1470)]
    assert collect_sorted_rows(arrivals, "airport_id", "arrival_minute") == expected


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_approx_distinct_aircraft_is_within_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = run_duckdb_query(
        """
        SELECT origin_airport_id, unnest([left(fl_date, 7), 'all']) AS period, tail_num
        FROM flights
        WHERE tail_num IS NOT NULL AND strftime(try_cast(fl_date AS DATE), '%Y-%m-%d') = fl_date
        """,
        data_dir,
    )
    exact = exact.group_by(["origin_airport_id", "period"]).aggregate(
        [("tail_num", "count"), ("tail_num", "count_distinct")]
    )
    actual = collect_sorted_rows(approx_distinct_aircraft(spark, data_dir))
    expected = collect_sorted_rows(exact)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(a[3] - e[3]) <= max(2, 0.05 * e[3]) for a, e in zip(actual, expected)
    )


def test_sketches_have_bounded_size_and_merge_across_months(spark):
    flights = spark.range(300_000).selectExpr(
        "1L AS origin_airport_id",
        "if(id < 150000, '2024-01-05', '2024-02-05') AS fl_date",
        "string(id % 200000) AS tail_num",
    )
    sketches = estimates.build_aircraft_sketches(flights)
    assert all(len(row.sketch) < 9_000 for row in sketches.collect())
    counts = dict(
        collect_sorted_rows(
            estimates.estimate_distinct_aircraft(sketches),
            "period",
            "aircraft_estimate",
        )
    )
    expected = {"2024-01": 150_000, "2024-02": 150_000, "all": 200_000}
    assert counts == pytest.approx(expected, rel=0.04)


def test_preview_returns_ten_row_subset_of_pairs(spark, awkward_dir):
    preview = collect_sorted_rows(flight_pairs_preview(spark, awkward_dir))
    assert len(preview) == 10
    assert not Counter(preview) - Counter(
        collect_sorted_rows(same_flight_pairs(spark, awkward_dir))
    )
