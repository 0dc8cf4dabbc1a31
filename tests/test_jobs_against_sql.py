"""Check that each job matches its reference SQL in column names, types and rows."""

import pytest

from airside.plans.catalog import JOBS
from airside.plans.reference_sql import has_reference_sql
from tests.helpers import assert_matches_sql, write_dataset

JOBS_WITH_SQL = [name for name in JOBS if has_reference_sql(name)]

# Jobs with a separate code path for skewed keys.
SKEW_HANDLING_JOBS = [
    "same_flight_pairs",
    "extend_flight_pairs",
    "dedupe_flights",
    "merge_amendments",
    "flight_version_history",
    "restate_daily_lateness",
    "taxi_time_percentiles",
    "airport_connections",
    "next_flight_after_cancellation",
    "earliest_arrival",
    "through_flight_stops",
    "aircraft_turnarounds",
    "aircraft_double_bookings",
    "delay_carry_over",
    "knock_on_delay_roots",
    "aircraft_pools",
    "tail_number_repairs",
    "missing_tail_numbers",
    "airport_stand_demand",
    "delay_by_phase",
    "stream_flight_pairs",
    "stream_missing_arrivals",
]

# Jobs that inspect intermediate results, which may be empty.
LOOKING_AHEAD = [
    "monthly_files_to_weekday_labels",
    "quarantine_bad_lines",
    "describe_flight_times",
    "describe_delivered_months",
    "unite_inferred_files",
    "route_network_changes",
    "validate_flights",
    "flight_pairs_preview",
    "delivery_drift",
    "stratified_flight_sample",
    "extend_flight_pairs",
    "stream_files_prep",
    "append_monthly_files",
    "merge_amendments",
    "restate_daily_lateness",
    "airport_rank",
    "fewest_legs",
    "earliest_arrival",
    "aircraft_pools",
    "adjusted_airline_lateness",
    "cluster_route_profiles",
    "unusual_flights",
    "predict_taxi_out",
    "stream_missing_arrivals",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", LOOKING_AHEAD)
def test_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_dataset(tmp_path)
    result = JOBS[name](spark, data_dir)
    if has_reference_sql(name):
        assert_matches_sql(result, name, data_dir)
    else:
        assert result.isEmpty()
