"""Tests that per-task data volume stays bounded as tables grow, without changing results."""

import re
from itertools import takewhile

import pyarrow as pa
import pytest

from airside.distributed import broadcast, skew
from airside.plans.catalog import JOBS
from airside.sources import datasets
from tests.helpers import (
    assert_matches_sql,
    assert_same_table,
    make_flight,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session whose two shuffle partitions are too few for the 30,000 sample flights."""
    monkeypatch.setattr(skew, "TASK_ROWS", 1_000, raising=False)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def verify_job_and_get_plans(
    session, data_dir: str, job_name: str, expected=None
) -> list[str]:
    """Check a job against its reference SQL or ``expected``; return all executed physical plans."""
    status_store = session._jsparkSession.sharedState().statusStore()

    def get_executions_newest_first():
        session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    session.range(1).collect()
    baseline_id = next(get_executions_newest_first()).executionId()
    result = JOBS[job_name](session, data_dir)
    if expected is None:
        assert_matches_sql(result, job_name, data_dir)
    else:
        assert_same_table(result, expected)
    job_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        get_executions_newest_first(),
    )
    return [execution.physicalPlanDescription() for execution in job_executions]


def max_shuffle_tasks(key: str, plans: list[str]) -> int:
    """Return the largest partition count among shuffles on ``key`` that AQE cannot coalesce."""
    shuffle_pattern = (
        rf"hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    )
    return max(map(int, re.findall(shuffle_pattern, "".join(plans))), default=0)


def test_delay_chain_partitions_scale_with_input_size(session, sample_dir):
    assert (
        max_shuffle_tasks(
            "tail_num",
            verify_job_and_get_plans(session, sample_dir, "knock_on_delay_roots"),
        )
        >= 10
    )


def assert_written_unsorted(column: str, plans: list[str]) -> None:
    write_plans = [
        plan for plan in plans if f'__partition_columns=["{column}"]' in plan
    ]
    assert write_plans
    assert not any(re.search(rf"\[{column}#\d+ ASC", plan) for plan in write_plans)


def test_amendment_merge_uses_small_tasks_and_writes_unsorted(session, sample_dir):
    plans = verify_job_and_get_plans(session, sample_dir, "merge_amendments")
    assert max_shuffle_tasks("fl_num", plans) >= 10
    assert_written_unsorted("flight_month", plans)


def test_partitioned_write_handles_many_partitions_and_restores_config(
    session, tmp_path
):
    df = session.range(200, numPartitions=1).selectExpr("id", "id % 40 AS part")
    datasets.write_partitioned(df, f"{tmp_path}/out", "part")
    assert collect_sorted_rows(
        session.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        datasets.write_partitioned(df, f"{tmp_path}/out", "part")
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_delay_propagation_partitions_scale_with_input_size(session, sample_dir):
    assert (
        max_shuffle_tasks(
            "tail_num",
            verify_job_and_get_plans(session, sample_dir, "delay_carry_over"),
        )
        >= 10
    )


def test_stand_occupancy_partitions_scale_with_input_size(session, sample_dir):
    assert (
        max_shuffle_tasks(
            "tail_num",
            verify_job_and_get_plans(session, sample_dir, "airport_stand_demand"),
        )
        >= 10
    )


@pytest.mark.parametrize("dense_from", [skew.HOT_GROUP_ROWS, 6])
def test_stand_demand_partitions_scale_with_history_length(
    session, tmp_path, monkeypatch, dense_from
):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    monkeypatch.setattr(skew, "_SIGHTINGS", dense_from)
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", dense_from)
    legs = [
        {
            "origin_airport_id": 1,
            "dest_airport_id": 2,
            "crs_dep_time": 800,
            "crs_arr_time": 900,
        },
        {
            "origin_airport_id": 2,
            "dest_airport_id": 1,
            "crs_dep_time": 1000,
            "crs_arr_time": 1100,
        },
    ]
    flights = [
        make_flight(tail_num=f"N{number}", fl_date=f"2024-01-{day:02}", **leg)
        for number in range(1, 6)
        for day in range(1, 4 * number)
        for leg in legs
    ]
    plans = verify_job_and_get_plans(
        session, write_dataset(tmp_path, flights=flights), "airport_stand_demand"
    )
    assert max_shuffle_tasks("day", plans) >= 20


def test_rotation_gap_partitions_scale_with_input_size(session, sample_dir):
    assert (
        max_shuffle_tasks(
            "tail_num",
            verify_job_and_get_plans(session, sample_dir, "missing_tail_numbers"),
        )
        >= 10
    )


def test_turnaround_partitions_scale_with_input_size(session, sample_dir):
    assert (
        max_shuffle_tasks(
            "tail_num",
            verify_job_and_get_plans(session, sample_dir, "aircraft_turnarounds"),
        )
        >= 10
    )


@pytest.mark.parametrize("dense_from", [skew.HOT_GROUP_ROWS, 6])
def test_connection_partitions_scale_with_input_size(
    session, sample_dir, monkeypatch, dense_from
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", dense_from)
    assert (
        max_shuffle_tasks(
            "day", verify_job_and_get_plans(session, sample_dir, "airport_connections")
        )
        >= 20
    )


@pytest.mark.parametrize("dense_from", [skew.HOT_GROUP_ROWS, 40])
def test_replacement_flight_partitions_scale_with_input_size(
    session, sample_dir, monkeypatch, dense_from
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", dense_from)
    plans = verify_job_and_get_plans(
        session, sample_dir, "next_flight_after_cancellation"
    )
    assert max_shuffle_tasks("period", plans) >= 20


def test_files_are_restored_in_small_tasks_and_appended_unsorted(session, sample_dir):
    plans = verify_job_and_get_plans(session, sample_dir, "append_monthly_files")
    assert max_shuffle_tasks("file_name", plans) >= 7
    assert_written_unsorted("flight_month", plans)


def test_monthly_load_parses_in_one_scan_and_resolves_headers_once(session, sample_dir):
    plans = verify_job_and_get_plans(session, sample_dir, "append_monthly_files")
    text_scan_plans = [plan for plan in reversed(plans) if "Scan text" in plan]
    assert ["Join" in plan for plan in text_scan_plans] == [False, True] * 3


def test_validated_flights_are_written_unsorted(session, sample_dir):
    assert_written_unsorted(
        "verdict", verify_job_and_get_plans(session, sample_dir, "validate_flights")
    )


@pytest.fixture(scope="module")
def cleaned(spark, sample_dir):
    """Return flights cleaned with default limits; module scope runs before they are lowered."""
    return JOBS["clean_flights"](spark, sample_dir).toArrow()


def test_flights_are_cleaned_in_small_tasks_and_written_unsorted(
    session, sample_dir, cleaned
):
    plans = verify_job_and_get_plans(session, sample_dir, "clean_flights", cleaned)
    assert (
        min(max_shuffle_tasks(key, plans) for key in ("fl_num", "tail_num", "key"))
        >= 10
    )
    assert_written_unsorted("verdict", plans)


@pytest.mark.parametrize("hot_from", [skew.HOT_GROUP_ROWS, 6])
def test_deduplication_partitions_scale_with_input_size(
    session, tmp_path, monkeypatch, hot_from
):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    monkeypatch.setattr(skew, "_SIGHTINGS", hot_from)
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", hot_from)
    flights = [make_flight(fl_num=number) for number in [*range(100), 1, *[2] * 9]]
    plans = verify_job_and_get_plans(
        session, write_dataset(tmp_path, flights=flights), "dedupe_flights"
    )
    assert (
        max_shuffle_tasks("key", [plan for plan in plans if "WriteFiles" in plan]) == 11
    )


def test_exploded_tail_number_suffixes_are_not_broadcast(spark, tmp_path):
    tail_numbers = [
        *(f"N{number}AB" for number in range(100, 200)),
        *["N123AB"] * 20,
        "123AB",
    ]
    data_dir = write_dataset(
        tmp_path, flights=[make_flight(tail_num=tail_num) for tail_num in tail_numbers]
    )
    expected_repair = {"airline_id": make_flight()["airline_id"], "tail_num": "123AB"}
    expected_repair |= {
        "repaired_tail_num": "N123AB",
        "damage": "cut",
        "flight_count": 1,
    }
    plans = verify_job_and_get_plans(
        spark, data_dir, "tail_number_repairs", pa.Table.from_pylist([expected_repair])
    )
    [explode_plan] = [plan for plan in plans if "Generate" in plan]
    assert "BroadcastExchange" not in explode_plan


def assert_exported_in_splits(
    session, data_dir: str, job_name: str, output_dir
) -> None:
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    assert_matches_sql(
        JOBS[job_name](session, data_dir, str(output_dir)), job_name, data_dir
    )
    assert max(file.stat().st_size for file in output_dir.glob("*.csv")) <= 256 * 1024


def test_export_with_header_keeps_files_within_split_size(
    session, sample_dir, tmp_path
):
    assert_exported_in_splits(
        session, sample_dir, "export_with_header", tmp_path / "out"
    )
