"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from airside.distributed import skew
from airside.plans.catalog import JOBS
from airside.sources.datasets import load
from airside.stores.pairs import SavedPairs
from tests.helpers import make_flight, physical_plan, recorded_writes, write_dataset


def get_job_plan(spark, sample_dir, name: str) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return physical_plan(JOBS[name](session, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flights_prep", 0),
        ("label_flights", 0),
        ("flight_utc_timeline", 0),
        ("airline_lateness", 1),
        ("aircraft_turnarounds", 1),
        ("knock_on_delay_roots", 1),
        ("same_flight_pairs", 2),
        ("airport_connections", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, name, shuffles
):
    plan = get_job_plan(spark, sample_dir, name)
    assert len(re.findall(r"[-+] Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_pairing_prunes_columns_and_avoids_broadcast(spark, sample_dir):
    plan = get_job_plan(spark, sample_dir, "same_flight_pairs")
    assert "Broadcast" not in plan
    assert [
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*?)>", plan)
    ] == [6, 6]


@pytest.mark.parametrize("name", ["through_flight_stops", "aircraft_double_bookings"])
def test_leg_self_join_scans_flights_once(spark, sample_dir, name):
    assert (
        len(
            re.findall(
                "FileScan.*flights.parquet", get_job_plan(spark, sample_dir, name)
            )
        )
        == 1
    )


def test_deduplication_does_not_shuffle_unique_flights(spark, sample_dir):
    plan = get_job_plan(spark, sample_dir, "dedupe_flights")
    unique_flights_plan = plan[: plan.index("flights.parquet")]
    assert "LeftAnti" in unique_flights_plan and "Exchange" not in unique_flights_plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_incremental_pairing_does_not_shuffle_history(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flights = load(session, sample_dir, "flights")
    pair_store = SavedPairs(session, str(tmp_path))
    for month in (1, 2, 3):
        with recorded_writes() as writes:
            pair_store.extend(flights.where(flights.month == month), f"month {month}")
    (plan,) = map(physical_plan, writes.values())
    join_plan = plan[plan.index("Join") :]
    assert "Exchange" not in join_plan
    # Each earlier month is scanned once, and the new month once per side of the join.
    assert join_plan.count("FileScan") == 4


def test_preview_pairs_only_a_subset_of_keys(spark, sample_dir):
    with recorded_writes() as writes:
        assert "flights.parquet" not in get_job_plan(
            spark, sample_dir, "flight_pairs_preview"
        )
    (subset_df,) = writes.values()
    assert re.findall(r"\w+Join", physical_plan(subset_df)) == ["BroadcastHashJoin"]
    assert subset_df.count() < 1_000


@pytest.mark.parametrize("name", ["validate_flights", "clean_flights"])
def test_flights_are_scanned_and_validated_once(spark, sample_dir, name):
    with recorded_writes() as writes:
        plans = [
            get_job_plan(spark, sample_dir, name),
            *map(physical_plan, writes.values()),
        ]
    assert sum(plan.count(f"{sample_dir}/flights.parquet") for plan in plans) == 1
    assert sum("bad_taxi" in plan for plan in plans) == 1


def test_airport_sweep_line_jobs_have_no_joins(spark, sample_dir):
    for name in ("airport_connections", "departure_queue_effect", "airport_peak_hour"):
        assert "Join" not in get_job_plan(spark, sample_dir, name)


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    ("large_from", "rows_per_flight"), [(skew.HOT_GROUP_ROWS, 1), (1_000, 2)]
)
def test_connections_shuffle_each_flight_once_or_twice_when_skewed(
    spark, tmp_path, monkeypatch, large_from, rows_per_flight
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", large_from)
    late_flights = [
        make_flight(fl_date=f"2024-01-{day:02}", arr_time=1020) for day in range(1, 8)
    ] * 200
    result = JOBS["airport_connections"](
        spark, write_dataset(tmp_path, flights=late_flights)
    )
    assert count_shuffled_rows(result) == pytest.approx(
        rows_per_flight * len(late_flights), rel=0.05
    )


def test_replacement_search_shuffles_flights_once(spark, sample_dir):
    with recorded_writes() as writes:
        assert "flights.parquet" not in get_job_plan(
            spark, sample_dir, "next_flight_after_cancellation"
        )
    (intermediate_df,) = writes.values()
    assert len(re.findall(r"[-+] Exchange ", physical_plan(intermediate_df))) == 1
    assert intermediate_df.count() < load(spark, sample_dir, "flights").count() / 5


def test_csv_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_job_plan(spark, sample_dir, "april_airline_counts").count("from_csv(") == 1
    )
