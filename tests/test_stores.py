"""Tests for stored tables under crashes, reruns and out-of-order input."""

import pytest

from airside.operators.amendments import build_flight_versions, get_flights_as_of
from airside.operators.pairs import pair_flights
from airside.operators.preparation import prepare
from airside.plans import maintenance
from airside.sources import stored_table
from airside.sources.datasets import load
from airside.stores.amended import AmendedFlights, DailyLateness
from airside.stores.history import FlightHistory
from airside.stores.pairs import SavedPairs
from tests.helpers import (
    HEADER,
    Stopped,
    make_amendment,
    assert_matches_sql,
    feed_timestamp,
    to_csv_line,
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    stopping_at_commit,
    write_dataset,
)


@pytest.mark.parametrize("stop_at", [2, 3])
def test_history_loads_each_file_exactly_once_after_crash(spark, tmp_path, stop_at):
    inbox = tmp_path / "inbox"
    path = f"{tmp_path}/history"
    inbox.mkdir()
    april_line = to_csv_line(make_flight(fl_date="2024-04-02"))
    late_arriving_line = to_csv_line(make_flight(fl_date="2024-03-30"))
    (inbox / "2024-04_1.csv").write_text(
        f"{HEADER}\n{april_line}\n{april_line}\njunk\n"
    )
    (inbox / "2024-05_1.csv").write_text(f"{late_arriving_line}\n\n")
    with pytest.raises(Stopped), stopping_at_commit(stop_at):
        FlightHistory(spark, path).load(str(inbox))

    (inbox / "2024-04_2.csv").write_text(
        to_csv_line(make_flight(fl_date="?", dep_time=None))
    )
    history = FlightHistory(spark, path)
    assert history.load(str(inbox))["2024-05"] == 1
    assert history.load(str(inbox)) == {}
    assert history.loaded_files() == {"2024-04_1.csv", "2024-04_2.csv", "2024-05_1.csv"}
    assert history.flights.partitions() == ["2024-03", "2024-04", "unknown"]
    assert collect_sorted_rows(history.summary()) == [
        ("2024-03", "2024-05_1.csv", 1, 1),
        ("2024-04", "2024-04_1.csv", 2, 2),
        ("unknown", "2024-04_2.csv", 1, 0),
    ]
    assert collect_sorted_rows(history.rejected.read(), "line_text") == [
        ("",),
        ("junk",),
    ]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_history_preserves_irregular_and_duplicate_lines_after_crash(
    spark, tmp_path, stop_at
):
    inbox = tmp_path / "inbox"
    path = f"{tmp_path}/history"
    inbox.mkdir()
    # The malformed lines are synthetic test data.
    all_null_line = to_csv_line(dict.fromkeys(make_flight()))
    (inbox / "2024-04_1.csv").write_text(f"{HEADER}\n{all_null_line}\njunk\n" * 2)
    (inbox / "2024-04_2.csv").write_text(HEADER)
    (inbox / "2024-05_1.csv").write_text("")
    with pytest.raises(Stopped), stopping_at_commit(stop_at):
        FlightHistory(spark, path).load(str(inbox))

    history = FlightHistory(spark, path)
    assert history.loaded_files() == set()
    assert history.load(str(inbox)) == {"2024-04": 3, "2024-05": 0}
    assert history.load(str(inbox)) == {}
    assert collect_sorted_rows(history.summary()) == [
        ("unknown", "2024-04_1.csv", 2, 0)
    ]
    assert collect_sorted_rows(history.rejected.read(), "line_text") == [
        (HEADER,),
        ("junk",),
        ("junk",),
    ]


def test_history_resumes_file_when_only_rejected_lines_were_committed(spark, tmp_path):
    inbox = tmp_path / "inbox"
    history = FlightHistory(spark, f"{tmp_path}/history")
    inbox.mkdir()
    # The malformed lines are synthetic test data. The second file is no longer in the inbox.
    file_names = ["2024-04_1.csv", "2024-04_2.csv"]
    (inbox / file_names[0]).write_text(f"{to_csv_line(make_flight())}\njunk\n")
    rejected_rows = [(name, "cell_count", None, "junk") for name in file_names]
    rejected_df = spark.createDataFrame(rejected_rows, history.rejected.schema)
    history.rejected.append(rejected_df, *(f"file:{name}" for name in file_names))
    assert history.load(str(inbox)) == {"2024-04": 1}
    assert collect_sorted_rows(history.summary()) == [("2024-01", file_names[0], 1, 1)]
    assert collect_sorted_rows(history.rejected.read()) == rejected_rows


@pytest.mark.parametrize(
    "compact_after", [[], ["newer"], ["newer", "older", "older again"]]
)
def test_older_amendment_does_not_overwrite_newer_one(spark, tmp_path, compact_after):
    table = AmendedFlights(spark, str(tmp_path))
    table.start_with(
        make_dataframe(spark, [make_flight(fl_num=n) for n in (1, 1, 2, 3, 3)])
    )
    newer = [
        make_amendment(1, "delete", 9, fl_num=1),
        make_amendment(2, "upsert", 9, fl_num=2, arr_time=None),
    ]
    older = [
        make_amendment(3, "upsert", 5, fl_num=1),
        make_amendment(4, "delete", 5, fl_num=2),
    ]
    for batch_id, batch in {
        "newer": newer,
        "older": older,
        "older again": older,
    }.items():
        table.apply(make_dataframe(spark, batch, "flight_amendments"), batch_id)
        if batch_id in compact_after:
            table.compact()
    assert collect_sorted_rows(table.read(), "fl_num", "arr_time", "amendment_id") == [
        (2, None, 2),
        (3, 1000, None),
        (3, 1000, None),
    ]


def test_out_of_order_amendments_match_reference_after_crash(
    spark, awkward_dir, tmp_path
):
    amendments = load(spark, awkward_dir, "flight_amendments")
    even_batch, odd_batch = (
        amendments.filter(f"amendment_id % 2 = {remainder}") for remainder in (0, 1)
    )
    table = AmendedFlights(spark, str(tmp_path))
    table.start_with(load(spark, awkward_dir, "flights"))
    table.apply(odd_batch, "odd")
    count_before_crash = table.read().count()
    with pytest.raises(Stopped), stopping_at_commit(1):
        table.apply(even_batch, "even")

    table = AmendedFlights(spark, str(tmp_path))
    assert table.read().count() == count_before_crash
    table.apply(even_batch, "even")
    assert_matches_sql(table.read(), "merge_amendments", awkward_dir)

    with pytest.raises(Stopped), stopping_at_commit(1):
        table.compact()
    table = AmendedFlights(spark, str(tmp_path))
    table.compact()
    assert not any("/amendments/" in path for path in table.read().inputFiles())
    assert_matches_sql(table.read(), "merge_amendments", awkward_dir)


def test_restatement_removes_empty_days_and_is_idempotent(spark, tmp_path):
    flights = make_dataframe(
        spark, [make_flight(fl_date=f"2024-01-0{day}") for day in (1, 2, 3)]
    )
    changes = [
        make_amendment(1, "delete", 0, fl_date="2024-01-01"),
        make_amendment(2, "upsert", 0, fl_date="2024-01-02", arr_time=1100),
        make_amendment(3, "upsert", 0, fl_date="2024-01-03", taxi_in=9.0),
    ]
    amendments = make_dataframe(spark, changes, "flight_amendments")
    DailyLateness(spark, str(tmp_path)).publish(flights)
    with pytest.raises(Stopped), stopping_at_commit(2):
        DailyLateness(spark, str(tmp_path)).restate(flights, amendments, "monday")

    daily = DailyLateness(spark, str(tmp_path))
    report = [(1, "2024-01-01", 1, 0, 0, 0), (1, "2024-01-02", 1, 1, 0, 1)]
    for batch_id, expected in [("monday", report), ("monday", report), ("tuesday", [])]:
        assert (
            collect_sorted_rows(daily.restate(flights, amendments, batch_id))
            == expected
        )
        assert collect_sorted_rows(daily.summary.read()) == [
            (1, "2024-01-02", 1, 1),
            (1, "2024-01-03", 1, 0),
        ]


def test_pairs_are_complete_when_different_batch_follows_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_FROM", 2)
    tmp_path /= "pilot's pairs"
    early = make_flight()
    late = make_flight(crs_dep_time=1200, crs_arr_time=1300)
    overnight = make_flight(crs_dep_time=2300, crs_arr_time=30)
    batches = {"a": [early, late], "b": [late, overnight], "c": [early]}
    store = SavedPairs(spark, str(tmp_path))
    store.extend(make_dataframe(spark, batches["a"]), "a")
    initial_files = set(store.read().inputFiles())
    with pytest.raises(Stopped), stopping_at_commit(2):
        store.extend(make_dataframe(spark, batches["b"]), "b")

    store = SavedPairs(spark, str(tmp_path))
    for batch_id in "cbc":
        store.extend(make_dataframe(spark, batches[batch_id]), batch_id)
    all_flights = make_dataframe(
        spark, [row for batch in batches.values() for row in batch]
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        pair_flights(prepare(all_flights))
    )
    assert initial_files <= set(store.read().inputFiles())


def test_flight_versions_support_point_in_time_queries(spark):
    changes = [
        *[make_amendment(7, "upsert", 10, arr_time=1010)] * 2,
        make_amendment(3, "upsert", 20, arr_time=1020),
        make_amendment(4, "delete", 20),
        make_amendment(1, "upsert", 30, arr_time=1030),
    ]
    amendments = make_dataframe(spark, changes, "flight_amendments")
    versions = build_flight_versions(
        make_dataframe(spark, [make_flight()] * 2), amendments
    )
    assert collect_sorted_rows(
        versions, "arr_time", "valid_from", "valid_to", "ended_by"
    ) == [
        *[(1000, None, feed_timestamp(10), "upsert")] * 2,
        (1010, feed_timestamp(10), feed_timestamp(20), "upsert"),
        (1020, feed_timestamp(20), feed_timestamp(20), "delete"),
        (1030, feed_timestamp(30), None, None),
    ]
    snapshots = [
        collect_sorted_rows(
            get_flights_as_of(versions, feed_timestamp(minute)), "arr_time"
        )
        for minute in (9, 10, 20, 30)
    ]
    assert snapshots == [[(1000,)] * 2, [(1010,)], [], [(1030,)]]


@pytest.fixture
def two_days(tmp_path):
    """Write two daily snapshots of a dataset; the second adds one file and one amendment."""
    noon_line = to_csv_line(make_flight(crs_dep_time=1200, crs_arr_time=1300))
    lines = [
        {"file_name": f"2024-05_{n}.csv", "line_no": 1, "line_text": noon_line}
        for n in (1, 2)
    ]
    changes = [
        make_amendment(1, "upsert", 0, arr_time=1100),
        make_amendment(2, "upsert", 0, fl_num=2),
    ]
    data_dirs = []
    for day in (1, 2):
        day_dir = tmp_path / f"day-{day}"
        day_dir.mkdir()
        tables = {"flight_lines": lines[:day], "flight_amendments": changes[:day]}
        data_dirs.append(write_dataset(day_dir, flights=[make_flight()], **tables))
    return data_dirs


@pytest.mark.parametrize(
    "job",
    [
        maintenance.append_monthly_files,
        maintenance.extend_flight_pairs,
        maintenance.merge_amendments,
    ],
)
def test_incremental_run_ingests_new_data(spark, two_days, tmp_path, job):
    for data_dir in [*two_days, two_days[-1]]:
        assert_matches_sql(
            job(spark, data_dir, f"{tmp_path}/store"), job.__name__, data_dir
        )


def test_incremental_restatement_reports_only_new_changes(spark, two_days, tmp_path):
    reports = [
        collect_sorted_rows(
            maintenance.restate_daily_lateness(spark, data_dir, f"{tmp_path}/store")
        )
        for data_dir in two_days
    ]
    assert reports == [[(1, "2024-01-01", 1, 1, 0, 1)], [(1, "2024-01-01", 1, 2, 1, 1)]]
