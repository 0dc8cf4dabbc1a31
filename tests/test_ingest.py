"""Tests for ingesting delivered files. All malformed lines here are synthetic."""

import csv
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airside.operators.ingest import classify_lines, load_lines, parse_flights
from airside.plans.monthly_files import (
    TIME_COLUMNS,
    restore_delivery,
    time_columns_preview,
)
from airside.plans.reference_sql import build_reference_sql
from airside.schema import DOUBLE, FLIGHT_COLUMNS, FLIGHT_TYPES, INT, TEXT
from airside.sources import deliveries
from airside.stores.history import FlightHistory
from airside.streaming.flights import PreparedFiles
from tests.helpers import (
    HEADER,
    to_csv_line,
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
    write_dataset,
)

VALID_LINE = to_csv_line(make_flight())


def make_numbered_lines(
    texts: list[str], file_name: str = "2024-04_0001.csv"
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]


def test_classify_lines_assigns_rejection_reasons(spark):
    cases = [
        (HEADER + "\r", "header", None, None),
        (VALID_LINE + "\r", "flight", None, None),
        (VALID_LINE + "anything", "flight", None, None),
        ("", "rejected", "blank", None),
        ("\r", "rejected", "blank", None),
        (" ", "rejected", "cell_count", None),
        (HEADER, "rejected", "stray_header", None),
        ("QUARTER", "rejected", "stray_header", None),
        (VALID_LINE[:-1], "rejected", "cell_count", None),
        (VALID_LINE + VALID_LINE, "rejected", "cell_count", None),
        (VALID_LINE + '"open', "rejected", "cell_count", None),
        (
            to_csv_line(make_flight(month="+1", taxi_in="x")),
            "rejected",
            "bad_number",
            "month",
        ),
        (
            to_csv_line(make_flight(dep_time=2**31)),
            "rejected",
            "bad_number",
            "dep_time",
        ),
        (to_csv_line(make_flight(fl_num=2**63)), "rejected", "bad_number", "fl_num"),
        (
            to_csv_line(make_flight(distance="1e3")),
            "rejected",
            "bad_number",
            "distance",
        ),
        (to_csv_line(make_flight(arr_time=" 5")), "rejected", "bad_number", "arr_time"),
    ]
    classified_df = classify_lines(
        make_dataframe(
            spark, make_numbered_lines([case[0] for case in cases]), "flight_lines"
        )
    )
    actual = collect_sorted_rows(
        classified_df, "line_no", "kind", "reason", "bad_column"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def fitting_value(cell: str, kind):
    if cell == "" or kind == TEXT:
        return cell or None
    if not re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?" if kind == DOUBLE else r"-?[0-9]+", cell
    ):
        raise ValueError(cell)
    if kind == DOUBLE:
        return float(cell)
    limit = 2**31 if kind == INT else 2**63
    if not -limit <= int(cell) < limit:
        raise ValueError(cell)
    return int(cell)


NUMBER_CELLS = st.sampled_from(["", "0", "-0", "0905", "-2147483648", "17"])
EDGE_CASE_CELLS = st.text('01-+. ",\\e\t\x00é#', max_size=6) | st.just("2147483648")


@st.composite
def lines(draw) -> str:
    record = {
        name: draw(EDGE_CASE_CELLS if data_type == TEXT else NUMBER_CELLS)
        for name, data_type in FLIGHT_TYPES.items()
    }
    record[draw(st.sampled_from(FLIGHT_COLUMNS))] = draw(EDGE_CASE_CELLS)
    return to_csv_line(record, quote_all=draw(st.booleans()))


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(lines(), min_size=30, max_size=30))
def test_parsed_values_match_python_csv_reader(spark, texts):
    expected = []
    for line_no, cells in enumerate(csv.reader(texts), 1):
        try:
            expected.append(
                (line_no, *map(fitting_value, cells, FLIGHT_TYPES.values()))
            )
        except ValueError:
            continue
    flights = parse_flights(
        make_dataframe(spark, make_numbered_lines(texts), "flight_lines")
    )
    assert collect_sorted_rows(flights, "line_no", *FLIGHT_COLUMNS) == expected


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in [1]"
    input_dir.mkdir()
    files = {
        "2024-04_0001.csv": [HEADER, VALID_LINE, "", VALID_LINE],
        "2024-04 {b}+%41é.csv": [
            HEADER + "\r",
            to_csv_line(make_flight(tail_num="a\rb")) + "\r",
        ],
        "2024-05_0001.csv": [VALID_LINE, "junk"] * 400,
    }
    for name, texts in files.items():
        (input_dir / name).write_bytes("".join(text + "\n" for text in texts).encode())
    return str(input_dir), files


def test_read_lines_opens_only_files_for_requested_month(spark, delivery):
    input_dir, files = delivery
    april_df = deliveries.read_lines(spark, input_dir, "2024-04")
    assert len(april_df.inputFiles()) == 2
    expected = [
        (name, text) for name in files if "2024-04" in name for text in files[name]
    ]
    assert collect_sorted_rows(april_df, "file_name", "line_text") == sorted(expected)
    assert deliveries.read_lines(spark, input_dir, "2024-06").isEmpty()


def test_load_lines_counts_and_quarantines_malformed_lines(spark, delivery, tmp_path):
    result = load_lines(deliveries.read_lines(spark, delivery[0]), f"{tmp_path}/lines")
    assert (result.flight_count, result.header_count, result.rejected_count) == (
        403,
        2,
        401,
    )
    assert result.flights.count() == 403
    assert collect_sorted_rows(result.rejected.distinct(), "reason", "line_text") == [
        ("blank", ""),
        ("cell_count", "junk"),
    ]


def set_aside_in_a_batch(spark, inbox: str, out: str):
    return load_lines(deliveries.read_lines(spark, inbox), out).rejected


def set_aside_by_the_history(spark, inbox: str, out: str):
    history = FlightHistory(spark, out)
    assert sum(history.load(inbox).values()) == history.rejected.read().count()
    return history.rejected.read()


def set_aside_in_a_stream(spark, inbox: str, out: str):
    job = PreparedFiles(spark, out)
    job.catch_up(deliveries.stream_lines(spark, inbox))
    return job.quarantined()


LOADERS = [set_aside_in_a_batch, set_aside_by_the_history, set_aside_in_a_stream]


@pytest.mark.parametrize("set_aside", LOADERS)
def test_rejects_headers_after_first_line(spark, tmp_path, set_aside):
    stray_headers = [HEADER, HEADER[:40], HEADER + VALID_LINE]
    files = {
        "2024-04_1.csv": [HEADER, *stray_headers * 8],
        "2024-05_1.csv": [VALID_LINE, *stray_headers],
    }
    files |= {"2024-04_2.csv": [HEADER], "2024-04_3.csv": [HEADER, HEADER]}
    (tmp_path / "in").mkdir()
    for name, texts in files.items():
        (tmp_path / "in" / name).write_text("\n".join(texts))
    # Make large files span several input splits and small files share a task.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    rejected_df = set_aside(session, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(
        rejected_df, "file_name", "reason", "line_text"
    ) == sorted(
        (name, "stray_header", text)
        for name, texts in files.items()
        for text in texts[1:]
    )


@pytest.mark.parametrize("set_aside", LOADERS)
def test_quarantined_lines_match_reference_sql(
    spark, awkward_dir, tmp_path, monkeypatch, set_aside
):
    monkeypatch.setattr(deliveries, "LINES_PER_PART", 40)
    rejected_df = set_aside(
        spark, restore_delivery(spark, awkward_dir), f"{tmp_path}/out"
    )
    expected = run_duckdb_query(
        build_reference_sql("quarantine_bad_lines"), awkward_dir
    )
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        expected, *rejected_df.columns
    )


def test_line_numbers_are_stable_when_split_size_changes(spark, delivery):
    input_dir, files = delivery
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = deliveries.read_numbered_lines(session, input_dir)
    assert deliveries.read_lines(session, input_dir).rdd.getNumPartitions() > 10
    session.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    expected = [
        tuple(row.values())
        for name in files
        for row in make_numbered_lines(files[name], name)
    ]
    assert collect_sorted_rows(lines_df) == sorted(expected)


def test_restore_files_round_trips_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "LINES_PER_PART", 4)
    rows = make_numbered_lines(
        [f"line {n}\r" for n in range(50)], "_a=b: 100%+.csv"
    ) + make_numbered_lines(["", "x"])
    archive_df = make_dataframe(spark, rows, "flight_lines")
    deliveries.restore_files(archive_df, f"{tmp_path}/files")
    assert set(deliveries.list_files(spark, f"{tmp_path}/files")) == {
        r["file_name"] for r in rows
    }
    assert collect_sorted_rows(
        deliveries.read_numbered_lines(spark, f"{tmp_path}/files")
    ) == collect_sorted_rows(archive_df)


def test_preview_returns_five_flights_from_target_month(spark, tmp_path):
    april_lines = make_numbered_lines(
        [HEADER, "junk", *(to_csv_line(make_flight(dep_time=n)) for n in range(7))]
    )
    may_lines = make_numbered_lines(
        [to_csv_line(make_flight(dep_time=99))] * 20, "2024-05_0001.csv"
    )
    preview = time_columns_preview(
        spark, write_dataset(tmp_path, flight_lines=april_lines + may_lines)
    )
    assert preview.columns == TIME_COLUMNS
    dep_times = {row.dep_time for row in preview.collect()}
    assert len(dep_times) == 5 and dep_times <= set(range(7))
