"""Tests for the CLI and its workflows. Malformed lines here are synthetic test data."""

import csv
import itertools

import pytest

from airside import cli, workflows
from airside.operators.preparation import DERIVED_COLUMNS, prepare
from airside.plans.catalog import JOBS
from airside.plans.flights import flights_prep
from airside.plans.quality import clean_flights
from airside.plans.reference_sql import build_reference_sql
from airside.sources.datasets import load
from airside.streaming.status import FlightStatus
from tests.helpers import (
    HEADER,
    make_amendment,
    make_arrow_table,
    assert_same_table,
    to_csv_line,
    make_flight,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    run_duckdb_query,
    write_dataset,
)

TAIL = ' N1, "old" '


@pytest.fixture
def airside(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    morning_line = to_csv_line(make_flight(tail_num=TAIL), quote_all=True)
    noon_line = to_csv_line(
        make_flight(
            tail_num=TAIL, crs_dep_time=1230, crs_arr_time=1400, origin_airport_id=2
        )
    )
    (inbox_dir / "2024-04_0001.csv").write_text(
        f"{HEADER}\n{morning_line}\n{morning_line[:30]}\n"
    )
    (inbox_dir / "2024-05_0001.csv").write_text(f"{noon_line}\r\n{noon_line}\r\n")
    return inbox_dir


def read_single_csv_file(directory) -> list[list[str]]:
    (file,) = directory.glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def test_pairs_command(airside, inbox, tmp_path, capsys):
    lookup_path = tmp_path / "days.csv"
    output_dir = tmp_path / "out"
    lookup_path.write_bytes(b'Code,Description\r\n"1","First day"\r\n')
    assert (
        airside("pairs", inbox, output_dir, "--single-file", "--weekdays", lookup_path)
        == 0
    )
    assert "3 flights, 1 malformed lines" in capsys.readouterr().out
    header, *pairs = read_single_csv_file(output_dir / "pairs")
    assert header[:3] == ["airline_id", "fl_num", "tail_num"]
    assert pairs == [["1", "1", TAIL, "2", "10.0", "2", "12.5"]] * 2
    assert read_single_csv_file(output_dir / "weekdays")[1:] == [["1", "First day"]] * 3


def test_pairs_command_rejects_existing_output_directory(
    airside, inbox, tmp_path, capsys
):
    (tmp_path / "out").mkdir()
    assert airside("pairs", inbox, tmp_path / "out") == 1
    assert "already exists" in capsys.readouterr().err
    assert not list((tmp_path / "out").iterdir())


def test_prepare_command(spark, airside, inbox, tmp_path):
    months_path = tmp_path / "months.csv"
    quarters_path = tmp_path / "quarters.csv"
    months_path.write_bytes(b'Code,Description\r\n"2","Second month"\r\n')
    quarters_path.write_bytes(b'Code,Description\r\n"1","First: day 1-90"\r\n')
    label_args = ["--label", "month", months_path, "--label", "quarter", quarters_path]
    assert (
        airside(
            "prepare",
            inbox,
            "--month",
            "2024-05",
            *label_args,
            "--output",
            tmp_path / "o",
        )
        == 0
    )
    prepared_df = spark.read.parquet(f"{tmp_path}/o")
    columns = ["crs_total_time", "month_name", "quarter_name"]
    assert (
        collect_sorted_rows(prepared_df, *columns)
        == [(1.5, None, "First: day 1-90")] * 2
    )
    with pytest.raises(SystemExit):
        airside("prepare", inbox, "--label", "carrier", months_path)


def test_audit_command(spark, airside, inbox, tmp_path):
    assert airside("audit", inbox, tmp_path / "out") == 0
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine_df, "file_name", "line_no") == [
        ("2024-04_0001.csv", 3)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/files")) == [
        ("2024-04_0001.csv", 3, 1, 1, 1, True),
        ("2024-05_0001.csv", 2, 2, 0, 0, True),
    ]


def test_append_command(airside, inbox, tmp_path, capsys):
    for expected in ("2024-04: 1 malformed lines", "no new files"):
        assert airside("append", inbox, tmp_path / "history") == 0
        assert expected in capsys.readouterr().out


def test_extend_command(airside, inbox, tmp_path, capsys):
    for expected in ("2 new pairs", "0 new pairs"):
        assert airside("extend", inbox, tmp_path / "saved") == 0
        assert expected in capsys.readouterr().out


def test_infer_command(spark, airside, inbox, tmp_path):
    assert airside("infer", inbox, "--output", tmp_path / "out") == 0
    distance_types = spark.read.parquet(f"{tmp_path}/out").filter("cell_position = 21")
    assert collect_sorted_rows(distance_types, "header_name", "inferred_type") == [
        (None, "double"),
        ("DISTANCE", "double"),
    ]


def test_unite_command_preserves_inferred_types(spark, airside, inbox, tmp_path):
    wider_types_line = to_csv_line(
        make_flight(carrier="9D", fl_num=2**40, dep_time="9.5", taxi_in="n/a")
    )
    (inbox / "2024-06_0001.csv").write_text(f"{wider_types_line}\n{HEADER}\n")
    assert airside("unite", inbox, "--output", tmp_path / "out") == 0
    union_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        union_df.dtypes == spark.table("united_files").dtypes and union_df.count() == 4
    )
    selected_df = union_df.select(
        "MONTH", "CARRIER", "FL_NUM", "DEP_TIME", "TAXI_IN", "_c21"
    )
    assert [
        dtype for _, dtype in selected_df.dtypes
    ] == "int string bigint double string string".split()
    assert collect_sorted_rows(selected_df)[0] == (1, "9D", 2**40, 9.5, "n/a", None)


def test_describe_command(spark, airside, inbox, tmp_path):
    assert airside("describe", inbox, "--output", tmp_path / "out") == 0
    dep_time_stats = spark.read.parquet(f"{tmp_path}/out").filter(
        "column_name = 'crs_dep_time_f'"
    )
    assert collect_sorted_rows(
        dep_time_stats, "delivery", "value_count", "min_value", "max_value"
    ) == [
        ("2024-04", 1, 9.0, 9.0),
        ("2024-05", 2, 12.5, 12.5),
        ("all", 3, 9.0, 12.5),
    ]


def test_as_of_command_reads_stored_versions(spark, airside, tmp_path):
    changes = [make_amendment(1, "upsert", 30, arr_time=1100)]
    data_dir = write_dataset(
        tmp_path, flights=[make_flight()], flight_amendments=changes
    )
    assert (
        airside("run", "flight_version_history", data_dir, "--store", tmp_path / "kept")
        == 0
    )
    for timestamp, arr_time in {
        "2024-07-01T02:29+02:00": 1000,
        "2024-07-01T00:30": 1100,
    }.items():
        output_dir = f"{tmp_path}/{arr_time}"
        assert (
            airside("as-of", tmp_path / "kept", timestamp, "--output", output_dir) == 0
        )
        assert collect_sorted_rows(spark.read.parquet(output_dir), "arr_time") == [
            (arr_time,)
        ]


def test_sql_command(spark, airside, inbox, sample_dir, tmp_path, capsys):
    lookup_path = tmp_path / "months.csv"
    lookup_path.write_bytes(b'Code,Description\r\n"1","First month"\r\n')
    query = """
        SELECT description, max(crs_dep_time_f) AS latest
        FROM prepared_flights LEFT JOIN months ON code = month GROUP BY description
    """
    options = [
        "--files",
        inbox,
        "--lookup",
        "months",
        lookup_path,
        "--output",
        tmp_path / "out",
    ]
    assert airside("sql", query, *options) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("First month", 12.5)
    ]
    assert (
        airside("sql", "SELECT count(*) FROM prepared_flights", "--data", sample_dir)
        == 0
    )
    assert "30000" in capsys.readouterr().out


def test_run_and_list_commands(spark, airside, sample_dir, tmp_path, capsys):
    assert airside("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        airside("run", "airline_count", sample_dir, "--output", tmp_path / "out") == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").groupBy().sum("flight_count").first()[0]
        == 30_000
    )
    assert (
        airside(
            "run", "approx_distinct_aircraft", sample_dir, "--store", tmp_path / "kept"
        )
        == 0
    )
    assert "aircraft_estimate: long" in capsys.readouterr().out
    assert list((tmp_path / "kept").glob("*.parquet"))


def test_run_command_overrides_job_parameters(spark, airside, tmp_path):
    may_lines = [
        {
            "file_name": "2024-05_1.csv",
            "line_no": 1,
            "line_text": to_csv_line(make_flight()),
        }
    ]
    run_args = [
        "run",
        "april_airline_counts",
        write_dataset(tmp_path, flight_lines=may_lines),
    ]
    assert (
        airside(*run_args, "--set", "month", "2024-05", "--output", tmp_path / "out")
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, 1)]
    for invalid_args in (["--set", "top", "3"], ["--store", tmp_path / "kept"]):
        with pytest.raises(SystemExit):
            airside(*run_args, *invalid_args)


def test_train_and_predict_commands(spark, airside, tmp_path):
    flights = [
        make_flight(origin_airport_id=n, taxi_out=10.0 * n) for n in (1, 3)
    ] * 500
    data_dir = write_dataset(tmp_path, flights=flights)
    model_path = tmp_path / "model"
    assert airside("train", "taxi-out", data_dir, model_path) == 0
    assert (
        airside(
            "predict", "taxi-out", data_dir, model_path, "--output", tmp_path / "out"
        )
        == 0
    )
    predictions = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "taxi_out", "predicted_taxi_out"
    )
    assert dict(predictions) == pytest.approx({10.0: 10.0, 30.0: 30.0}, rel=0.02)


def test_watch_command(spark, airside, tmp_path):
    messages = [make_message(1, "arrived", 60), make_message(2, "departed", 0)]
    make_dataframe(spark, messages, "flight_feed").write.parquet(f"{tmp_path}/feed")
    assert (
        airside("watch", "status", tmp_path / "feed", tmp_path / "job", "--once") == 0
    )
    assert collect_sorted_rows(
        FlightStatus(spark, f"{tmp_path}/job").read(), "event_kind"
    ) == [("arrived",)]
    with pytest.raises(SystemExit):
        airside("watch", "risk", tmp_path / "feed", tmp_path / "other")


def test_register_prepared_view_replaces_existing_view(spark, sample_dir):
    flights_prep(spark, sample_dir)
    assert spark.sql("SELECT * FROM prepared_flights").columns[-8:] == DERIVED_COLUMNS
    workflows.register_prepared_view(prepare(make_dataframe(spark, [make_flight()])))
    assert spark.sql("SELECT count(*) FROM prepared_flights").first()[0] == 1


def test_validation_splits_flights_into_clean_and_quarantine(spark, tmp_path):
    flights = [
        make_flight(),
        make_flight(),
        make_flight(fl_num=2, taxi_in=-1.0, dest_airport_id=1),
    ]
    workflows.validate(make_dataframe(spark, flights), f"{tmp_path}/out")
    clean_df = spark.read.parquet(f"{tmp_path}/out/verdict=clean").drop("broken_rules")
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        make_dataframe(spark, flights[:2])
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/verdict=quarantine")
    assert collect_sorted_rows(quarantine_df, "fl_num", "broken_rules") == [
        (2, ["bad_taxi", "same_airport"])
    ]


def test_clean_flights_matches_chained_reference_sql(spark, sample_dir, tmp_path):
    def run_reference_sql(job_name: str, flights: list[dict]) -> list[dict]:
        return run_duckdb_query(
            build_reference_sql(job_name), write_dataset(tmp_path, flights=flights)
        ).to_pylist()

    amended_records = run_duckdb_query(
        build_reference_sql("merge_amendments"), sample_dir
    ).to_pylist()
    # Violations are aggregated by airline, so use a unique airline_id to check each record.
    indexed_records = [
        record | {"airline_id": i} for i, record in enumerate(amended_records)
    ]
    invalid_indices = {
        row["airline_id"]
        for row in run_reference_sql("validate_flights", indexed_records)
    }
    valid_records = [
        record for i, record in enumerate(amended_records) if i not in invalid_indices
    ]
    repairs = run_reference_sql("tail_number_repairs", valid_records)
    for record, repair in itertools.product(valid_records, repairs):
        if all(
            record[column] == repair[column] for column in ("airline_id", "tail_num")
        ):
            record["tail_num"] = repair["repaired_tail_num"]
    expected = make_arrow_table(
        run_reference_sql("dedupe_flights", valid_records), "flights"
    )

    assert repairs and expected.num_rows < len(valid_records)
    clean_flights(spark, sample_dir, f"{tmp_path}/clean")
    assert_same_table(load(spark, f"{tmp_path}/clean", "flights"), expected)
    assert spark.read.parquet(f"{tmp_path}/clean/quarantine").count() == len(
        invalid_indices
    )


def test_cleaning_applies_corrections_before_validation(spark, tmp_path):
    # The malformed tail number is synthetic test data.
    flights = [
        make_flight(fl_num=1, distance=float("nan")),
        make_flight(fl_num=2, tail_num="n1 "),
        make_flight(fl_num=3, arr_time=975),
        make_flight(fl_num=3, arr_time=None),
        make_flight(fl_num=4),
        *[make_flight(fl_num=5, tail_num=None, dep_time=None)] * 2,
    ]
    changes = [
        make_amendment(1, "upsert", 0, fl_num=1),
        make_amendment(2, "delete", 0, fl_num=4),
    ]
    data_dir = write_dataset(tmp_path, flights=flights, flight_amendments=changes)
    assert collect_sorted_rows(
        clean_flights(spark, data_dir), "fl_num", "tail_num", "arr_time"
    ) == [
        (1, "N1", 1000),
        (2, "N1", 1000),
        (3, "N1", None),
        (5, None, 1000),
    ]
