"""Test helpers for building small tables and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from airside.plans.reference_sql import build_reference_sql
from airside.schema import FLIGHT_COLUMNS, TABLE_SCHEMAS
from airside.sources.filesystem import Folder

HEADER = ",".join(f'"{name.upper()}"' for name in FLIGHT_COLUMNS) + ","
FEED_START = datetime(2024, 7, 1, tzinfo=timezone.utc)

_DEFAULT_FLIGHT = {
    "quarter": 1,
    "month": 1,
    "day_of_week": 1,
    "fl_date": "2024-01-01",
    "airline_id": 1,
    "carrier": "AA",
    "tail_num": "N1",
    "fl_num": 1,
    "origin_airport_id": 1,
    "origin": "ONE",
    "dest_airport_id": 2,
    "dest": "TWO",
    "crs_dep_time": 900,
    "dep_time": 900,
    "taxi_out": 10.0,
    "wheels_off": 910,
    "wheels_on": 955,
    "taxi_in": 5.0,
    "crs_arr_time": 1000,
    "arr_time": 1000,
    "distance": 300.0,
}


def make_flight(**overrides) -> dict:
    """Build an on-time morning flight record with optional field overrides."""
    return _DEFAULT_FLIGHT | overrides


def feed_timestamp(minutes: float) -> datetime:
    return FEED_START + timedelta(minutes=minutes)


def make_message(
    message_id: int, kind: str, minute: float, sent: float | None = None, **overrides
) -> dict:
    """Build a feed message with an event time ``minute`` minutes after ``FEED_START``."""
    timestamps = {
        "event_time": feed_timestamp(minute),
        "sent_at": feed_timestamp(minute if sent is None else sent),
    }
    return {
        "message_id": message_id,
        "event_kind": kind,
        **timestamps,
        **make_flight(**overrides),
    }


def make_amendment(
    amendment_id: int, change_type: str, minute: float, **overrides
) -> dict:
    metadata = {
        "amendment_id": amendment_id,
        "change_type": change_type,
        "filed_at": feed_timestamp(minute),
    }
    return metadata | make_flight(**overrides)


def to_csv_line(record: dict, quote_all: bool = False) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"')
            else text
        )

    return ",".join(format_field(record[name]) for name in FLIGHT_COLUMNS) + ","


def make_arrow_table(rows: list[dict], table_name: str) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, rows: list[dict], table_name: str = "flights"):
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), TABLE_SCHEMAS[table_name]
    )


def write_dataset(data_dir, **tables: list[dict]) -> str:
    """Write one Parquet file per table. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        arrow_table = make_arrow_table(tables.get(name, []), name)
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet", row_group_size=500)
    return str(data_dir)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(table, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as a sorted list of tuples."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_table(actual, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only doubles use a tolerance."""
    actual = actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    is_double = [field.type == pa.float64() for field in expected.schema]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row, is_double)
            ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df, job_name: str, data_dir: str) -> None:
    assert_same_table(
        result_df, run_duckdb_query(build_reference_sql(job_name), data_dir)
    )


def physical_plan(rows) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_writes():
    """Capture the DataFrames written as Parquet, keyed by output path."""
    original_write = DataFrameWriter.parquet
    dfs_by_path = {}

    def record_and_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield dfs_by_path


class Stopped(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stopping_at_commit(number: int):
    """Simulate a crash at commit ``number`` (1-based), after writing data but before publishing."""
    original_publish = Folder.publish_text
    call_counter = itertools.count(1)

    def publish_or_crash(folder, name, text):
        if next(call_counter) == number:
            raise Stopped("stopped before a commit")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield


def _values_match(got, wanted, is_double: bool) -> bool:
    if not is_double or got is None or wanted is None:
        return got == wanted
    both_nan = math.isnan(got) and math.isnan(wanted)
    return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(row: tuple) -> list:
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in row]
