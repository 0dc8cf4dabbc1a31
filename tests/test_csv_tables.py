import pytest
from pyspark.errors import AnalysisException

from airside.schema import FLIGHT_SCHEMA
from airside.sources.csv_tables import (
    read_csv,
    read_lookup,
    union_by_position,
    write_csv,
    write_lookup,
)
from tests.helpers import make_flight, make_dataframe, collect_sorted_rows

MULTILINE_TEXT = ["two\nlines", "a\rb", "a\r\nb"]
EDGE_CASE_TEXT = [
    " a ",
    'say "hi", twice',
    *MULTILINE_TEXT,
    "back\\slash\\",
    "#1",
    "é",
    '"a\x00',
]


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    flights = make_dataframe(
        spark,
        [make_flight(tail_num=text, taxi_in=0.1) for text in [*EDGE_CASE_TEXT, None]],
    )
    write_csv(flights, f"{tmp_path}/out", header)
    actual = read_csv(spark, f"{tmp_path}/out", FLIGHT_SCHEMA, header, line_breaks=True)
    assert collect_sorted_rows(actual) == collect_sorted_rows(flights)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "N,TEXT\n" + "".join(f'{n},"a,b"\n' for n in range(2_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    df = read_csv(session, f"{tmp_path}/a.csv")
    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(df) == [(n, "a,b") for n in range(2_000)]


def test_schema_inference_treats_only_plain_decimal_notation_as_numeric(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("9D,1e3,+5,true,-7,2.50\n")
    df = read_csv(spark, f"{tmp_path}/a.csv", header=False)
    assert collect_sorted_rows(df) == [("9D", "1e3", "+5", "true", -7, 2.5)]


def test_single_file_has_one_header(spark, tmp_path):
    write_csv(spark.range(0, 100, numPartitions=5), f"{tmp_path}/out", single_file=True)
    (file,) = (tmp_path / "out").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(100)))


def test_write_csv_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_reading_header_as_data_fails(spark, tmp_path):
    write_csv(make_dataframe(spark, [make_flight()]), f"{tmp_path}/out")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, f"{tmp_path}/out", FLIGHT_SCHEMA, header=False).collect()


def test_union_by_position_widens_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('DAY,NUM,MILES,TAIL,\n2024-04-01,"7",1,12,\n')
    (tmp_path / "b.csv").write_text("2024-05-01,3000000000,2.5,N1,\n" * 2)
    header_df = read_csv(spark, f"{tmp_path}/a.csv")
    headerless_df = read_csv(spark, f"{tmp_path}/b.csv", header=False)
    assert [dtype for _, dtype in header_df.dtypes] == [
        "string",
        "int",
        "int",
        "int",
        "string",
    ]
    union_df = union_by_position(header_df, headerless_df)
    assert union_df.columns == ["DAY", "NUM", "MILES", "TAIL", "_c4"]
    assert [dtype for _, dtype in union_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(union_df) == [
        ("2024-04-01", 7, 1.0, "12", None),
        *[("2024-05-01", 3_000_000_000, 2.5, "N1", None)] * 2,
    ]


def test_headerless_file_with_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1,2\r\n3,4\r\n")
    df = read_csv(spark, f"{tmp_path}/a.csv", header=False)
    assert collect_sorted_rows(df) == [(1, 2), (3, 4)]


def test_lookup_file_with_quoted_codes_and_crlf(spark, tmp_path):
    (tmp_path / "days.csv").write_bytes(
        b'Code,Description\r\n"1","First: a-b"\r\n"9","Other"\r\n'
    )
    assert collect_sorted_rows(read_lookup(spark, f"{tmp_path}/days.csv")) == [
        (1, "First: a-b"),
        (9, "Other"),
    ]


def test_lookup_round_trip_preserves_values(spark, tmp_path):
    rows = [
        {"code": n, "description": text} for n, text in enumerate([*EDGE_CASE_TEXT, ""])
    ]
    lookup = make_dataframe(spark, rows, "weekday_codes")
    write_lookup(lookup, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_lookup(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(lookup)


def test_read_lookup_rejects_duplicate_codes(spark, tmp_path):
    (tmp_path / "days.csv").write_text("Code,Description\n1,a\n1,b\n")
    with pytest.raises(ValueError, match="code 1 more than once"):
        read_lookup(spark, f"{tmp_path}/days.csv")
