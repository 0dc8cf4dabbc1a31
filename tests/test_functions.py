import itertools
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from airside.functions.clock import fractional_hours, minute_of_day, minutes_after
from airside.functions.dates import (
    with_flight_date,
    flight_date,
    flight_month,
    utc_date,
)
from airside.operators.preparation import prepare
from tests.helpers import make_flight, make_dataframe, collect_sorted_rows


def to_float32_hours(hhmm: int) -> float:
    minutes_per_hour = np.float32(60)
    if hhmm > 100:
        return float(
            np.float32(hhmm // 100) + np.float32(hhmm % 100) / minutes_per_hour
        )
    return float(np.float32(hhmm) / minutes_per_hour)


def test_fractional_hours_matches_float32_arithmetic(spark):
    extremes = spark.sql("VALUES (-2147483648), (-16777217), (16777217), (2147483647)")
    times = spark.range(-150, 10_000).union(extremes).select(col("id").cast("int"))
    for hhmm, actual in collect_sorted_rows(
        times.withColumn("hours", fractional_hours("id"))
    ):
        assert actual == to_float32_hours(hhmm), hhmm


def test_strict_boundary_affects_fractional_hours_only_at_0100(spark):
    comparison_df = spark.range(-150, 2500).select(
        "id", fractional_hours("id"), fractional_hours("id", strict_boundary=False)
    )
    mismatches = [
        row
        for row in collect_sorted_rows(comparison_df.toDF("id", "a", "b"))
        if row[1] != row[2]
    ]
    assert mismatches == [(100, pytest.approx(100 / 60), 1.0)]


def test_minute_of_day_is_null_for_invalid_times(spark):
    times = spark.sql(
        "VALUES (-1), (0), (59), (60), (100), (975), (2400), (2401), (null) t(r)"
    )
    minutes = dict(collect_sorted_rows(times.select("r", minute_of_day("r"))))
    valid = {hhmm: minute for hhmm, minute in minutes.items() if minute is not None}
    assert valid == {0: 0, 59: 59, 100: 60, 2400: 1440}


@pytest.mark.parametrize(
    ("reading", "base", "minutes"),
    [
        (10, 2350, 20),
        (2355, 10, -15),
        (0, 2400, 0),
        (600, 900, -180),
        (559, 900, 1259),
        (60, 0, None),
    ],
)
def test_minutes_after_crosses_midnight(spark, reading, base, minutes):
    assert (
        spark.range(1).select(minutes_after(lit(reading), lit(base))).first()[0]
        == minutes
    )


def test_flight_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-3-7",
        "2024",
        "2024-03-07 ",
        "2024-03-07\n",
        "3/7/2024",
    ]
    invalid_dates += [
        "0000-01-01",
        "2024-03-7 ",
        "2024-03-7T",
        " 2024-3-07",
        "+2024-3-07",
        "12024-3-07",
    ]
    flights = make_dataframe(
        spark, [make_flight(fl_date=text) for text in ["2024-02-29", *invalid_dates]]
    )
    assert collect_sorted_rows(
        flights.select(flight_date(), flight_month()).toDF("a", "b")
    ) == [
        *[(None, "unknown")] * len(invalid_dates),
        (date(2024, 2, 29), "2024-02"),
    ]
    assert collect_sorted_rows(with_flight_date(flights), "flight_date") == [
        (date(2024, 2, 29),)
    ]


def test_date_parsing_matches_python_for_two_character_mutations(spark):
    def parse_iso_date(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"(?a)\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None

    valid_date = "2024-02-10"
    replacement_chars = "09-+ T:\t\x00٣"
    mutated_dates = {
        valid_date[:i] + a + valid_date[i + 1 : j] + b + valid_date[j + 1 :]
        for i, j in itertools.combinations(range(len(valid_date)), 2)
        for a, b in itertools.product(replacement_chars, replacement_chars)
    }
    flights = make_dataframe(
        spark, [make_flight(fl_date=text) for text in mutated_dates]
    )
    parsed_dates = dict(collect_sorted_rows(flights.select("fl_date", flight_date())))
    assert parsed_dates == {text: parse_iso_date(text) for text in mutated_dates}


def test_utc_date_rolls_over_at_utc_midnight(spark):
    timestamps = spark.range(-1, 1).select(timestamp_micros("id").alias("instant"))
    dates = collect_sorted_rows(timestamps.select(utc_date("instant")))
    assert dates == [(date(1969, 12, 31),), (date(1970, 1, 1),)]


def test_delay_flags_ignore_midnight_rollover_and_preserve_nulls(spark):
    flights = [
        make_flight(fl_num=1),
        make_flight(fl_num=2, arr_time=1001),
        make_flight(
            fl_num=3, crs_dep_time=2300, dep_time=2300, crs_arr_time=100, arr_time=130
        ),
        make_flight(fl_num=4, crs_arr_time=2350, arr_time=10),
        make_flight(fl_num=5, dep_time=None),
        make_flight(fl_num=6, dep_time=None, arr_time=None),
    ]
    prepared = prepare(make_dataframe(spark, flights))
    assert collect_sorted_rows(prepared, "fl_num", "late", "longer_tt") == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, None),
        (6, None, None),
    ]
    overnight = prepared.filter("fl_num = 3").first()
    assert overnight.actual_total_time == -21.5
