"""Validation and deduplication of flight records."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    lit,
    month,
    quarter,
    split,
    struct,
    weekday,
    when,
    xxhash64,
)

from airside.distributed.skew import count_by, split_by_keys
from airside.functions.arithmetic import is_finite, rate
from airside.functions.clock import is_clock_time
from airside.functions.columns import once
from airside.functions.dates import flight_date
from airside.schema import CLOCK_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SORT_KEY
from airside.sources.scratch import materialize

CLEAN, QUARANTINE = "clean", "quarantine"

_NON_KEY_COLUMNS = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]


def _build_validation_rules(date: Column) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    calendar_matches_date = (
        col("quarter").eqNullSafe(quarter(date))
        & col("month").eqNullSafe(month(date))
        & col("day_of_week").eqNullSafe(weekday(date) + 1)
    )
    is_tail_missing = col("tail_num").isNull() | (col("tail_num") == "")
    distance = col("distance")
    return {
        "bad_date": date.isNull(),
        "calendar_mismatch": date.isNotNull() & ~calendar_matches_date,
        "bad_time": reduce(or_, (~is_clock_time(name) for name in CLOCK_COLUMNS)),
        "missing_schedule": col("crs_dep_time").isNull() | col("crs_arr_time").isNull(),
        "missing_tail": col("dep_time").isNotNull() & is_tail_missing,
        "bad_taxi": (col("taxi_out") < 0) | (col("taxi_in") < 0),
        "bad_distance": distance.isNull() | (distance <= 0) | ~is_finite(distance),
        "same_airport": col("origin_airport_id") == col("dest_airport_id"),
    }


def with_validation_results(flights: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array and a ``verdict``: 'clean' if it is empty, else 'quarantine'."""
    rules = _build_validation_rules(col("_date"))
    violation_names = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    has_violations = col("_names") != ""
    broken_rules = when(has_violations, split("_names", ",")).otherwise(array())
    validation_status = when(has_violations, QUARANTINE).otherwise(CLEAN)
    validated = flights.withColumn("_date", once(flight_date())).withColumn(
        "_names", violation_names
    )
    return validated.select(
        *flights.columns,
        broken_rules.alias("broken_rules"),
        validation_status.alias("verdict")
    )


def count_violations_by_airline(validated_flights: DataFrame) -> DataFrame:
    """Count violations per airline and rule, along with their share of the airline's flights."""
    airline_total = F.sum("count").over(Window.partitionBy("airline_id"))
    return (
        validated_flights.groupBy("airline_id", "broken_rules")
        .count()
        .withColumn("total", airline_total)
        .withColumn("rule_name", explode("broken_rules"))
        .groupBy("airline_id", "rule_name", "total")
        .agg(F.sum("count").alias("bad_rows"))
        .select(
            "airline_id",
            "rule_name",
            "bad_rows",
            rate("bad_rows", "total").alias("bad_share"),
        )
    )


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """Keep the report with the fewest nulls for each flight, breaking ties by greatest column values.

    ``report_count`` is the number of reports and ``version_count`` the number of distinct ones.
    Duplicates are rare, so a first pass finds them by shuffling only a hash of each key, and only
    those rows are compared.
    """
    reports = flights.select(*FLIGHT_COLUMNS, xxhash64(*FLIGHT_KEY).alias("key"))
    duplicate_keys = count_by(reports, ["key"]).filter(col("count") > 1).select("key")
    duplicate_reports, unique_reports = split_by_keys(
        reports, materialize(duplicate_keys, "repeated")
    )
    one = lit(1).cast("long")
    unique_with_counts = unique_reports.select(
        *FLIGHT_COLUMNS, one.alias("report_count"), one.alias("version_count")
    )
    return unique_with_counts.unionByName(
        _select_most_complete_reports(duplicate_reports)
    )


def _select_most_complete_reports(reports: DataFrame) -> DataFrame:
    """Select the report with the most non-null values for each flight.

    Both aggregations use a map-side combine, so no single task receives all rows of a hot key.
    """
    non_null_count = reduce(
        add, (col(name).isNotNull().cast("int") for name in _NON_KEY_COLUMNS)
    )
    return (
        reports.groupBy(FLIGHT_COLUMNS)
        .count()
        .groupBy(FLIGHT_SORT_KEY)
        .agg(
            F.max(struct(non_null_count.alias("filled"), *_NON_KEY_COLUMNS)).alias(
                "best"
            ),
            F.sum("count").alias("report_count"),
            count("*").alias("version_count"),
        )
        .select(*FLIGHT_KEY, "best.*", "report_count", "version_count")
        .drop("filled")
    )
