"""Punctuality reports based on the naive lateness flags.

Each report first aggregates flights to counts with a map-side combine. Windows and joins then
process one row per airline, route, day or month, however many flights a hub or an airline has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    first,
    grouping_id,
    rank,
    substring,
    unix_date,
)

from airside.functions.arithmetic import rate
from airside.functions.clock import hour_of_day
from airside.functions.dates import with_flight_date, flight_month, month_number
from airside.functions.lateness import (
    arrival_delay,
    is_late,
    is_longer,
    lateness_counts,
)
from airside.schema import ROUTE_KEY

# Minimum sample size for a late rate to be reliable enough to rank a route or flag a service.
MIN_EVALUATED_FLIGHTS = 10


def count_by_airline(flights: DataFrame) -> DataFrame:
    return flights.groupBy("airline_id").agg(count("*").alias("flight_count"))


def evaluate_lateness(flights: DataFrame) -> DataFrame:
    """Drop flights missing a scheduled or actual arrival time and add the boolean ``late`` column."""
    return flights.dropna(subset=["arr_time", "crs_arr_time"]).withColumn(
        "late", is_late()
    )


def with_late_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("late_rate", rate("late_count", "judged_count"))


def airline_lateness(flights: DataFrame) -> DataFrame:
    """Compute how often each airline's flights arrive late, take longer than scheduled, or both."""
    flags = flights.select(
        "airline_id", is_late().alias("late"), is_longer().alias("longer")
    )
    counts = flags.groupBy("airline_id").agg(
        count("*").alias("flight_count"),
        *lateness_counts(),
        count("longer").alias("timed_count"),
        count_if("longer").alias("longer_count"),
        count_if(col("late") & col("longer")).alias("both_count"),
    )
    return with_late_rate(counts).withColumn(
        "longer_rate", rate("longer_count", "timed_count")
    )


def compute_calendar_rollup(flights: DataFrame) -> DataFrame:
    """Roll up lateness by the calendar columns as reported.

    ``depth`` is 0 for the grand total, 1 for quarter, 2 for month and 3 for weekday.
    """
    dimensions = ["quarter", "month", "day_of_week"]
    measures = ["flight_count", "judged_count", "late_count"]
    # Pre-aggregate at the finest grain so the rollup does not expand every flight into four rows.
    base_counts = (
        flights.withColumn("late", is_late())
        .groupBy(dimensions)
        .agg(count("*").alias("flight_count"), *lateness_counts())
    )
    depth = len(dimensions) - bit_count(grouping_id())
    rollup = base_counts.rollup(dimensions).agg(
        depth.alias("depth"), *(F.sum(m).alias(m) for m in measures)
    )
    return with_late_rate(rollup)


def compute_airport_hour_lateness(flights: DataFrame) -> DataFrame:
    """Compute lateness by origin and scheduled departure hour, with the airport's overall rate."""
    hourly_counts = (
        evaluate_lateness(flights)
        .withColumn("dep_hour", hour_of_day("crs_dep_time"))
        .dropna(subset="dep_hour")
        .groupBy("origin_airport_id", "dep_hour")
        .agg(*lateness_counts())
    )
    airport_window = Window.partitionBy("origin_airport_id")
    airport_late_rate = rate(
        F.sum("late_count").over(airport_window),
        F.sum("judged_count").over(airport_window),
    )
    return with_late_rate(hourly_counts).withColumn(
        "airport_late_rate", airport_late_rate
    )


def find_worst_routes(flights: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each airline's ``top_n`` routes by late rate, ranking the busier route first on ties."""
    route_counts = (
        evaluate_lateness(flights)
        .groupBy("airline_id", *ROUTE_KEY)
        .agg(*lateness_counts())
    )
    rank_window = Window.partitionBy("airline_id").orderBy(
        desc("late_rate"), desc("judged_count"), *ROUTE_KEY
    )
    return (
        with_late_rate(
            route_counts.filter(col("judged_count") >= MIN_EVALUATED_FLIGHTS)
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .select(
            "airline_id",
            "route_rank",
            *ROUTE_KEY,
            "judged_count",
            "late_count",
            "late_rate",
        )
    )


def _count_lateness_by_month(flights: DataFrame, keys: list[str]) -> DataFrame:
    month = substring("fl_date", 1, 7).alias("flight_month")
    return (
        with_flight_date(evaluate_lateness(flights))
        .groupBy(*keys, month)
        .agg(*lateness_counts())
    )


def rank_airlines_by_month(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly late rate, including the previous calendar month's rate and rank."""
    rank_window = Window.partitionBy("flight_month").orderBy("late_rate")
    previous_month_window = (
        Window.partitionBy("airline_id")
        .orderBy(month_number("flight_month"))
        .rangeBetween(-1, -1)
    )
    return (
        with_late_rate(_count_lateness_by_month(flights, ["airline_id"]))
        .withColumn("month_rank", rank().over(rank_window))
        .select(
            "flight_month",
            "airline_id",
            "judged_count",
            "late_rate",
            "month_rank",
            first("late_rate").over(previous_month_window).alias("previous_rate"),
            first("month_rank").over(previous_month_window).alias("previous_rank"),
        )
    )


def rolling_late_rate(flights: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day lateness for each origin and day with flights."""
    airport_day_key = ["origin_airport_id", "flight_date"]
    daily_counts = (
        with_flight_date(evaluate_lateness(flights))
        .groupBy(airport_day_key)
        .agg(*lateness_counts())
    )
    window_7d = Window.partitionBy("origin_airport_id").orderBy(
        unix_date("flight_date")
    )
    window_7d = window_7d.rangeBetween(-6, 0)
    return daily_counts.withColumns(
        {
            "judged_7d": F.sum("judged_count").over(window_7d),
            "late_7d": F.sum("late_count").over(window_7d),
        }
    ).withColumn("late_rate_7d", rate("late_7d", "judged_7d"))


def find_chronically_late_services(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which a service's late rate exceeded 50%."""
    service_key = ["airline_id", "fl_num", *ROUTE_KEY]
    late_months = _count_lateness_by_month(flights, service_key).filter(
        (col("judged_count") >= MIN_EVALUATED_FLIGHTS)
        & (col("late_count") * 2 > col("judged_count"))
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(service_key).orderBy("flight_month")
    )
    return (
        late_months.withColumn("run", month_number("flight_month") - row_number)
        .groupBy(*service_key, "run")
        .agg(
            F.min("flight_month").alias("first_month"),
            F.max("flight_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("judged_count").alias("judged_count"),
            F.sum("late_count").alias("late_count"),
        )
        .drop("run")
    )


def count_cancellations_and_diversions(flights: DataFrame) -> DataFrame:
    """Count cancelled (never departed) and diverted (never arrived) flights per airline and month."""
    has_departed = col("dep_time").isNotNull()
    has_arrived = col("arr_time").isNotNull()
    return flights.groupBy("airline_id", flight_month().alias("flight_month")).agg(
        count("*").alias("flight_count"),
        count_if(~has_departed).alias("cancelled_count"),
        count_if(has_departed & ~has_arrived).alias("diverted_count"),
        rate(count_if(has_departed & has_arrived), count("*")).alias("completion_rate"),
    )


def find_disruption_days(flights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each origin's ``top_n`` days by late or cancelled flights in excess of its baseline."""
    is_disrupted = col("dep_time").isNull() | is_late()
    daily_counts = (
        with_flight_date(flights)
        .groupBy("origin_airport_id", "flight_date")
        .agg(
            count("*").alias("flight_count"),
            count_if(is_disrupted).alias("disrupted_count"),
        )
    )
    airport_window = Window.partitionBy("origin_airport_id")
    total_flights, total_disrupted = (
        F.sum(name).over(airport_window).cast("decimal(18,0)")
        for name in daily_counts.columns[-2:]
    )
    # Scaling by the airport's total flights keeps the excess an integer, so ties compare exactly.
    scaled_expected = total_disrupted * col("flight_count").cast("decimal(18,0)")
    scaled_excess = (
        total_flights * col("disrupted_count").cast("decimal(18,0)") - scaled_expected
    )
    rank_window = airport_window.orderBy(desc("excess"), "flight_date")
    return (
        daily_counts.withColumns(
            {
                "excess": scaled_excess,
                "expected_count": scaled_expected.cast("double") / total_flights,
            }
        )
        .filter(col("excess") > 0)
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .select(
            "origin_airport_id", "day_rank", *daily_counts.columns[1:], "expected_count"
        )
    )


def audit_late_flag(flights: DataFrame) -> DataFrame:
    """Build a per-airline confusion matrix of the naive late flag against the delay in minutes."""
    is_flagged = col("flagged")
    is_delayed = col("really_late")
    return (
        flights.withColumns({"flagged": is_late(), "really_late": arrival_delay() > 0})
        .filter(is_delayed.isNotNull())
        .groupBy("airline_id")
        .agg(
            count_if(is_flagged & is_delayed).alias("both_late"),
            count_if(~is_flagged & ~is_delayed).alias("neither_late"),
            count_if(~is_flagged & is_delayed).alias("missed_late"),
            count_if(is_flagged & ~is_delayed).alias("false_late"),
            rate(count_if(is_flagged != is_delayed), count("*")).alias("error_rate"),
        )
    )
