"""Schedule changes and airline competition by route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from airside.functions.arithmetic import rate
from airside.functions.clock import are_clock_times
from airside.functions.dates import with_flight_date
from airside.functions.lateness import DELAY_THRESHOLD, arrival_delay, lateness_counts
from airside.schema import ROUTE_KEY, SCHEDULED_TIMES


def _with_delayed_flag(flights: DataFrame) -> DataFrame:
    return flights.withColumn("delayed", arrival_delay() >= DELAY_THRESHOLD)


def find_timetable_periods(flights: DataFrame) -> DataFrame:
    """Group each service's consecutive operating days into periods with the same scheduled times.

    A service is an airline's flight number on one route. If it has several schedules on one day,
    the earliest is used. ``delayed_share`` shows whether a schedule change reduced delays.
    """
    service_key = ["airline_id", "fl_num", *ROUTE_KEY]
    daily_schedules = (
        _with_delayed_flag(
            with_flight_date(flights).filter(are_clock_times(*SCHEDULED_TIMES))
        )
        .groupBy(*service_key, "flight_date")
        .agg(
            F.min(struct(*SCHEDULED_TIMES)).alias("times"), *lateness_counts("delayed")
        )
    )
    # The aggregation leaves one row per service and day, even if the input has duplicates.
    service_window = Window.partitionBy(service_key).orderBy("flight_date")
    return (
        daily_schedules.withColumn(
            "retimed", col("times") != lag("times").over(service_window)
        )
        .withColumn(
            "period_no", (count_if("retimed").over(service_window) + 1).cast("int")
        )
        .select("*", "times.*")
        .groupBy(*service_key, "period_no", *SCHEDULED_TIMES)
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").alias("day_count"),
            rate(F.sum("late_count"), F.sum("judged_count")).alias("delayed_share"),
        )
    )


def route_rivals(flights: DataFrame) -> DataFrame:
    """Return each airline's flight share, delay rate and competitor delay rate per shared route.

    Airlines on the same route face the same airports and weather, so their rates are comparable.
    """
    airline_counts = (
        _with_delayed_flag(flights)
        .groupBy(*ROUTE_KEY, "airline_id")
        .agg(count("*").alias("flight_count"), *lateness_counts("delayed"))
    )
    route_window = Window.partitionBy(ROUTE_KEY)
    competitor_delayed, competitor_evaluated = (
        F.sum(name).over(route_window) - col(name)
        for name in ("late_count", "judged_count")
    )
    return airline_counts.select(
        *ROUTE_KEY,
        "airline_id",
        (count("*").over(route_window) - 1).alias("rival_count"),
        "flight_count",
        rate("flight_count", F.sum("flight_count").over(route_window)).alias(
            "flight_share"
        ),
        rate("late_count", "judged_count").alias("delayed_share"),
        rate(competitor_delayed, competitor_evaluated).alias("rivals_delayed_share"),
    ).filter(col("rival_count") > 0)
