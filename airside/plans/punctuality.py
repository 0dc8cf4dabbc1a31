"""Reports on the on-time performance of airlines, airports and routes."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators import durations, estimates, punctuality, timetable, trends
from airside.operators.lookups import with_labels
from airside.sources.datasets import load, load_lookups


def airline_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline."""
    return punctuality.count_by_airline(load(spark, data_dir, "flights"))


def airline_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's rates of late arrivals and longer-than-scheduled flights."""
    report = punctuality.airline_lateness(load(spark, data_dir, "flights"))
    labelled = with_labels(
        report, load_lookups(spark, data_dir, "airline_codes"), "airline_id"
    )
    count_cols = [name for name in report.columns if name.endswith("_count")]
    return labelled.select(
        "airline_id", "airline_name", *count_cols, "late_rate", "longer_rate"
    )


def lateness_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lateness by quarter, month and weekday, with subtotals and labels."""
    report = punctuality.compute_calendar_rollup(load(spark, data_dir, "flights"))
    code_cols = ["quarter", "month", "day_of_week"]
    lookups = load_lookups(
        spark, data_dir, "quarter_codes", "month_codes", "weekday_codes"
    )
    metric_cols = ["flight_count", "judged_count", "late_count", "late_rate"]
    labelled = with_labels(report, lookups, *code_cols)
    return labelled.select(
        "depth", *code_cols, "quarter_name", "month_name", "dow", *metric_cols
    )


def airport_hour_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late arrival rate by airport and departure hour."""
    return punctuality.compute_airport_hour_lateness(load(spark, data_dir, "flights"))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five routes with the highest late rate for each airline."""
    return punctuality.find_worst_routes(load(spark, data_dir, "flights"))


def airline_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by punctuality each month and compare with the previous month."""
    return punctuality.rank_airlines_by_month(load(spark, data_dir, "flights"))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's late rate over the trailing seven days."""
    return punctuality.rolling_late_rate(load(spark, data_dir, "flights"))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that are late most of the time, with their streak length in months."""
    return punctuality.find_chronically_late_services(load(spark, data_dir, "flights"))


def cancellations_and_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations and diversions, which late rates exclude, per airline and month."""
    return punctuality.count_cancellations_and_diversions(
        load(spark, data_dir, "flights")
    )


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's three most disrupted days relative to its own baseline."""
    return punctuality.find_disruption_days(load(spark, data_dir, "flights"))


def route_schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule padding per airline and route."""
    return durations.compute_schedule_padding(load(spark, data_dir, "flights"))


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate arrival delay with departure delay, taxi times and distance, per airline."""
    return durations.compute_delay_correlations(load(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's median and upper arrival delay quantiles, by origin and overall."""
    return estimates.compute_delay_quantiles(load(spark, data_dir, "flights"))


def delay_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay into gate, taxi and en-route phases."""
    return durations.delay_by_phase(load(spark, data_dir, "flights"))


def timetable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's schedule history, with the delay rate for each period."""
    return timetable.find_timetable_periods(load(spark, data_dir, "flights"))


def route_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline with its competitors on the same route."""
    return timetable.route_rivals(load(spark, data_dir, "flights"))


def airline_lateness_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's late rate and margin of error, clustering standard errors by day."""
    return trends.compute_lateness_margins(load(spark, data_dir, "flights"))


def monthly_lateness_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each airline's monthly late rate change into performance and route mix effects."""
    return trends.decompose_lateness_changes(load(spark, data_dir, "flights"))
