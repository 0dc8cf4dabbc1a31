"""Jobs that fit models to flight data."""

from pyspark.sql import DataFrame, SparkSession

from airside.models import predictors
from airside.models.airline_effects import adjusted_lateness
from airside.models.outliers import REVIEW_SCORE, rank_outliers
from airside.models.route_clusters import cluster_routes
from airside.operators.durations import fit_air_time_regression
from airside.sources.datasets import load
from airside.sources.scratch import new_scratch_path

# Train/test split date: models train on earlier flights and are evaluated on the rest.
FIRST_HELD_OUT_DAY = "2024-03-01"


def predict_late_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Predict each held-out flight's probability of arriving late from schedule features only."""
    flights = load(spark, data_dir, "flights")
    out_dir = out_dir or new_scratch_path(spark, "late")
    return predictors.backtest_late_arrival(flights, first_day, out_dir).predictions


def predict_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Predict each held-out flight's arrival delay from features known at take-off."""
    flights = load(spark, data_dir, "flights")
    out_dir = out_dir or new_scratch_path(spark, "delay")
    return predictors.backtest_arrival_delay(flights, first_day, out_dir).predictions


def predict_taxi_out(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Predict each held-out flight's taxi-out time from schedule features."""
    flights = load(spark, data_dir, "flights")
    out_dir = out_dir or new_scratch_path(spark, "taxi")
    return predictors.backtest_taxi_out(flights, first_day, out_dir).predictions


def air_time_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of air time in minutes on distance for each airline."""
    return fit_air_time_regression(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airport_codes")
    )


def adjusted_airline_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's late rate, controlling for the airports it serves."""
    return adjusted_lateness(load(spark, data_dir, "flights"))


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airline routes into five clusters by delay distribution."""
    return cluster_routes(load(spark, data_dir, "flights"))


def unusual_flights(
    spark: SparkSession, data_dir: str, min_score: float = REVIEW_SCORE
) -> DataFrame:
    """Rank the flights whose taxi, air and delay times are outliers for their route."""
    return rank_outliers(load(spark, data_dir, "flights"), min_score)
