"""Outlier detection for flight times relative to route baselines."""

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    when,
)

from airside.distributed.broadcast import broadcast_if_small
from airside.distributed.ordered import add_row_numbers
from airside.distributed.percentiles import histogram, histogram_size, percentiles
from airside.functions.arithmetic import is_finite
from airside.functions.clock import MINUTES_PER_DAY, are_clock_times, minutes_after
from airside.functions.lateness import DELAY_THRESHOLD, arrival_delay, departure_delay
from airside.schema import CLOCK_COLUMNS, FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import materialize

MEASURES = ["dep_delay", "taxi_out", "air_time", "taxi_in", "arr_delay"]

# Flight count at which a route's spread and the network-wide spread are weighted equally.
PRIOR_FLIGHTS = 20

# Five normally distributed measures would score this high once in a million flights.
REVIEW_SCORE = 6.0

# The 10th to 90th percentile range of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
# Flights with any absolute z-score above this are excluded from the covariance estimate.
_INLIER_THRESHOLD = 4.0
# Regularization added to each variance, so a constant measure cannot cause infinite scores.
_NOISE = 0.1


def score_flights(flights: DataFrame) -> DataFrame:
    """Compute a multivariate outlier ``score`` from each completed flight's five measures.

    Each measure is standardized by its route's median and spread, which are robust to outliers.
    The score is the Mahalanobis distance of these z-scores, so an unusual combination, such as
    departing late but arriving early, scores high even if no single measure is extreme.
    ``reason`` names the measure with the largest absolute z-score, ``minutes`` is its value and
    ``usual_minutes`` is its route median.
    """
    measures = materialize(_with_measures(flights), "measured")
    baselines = broadcast_if_small(materialize(_route_baselines(measures), "norms"))
    standardized = measures.join(baselines, ROUTE_KEY).withColumns(
        {f"{name}_z": _robust_z_score(name) for name in MEASURES}
    )
    z_scores = [col(f"{name}_z") for name in MEASURES]
    whitened = [
        reduce(
            add, (z * float(weight) for z, weight in zip(z_scores, weights) if weight)
        )
        for weights in _whitening_matrix(standardized, z_scores)
    ]
    max_abs_z = greatest(*map(F.abs, z_scores))

    def value_at_max_z(col_fn: Callable[[str], Column]) -> Column:
        choices = zip(MEASURES, z_scores)
        return coalesce(
            *(when(F.abs(z) == col("largest"), col_fn(n)) for n, z in choices)
        )

    return standardized.withColumn("largest", max_abs_z).select(
        *measures.columns,
        sqrt(reduce(add, (component**2 for component in whitened))).alias("score"),
        value_at_max_z(lit).alias("reason"),
        value_at_max_z(col).alias("minutes"),
        value_at_max_z(lambda name: col(f"{name}_median")).alias("usual_minutes"),
    )


def rank_outliers(flights: DataFrame, min_score: float = REVIEW_SCORE) -> DataFrame:
    """Deduplicate and rank flights scoring at least ``min_score``; rank 1 is the highest score."""
    outliers = score_flights(flights).filter(col("score") >= min_score)
    with_sort_key = outliers.withColumn("ordinariness", -col("score"))
    ranked = add_row_numbers(
        with_sort_key, ["ordinariness", *outliers.columns], "review_rank"
    )
    return ranked.select("review_rank", *outliers.columns)


def _with_measures(flights: DataFrame) -> DataFrame:
    """Compute all measures in minutes. Air time includes the route's constant time-zone offset."""
    is_complete = (
        are_clock_times(*CLOCK_COLUMNS) & is_finite("taxi_out") & is_finite("taxi_in")
    )
    return flights.filter(is_complete).select(
        *FLIGHT_KEY,
        "dest_airport_id",
        "tail_num",
        departure_delay().alias("dep_delay"),
        "taxi_out",
        minutes_after("wheels_on", "wheels_off").alias("air_time"),
        "taxi_in",
        arrival_delay().alias("arr_delay"),
    )


def _scale_measure(name: str, minutes: Column) -> Column:
    """Apply an asinh transform to delays, so long but common delays do not dominate the score."""
    if name.endswith("_delay"):
        return asinh(minutes / (2 * DELAY_THRESHOLD)) * 2 * DELAY_THRESHOLD
    return minutes


def _robust_z_score(name: str) -> Column:
    """Return a scaled measure's deviation from its route median, divided by the route spread."""
    difference = _scale_measure(name, col(name)) - _scale_measure(
        name, col(f"{name}_median")
    )
    return difference / col(f"{name}_spread")


def _route_baselines(measures: DataFrame) -> DataFrame:
    """Compute the median and spread of each measure per route."""
    keys = [*ROUTE_KEY, "measure"]
    unpivoted = measures.unpivot(ROUTE_KEY, MEASURES, "measure", "minutes")
    # Whole minutes, clipped to plus or minus one day, are precise enough for the baselines.
    clipped = least(greatest("minutes", lit(-MINUTES_PER_DAY)), lit(MINUTES_PER_DAY))
    deciles = percentiles(
        histogram(unpivoted, keys, rint(clipped).cast("int")),
        keys,
        {"low": 10, "median": 50, "high": 90},
        histogram_size().alias("size"),
        bounded=True,
    )
    size = col("size")
    low = col("low")
    high = col("high")
    width = coalesce(
        *(
            when(
                col("measure") == name,
                _scale_measure(name, high) - _scale_measure(name, low),
            )
            for name in MEASURES
        )
    )
    observed = col("own_spread")
    routes = materialize(
        deciles.withColumn("own_spread", width / _DECILE_RANGE), "spreads"
    )
    network = routes.groupBy("measure").agg(
        (F.sum(observed * size) / F.sum(size)).alias("typical")
    )
    prior = col("typical")
    spread = greatest(
        (observed * size + prior * PRIOR_FLIGHTS) / (size + PRIOR_FLIGHTS), lit(1.0)
    )
    return (
        routes.join(broadcast(network), "measure")  # one row per measure
        .withColumn("spread", spread)
        .groupBy(ROUTE_KEY)
        .pivot("measure", MEASURES)
        .agg(first("median").alias("median"), first("spread").alias("spread"))
    )


def _whitening_matrix(standardized: DataFrame, z_scores: list[Column]) -> np.ndarray:
    """Estimate the matrix that decorrelates inlier z-scores and scales them to unit variance."""
    index_pairs = list(combinations_with_replacement(range(len(z_scores)), 2))
    inliers = standardized.filter(greatest(*map(F.abs, z_scores)) <= _INLIER_THRESHOLD)
    moments = inliers.agg(
        *(avg(z_scores[i] * z_scores[j]) for i, j in index_pairs)
    ).first()
    covariance = np.zeros((len(z_scores), len(z_scores)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return np.linalg.inv(
        np.linalg.cholesky(covariance + _NOISE * np.eye(len(z_scores)))
    )
