import json
import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from airside.models import predictors
from airside.models.linear_model import convergence_summary
from airside.models.outliers import rank_outliers
from airside.models.route_clusters import SHARES, cluster_routes, delay_profiles
from airside.plans.streams import stream_late_risk
from airside.schema import FLIGHT_KEY, ROUTE_KEY
from airside.sources.datasets import load
from tests.helpers import (
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
    stopping_at_commit,
)

FIRST_HELD_OUT_DAY = "2024-03-01"
OUTCOME_COLUMNS = ["wheels_on", "taxi_in", "arr_time"]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_late_arrival_model_meets_auc_threshold_on_holdout(spark, sample_dir, tmp_path):
    flights = load(spark, sample_dir, "flights")
    backtest = predictors.backtest_late_arrival(
        flights, FIRST_HELD_OUT_DAY, str(tmp_path)
    )
    predictions = backtest.predictions.toPandas()
    assert len(predictions) == flights.where("fl_date LIKE '2024-03-__'").count()
    labeled = predictions.dropna(subset="late")
    auc = area_under_roc(labeled.late, labeled.late_probability)
    assert auc >= 0.62
    assert json.loads((tmp_path / "report.json").read_text()) == backtest.report
    assert backtest.report["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_arrival_delay_model_beats_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    flights = load(spark, sample_dir, "flights")
    backtest = predictors.backtest_arrival_delay(
        flights, FIRST_HELD_OUT_DAY, f"{tmp_path}/a"
    )
    labeled = backtest.predictions.toPandas().dropna(subset="arr_delay")
    estimates = (labeled.predicted_delay, labeled.dep_delay)
    errors = [(labeled.arr_delay - estimate).abs().mean() for estimate in estimates]
    assert errors[0] <= 0.7 * errors[1]
    assert list(backtest.report.values()) == pytest.approx(errors)

    masked_columns = {
        name: when(col("fl_date") < FIRST_HELD_OUT_DAY, col(name))
        for name in OUTCOME_COLUMNS
    }
    masked_df = flights.withColumns(masked_columns)
    masked_backtest = predictors.backtest_arrival_delay(
        masked_df, FIRST_HELD_OUT_DAY, f"{tmp_path}/b"
    )
    expected, actual = (
        collect_sorted_rows(b.predictions, "predicted_delay")
        for b in (backtest, masked_backtest)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_taxi_out_model_beats_median_baseline(spark, sample_dir, tmp_path):
    flights = load(spark, sample_dir, "flights")
    backtest = predictors.backtest_taxi_out(flights, FIRST_HELD_OUT_DAY, str(tmp_path))
    predictions = backtest.predictions.toPandas()
    train_df = flights.where(
        f"fl_date < '{FIRST_HELD_OUT_DAY}' AND taxi_out > 0 AND taxi_out <= 300"
    )
    estimates = (predictions.predicted_taxi_out, train_df.toPandas().taxi_out.median())
    errors = [(predictions.taxi_out - estimate).abs().mean() for estimate in estimates]
    assert errors[0] <= 0.75 * errors[1]
    assert list(backtest.report.values()) == pytest.approx(errors)


def test_stream_scores_departures_accurately_and_exactly_once_after_crash(
    spark, sample_dir, tmp_path
):
    # The model's file is published first, so the crash occurs in the second batch.
    with pytest.raises(StreamingQueryException, match="stopped"), stopping_at_commit(3):
        stream_late_risk(spark, sample_dir, str(tmp_path))
    scores = stream_late_risk(spark, sample_dir, str(tmp_path)).toPandas()
    departures_sql = (
        "SELECT DISTINCT message_id FROM flight_feed WHERE event_kind = 'departed'"
    )
    assert sorted(scores.message_id) == [
        row[0]
        for row in collect_sorted_rows(run_duckdb_query(departures_sql, sample_dir))
    ]
    outcomes = run_duckdb_query(
        f"""
        SELECT DISTINCT ON ({", ".join(FLIGHT_KEY)}) {", ".join(FLIGHT_KEY)},
            (arr_time // 100 * 60 + arr_time % 100 - crs_arr_time // 100 * 60 - crs_arr_time % 100
                + 1620) % 1440 - 180 >= 15 AS delayed
        FROM flight_feed WHERE event_kind = 'arrived' ORDER BY message_id DESC
        """,
        sample_dir,
    )
    labeled = scores.merge(outcomes.to_pandas().dropna(), on=FLIGHT_KEY)
    assert area_under_roc(labeled.delayed, labeled.delay_probability) >= 0.93
    assert PipelineModel.load(f"{tmp_path}/model").stages


@pytest.mark.parametrize(
    "name", ["LATE_ARRIVAL", "TIME_LOST", "LOG_TAXI_OUT", "DELAY_RISK"]
)
def test_scores_are_finite_for_edge_case_and_unseen_flights(
    spark, sample_dir, awkward_dir, name
):
    model = getattr(predictors, name)
    flights = load(spark, awkward_dir, "flights")
    fitted_model = model.train(
        load(spark, sample_dir, "flights").where("airline_id % 4 = 0")
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(
            model.score(fitted_model, flights, "score"), "score"
        )
    ]
    assert len(scores) == flights.count()
    assert all(map(math.isfinite, scores))
    summary = convergence_summary(fitted_model)
    assert 0 <= summary["last_fall"] < model.tolerance * summary["loss"]


def test_tighter_tolerance_trains_for_more_iterations(spark, awkward_dir):
    flights = load(spark, awkward_dir, "flights")
    loose, tight = (
        convergence_summary(
            replace(predictors.LATE_ARRIVAL, tolerance=tolerance).train(flights)
        )
        for tolerance in (1e-2, 1e-8)
    )
    assert (
        loose["iterations"] < 20 < tight["iterations"] and tight["loss"] < loose["loss"]
    )


def test_training_handles_single_class_labels(spark):
    flights = make_dataframe(spark, [make_flight()] * 30)
    scored_df = predictors.LATE_ARRIVAL.score(
        predictors.LATE_ARRIVAL.train(flights), flights, "score"
    )
    assert 0 < scored_df.first().score < 0.1


def test_routes_form_five_compact_clusters(spark, sample_dir):
    flights = load(spark, sample_dir, "flights")
    join_keys = ["airline_id", *ROUTE_KEY]
    routes = cluster_routes(flights).join(delay_profiles(flights), join_keys).toPandas()
    assert len(routes) == delay_profiles(flights).count()
    centroids = routes.groupby("cluster_id")[SHARES].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.on_time.is_monotonic_decreasing
    profiles = routes[SHARES].to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(routes)), routes.cluster_id]
    np.testing.assert_allclose(routes.centre_distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_one_cluster_per_distinct_profile_up_to_five(spark, different):
    flights = [
        make_flight(
            dest_airport_id=route, arr_time=1030 if n < route % different else 1000
        )
        for route in range(12)
        for n in range(10)
    ]
    assignments = collect_sorted_rows(
        cluster_routes(make_dataframe(spark, flights)), "cluster_id", "centre_distance"
    )
    assert {cluster for cluster, _ in assignments} == set(range(min(different, 5)))
    assert different > 5 or all(
        distance == pytest.approx(0) for _, distance in assignments
    )


@pytest.fixture
def timed():
    """Return a factory for flights with Gaussian timing noise plus the given minute offsets."""
    rng = random.Random(3)

    def make_noisy_flight(
        fl_num, dest, dep_delay=0.0, extra_taxi=0.0, extra_air=0.0, arr_time_error=0
    ):
        minutes = [600 + dep_delay + rng.gauss(0, 8)]
        for mean_duration in (15 * dest + extra_taxi, 60 * dest + extra_air, 6):
            minutes.append(
                minutes[-1] + mean_duration + rng.gauss(0, mean_duration / 12)
            )
        gate_out, wheels_off, wheels_on, gate_in = (round(minute) for minute in minutes)
        columns = ["dep_time", "wheels_off", "wheels_on", "arr_time", "crs_arr_time"]
        event_minutes = (
            gate_out,
            wheels_off,
            wheels_on,
            gate_in + arr_time_error,
            606 + 75 * dest,
        )
        times = {
            name: m // 60 * 100 + m % 60 for name, m in zip(columns, event_minutes)
        }
        taxi_times = {
            "taxi_out": float(wheels_off - gate_out),
            "taxi_in": float(gate_in - wheels_on),
        }
        return make_flight(
            fl_num=fl_num,
            dest_airport_id=dest,
            crs_dep_time=1000,
            **times,
            **taxi_times,
        )

    return make_noisy_flight


def test_injected_outliers_rank_first(spark, timed):
    inliers = [timed(n, dest=2 + n % 2 * 2) for n in range(10, 800)]
    outliers = [
        timed(1, dest=2, extra_taxi=30),
        timed(2, dest=4, extra_air=-120),
        timed(3, dest=2, dep_delay=30, arr_time_error=-65),
    ]
    incomplete = [
        make_flight(fl_num=4, arr_time=None),
        make_flight(fl_num=5, taxi_in=float("nan")),
    ]
    ranked = rank_outliers(
        make_dataframe(spark, inliers + outliers * 5 + incomplete), 0.0
    ).toPandas()
    assert sorted(ranked.review_rank) == list(range(1, len(inliers + outliers) + 1))
    assert ranked.sort_values("review_rank").score.is_monotonic_decreasing
    top_outliers = ranked[ranked.review_rank <= 3].set_index("fl_num")
    assert sorted(top_outliers.index) == [1, 2, 3]
    assert (top_outliers.reason[1], top_outliers.usual_minutes[1]) == ("taxi_out", 30)
    assert top_outliers.reason[2] == "air_time"


def test_outlier_ranking_has_no_row_limit_and_preserves_reported_times(spark, timed):
    inliers = [timed(n, dest=2) for n in range(2_000, 22_000)]
    outliers = [timed(n, dest=2, extra_taxi=90) for n in range(1, 1_200)]
    extreme_outlier = timed(0, dest=2) | {"taxi_in": 99_999.5}
    ranked = rank_outliers(
        make_dataframe(spark, [*inliers, *outliers, extreme_outlier])
    ).toPandas()
    assert set(range(1_200)) <= set(ranked.fl_num) and len(ranked) < 1_210
    top_outlier = ranked[ranked.review_rank == 1].iloc[0]
    assert (top_outlier.reason, top_outlier.minutes) == ("taxi_in", 99_999.5)
