"""The four predictors, and their evaluation on a held-out period."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, rint, when

from airside.distributed.percentiles import histogram, percentiles
from airside.functions.arithmetic import is_finite, quotient, varies
from airside.functions.clock import (
    MINUTES_PER_DAY,
    are_clock_times,
    hour_of_day,
    minute_of_day,
)
from airside.functions.dates import with_flight_date
from airside.functions.lateness import (
    DELAY_THRESHOLD,
    MAX_TAXI_MINUTES,
    arrival_delay,
    departure_delay,
    has_plausible_taxi_out,
    is_late,
)
from airside.models.linear_model import LinearModel, convergence_summary
from airside.schema import DEPARTURE_TIMES, FLIGHT_KEY
from airside.sources.datasets import save
from airside.sources.filesystem import Folder

log = logging.getLogger(__name__)


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def _numeric_feature(name: str, value: Column, scale: float) -> dict[str, Column]:
    """Return a numeric feature divided by ``scale``, plus a missing-value indicator."""
    return {name: value / scale, f"no_{name}": when(value.isNull(), True)}


def _route_features() -> dict[str, Column]:
    return {
        "airline": col("airline_id"),
        "origin": col("origin_airport_id"),
        "dest": col("dest_airport_id"),
    }


def _timetable_features() -> dict[str, Column]:
    # The is_late flag flips at the midnight rollover, so arrivals near it get narrow buckets.
    arrival_minute = minute_of_day("crs_arr_time")
    near_midnight = ~arrival_minute.between(60, MINUTES_PER_DAY - 61)
    return _route_features() | {
        "weekday": col("day_of_week"),
        "hour": hour_of_day("crs_dep_time"),
        "midnight_slot": when(near_midnight, quotient(arrival_minute, 10)),
    }


def _take_off_features() -> dict[str, Column]:
    taxi = when(col("taxi_out").between(0, MAX_TAXI_MINUTES), rint("taxi_out"))
    miles = when(
        is_finite("distance"), rint(_clip(col("distance"), 0, 10_000) / 10) * 10
    )
    return (
        _route_features()
        | _numeric_feature("taxi", taxi, 5)
        | _numeric_feature("miles", miles, 500)
    )


def _gate_features() -> dict[str, Column]:
    return _route_features() | _numeric_feature(
        "delay", _clip(departure_delay(), -20, 70), 10
    )


def _departure_slot_features() -> dict[str, Column]:
    return {
        "airline": col("airline_id"),
        "origin": col("origin_airport_id"),
        "weekday": col("day_of_week"),
        "hour": hour_of_day("crs_dep_time"),
    }


# Predicts the is_late flag from schedule features only.
LATE_ARRIVAL = LinearModel(_timetable_features, is_late, shrinkage=30)

# Predicts minutes lost or recovered after gate departure, clipped to limit outlier influence.
TIME_LOST = LinearModel(
    _take_off_features,
    lambda: _clip(arrival_delay() - departure_delay(), -90, 90),
    shrinkage=10,
)

# Predicts log taxi-out time. Taxi times are skewed, and the log transform targets their median.
LOG_TAXI_OUT = LinearModel(
    _departure_slot_features, lambda: F.log("taxi_out"), shrinkage=5
)

# Predicts at gate departure whether a flight will arrive delayed.
DELAY_RISK = LinearModel(
    _gate_features, lambda: arrival_delay() >= DELAY_THRESHOLD, shrinkage=30
)


@dataclass(frozen=True)
class Predictor:
    """A model, the output columns derived from its score, and a filter for eligible flights."""

    model: LinearModel
    results: Callable[[Column], dict[str, Column]]
    applies: Callable[[], Column] = lambda: lit(True)

    def train(self, flights: DataFrame, path: str) -> None:
        """Fit the model and save it in a new folder, with its ``convergence.json``."""
        fitted_model = self.model.train(flights.filter(self.applies()))
        fitted_model.save(path)
        report = convergence_summary(fitted_model)
        log.info("the model in %s converged: %s", path, report)
        Folder(flights.sparkSession, path).publish_text(
            "convergence.json", json.dumps(report)
        )

    def predict(self, flights: DataFrame, path: str) -> DataFrame:
        """Score eligible flights with the saved model and return their keys and output columns."""
        scored = self.model.score(
            PipelineModel.load(path), flights.filter(self.applies()), "score"
        )
        results = self.results(col("score"))
        return scored.select(
            *FLIGHT_KEY, *(value.alias(name) for name, value in results.items())
        )


PREDICTORS = {
    "late-arrival": Predictor(
        LATE_ARRIVAL,
        lambda score: {"late": is_late().cast("int"), "late_probability": score},
    ),
    "arrival-delay": Predictor(
        TIME_LOST,
        lambda score: {
            "dep_delay": departure_delay(),
            "arr_delay": arrival_delay(),
            "predicted_delay": departure_delay() + score,
        },
        applies=lambda: are_clock_times(*DEPARTURE_TIMES),
    ),
    "taxi-out": Predictor(
        LOG_TAXI_OUT,
        lambda score: {"taxi_out": col("taxi_out"), "predicted_taxi_out": exp(score)},
        applies=has_plausible_taxi_out,
    ),
    "risk": Predictor(DELAY_RISK, lambda score: {"delay_probability": score}),
}


@dataclass(frozen=True)
class Backtest:
    """Predictions and metrics for a held-out period. A metric is None if data is insufficient."""

    predictions: DataFrame
    report: dict[str, float | None]


def backtest_late_arrival(flights: DataFrame, split_date: str, folder: str) -> Backtest:
    """Train the late-arrival model on flights before ``split_date`` and evaluate it on the rest."""
    predictions = _held_out_predictions(
        PREDICTORS["late-arrival"], flights, split_date, folder
    )
    labelled = predictions.dropna(subset="late")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="late"
    )
    has_both_classes = labelled.agg(varies("late")).first()[0]
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return _build_backtest_report(predictions, folder, area_under_roc=auc)


def backtest_arrival_delay(
    flights: DataFrame, split_date: str, folder: str
) -> Backtest:
    """Backtest arrival delay predicted at take-off, using the departure delay as the baseline."""
    predictions = _held_out_predictions(
        PREDICTORS["arrival-delay"], flights, split_date, folder
    )
    metrics = _error_metrics(
        predictions, "arr_delay", "predicted_delay", col("dep_delay")
    )
    return _build_backtest_report(predictions, folder, **metrics)


def backtest_taxi_out(flights: DataFrame, split_date: str, folder: str) -> Backtest:
    """Backtest schedule-based taxi-out predictions, using the training median as the baseline."""
    predictions = _held_out_predictions(
        PREDICTORS["taxi-out"], flights, split_date, folder
    )
    train_df, _ = _train_test_split(
        flights.filter(has_plausible_taxi_out()), split_date
    )
    rounded_taxi_out = rint(col("taxi_out") * 100) / 100
    hist = histogram(
        train_df.withColumn("period", lit("past")), ["period"], rounded_taxi_out
    )
    median_row = percentiles(hist, ["period"], {"median": 50}, bounded=True).first()
    median = lit(median_row.median if median_row else None).cast("double")
    metrics = _error_metrics(predictions, "taxi_out", "predicted_taxi_out", median)
    return _build_backtest_report(predictions, folder, **metrics)


def _train_test_split(
    flights: DataFrame, split_date: str
) -> tuple[DataFrame, DataFrame]:
    """Split flights at ``split_date``, comparing dates as strings to allow predicate pushdown."""
    is_train = col("fl_date") < split_date
    return with_flight_date(flights.filter(is_train)), with_flight_date(
        flights.filter(~is_train)
    )


def _held_out_predictions(
    predictor: Predictor, flights: DataFrame, split_date: str, folder: str
) -> DataFrame:
    """Train, then score the test set with the reloaded model so metrics reflect what was saved."""
    train_df, test_df = _train_test_split(flights, split_date)
    predictor.train(train_df, f"{folder}/model")
    return save(predictor.predict(test_df, f"{folder}/model"), f"{folder}/predictions")


def _error_metrics(
    predictions: DataFrame, label_col: str, pred_col: str, baseline: Column
) -> dict:
    metrics = predictions.agg(
        avg(F.abs(col(label_col) - col(pred_col))).alias("model_mean_absolute_error"),
        avg(F.abs(col(label_col) - baseline)).alias("baseline_mean_absolute_error"),
    )
    return metrics.first().asDict()


def _build_backtest_report(
    predictions: DataFrame, folder: str, **report: float | None
) -> Backtest:
    log.info("held-out results of the model in %s: %s", folder, report)
    Folder(predictions.sparkSession, folder).publish_text(
        "report.json", json.dumps(report)
    )
    return Backtest(predictions, report)
