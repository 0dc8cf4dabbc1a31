"""Estimate each airline's effect on lateness, controlling for the airports it serves."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit

from airside.functions.arithmetic import rate
from airside.functions.lateness import lateness_counts
from airside.models.linear_model import NO_LIMIT
from airside.operators.punctuality import evaluate_lateness
from airside.schema import ROUTE_KEY
from airside.sources.scratch import materialize

FACTORS = ["airline_id", *ROUTE_KEY]


def adjusted_lateness(flights: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Return each airline's observed late rate and its expected rate at average airports.

    Lateness is modelled as the overall rate plus additive airline, origin and destination effects.
    The effects minimise the squared error plus ``l2_penalty`` times their sum of squares. This ridge
    regression only needs flight counts aggregated by airline and route.
    """
    counts = materialize(
        evaluate_lateness(flights).groupBy(FACTORS).agg(*lateness_counts()), "cells"
    )
    late_rate = rate(F.sum("late_count"), F.sum("judged_count"))
    airlines = counts.groupBy("airline_id").agg(
        F.sum("judged_count").alias("judged_count"), late_rate.alias("late_rate")
    )
    overall_rate = counts.agg(late_rate).first()[0]
    if overall_rate is None:
        return airlines.withColumn("adjusted_rate", col("late_rate"))

    observed = counts.select(
        _effects(*FACTORS),
        (rate("late_count", "judged_count") - overall_rate).alias("label"),
        col("judged_count").cast("double").alias("weight"),
    )
    # MLlib rescales its penalty, so apply ours exactly with one zero-label pseudo-observation per effect.
    effects = observed.select(explode("effects").alias("effect")).distinct()
    examples = observed.union(
        effects.select(array("effect"), lit(0.0), lit(l2_penalty))
    )
    encoder = CountVectorizer(
        inputCol="effects", outputCol="features", vocabSize=NO_LIMIT
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=NO_LIMIT, tol=1e-14
    )
    model = Pipeline(stages=[encoder, estimator]).fit(materialize(examples, "examples"))

    predictions = model.transform(airlines.select("*", _effects("airline_id")))
    return predictions.select(
        *airlines.columns, (col("prediction") + overall_rate).alias("adjusted_rate")
    )


def _effects(*factors: str) -> Column:
    return array([concat_ws("=", lit(name), name) for name in factors]).alias("effects")
