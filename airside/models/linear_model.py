"""Regularised linear and logistic models on hashed features, trained with MLlib."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from airside.sources.scratch import cached, materialize

HASH_SLOTS = 2**15

# For limits that MLlib requires but that should never stop training or truncate data.
NO_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class LinearModel:
    """Features, label and hyperparameters for a flight model.

    ``features`` returns named columns: doubles are numeric and all other types are categorical.
    Feature hashing needs no vocabulary, so null or unseen categories contribute nothing. ``label``
    is boolean for logistic regression and numeric for linear regression. ``shrinkage`` is roughly
    the number of flights at which a category's effect is shrunk by half. Training stops when the
    gradient or the decrease in loss is below ``tolerance`` times the loss.
    """

    features: Callable[[], dict[str, Column]]
    label: Callable[[], Column]
    shrinkage: float
    tolerance: float = 1e-4

    def train(self, flights: DataFrame) -> PipelineModel:
        """Fit the model on flights with a non-null label."""
        features = self._feature_columns()
        labelled = flights.select(
            *(column.alias(name) for name, column in features.items()),
            self.label().alias("label"),
        )
        dtypes = dict(labelled.dtypes)
        is_classifier = dtypes["label"] == "boolean"
        examples = materialize(
            _to_weighted_examples(labelled, list(features), is_classifier), "examples"
        )

        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=[name for name in features if dtypes[name] != "double"],
            outputCol="_features",
            numFeatures=HASH_SLOTS,
        )
        params = {
            "featuresCol": "_features",
            "predictionCol": "_prediction",
            "weightCol": "weight",
            "standardization": False,
            "maxIter": NO_LIMIT,
            "tol": self.tolerance,
        }
        l2_penalty = self.shrinkage / examples.agg(F.sum("weight")).first()[0]
        if is_classifier:
            # Each flight contributes about 1/4 unit of Fisher information on the log-odds.
            output_params = {
                "probabilityCol": "_probability",
                "rawPredictionCol": "_margin",
            }
            estimator = LogisticRegression(
                **params, **output_params, regParam=l2_penalty / 4
            )
        else:
            estimator = LinearRegression(**params, regParam=l2_penalty, solver="l-bfgs")
        with cached(hasher.transform(examples).drop(*features)) as hashed:
            return PipelineModel([hasher, estimator.fit(hashed)])

    def score(
        self, model: PipelineModel, flights: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the model's probability or prediction as ``output_col``, which is never null."""
        scored = model.transform(flights.withColumns(self._feature_columns()))
        is_classifier = "_probability" in scored.columns
        prediction = (
            vector_to_array("_probability")[1] if is_classifier else col("_prediction")
        )
        return scored.select(*flights.columns, prediction.alias(output_col))

    def _feature_columns(self) -> dict[str, Column]:
        return {f"_{name}": column for name, column in self.features().items()}


def convergence_summary(model: PipelineModel) -> dict:
    """Return the iteration count, final loss and last loss decrease of a newly fitted model."""
    losses = model.stages[-1].summary.objectiveHistory
    last_decrease = losses[-2:][0] - losses[-1]
    return {
        "iterations": len(losses) - 1,
        "loss": losses[-1],
        "last_fall": last_decrease,
    }


def _to_weighted_examples(
    labelled: DataFrame, features: list[str], is_classifier: bool
) -> DataFrame:
    """Aggregate flights with identical features into weighted examples, which give the same fit.

    This keeps the cost of each optimiser pass from growing with flight volume. One pseudo-observation
    per outcome, with null features, keeps the fit well defined on empty or single-class data.
    """
    weight = count("label").cast("double").alias("weight")
    labelled = labelled.withColumn("label", col("label").cast("double"))
    if is_classifier:
        examples = labelled.groupBy(*features, "label").agg(weight)
    else:
        examples = labelled.groupBy(features).agg(avg("label").alias("label"), weight)
    outcomes = labelled.sparkSession.range(
        0, 2 if is_classifier else 1, numPartitions=1
    )
    pseudo_examples = outcomes.select(
        col("id").cast("double").alias("label"), lit(1.0).alias("weight")
    )
    return examples.filter(col("weight") > 0).unionByName(
        pseudo_examples, allowMissingColumns=True
    )
