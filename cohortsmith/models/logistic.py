"""Logistic regression with a train and a test fold, shared by the predictive jobs."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.sinks.location import Location
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
EVALUATIONS = "_evaluations"

_MODEL_SCHEMA = (
    "base_rate double, intercept double, features array<string>, weights array<double>"
)

# L2 penalty: too small to affect accuracy, but keeps weights finite under perfect separation.
_RIDGE = 1e-6
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over named features. Without weights it predicts `base_rate`."""

    base_rate: float
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model to the 0/1 labels in `label_col`.

        The model predicts a constant if there is only one class (that label) or no labels (0.5).
        Duplicates are aggregated into weights, so the optimiser iterates over distinct rows only.
        """
        weighted_df = materialize(
            df.groupBy(*features, label_col).agg(F.count("*").alias("copies"))
        )
        (base_rate,) = weighted_df.agg(
            F.sum(F.col(label_col) * F.col("copies")) / F.sum("copies")
        ).first()
        if base_rate is None or base_rate in (0.0, 1.0):
            return cls(0.5 if base_rate is None else base_rate, 0.0, {})
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(
            labelCol=label_col, weightCol="copies", regParam=_RIDGE
        )
        model = estimator.fit(assembler.transform(weighted_df))
        return cls(
            base_rate,
            model.intercept,
            dict(zip(features, map(float, model.coefficients))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(row.base_rate, row.intercept, dict(zip(row.features, row.weights)))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (
            self.base_rate,
            self.intercept,
            list(self.weights),
            list(self.weights.values()),
        )
        create_parameter_frame(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    def probability(self) -> Column:
        if not self.weights:
            return F.lit(self.base_rate)
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return 1.0 / (1.0 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class Predictions:
    """Scored rows, with the mean log loss of the model and its baseline on the test fold."""

    scored: DataFrame
    test_log_loss: float
    baseline_log_loss: float


def predict_with_saved_model(
    df: DataFrame, label_col: str, model_path: str, baseline: Column, output_col: str
) -> Predictions:
    """Add a saved model's predictions as `output_col` and record the losses in its directory.

    If the test fold is empty, the losses are returned as NaN and recorded as null.
    """
    scored_df = df.withColumn(
        output_col, LogisticModel.load(df.sparkSession, model_path).probability()
    )
    test_df = scored_df.filter(F.col("fold") == TEST)
    losses = test_df.agg(
        _log_loss(F.col(output_col), label_col), _log_loss(baseline, label_col)
    ).first()
    loss, baseline_loss = (math.nan if value is None else value for value in losses)
    logger.info(
        "%s: test log loss %.4f, baseline %.4f", output_col, loss, baseline_loss
    )
    evaluations_dir = Location(df.sparkSession, model_path) / EVALUATIONS
    record = dict(zip(("test_log_loss", "baseline_log_loss"), losses))
    (evaluations_dir / f"{len(evaluations_dir.child_names()) + 1}.json").write_text(
        json.dumps(record)
    )
    return Predictions(scored_df, loss, baseline_loss)


def _log_loss(probability: Column, label_col: str) -> Column:
    likelihood = F.when(F.col(label_col) == 1, probability).otherwise(1.0 - probability)
    return F.avg(-F.log(F.greatest(likelihood, F.lit(_MIN_PROBABILITY))))
