"""Linear and logistic models that are trained with MLlib and applied as column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import create_single_row_df
from aulario.sinks.tables import StoredTable
from aulario.storage import Folder

# Distributed summation order affects the last digits of a weight; rounding keeps reruns reproducible.
_WEIGHT_DECIMALS = 6
_REG_PARAM = 0.001


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Apply the logistic function to ``value``."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, folder: Folder) -> None:
        """Save the model as a single-row table, overwriting any existing model."""
        values = {"intercept": self.intercept, **self.weights}
        StoredTable(folder).replace(create_single_row_df(folder.spark, values))

    @classmethod
    def load(cls, folder: Folder) -> LinearModel:
        weights = StoredTable(folder).read().first().asDict()
        return cls(weights.pop("intercept"), weights)


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression on ``label``. If the training set is empty, the model predicts 0."""
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM),
        train_df,
        feature_cols,
        label,
    )


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``, or use the smoothed base rate if a class is missing."""
    positives, negatives = train_df.agg(F.count_if(label), F.count_if(~label)).first()
    if not positives or not negatives:
        return LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    return _fit(
        LogisticRegression(regParam=10 * _REG_PARAM), train_df, feature_cols, label
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> LinearModel:
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(
        assembled_df.select("features", label.cast("double").alias("label"))
    )
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    return LinearModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(feature_cols, weights))
    )
