"""Linear models that are fitted with MLlib, stored as a table of weights and scored as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.warehouse import Warehouse

# A small L2 penalty keeps the weights finite when features are collinear or classes are separable.
PENALTY = 1e-4
# Weights are rounded to this many decimal places so that task completion order does not affect predictions.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. A model trained on empty input always scores 0."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> LinearModel:
        """Load the latest model saved under `name`."""
        weights = warehouse.read(name).first().asDict()
        return cls(weights.pop("intercept"), weights)

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Publish the model as a single-row table."""
        terms = {"intercept": self.intercept, **self.weights}
        warehouse.publish_row(
            name, {term: F.lit(weight) for term, weight in terms.items()}
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (F.col(feature) * weight for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label: Column, weight_col: str
) -> LinearModel:
    """Fit weighted least squares in a single pass using the normal equations."""
    return _fit(
        LinearRegression(solver="normal", regParam=PENALTY, weightCol=weight_col),
        df,
        feature_cols,
        label,
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label: Column, weight_col: str
) -> LinearModel:
    """Fit a logistic regression for the log-odds of `label`, using `weight_col` as frequency weights."""
    return _fit(
        LogisticRegression(family="binomial", regParam=PENALTY, weightCol=weight_col),
        df,
        feature_cols,
        label,
    )


def _fit(
    estimator: Estimator, df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    if df.filter(F.col(estimator.getWeightCol()) > 0).isEmpty():
        return LinearModel()
    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    model = estimator.fit(
        df.withColumns({"features": feature_vector, "label": label.cast("double")})
    )
    weights = dict(
        zip(feature_cols, model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist())
    )
    return LinearModel(round(model.intercept, WEIGHT_DECIMALS), weights)
