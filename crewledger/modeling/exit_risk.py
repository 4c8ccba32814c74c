"""Logistic regression model of resignation within a year, trained and scored on the feature mart.

Gender and age are in the mart but excluded from the model: they are protected attributes, and the
risk score determines who gets a retention offer.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, greatest, least, lit, log1p

from crewledger.datatypes import DOUBLE, STRING, build_schema
from crewledger.operators.frames import alias_columns
from crewledger.sources.literals import create_literal_df
from crewledger.sources.table import Table

INTERCEPT = "intercept"
_REGULARIZATION = 0.01
# Predictions are stored with the columns that audits and forecasts need.
_PREDICTION_COLUMNS = (
    "employee_id",
    "snapshot_date",
    "risk",
    "voluntary_exit_label",
    "gender",
    "age_at_window_close",
    "is_critical_role",
    "successor_count",
)


def _make_scaler(
    lower: float, center: float, upper: float
) -> Callable[[Column], Column]:
    """Build a transform that imputes nulls with ``center``, clips outliers and subtracts ``center``."""

    def scale(value: Column) -> Column:
        imputed = coalesce(value.try_cast("double"), lit(center))
        return least(greatest(imputed, lit(lower)), lit(upper)) - center

    return scale


def _log_tenure(months: Column) -> Column:
    """Return log tenure, zero at one year. Risk is non-monotonic in tenure, so its square is a term too."""
    return log1p(_make_scaler(0, 12, 480)(months) / 13)


# Maps each model term to its single source column and the transform applied to it.
MODEL_TERMS: Mapping[str, tuple[str, Callable[[Column], Column]]] = {
    "log_tenure": ("tenure_months", _log_tenure),
    "log_tenure_squared": ("tenure_months", lambda months: _log_tenure(months) ** 2),
    "performance_tier": ("performance_tier", _make_scaler(1, 3, 5)),
    "compa_ratio": ("compa_ratio", _make_scaler(0.7, 1, 1.4)),
    "is_critical_role": ("is_critical_role", _make_scaler(0, 0, 1)),
    "successor_count": ("successor_count", _make_scaler(0, 0, 5)),
    "enps": ("enps", _make_scaler(-100, 0, 100)),
    "engagement_score": ("engagement_score", _make_scaler(1, 3, 5)),
    "never_surveyed": ("engagement_score", lambda score: score.isNull().cast("double")),
    "manager_relationship_score": ("manager_relationship_score", _make_scaler(1, 3, 5)),
}


@dataclass(frozen=True)
class ExitRiskModel:
    """Weights for the intercept and each of ``MODEL_TERMS``. Scoring is a column expression."""

    weights: Mapping[str, float]

    @classmethod
    def train(cls, features: DataFrame, without: Collection[str] = ()) -> ExitRiskModel:
        """Fit the model on all rows of stored snapshots. Empty input gives a constant risk of 0.5.

        Terms derived from the feature columns in ``without`` are excluded and get zero weight.
        """
        zero_weights = dict.fromkeys([INTERCEPT, *MODEL_TERMS], 0.0)
        if features.isEmpty():
            return cls(zero_weights)
        terms = {
            name: term(col(column))
            for name, (column, term) in MODEL_TERMS.items()
            if column not in without
        }
        feature_vector = array_to_vector(array(*terms.values()))
        label = col("voluntary_exit_label").cast("double")
        train_df = features.select(*alias_columns(features=feature_vector, label=label))
        lr_model = LogisticRegression(family="binomial", regParam=_REGULARIZATION).fit(
            train_df
        )
        coefficients = lr_model.coefficients.toArray().tolist()
        return cls(
            zero_weights
            | dict(zip(terms, coefficients))
            | {INTERCEPT: lr_model.intercept}
        )

    @classmethod
    def load(cls, table: Table) -> ExitRiskModel:
        """Load the model most recently saved to ``table``."""
        weights = dict(table.read().collect())
        if set(weights) != {INTERCEPT, *MODEL_TERMS}:
            raise ValueError(
                f"the model in {table.folder} has other terms; train it again"
            )
        return cls(weights)

    def save(self, table: Table) -> Table:
        """Save the weights so that scoring can run separately from training."""
        schema = build_schema(term=STRING, weight=DOUBLE)
        return table.replace(
            create_literal_df(table.spark, self.weights.items(), schema).coalesce(1)
        )

    def contribution(self, column: str, value: Column) -> Column:
        """Return the log-odds contribution of the feature ``column`` evaluated at ``value``."""
        column_terms = {
            name: term
            for name, (source, term) in MODEL_TERMS.items()
            if source == column
        }
        return sum(
            (term(value) * self.weights[name] for name, term in column_terms.items()),
            lit(0.0),
        )

    def log_odds(self) -> Column:
        """Return the log-odds of resignation for each feature row."""
        terms = [
            term(col(column)) * self.weights[name]
            for name, (column, term) in MODEL_TERMS.items()
        ]
        return sum(terms, lit(self.weights[INTERCEPT]))

    def score(self, features: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the predicted probability of resignation."""
        return features.withColumn("risk", probability(self.log_odds()))


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def write_predictions(table: Table, scored_df: DataFrame, day: date) -> DataFrame:
    """Write one snapshot's predictions, overwriting any for that date, and read them back."""
    partition_label = day.isoformat()
    table.add(scored_df.select(*_PREDICTION_COLUMNS), partition_label)
    return table.read([partition_label])
