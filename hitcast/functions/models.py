"""Compile linear models into Spark column expressions.

A model becomes ``dot(coefficients, features) + intercept``.
Scoring is then an ordinary projection: it runs inside whole-stage codegen,
needs no shuffle, no Python and no broadcast of row data, and the model's
constants travel with the query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitcast.sources.model_store import RidgeModel


def _x(name: str) -> Column:
    return F.col(name).cast("double")


def ridge_prediction(model: RidgeModel, cols: Sequence[str] | None = None) -> Column:
    """Log-scale prediction of a linear model: sum of coef_i * x_i, plus intercept."""
    cols = tuple(cols or model.feature_cols)
    dot = None
    for c, name in zip(model.coefficients, cols):
        term = F.lit(float(c)) * _x(name)
        dot = term if dot is None else dot + term
    return dot + F.lit(float(model.intercept))


def ridge_terms(model: RidgeModel, cols: Sequence[str] | None = None) -> list[Column]:
    """Per-feature contributions coef_i * x_i, in feature order."""
    cols = tuple(cols or model.feature_cols)
    return [F.lit(float(c)) * _x(name) for c, name in zip(model.coefficients, cols)]
