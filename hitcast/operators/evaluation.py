"""Error metrics on the count scale (after ``exp``) and on the log scale.

Fitting minimises log-scale error, but quality is reported in hits, so
``exp`` is applied exactly once to both the label and the prediction. All
metrics of all models come out of one global aggregation: partial sums on
each executor and a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitcast.schema import LABEL


def squared_error(pred: str | Column, label: str = LABEL) -> Column:
    """(exp(y) - exp(prediction))^2: the squared error in hits."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.pow(F.exp(F.col(label)) - F.exp(p), 2)


def log_squared_error(pred: str | Column, label: str = LABEL) -> Column:
    """(y - prediction)^2: the squared error on the log scale."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.pow(F.col(label) - p, 2)


def metric_columns(pred: str, label: str = LABEL, prefix: str = "") -> list[Column]:
    """mse, rmse and log_rmse of one prediction column, as aggregate expressions."""
    mse = F.avg(squared_error(pred, label))
    return [mse.alias(f"{prefix}mse"), F.sqrt(mse).alias(f"{prefix}rmse"),
            F.sqrt(F.avg(log_squared_error(pred, label))).alias(f"{prefix}log_rmse")]


def require_rows(rows: Column, what: str = "no usable rows to evaluate") -> Column:
    """``rows`` unchanged, but the query fails at run time when it is 0."""
    return F.when(rows == 0, F.raise_error(F.lit(what)).cast("long")).otherwise(rows)
