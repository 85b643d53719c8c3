"""Row quality: which rows a job can use, and a quarantine for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcast.functions.columns import quarantine_reason, scorable, usable
from hitcast.schema import FEATURES, LABEL


def quarantine(df: DataFrame, cols: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows no model job can use, all columns kept, plus ``reason`` and ``column``.

    A row is unusable when a feature is null, NaN or infinite, or (when
    ``label`` is given) the label is. The first failing check names the reason.
    """
    ok = usable(cols, label) if label is not None else scorable(cols)
    r = quarantine_reason(cols, label)
    # The cheap usability test runs first; reasons are worked out only for the rest.
    return (df.filter(~ok).withColumn("_why", r).filter(F.col("_why").isNotNull())
            .withColumn("reason", F.col("_why.reason"))
            .withColumn("column", F.col("_why.column")).drop("_why"))


def usable_rows(df: DataFrame, cols: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows with finite features (and a finite label when ``label`` is given)."""
    return df.filter(usable(cols, label) if label is not None else scorable(cols))


def write_quarantine(df: DataFrame, path: str, cols: Sequence[str] = FEATURES,
                     label: str | None = LABEL) -> DataFrame:
    """Write the unusable rows of ``df`` to Parquet at ``path``; return the rest.

    The quarantine is written in one pass over the input; the returned frame
    is the usable remainder, still lazy.
    """
    quarantine(df, cols, label).write.mode("overwrite").parquet(path)
    return usable_rows(df, cols, label)
