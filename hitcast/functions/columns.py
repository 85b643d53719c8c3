"""Column expressions: validity checks, feature packing and UTC calendar parts.

All of these are built-in Spark SQL expressions, so they compile into the
surrounding whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitcast.schema import FEATURES, LABEL

INF = float("inf")


def finite(name: str) -> Column:
    """True when the value is non-null, not NaN and not infinite; never null.

    Spark orders NaN above every number, so ``-inf < x < inf`` rules out NaN
    and both infinities; the leading null test makes the result false (not
    null) for nulls and lets Parquet scans receive ``IsNotNull`` filters.
    """
    c = F.col(name)
    x = c.cast("double")
    return c.isNotNull() & (x > F.lit(-INF)) & (x < F.lit(INF))


def all_present(cols: Sequence[str] = FEATURES) -> Column:
    """True when none of ``cols`` is null (NaN and infinity count as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_finite(cols: Sequence[str] = FEATURES) -> Column:
    """True when every column in ``cols`` holds a finite number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return cond


def scorable(cols: Sequence[str] = FEATURES) -> Column:
    """A row a model can score: every feature non-null and finite."""
    return all_finite(cols)


def usable(cols: Sequence[str] = FEATURES, label: str = LABEL) -> Column:
    """A row a training or validation job can use: features and label finite."""
    return all_finite(cols) & finite(label)


def quarantine_reason(cols: Sequence[str] = FEATURES, label: str | None = LABEL) -> Column:
    """Struct(reason, column) naming the first problem of a row, or null if usable.

    Checks run in a fixed order: any null feature, then any NaN or infinite
    feature, then a bad label; ``column`` is the first offending feature in
    vector order, or the label's name.
    """
    null_col = None
    for c in reversed(cols):
        null_col = F.when(F.col(c).isNull(), F.lit(c)) if null_col is None else \
            F.when(F.col(c).isNull(), F.lit(c)).otherwise(null_col)
    bad_col = None
    for c in reversed(cols):
        test = ~finite(c)
        bad_col = F.when(test, F.lit(c)) if bad_col is None else F.when(test, F.lit(c)).otherwise(bad_col)
    reason = F.when(null_col.isNotNull(), F.struct(F.lit("null_feature").alias("reason"), null_col.alias("column")))
    reason = reason.when(bad_col.isNotNull(), F.struct(F.lit("nonfinite_feature").alias("reason"), bad_col.alias("column")))
    if label is not None:
        reason = reason.when(~finite(label), F.struct(F.lit("bad_label").alias("reason"), F.lit(label).alias("column")))
    return reason


def feature_array(cols: Sequence[str] = FEATURES) -> Column:
    """The features, in order, cast to double, as ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


# Calendar parts computed from epoch seconds, so the answer is UTC whatever
# the session time zone is.
_DAY = 86400
_HOUR = 3600


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / _DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / _HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """UTC weekday with Monday = 0 (1970-01-01 was a Thursday, weekday 3)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / _DAY) + 3, F.lit(7)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / _HOUR) * _HOUR)
