"""Reading session feature tables from Parquet.

The schema always comes from the files. Reads select only the columns a job
needs, so Parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitcast.schema import FEATURES, KEY, LABEL
from hitcast.session import table_path

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType, T.BooleanType)


class FeatureSchemaError(ValueError):
    """A feature table lacks a required column or holds a non-numeric feature."""


def check_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> None:
    """Raise unless every feature column exists and is numeric (or boolean)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in cols if c not in fields]
    if missing:
        raise FeatureSchemaError(f"feature columns missing: {missing}")
    bad = [c for c in cols if not isinstance(fields[c], _NUMERIC)]
    if bad:
        raise FeatureSchemaError(
            f"feature columns not numeric: {[(c, fields[c].simpleString()) for c in bad]}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_features(spark: SparkSession, path: str, cols: Sequence[str] = FEATURES,
                  key: str | None = KEY, label: str | None = LABEL,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Read a session feature table, checked, keeping key, features and label.

    ``key`` and ``label`` are kept when the file has them; other columns are
    dropped unless named in ``extra``. A missing or non-numeric feature raises
    :class:`FeatureSchemaError` instead of yielding an empty result.
    """
    df = spark.read.parquet(path)
    check_features(df, cols)
    names = set(df.columns)
    keep = ([key] if key and key in names else []) + list(cols)
    keep += [label] if label and label in names else []
    keep += [c for c in extra if c in names and c not in keep]
    return df.select(*keep)


def with_file_position(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add each row's 0-based position in the table's files, read in name order.

    ``df`` must come straight from ``spark.read.parquet`` (the position comes
    from Parquet's hidden ``_metadata`` column). For a table of several files
    the per-file row counts (one row per file) are turned into offsets and
    broadcast, so no row data is shuffled.
    """
    idx = F.col("_metadata.row_index")
    if len(df.inputFiles()) <= 1:
        return df.withColumn(name, idx)
    path = F.col("_metadata.file_path")
    counts = (df.select(path.alias("_file"), idx.alias("_idx"))
              .groupBy("_file").agg((F.max("_idx") + 1).alias("_n")))
    offsets = counts.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    # a join hides the metadata column, so both values are taken before it
    return (df.withColumns({"_file": path, "_idx": idx})
            .join(F.broadcast(offsets), "_file")
            .withColumn(name, F.col("_offset") + F.col("_idx"))
            .drop("_file", "_idx", "_offset"))
