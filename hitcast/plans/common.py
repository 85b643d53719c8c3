"""Shared inputs of the query plans: the three session tables and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitcast.schema import FEATURES, KEY, LABEL
from hitcast.session import table_path
from hitcast.sources.model_store import ModelStore, RidgeModel
from hitcast.sources.tables import read_features

SPLITS = ("train", "validate", "score")
RIDGE_PATH = "models/ridge"


def session_table(spark: SparkSession, tables_dir: str, split: str, extra=(), path: str | None = None) -> DataFrame:
    """``sessions_<split>``, or the table at ``path``, with key, the 19 features, the label if any, and ``extra``."""
    label = LABEL if split != "score" else None
    return read_features(spark, path or table_path(tables_dir, f"sessions_{split}"),
                         FEATURES, KEY, label, extra)


def raw_session_table(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """``sessions_<split>`` exactly as stored, every column."""
    return spark.read.parquet(table_path(tables_dir, f"sessions_{split}"))


def store(spark: SparkSession, tables_dir: str) -> ModelStore:
    return ModelStore(spark, tables_dir)


def current_ridge(spark: SparkSession, tables_dir: str, path: str = RIDGE_PATH) -> RidgeModel:
    """The linear model a load of ``path`` returns."""
    m = store(spark, tables_dir).load(path)
    if not isinstance(m, RidgeModel):
        raise TypeError(f"{path} holds a {m.family} model, not a linear one")
    return m
