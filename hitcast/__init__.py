"""hitcast: predict per-session hit counts from web-session feature tables on Spark.

The library trains ridge, random-forest and gradient-boosted regressors on a
log-scale label, keeps models in a small table-based model store (or in Spark
ML's own on-disk format), scores and evaluates them on the count scale, and
exposes tree structure, importances and data-quality reports as DataFrames.
Every function takes and returns DataFrames, so the heavy work stays inside
Spark's planner and executors.
"""

from hitcast.schema import FEATURES, KEY, LABEL

__all__ = ["FEATURES", "KEY", "LABEL"]
