"""Walk tree ensembles straight from their stored nodes.

Each row starts at node 0 of every tree and moves left when
``x[featureIndex] <= threshold``, else right, until it meets a leaf. The nodes are
broadcast, as Spark ML broadcasts a model to score with it, and a batch of rows
walks together, so rows are neither copied nor shuffled. This is the independent
walk that Spark ML's own scores are checked against.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hitcast.functions.columns import feature_array
from hitcast.sources.model_store import Tree, TreeEnsemble


def tree_arrays(tree: Tree) -> np.ndarray:
    """The nodes of a tree as records, each at the position of its id."""
    out = np.zeros(max(tree.nodes) + 1, [("left", int), ("right", int), ("feature", int), ("threshold", float), ("value", float)])
    for i, node in tree.nodes.items():
        out[i] = (node.left, node.right, node.feature, np.nan if node.threshold is None else node.threshold, node.prediction)
    return out


def leaf_values(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``x`` reaches."""
    at, rows = np.zeros(len(x), int), np.arange(len(x))
    while len(rows):
        node = nodes[at[rows]]
        rows, node = rows[node["left"] >= 0], node[node["left"] >= 0]
        at[rows] = np.where(x[rows, node["feature"]] <= node["threshold"], node["left"], node["right"])
    return nodes["value"][at]


def with_walked_predictions(rows: DataFrame, models: Sequence[TreeEnsemble], out: str = "walked") -> DataFrame:
    """``rows`` with an array column ``out``: each model's log-scale prediction, in the order of ``models``.

    Forests average their trees, boosted models add them up by weight. The rows
    must hold the feature columns, the same for every model, with finite values.
    """
    cols = models[0].feature_cols
    if any(m.feature_cols != cols for m in models):
        raise ValueError("models walked together must share their feature columns")
    shared = rows.sparkSession.sparkContext.broadcast(
        [[(1 / len(m.trees) if m.averaged else t.weight, tree_arrays(t)) for t in m.trees] for m in models])

    def walk(features: pa.Array) -> pa.Array:
        x = np.asarray(features.flatten(), float).reshape(len(features), -1)
        found = np.array([sum(weight * leaf_values(nodes, x) for weight, nodes in trees) for trees in shared.value])
        return pa.array(list(found.T), pa.list_(pa.float64()))

    return rows.withColumn(out, arrow_udf(walk, "array<double>")(feature_array(cols)))
