"""A table-based model store.

Fitted models are kept as four tables:

* ``model_catalog`` - one row per save: model_id, path, family, stage class,
  uid, feature_cols, params (JSON), num_features, saved_at;
* ``ridge_coefficients`` - intercept and coefficients of linear models;
* ``model_nodes`` - one row per tree node, Spark ML's own node layout;
* ``model_trees`` - one row per tree: its metadata JSON and weight.

A path can be saved more than once. The model a load of a path returns is the
path's catalog row with the latest ``saved_at`` among rows that have data; a
later row without data is a save that stopped before its data was written.

Scoring needs only a model's catalog row. :meth:`ModelStore.ensemble` brings the
nodes of one model to the driver, as Spark ML does whenever it loads a tree
model; only jobs that look inside the trees call it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcast.sources.tables import read_table


@dataclass(frozen=True)
class RidgeModel:
    """A linear model on the log scale: intercept + coefficients . features."""
    model_id: int
    intercept: float
    coefficients: tuple[float, ...]
    feature_cols: tuple[str, ...]
    family: str = "ridge"
    path: str | None = None


@dataclass(frozen=True)
class Node:
    id: int
    prediction: float
    impurity: float
    impurity_stats: tuple[float, ...]
    raw_count: int
    gain: float
    left: int
    right: int
    feature: int
    threshold: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


@dataclass(frozen=True)
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node]
    metadata: str | None = None

    def depth(self) -> int:
        """Greatest number of edges from the root to any node."""
        best, stack = 0, [(0, 0)]
        while stack:
            nid, d = stack.pop()
            best = max(best, d)
            n = self.nodes[nid]
            if not n.is_leaf:
                stack += [(n.left, d + 1), (n.right, d + 1)]
        return best


@dataclass(frozen=True)
class TreeModel:
    """What scoring has to know of a stored tree ensemble; its nodes stay in their table."""
    model_id: int
    family: str
    feature_cols: tuple[str, ...]
    path: str | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest (mean of trees) or boosted model (weighted sum of trees)."""
    model_id: int
    family: str
    feature_cols: tuple[str, ...]
    trees: tuple[Tree, ...]
    params: dict = field(default_factory=dict)
    uid: str | None = None
    stage_class: str | None = None
    path: str | None = None

    @property
    def averaged(self) -> bool:
        return self.family != "boosted"


def resolve_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (model_id, treeID, id).

    Repeated copies of a node row describe it once. When a node id has two
    different versions, the version whose children both exist in the same
    tree wins (a leaf always qualifies), then the greatest version, so the
    choice does not depend on file order.
    """
    key = ["model_id", "treeID", "id"]
    ids = nodes.select(*key).distinct()
    left = ids.select(F.col("model_id").alias("_m"), F.col("treeID").alias("_t"), F.col("id").alias("_l"))
    right = ids.select(F.col("model_id").alias("_m2"), F.col("treeID").alias("_t2"), F.col("id").alias("_r"))
    cols = [c for c in nodes.columns]
    distinct = nodes.distinct()
    checked = (distinct
               .join(left, (F.col("_m") == F.col("model_id")) & (F.col("_t") == F.col("treeID"))
                     & (F.col("_l") == F.col("leftChild")), "left")
               .join(right, (F.col("_m2") == F.col("model_id")) & (F.col("_t2") == F.col("treeID"))
                     & (F.col("_r") == F.col("rightChild")), "left")
               .withColumn("_valid", (F.col("leftChild") < 0) | (F.col("_l").isNotNull() & F.col("_r").isNotNull())))
    best = checked.groupBy(*key).agg(
        F.max(F.struct(F.col("_valid").alias("_valid"), F.struct(*[c for c in cols if c not in key]).alias("v")))
        .alias("_best"))
    return best.select(*key, "_best.v.*").select(*cols)


class ModelStore:
    """Read access to the four model tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.catalog = read_table(spark, tables_dir, "model_catalog")
        self.coefficients = read_table(spark, tables_dir, "ridge_coefficients")
        self._raw_nodes = read_table(spark, tables_dir, "model_nodes")
        self._nodes: DataFrame | None = None
        self.trees = (read_table(spark, tables_dir, "model_trees")
                      .select("model_id", "treeID", "metadata", "weight")
                      .dropDuplicates(["model_id", "treeID"]))

    @property
    def nodes(self) -> DataFrame:
        """Node rows, one per (model_id, treeID, id), split fields flattened.

        Model tables are small and bounded and per-node work reads them many
        times per job (walks, exports, inspection), so they are resolved once
        and cached.
        """
        if self._nodes is None:
            self._nodes = resolve_nodes(self._raw_nodes.select("model_id", "treeID", "nodeData.*")).cache()
        return self._nodes

    def other_node_versions(self) -> DataFrame:
        """Stored node rows that :attr:`nodes` leaves out, because another version of the node was chosen."""
        raw = self._raw_nodes.select("model_id", "treeID", "nodeData.*")
        return raw.subtract(self.nodes.select(*raw.columns))

    def data_sizes(self) -> DataFrame:
        """Per model_id with data: trees and nodes (0, 0 for linear models)."""
        ids = self._raw_nodes.select("model_id", "treeID", F.col("nodeData.id").alias("id")).distinct()
        tree_sizes = ids.groupBy("model_id").agg(
            F.countDistinct("treeID").cast("int").alias("trees"),
            F.count(F.lit(1)).alias("nodes"))
        ridge_sizes = self.coefficients.select(
            "model_id", F.lit(0).alias("trees"), F.lit(0).cast("long").alias("nodes")).distinct()
        return tree_sizes.unionByName(ridge_sizes)

    def catalog_with_data(self) -> DataFrame:
        """The catalog with ``has_data``, ``trees`` and ``nodes`` per row."""
        sizes = self.data_sizes()
        return (self.catalog.join(F.broadcast(sizes), "model_id", "left")
                .withColumn("has_data", F.col("trees").isNotNull())
                .fillna(0, subset=["trees", "nodes"]))

    def current_rows(self) -> DataFrame:
        """Per path, the catalog row a load returns (latest saved_at with data)."""
        w = Window.partitionBy("path").orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
        return (self.catalog_with_data().filter("has_data")
                .withColumn("_rank", F.row_number().over(w))
                .filter("_rank = 1").drop("_rank"))

    def current(self, path: str):
        """The catalog row (with sizes) that loading ``path`` returns."""
        rows = self.current_rows().filter(F.col("path") == path).collect()
        if not rows:
            raise LookupError(f"no saved model with data at {path!r}")
        return rows[0]

    def with_data(self, family: str | tuple[str, ...] | None = None) -> list:
        """Catalog rows that have data, optionally of some families, by model_id."""
        df = self.catalog_with_data().filter("has_data")
        if family is not None:
            fams = (family,) if isinstance(family, str) else tuple(family)
            df = df.filter(F.col("family").isin(*fams))
        return df.orderBy("model_id").collect()

    def ridge(self, model_id: int) -> RidgeModel:
        """The linear model saved under ``model_id``."""
        rows = self.coefficients.filter(F.col("model_id") == model_id).limit(2).collect()
        if not rows:
            raise LookupError(f"no coefficients for model {model_id}")
        cat = self.catalog.filter(F.col("model_id") == model_id).select("feature_cols", "path").collect()
        r = rows[0]
        cols = tuple(cat[0]["feature_cols"]) if cat else None
        coefs = tuple(float(x) for x in r["coefficients"])
        if cols is None or len(cols) != len(coefs):
            raise ValueError(f"model {model_id}: {len(coefs)} coefficients for features {cols}")
        return RidgeModel(int(model_id), float(r["intercept"]), coefs, cols,
                          path=cat[0]["path"] if cat else None)

    def ensemble(self, model_id: int) -> TreeEnsemble:
        """The tree ensemble saved under ``model_id``, with all its nodes."""
        c = self.entry(model_id)
        node_rows = self.nodes.filter(F.col("model_id") == model_id).collect()
        if not node_rows:
            raise LookupError(f"model {model_id} has no node rows")
        weights = {r["treeID"]: (float(r["weight"]), r["metadata"]) for r in
                   self.trees.filter(F.col("model_id") == model_id).collect()}
        by_tree: dict[int, dict[int, Node]] = {}
        for r in node_rows:
            split = r["split"]
            thr = split["leftCategoriesOrThreshold"] if split is not None else None
            node = Node(int(r["id"]), float(r["prediction"]), float(r["impurity"]),
                        tuple(r["impurityStats"] or ()), int(r["rawCount"] or 0), float(r["gain"]),
                        int(r["leftChild"]), int(r["rightChild"]),
                        int(split["featureIndex"]) if split is not None else -1,
                        float(thr[0]) if thr else None)
            tree = by_tree.setdefault(int(r["treeID"]), {})
            if node.id in tree and tree[node.id] != node:
                raise ValueError(f"model {model_id} tree {r['treeID']}: two versions of node {node.id}")
            tree[node.id] = node
        trees = []
        for tid in sorted(by_tree):
            weight, meta = weights.get(tid, (1.0, None))
            trees.append(Tree(tid, weight, by_tree[tid], meta))
        params = json.loads(c["params"]) if c["params"] else {}
        return TreeEnsemble(int(model_id), c["family"], tuple(c["feature_cols"]), tuple(trees),
                            params, c["uid"], c["stage_class"], c["path"])

    def entry(self, model_id: int):
        """The catalog row of ``model_id``."""
        rows = self.catalog.filter(F.col("model_id") == model_id).collect()
        if not rows:
            raise LookupError(f"model {model_id} is not in the catalog")
        return rows[0]

    def model(self, model_id: int, family: str) -> RidgeModel | TreeModel:
        """The model saved under ``model_id``, as far as scoring needs it."""
        if family == "ridge":
            return self.ridge(model_id)
        row = self.entry(model_id)
        return TreeModel(int(model_id), row["family"], tuple(row["feature_cols"]), row["path"])

    def load(self, path: str) -> RidgeModel | TreeModel:
        """The model a load of ``path`` returns, its family read from the catalog.

        One small query finds the path's saves, whether each has data, and the
        coefficients of linear ones; a linear model needs nothing more.
        """
        saves = self.catalog.filter(F.col("path") == path).select(
            "model_id", "family", "saved_at", "feature_cols")
        trees = self._raw_nodes.select("model_id").distinct().withColumn("_nodes", F.lit(True))
        coefs = self.coefficients.select("model_id", "intercept", "coefficients").dropDuplicates(["model_id"])
        rows = (saves.join(F.broadcast(coefs), "model_id", "left")
                .join(F.broadcast(trees), "model_id", "left").collect())
        with_data = [r for r in rows if r["coefficients"] is not None or r["_nodes"]]
        if not with_data:
            raise LookupError(f"no saved model with data at {path!r}")
        best = max(with_data, key=lambda r: (r["saved_at"], r["model_id"]))
        if best["family"] == "ridge" and best["coefficients"] is not None:
            cols = tuple(best["feature_cols"])
            coefs = tuple(float(x) for x in best["coefficients"])
            if len(cols) != len(coefs):
                raise ValueError(f"model {best['model_id']}: {len(coefs)} coefficients for features {cols}")
            return RidgeModel(int(best["model_id"]), float(best["intercept"]), coefs, cols, path=path)
        return self.model(best["model_id"], best["family"])
