"""Stored models as Spark ML pipelines on disk.

A model in the table store can be written out as an ordinary Spark ML
``PipelineModel`` (a ``VectorAssembler`` over its feature columns, then the
regressor), so ``PipelineModel.load(path)`` returns it without being told its
family and Spark ML scores it natively. The node and tree tables already hold
Spark ML's own layout, so the regressor's data folder is written straight from
them by Spark; only the small JSON metadata files are composed here.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcast.schema import PRESETS, STAGE_CLASS
from hitcast.sources.model_store import ModelStore

PIPELINE_CLASS = "org.apache.spark.ml.PipelineModel"
ASSEMBLER_CLASS = "org.apache.spark.ml.feature.VectorAssembler"
#: Folder beside a pipeline's own that names the model's family.
FAMILY_FILE = "family"


class PathExistsError(FileExistsError):
    """A save without overwrite found something at the target path."""


def _metadata(spark: SparkSession, cls: str, uid: str, params: dict, extra: dict | None = None) -> dict:
    meta = {"class": cls, "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
            "uid": uid, "paramMap": params, "defaultParamMap": {}}
    meta.update(extra or {})
    return meta


def _fs_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system, for any storage Spark can write to."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON line as ``<path>/part-00000``, the layout Spark ML reads metadata from.

    A few hundred bytes written straight through the Hadoop file system API,
    instead of a Spark job per file.
    """
    fs, folder = _fs_path(spark, path)
    if fs.exists(folder):
        raise PathExistsError(f"{path} already exists")
    fs.mkdirs(folder)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "part-00000"), False)
    try:
        out.write(bytearray((json.dumps(obj) + "\n").encode("utf-8")))
    finally:
        out.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def check_free(spark: SparkSession, path: str) -> None:
    """Raise :class:`PathExistsError` if there is anything at ``path``."""
    if _exists(spark, path):
        raise PathExistsError(f"{path} already exists")


def export_model(store: ModelStore, model_id: int, path: str, overwrite: bool = False,
                 label: str = "y", features_col: str = "features") -> str:
    """Write catalog model ``model_id`` as a Spark ML PipelineModel at ``path``.

    Without ``overwrite`` an existing path raises :class:`PathExistsError`
    and is left untouched.
    """
    spark = store.spark
    if _exists(spark, path):
        if not overwrite:
            raise PathExistsError(f"{path} already exists")
        # written beside it, then saved over it by Spark ML, which leaves nothing of the old model
        written = export_model(store, model_id, f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}", False, label, features_col)
        model, family = load_model(spark, written)
        return save_model(model, path, family=family)
    cat = store.catalog.filter(F.col("model_id") == model_id).collect()
    if not cat:
        raise LookupError(f"model {model_id} is not in the catalog")
    c = cat[0]
    family, uid = c["family"], c["uid"]
    cols = list(c["feature_cols"])
    params = dict(json.loads(c["params"]) if c["params"] else {})
    params.update({"featuresCol": features_col, "labelCol": label, "predictionCol": "prediction"})
    stage = f"{path}/stages/1_{uid}"
    asm_uid = f"VectorAssembler_{uuid.uuid4().hex[:12]}"
    if family == "ridge":
        data = (store.coefficients.filter(F.col("model_id") == model_id)
                .select(F.col("intercept").cast("double"),
                        array_to_vector("coefficients").alias("coefficients"),
                        F.col("scale").cast("double")))
        if data.limit(1).count() == 0:
            raise LookupError(f"model {model_id} has no coefficients")
        extra = {}
    else:
        data = (store.nodes.filter(F.col("model_id") == model_id)
                .select("treeID", F.struct("id", "prediction", "impurity", "impurityStats", "rawCount",
                                           "gain", "leftChild", "rightChild", "split").alias("nodeData")))
        trees = (store.trees.filter(F.col("model_id") == model_id)
                 .select(F.col("treeID").alias("_1"), F.col("metadata").alias("_2"),
                         F.col("weight").alias("_3")))
        n_trees = trees.count()
        if n_trees == 0:
            raise LookupError(f"model {model_id} has no trees")
        extra = {"numFeatures": int(c["num_features"]), "numTrees": int(n_trees)}
        # Tree models are loaded with their impurity; regression trees use variance.
        params.setdefault("impurity", "variance")
    cls = STAGE_CLASS[family]
    # The pipeline's own metadata goes first so an existing path fails before anything is written.
    _write_json(spark, _metadata(spark, PIPELINE_CLASS, f"PipelineModel_{uuid.uuid4().hex[:12]}",
                                 {"stageUids": [asm_uid, uid]}), f"{path}/metadata")
    _write_json(spark, _metadata(spark, ASSEMBLER_CLASS, asm_uid,
                                 {"inputCols": cols, "outputCol": features_col, "handleInvalid": "error"}),
                f"{path}/stages/0_{asm_uid}/metadata")
    _write_json(spark, _metadata(spark, cls, uid, params, extra), f"{stage}/metadata")
    _write_json(spark, {"family": family}, f"{path}/{FAMILY_FILE}")
    data.coalesce(1).write.mode("overwrite").parquet(f"{stage}/data")
    if family != "ridge":
        trees.coalesce(1).write.mode("overwrite").parquet(f"{stage}/treesMetadata")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, str]:
    """Load the pipeline at ``path`` and name its family.

    The family is the one it was saved with. A model saved by other means is named
    by its class, and a forest with the deep preset's trees and depth is a deep one.
    """
    model = PipelineModel.load(path)
    if _exists(spark, f"{path}/{FAMILY_FILE}"):
        return model, json.loads(spark.read.text(f"{path}/{FAMILY_FILE}").first()[0])["family"]
    return model, _family_of(model)


def _family_of(model: PipelineModel) -> str:
    last, deep = model.stages[-1], PRESETS["deep_forest"]
    family = {"LinearRegressionModel": "ridge", "GBTRegressionModel": "boosted"}.get(type(last).__name__, "forest")
    if family == "forest" and (last.getOrDefault("maxDepth"), last.getNumTrees) == (deep["maxDepth"], deep["numTrees"]):
        return "deep_forest"
    return family


def save_model(model: PipelineModel, path: str, overwrite: bool = True, family: str | None = None) -> str:
    """Save a fitted pipeline with its family; without ``overwrite`` an existing path raises."""
    w = model.write()
    if overwrite:
        w = w.overwrite()
    w.save(path)
    _write_json(SparkSession.active(), {"family": family or _family_of(model)}, f"{path}/{FAMILY_FILE}")
    return path


def native_predictions(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score ``df`` with a Spark ML pipeline, keeping the input columns plus ``out``."""
    scored = model.transform(df)
    last = model.stages[-1]
    pred_col = last.getOrDefault("predictionCol")
    keep = [c for c in df.columns]
    return scored.select(*keep, F.col(pred_col).alias(out))


def ensemble_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The node and tree tables of a saved tree-ensemble pipeline, in the store's layout."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    uids = meta["paramMap"]["stageUids"]
    stage = f"{path}/stages/{len(uids) - 1}_{uids[-1]}"
    nodes = spark.read.parquet(f"{stage}/data").select("treeID", "nodeData")
    trees = spark.read.parquet(f"{stage}/treesMetadata")
    trees = trees.select(trees.columns[0], trees.columns[1], trees.columns[2]).toDF("treeID", "metadata", "weight")
    return nodes, trees


def holds_model(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that a pipeline was saved to."""
    return _exists(spark, f"{path}/metadata") and _exists(spark, f"{path}/stages")


class SavedTrees:
    """The trees of a saved pipeline as the tables ``catalog``, ``nodes`` and ``trees``, its model_id being 0."""

    def __init__(self, spark: SparkSession, path: str, pipeline: PipelineModel):
        model_id = F.lit(0).cast("long").alias("model_id")
        nodes, trees = ensemble_tables(spark, path)
        self.nodes = nodes.select(model_id, "treeID", "nodeData.*")
        self.trees = trees.select(model_id, "treeID", "metadata", "weight")
        self.catalog = spark.range(1).select(
            model_id, F.array(*map(F.lit, pipeline.stages[0].getInputCols())).alias("feature_cols"))
