"""End-to-end jobs: train a preset, validate a saved model, predict to a file.

Each job reads its tables as Parquet, writes the rows it cannot use to a
quarantine folder, and keeps its outputs (models, node tables, prediction
files) in a folder of its own under the session's shared folder unless the
caller names one. Returned DataFrames describe what the job produced.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcast.functions.columns import scorable
from hitcast.functions.models import ridge_prediction
from hitcast.operators.evaluation import squared_error
from hitcast.operators.inspection import importances
from hitcast.operators.predict import pipeline_for, pred_col, with_predictions
from hitcast.operators.quality import quarantine, usable_rows, write_quarantine
from hitcast.operators.ridge import fit_ridge_pipeline, linear_part, moments, solve
from hitcast.operators.scoring import to_hits
from hitcast.operators.training import fit_prepared, fit_trees, prepare, tree_shapes
from hitcast.schema import DEFAULT_SEED, FAMILIES, FEATURES, KEY, LABEL
from hitcast.session import run_dir, shared_dir
from hitcast.sources.model_files import (SavedTrees, check_free, ensemble_tables, export_model, holds_model, load_model,
                                         native_predictions, save_model)
from hitcast.sources.model_store import ModelStore, RidgeModel
from hitcast.sources.prediction_files import read_predictions, write_predictions
from hitcast.plans.common import session_table, store
from hitcast.plans.inspection import described_nodes


def _validation_rmse(model: PipelineModel, validate: DataFrame) -> float:
    scored = native_predictions(model, validate, "p")
    return scored.agg(F.sqrt(F.avg(squared_error("p")))).first()[0]


def _usable(spark, tables_dir, split, quarantine_path=None, input_path=None) -> DataFrame:
    rows = session_table(spark, tables_dir, split, path=input_path)
    label = LABEL if split != "score" else None
    if quarantine_path is None:
        return usable_rows(rows, label=label)
    return write_quarantine(rows, quarantine_path, label=label)


# ---------------------------------------------------------------- training

def train_ridge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    reg_param: float = 0.3) -> DataFrame:
    """Fit the ridge preset on the training table, save it, and list its coefficients.

    Features without variance get coefficient 0. The model is saved as a Spark ML
    pipeline (assembler plus linear model), replacing what is at the path.
    """
    out = out_dir or run_dir(spark, "train_ridge")
    train = _usable(spark, tables_dir, "train", f"{out}/quarantine")
    fitted = fit_ridge_pipeline(train, reg_param)
    save_model(fitted, f"{out}/model")
    model = linear_part(fitted)
    rows = [(-1, "(intercept)", float(model.intercept))]
    rows += [(i, c, float(b)) for i, (c, b) in enumerate(zip(model.feature_cols, model.coefficients))]
    return spark.createDataFrame(rows, "feature_index int, feature string, coefficient double")


def _train_trees(spark, tables_dir, preset, out_dir, overwrite, with_weight):
    out = out_dir or run_dir(spark, f"train_{preset}")
    if not overwrite:
        check_free(spark, f"{out}/model")  # before the fit, not after it
    train = _usable(spark, tables_dir, "train", f"{out}/quarantine")
    model = fit_trees(train, preset, seed=DEFAULT_SEED)
    save_model(model, f"{out}/model", overwrite=overwrite)
    rmse = _validation_rmse(model, _usable(spark, tables_dir, "validate"))
    shapes = tree_shapes(model)
    if with_weight:
        return spark.createDataFrame([(i, w, n, d, rmse) for i, w, n, d in shapes],
                                     "tree_id int, weight double, num_nodes int, depth int, validation_rmse double")
    return spark.createDataFrame([(i, n, d, rmse) for i, _, n, d in shapes],
                                 "tree_id int, num_nodes int, depth int, validation_rmse double")


def train_forest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the 20-tree forest preset, save it (replacing the path), report each tree."""
    return _train_trees(spark, tables_dir, "forest", out_dir, overwrite=True, with_weight=False)


def train_boosted_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit 10 boosting rounds, save the model (replacing the path), report each tree and weight."""
    return _train_trees(spark, tables_dir, "boosted", out_dir, overwrite=True, with_weight=True)


def train_deep_forest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the 50-tree, depth-10 forest and save it, refusing a path that already exists."""
    return _train_trees(spark, tables_dir, "deep_forest", out_dir, overwrite=False, with_weight=False)


# -------------------------------------------------------------- validation

def _scorer(spark, tables_dir, path):
    """The id of the model at ``path``, its tree tables, and a function that adds its predictions as column ``p``."""
    if holds_model(spark, path):
        pipeline, family = load_model(spark, path)
        tables = None if family == "ridge" else SavedTrees(spark, path, pipeline)
        return 0, tables, lambda rows: native_predictions(pipeline, rows, "p")
    st = store(spark, tables_dir)
    model = st.load(path)
    return model.model_id, st, lambda rows: with_predictions(rows, st, [model]).withColumnRenamed(pred_col(model.model_id), "p")


def _validate(spark, tables_dir, path, out_dir, job, input_path):
    out = out_dir or run_dir(spark, job)
    model_id, tables, with_p = _scorer(spark, tables_dir, path)
    if isinstance(tables, ModelStore):
        saved = tables.entry(model_id)["saved_at"]
        later = tables.catalog_with_data().filter((F.col("path") == path) & ~F.col("has_data") & (F.col("saved_at") > F.lit(saved)))
        later.select("model_id", "path", "saved_at").write.mode("overwrite").parquet(f"{out}/interrupted_saves")
    raw = session_table(spark, tables_dir, "validate", path=input_path)
    quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    mse = F.avg(squared_error("p"))
    result = with_p(usable_rows(raw)).agg(
        F.lit(model_id).cast("long").alias("model_id"), F.count(F.lit(1)).alias("rows"),
        F.lit(quarantined).cast("long").alias("quarantined"), mse.alias("mse"), F.sqrt(mse).alias("rmse"))
    return model_id, tables, result, out


def _validate_trees(spark, tables_dir, path, out_dir, job, input_path, per_tree=None):
    """Validate, then write the model's nodes and, if ``per_tree`` says how, its importances."""
    model_id, tables, result, out = _validate(spark, tables_dir, path, out_dir, job, input_path)
    mine = F.col("model_id") == model_id
    described_nodes(tables).filter(mine).write.mode("overwrite").parquet(f"{out}/tree_nodes")
    if isinstance(tables, ModelStore):
        tables.other_node_versions().filter(mine).write.mode("overwrite").parquet(f"{out}/other_node_versions")
    if per_tree is not None:
        importances(tables.nodes.filter(mine), tables.catalog, per_tree).write.mode("overwrite").parquet(f"{out}/importances")
    return result


def validate_ridge_job(spark: SparkSession, tables_dir: str, path: str = "models/ridge",
                       out_dir: str | None = None, input_path: str | None = None) -> DataFrame:
    """Score the validation table with the linear model at ``path``; count-scale error.

    In this and the other validation jobs ``path`` is a folder that a training
    job saved a model to (reported as model 0) or else a path of the model
    catalog, and ``input_path`` may name another table of labelled sessions.
    """
    return _validate(spark, tables_dir, path, out_dir, "validate_ridge", input_path)[2]


def validate_forest_job(spark: SparkSession, tables_dir: str, path: str = "models/forest",
                        out_dir: str | None = None, input_path: str | None = None) -> DataFrame:
    """Validate the forest at ``path``; also write its node table and feature importances."""
    return _validate_trees(spark, tables_dir, path, out_dir, "validate_forest", input_path, per_tree=True)


def validate_boosted_job(spark: SparkSession, tables_dir: str, path: str = "models/boosted",
                         out_dir: str | None = None, input_path: str | None = None) -> DataFrame:
    """Validate the boosted model at ``path``, skipping (and recording) interrupted saves."""
    return _validate_trees(spark, tables_dir, path, out_dir, "validate_boosted", input_path, per_tree=False)


def validate_deep_forest_job(spark: SparkSession, tables_dir: str, path: str = "models/deep_forest",
                             out_dir: str | None = None, input_path: str | None = None) -> DataFrame:
    """Validate the deep forest at ``path``; also write its node table."""
    return _validate_trees(spark, tables_dir, path, out_dir, "validate_deep_forest", input_path)


# -------------------------------------------------------------- prediction

def predict_job(spark: SparkSession, tables_dir: str, model_path: str = "models/ridge",
                out_dir: str | None = None, input_path: str | None = None) -> DataFrame:
    """Predict hits for every usable scoring session with the model at ``model_path``.

    ``model_path`` is a folder that a model was saved to, or else a path of the
    model catalog; its family is read from there. ``input_path`` may name another
    table of sessions. Unusable rows go to a quarantine folder; predictions are
    written as ``row_num;hits`` text (replacing earlier output) and the written
    rows are returned as read back.
    """
    out = out_dir or run_dir(spark, "predict")
    _, _, with_p = _scorer(spark, tables_dir, model_path)
    rows = _usable(spark, tables_dir, "score", f"{out}/quarantine", input_path)
    write_predictions(to_hits(with_p(rows), KEY, "p"), f"{out}/predictions")
    return read_predictions(spark, f"{out}/predictions")


def train_predict_boosted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the boosted preset, save it, predict every usable scoring session to a file."""
    out = out_dir or run_dir(spark, "train_predict_boosted")
    model = fit_trees(_usable(spark, tables_dir, "train", f"{out}/quarantine/train"), "boosted")
    save_model(model, f"{out}/model", overwrite=True)
    rows = _usable(spark, tables_dir, "score", f"{out}/quarantine/score")
    scored = native_predictions(model, rows, "p")
    write_predictions(to_hits(scored, KEY, "p"), f"{out}/predictions")
    return read_predictions(spark, f"{out}/predictions")


# ----------------------------------------------------- persistence checks

def save_load_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every stored model with data to a new path, reload it, compare predictions.

    Each model is loaded as a Spark ML pipeline, saved again (overwriting the
    target), loaded back with its family read from the saved metadata, and
    both versions score every validation row with usable features in one pass;
    the rows need no label.
    """
    out = out_dir or run_dir(spark, "save_load_roundtrip")
    st = store(spark, tables_dir)
    rows = session_table(spark, tables_dir, "validate").filter(scorable()).select(KEY, *FEATURES)
    results = None
    for r in st.with_data():
        before = pipeline_for(st, r["model_id"])
        target = f"{out}/{r['model_id']}"
        save_model(before, target, overwrite=True)
        after, family = load_model(spark, target)
        a = native_predictions(before, rows, "_a")
        b = native_predictions(after, a, "_b")
        res = b.agg(F.lit(r["model_id"]).cast("long").alias("model_id"), F.lit(family).alias("family"),
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("mismatches"))
        results = res if results is None else results.unionByName(res)
    return results


def persist_deep_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the deep forest to an empty path, reload it, and check a second save is refused."""
    out = out_dir or run_dir(spark, "persist_deep_forest")
    st = store(spark, tables_dir)
    rows = st.with_data("deep_forest")
    if not rows:
        raise LookupError("no stored deep forest with data")
    current = max(rows, key=lambda r: (r["saved_at"], r["model_id"]))
    target = f"{out}/deep_forest"
    export_model(st, current["model_id"], target, overwrite=False)
    model, _ = load_model(spark, target)
    reg = model.stages[-1]
    trees, nodes = len(reg.trees), sum(t.numNodes for t in reg.trees)
    try:
        model.write().save(target)
        failed = False
    except Exception as error:  # Spark ML has no class of its own for this
        if "already exists" not in str(error):
            raise
        failed = True
    again, _ = load_model(spark, target)
    unchanged = sum(t.numNodes for t in again.stages[-1].trees) == nodes
    stored_nodes = st.nodes.filter(F.col("model_id") == current["model_id"]).count()
    if not unchanged or nodes != stored_nodes:
        raise RuntimeError("the saved deep forest changed or lost nodes")
    return spark.createDataFrame([(int(current["model_id"]), trees, int(nodes), failed)],
                                 "model_id bigint, trees int, nodes bigint, second_save_failed boolean")


# --------------------------------------------------------- model selection

def train_validate_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit all four presets and compare their validation RMSE with the constant baseline."""
    out = out_dir or run_dir(spark, "train_validate_all")
    train = _usable(spark, tables_dir, "train", f"{out}/quarantine").select(*FEATURES, LABEL)
    shared_dir(spark)
    train = train.checkpoint(eager=True)
    validate = _usable(spark, tables_dir, "validate").select(*FEATURES, LABEL)
    ridge = fit_ridge_pipeline(train)
    save_model(ridge, f"{out}/ridge")
    scored = validate.withColumn("p_ridge", ridge_prediction(linear_part(ridge)))
    prepared = prepare(train).persist(StorageLevel.MEMORY_AND_DISK)
    for preset in ("forest", "boosted", "deep_forest"):
        m = fit_prepared(prepared, preset)
        save_model(m, f"{out}/{preset}")
        reg = m.stages[-1].copy()
        reg.setFeaturesCol(f"_f_{preset}").setPredictionCol(f"p_{preset}")
        asm = m.stages[0].copy().setOutputCol(f"_f_{preset}")
        scored = reg.transform(asm.transform(scored)).drop(f"_f_{preset}")
    prepared.unpersist()
    mean_y = train.agg(F.avg(LABEL)).first()[0]
    scored = scored.withColumn("p_constant", F.lit(float(mean_y)))
    presets = ["ridge", "forest", "boosted", "deep_forest", "constant"]
    wide = scored.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.sqrt(F.avg(squared_error(f"p_{p}"))).alias(p) for p in presets])
    per = F.array(*[F.struct(F.lit(p).alias("preset"), F.col("rows"), F.col(p).alias("rmse")) for p in presets])
    return wide.select(F.inline(per))


def retrain_on_all_labelled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the forest preset on training and validation rows together; describe each tree."""
    out = out_dir or run_dir(spark, "retrain_on_all_labelled")
    rows = (_usable(spark, tables_dir, "train", f"{out}/quarantine/train").select(*FEATURES, LABEL)
            .unionByName(_usable(spark, tables_dir, "validate", f"{out}/quarantine/validate")
                         .select(*FEATURES, LABEL)))
    model = fit_trees(rows, "forest")
    save_model(model, f"{out}/model", overwrite=True)
    nodes, _ = ensemble_tables(spark, f"{out}/model")
    roots = nodes.filter(F.col("nodeData.id") == 0).select(
        F.col("treeID").alias("tree_id"), F.get("nodeData.impurityStats", 0).alias("root_weight"))
    shapes = spark.createDataFrame([(i, n, d) for i, _, n, d in tree_shapes(model)],
                                   "tree_id int, num_nodes int, depth int")
    return shapes.join(roots, "tree_id").select("tree_id", "num_nodes", "depth", "root_weight")


REG_PARAMS = (0.0, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0)


def ridge_regularization_path(spark: SparkSession, tables_dir: str, reg_params=REG_PARAMS) -> DataFrame:
    """Refit ridge for several penalties from one pass of statistics; norm and validation RMSE each.

    The training moments are aggregated once and every penalty is a small
    solve on the driver; all fits are then scored in one validation pass.
    """
    m = moments(_usable(spark, tables_dir, "train"))
    fits = []
    for lam in reg_params:
        intercept, beta = solve(m, lam)
        fits.append((float(lam), RidgeModel(0, intercept, tuple(float(b) for b in beta), tuple(FEATURES))))
    v = _usable(spark, tables_dir, "validate")
    aggs = [F.sqrt(F.avg(squared_error(ridge_prediction(fm)))).alias(f"r{i}") for i, (_, fm) in enumerate(fits)]
    wide = v.agg(*aggs)
    per = F.array(*[F.struct(F.lit(lam).alias("reg_param"), F.lit(fm.intercept).alias("intercept"),
                             F.lit(float(sum(b * b for b in fm.coefficients) ** 0.5)).alias("l2_norm"),
                             F.col(f"r{i}").alias("rmse")) for i, (lam, fm) in enumerate(fits)])
    return wide.select(F.inline(per))



def train_validate_predict_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, train_path: str | None = None,
                               validate_path: str | None = None, score_path: str | None = None) -> DataFrame:
    """Fit each preset on one table, then validate and predict with what was saved, known by its path alone.

    The paths may name other tables, as files or folders. Models are saved to
    ``<preset>/model`` and predictions written to ``<preset>/predictions`` in
    ``out_dir``, replacing what is there.
    """
    out = out_dir or run_dir(spark, "train_validate_predict")
    train = _usable(spark, tables_dir, "train", f"{out}/quarantine/train", train_path).select(*FEATURES, LABEL)
    validate = _usable(spark, tables_dir, "validate", f"{out}/quarantine/validate", validate_path)
    score = _usable(spark, tables_dir, "score", f"{out}/quarantine/score", score_path)
    prepared, reports = prepare(train).persist(StorageLevel.MEMORY_AND_DISK), []
    for preset in FAMILIES:
        path = f"{out}/{preset}"
        save_model(fit_ridge_pipeline(train) if preset == "ridge" else fit_prepared(prepared, preset), f"{path}/model", family=preset)
        saved, _ = load_model(spark, f"{path}/model")
        rows, error = native_predictions(saved, validate, "p").agg(F.count("*"), F.sqrt(F.avg(squared_error("p")))).first()
        write_predictions(to_hits(native_predictions(saved, score, "p"), KEY, "p"), f"{path}/predictions")
        reports.append((preset, prepared.count(), rows, error, read_predictions(spark, f"{path}/predictions").count()))
    prepared.unpersist()
    return spark.createDataFrame(reports, "preset string, train_rows bigint, validate_rows bigint, rmse double, predicted_rows bigint")
