"""Evaluation queries: how well stored models predict the validation table.

Predictions of every model are added as columns over a single scan of the
usable validation rows; the metrics are one global aggregation on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from hitcast.functions.models import ridge_prediction
from hitcast.operators.evaluation import metric_columns, require_rows, squared_error
from hitcast.operators.predict import pipeline_for, pred_col, with_predictions
from hitcast.operators.quality import usable_rows
from hitcast.operators.ranking import with_global_rank
from hitcast.functions.columns import utc_hour
from hitcast.schema import LABEL, START
from hitcast.sources.tables import with_file_position
from hitcast.plans.common import current_ridge, raw_session_table, session_table, store


def _usable_validation(spark, tables_dir) -> DataFrame:
    return usable_rows(session_table(spark, tables_dir, "validate"))


def validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-scale mse and rmse and log-scale rmse of the current ridge model.

    An empty set of usable rows fails the query instead of returning nulls.
    """
    model = current_ridge(spark, tables_dir)
    v = _usable_validation(spark, tables_dir).withColumn("p", ridge_prediction(model))
    out = v.agg(F.count(F.lit(1)).alias("rows"), *metric_columns("p"))
    return out.select(require_rows(F.col("rows")).alias("rows"), "mse", "rmse", "log_rmse")


def _all_models(spark, tables_dir):
    st = store(spark, tables_dir)
    rows = st.with_data()
    models = [st.model(r["model_id"], r["family"]) for r in rows]
    return st, rows, models


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model with data, evaluated side by side on the validation table."""
    st, rows, models = _all_models(spark, tables_dir)
    v = with_predictions(_usable_validation(spark, tables_dir), st, models)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in models:
        aggs += metric_columns(pred_col(m.model_id), prefix=f"{pred_col(m.model_id)}_")
    wide = v.agg(*aggs)
    per_model = F.array(*[
        F.struct(F.lit(r["model_id"]).cast("long").alias("model_id"), F.lit(r["family"]).alias("family"),
                 F.lit(r["path"]).alias("path"), F.col("rows"),
                 *[F.col(f"{pred_col(r['model_id'])}_{k}").alias(k) for k in ("mse", "rmse", "log_rmse")])
        for r in rows])
    return wide.select(F.inline(per_model))


def log_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale RMSE (no back-transform) of every stored model with data."""
    return compare_models(spark, tables_dir).select("model_id", "family", "log_rmse")


def champion_model(spark: SparkSession, tables_dir: str, rel_tol: float = 1e-12) -> DataFrame:
    """The stored model with the lowest count-scale validation RMSE, and the runner-up's RMSE.

    RMSEs within ``rel_tol`` of the best count as ties, won by the later save,
    then the larger model_id.
    """
    st = store(spark, tables_dir)
    saved = st.catalog.select("model_id", "saved_at")
    scores = compare_models(spark, tables_dir).join(F.broadcast(saved), "model_id")
    # One row per stored model: windows over this small table are cheap.
    every = Window.partitionBy(F.lit(1))
    ranked = (scores.withColumn("_best", F.min("rmse").over(every))
              .withColumn("_tie", F.col("rmse") <= F.col("_best") * (1 + rel_tol)))
    pick = Window.partitionBy(F.lit(1)).orderBy(F.col("_tie").desc(), F.col("saved_at").desc(),
                                                F.col("model_id").desc())
    by_rmse = Window.partitionBy(F.lit(1)).orderBy(F.col("rmse").asc(), F.col("model_id").asc())
    ranked = (ranked.withColumn("_pick", F.row_number().over(pick))
              .withColumn("_pos", F.row_number().over(by_rmse)))
    ranked = ranked.withColumn(
        "runner_up_rmse", F.max(F.when(F.col("_pos") == 2, F.col("rmse"))).over(every))
    return ranked.filter("_pick = 1").select("model_id", "family", "rmse", "runner_up_rmse")


def constant_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-scale RMSE of the constant prediction exp(mean training label)."""
    m = usable_rows(session_table(spark, tables_dir, "train")).agg(F.avg(LABEL)).first()[0]
    if m is None:
        raise ValueError("no usable training rows")
    v = _usable_validation(spark, tables_dir)
    return v.agg(F.lit(float(m)).alias("train_mean_y"), F.count(F.lit(1)).alias("rows"),
                 F.sqrt(F.avg(squared_error(F.lit(float(m))))).alias("rmse"))


SEGMENTS = ("locale", "agent_id", "traffic_type", "entry_page")


def error_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-scale error of the current ridge model per segment value.

    Each row is fanned out to its four (dimension, value) pairs and grouped;
    map-side partial aggregation collapses hot values (the home landing page
    holds about a tenth of rows) before the shuffle.
    """
    model = current_ridge(spark, tables_dir)
    v = _usable_validation(spark, tables_dir).withColumn("p", ridge_prediction(model))
    seg = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("value"))
                    for d in SEGMENTS])
    long = v.select(F.inline(seg), F.exp(LABEL).alias("a"), F.exp("p").alias("q"))
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("a").alias("mean_actual"),
        F.avg("q").alias("mean_predicted"),
        F.sqrt(F.avg(F.pow(F.col("a") - F.col("q"), 2))).alias("rmse"))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted vs mean actual hits in ten equal-count bands of prediction.

    Rows are ordered by prediction, then file position; the row at position k
    of n falls in band floor(10 k / n) + 1.
    """
    model = current_ridge(spark, tables_dir)
    rows = with_file_position(raw_session_table(spark, tables_dir, "validate"))
    rows = usable_rows(rows).select("row_id", LABEL, ridge_prediction(model).alias("p"))
    ranked = with_global_rank(rows, [F.col("p").asc(), F.col("row_id").asc()], "k")
    n = ranked.count()
    banded = ranked.withColumn("decile", (F.floor(F.col("k") * 10 / F.lit(n)) + 1).cast("int"))
    return banded.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.exp("p")).alias("min_predicted"),
        F.max(F.exp("p")).alias("max_predicted"), F.avg(F.exp("p")).alias("mean_predicted"),
        F.avg(F.exp(LABEL)).alias("mean_actual"))


def _leaf_values(model, leaves_col: str):
    """Per tree, the value of the leaf Spark ML reports (leaf ordinal in pre-order)."""
    cols = []
    for i, t in enumerate(model.trees):
        values = [t.nodes[n].prediction for n in sorted(t.nodes) if t.nodes[n].is_leaf]
        ordinal = F.element_at(F.col(leaves_col), i + 1).cast("int")
        cols.append(F.element_at(F.lit(values), ordinal + 1))
    return cols


def _staged(spark, tables_dir, path: str, averaged: bool):
    """Per usable validation row and k, the prediction of the model's first k trees.

    Spark ML reports, per tree, the pre-order ordinal of the leaf a row lands
    in; the leaf values are looked up from the model, summed cumulatively in
    tree order (a forest divides the running sum by k) and fanned out to one
    row per (input row, k).
    """
    st = store(spark, tables_dir)
    model = st.ensemble(st.current(path)["model_id"])
    reg = pipeline_for(st, model.model_id).stages[-1].copy()
    reg.setFeaturesCol("_f").setLeafCol("_leaves").setPredictionCol("_pred")
    v = VectorAssembler(inputCols=list(model.feature_cols), outputCol="_f").transform(
        _usable_validation(spark, tables_dir))
    v = reg.transform(v).withColumn("_leaves", vector_to_array("_leaves"))
    terms = [val if averaged else F.lit(float(t.weight)) * val
             for t, val in zip(model.trees, _leaf_values(model, "_leaves"))]
    running = F.aggregate(
        F.array(*terms), F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(
            F.when(F.size(acc) == 0, x).otherwise(F.get(acc, F.size(acc) - 1) + x))))
    long = v.select(LABEL, F.posexplode(running).alias("_k", "_sum"))
    k = F.col("_k") + 1
    p = F.col("_sum") / k.cast("double") if averaged else F.col("_sum")
    return model, long.select(LABEL, k.cast("int").alias("k"), p.alias("p"))


def boosted_staged_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the stored boosted model after each boosting round."""
    _, s = _staged(spark, tables_dir, "models/boosted", averaged=False)
    return s.groupBy(F.col("k").alias("rounds")).agg(*metric_columns("p")[1:])


def forest_size_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the stored deep forest using only its first k trees, every k."""
    _, s = _staged(spark, tables_dir, "models/deep_forest", averaged=True)
    return s.groupBy(F.col("k").alias("trees")).agg(F.sqrt(F.avg(squared_error("p"))).alias("rmse"))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the newest stored model and each older one predict: correlation and mean gap (log scale).

    All models score the usable validation rows in one scan, and two sums per
    older model compare them. ``model_a`` is the newest model.
    """
    st, rows, models = _all_models(spark, tables_dir)
    v = with_predictions(_usable_validation(spark, tables_dir), st, models)
    newest = max(rows, key=lambda r: (r["saved_at"], r["model_id"]))
    pairs = [(newest, older) for older in rows if older["model_id"] != newest["model_id"]]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, (a, b) in enumerate(pairs):
        pa, pb = F.col(pred_col(a["model_id"])), F.col(pred_col(b["model_id"]))
        aggs += [F.corr(pa, pb).alias(f"c{k}"), F.avg(F.abs(pa - pb)).alias(f"d{k}")]
    wide = v.agg(*aggs)
    per = F.array(*[F.struct(F.lit(a["model_id"]).cast("long").alias("model_a"),
                             F.lit(b["model_id"]).cast("long").alias("model_b"),
                             F.lit(a["family"]).alias("family_a"), F.lit(b["family"]).alias("family_b"),
                             F.col("rows"), F.col(f"c{k}").alias("correlation"),
                             F.col(f"d{k}").alias("mean_abs_diff"))
                    for k, (a, b) in enumerate(pairs)])
    return wide.select(F.inline(per))


def residuals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale residual of the current ridge model per UTC hour of session start (validation)."""
    model = current_ridge(spark, tables_dir)
    v = usable_rows(session_table(spark, tables_dir, "validate", extra=[START]))
    r = v.select(utc_hour(START).alias("hour"), (F.col(LABEL) - ridge_prediction(model)).alias("residual"))
    return r.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"),
                                 F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse"))
