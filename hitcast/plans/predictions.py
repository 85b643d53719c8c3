"""Prediction queries: score session tables with stored or freshly fitted models.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Scoring is a projection of compiled model expressions, so these plans are a
Parquet scan (only the key and the 19 features are read), a filter and a
projection in one codegen stage; only the ranking and per-day reports add a
shuffle, after map-side partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.functions.columns import feature_array, scorable, usable, utc_date
from hitcast.functions.models import ridge_prediction, ridge_terms
from hitcast.operators.contributions import Explainer
from hitcast.operators.predict import long_predictions, pipeline_for, with_predictions
from hitcast.operators.quality import usable_rows, write_quarantine
from hitcast.operators.ridge import fit_ridge
from hitcast.operators.scoring import score, score_many, to_hits
from hitcast.schema import KEY, LABEL, START
from hitcast.session import run_dir
from hitcast.sources.model_store import RidgeModel
from hitcast.sources.prediction_files import read_predictions, write_predictions
from hitcast.sources.tables import with_file_position
from hitcast.plans.common import current_ridge, raw_session_table, session_table, store


def hits_forecast(spark: SparkSession, tables_dir: str, reg_param: float = 0.3,
                  out_dir: str | None = None) -> DataFrame:
    """Fit ridge on the training table, then predict hits for every scoring session.

    Unusable rows of both tables are written to ``<out_dir>/quarantine``.
    """
    out = out_dir or run_dir(spark, "hits_forecast")
    train = write_quarantine(session_table(spark, tables_dir, "train"), f"{out}/quarantine/train")
    scoring = write_quarantine(session_table(spark, tables_dir, "score"), f"{out}/quarantine/score",
                               label=None)
    model = fit_ridge(train, reg_param)
    return to_hits(score(scoring, model))


def predict_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring session's predicted hits under the current ridge model."""
    model = current_ridge(spark, tables_dir)
    rows = usable_rows(session_table(spark, tables_dir, "score"), label=None)
    return to_hits(score(rows, model))


def _validation(spark, tables_dir, model: RidgeModel) -> DataFrame:
    rows = usable_rows(session_table(spark, tables_dir, "validate"))
    return rows.withColumn("p", ridge_prediction(model))


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable validation session's actual and predicted hits, on the count scale."""
    v = _validation(spark, tables_dir, current_ridge(spark, tables_dir))
    return v.select(KEY, F.exp(LABEL).alias("actual"), F.exp("p").alias("predicted"))


def squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable validation session, (actual hits - predicted hits)^2."""
    v = _validation(spark, tables_dir, current_ridge(spark, tables_dir))
    return v.select(KEY, F.pow(F.exp(LABEL) - F.exp("p"), 2).alias("sq_err"))


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ridge model's log-scale residual y - prediction per training row."""
    model = current_ridge(spark, tables_dir)
    rows = usable_rows(session_table(spark, tables_dir, "train"))
    return rows.select(KEY, (F.col(LABEL) - ridge_prediction(model)).alias("residual"))


def _scorable_validation(spark, tables_dir) -> DataFrame:
    return session_table(spark, tables_dir, "validate").filter(scorable())


def score_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored linear model's log-scale prediction for every scorable validation row."""
    st = store(spark, tables_dir)
    ids = [r["model_id"] for r in st.coefficients.select("model_id").distinct().collect()]
    models = [st.ridge(i) for i in sorted(ids)]
    out = score_many(_scorable_validation(spark, tables_dir), models)
    return out.select("model_id", KEY, LABEL, "prediction")


def _score_family(spark, tables_dir, families) -> DataFrame:
    st = store(spark, tables_dir)
    models = [st.model(r["model_id"], r["family"]) for r in st.with_data(families)]
    wide = with_predictions(_scorable_validation(spark, tables_dir), st, models)
    return long_predictions(wide, models, [KEY, LABEL]).select("model_id", KEY, LABEL, "prediction")


def score_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale prediction of each stored forest for every scorable validation row."""
    return _score_family(spark, tables_dir, "forest")


def score_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale prediction of each stored boosted model for every scorable validation row."""
    return _score_family(spark, tables_dir, "boosted")


def score_deep_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale prediction of the stored deep forest for every scorable validation row."""
    return _score_family(spark, tables_dir, "deep_forest")


def ridge_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring row's ridge prediction split into coefficient * feature terms."""
    model = current_ridge(spark, tables_dir)
    raw = raw_session_table(spark, tables_dir, "score")
    rows = with_file_position(raw).filter(scorable())
    terms = F.array(*[F.struct(F.lit(i).alias("feature_index"), F.lit(name).alias("feature"),
                               t.alias("contribution"))
                      for i, (name, t) in enumerate(zip(model.feature_cols, ridge_terms(model)))])
    return (rows.select("row_id", KEY, F.explode(terms).alias("t"))
            .select("row_id", KEY, "t.feature_index", "t.feature", "t.contribution"))


def leaf_assignment(spark: SparkSession, tables_dir: str, path: str = "models/forest") -> DataFrame:
    """For each scorable validation row and each tree of a stored forest, its leaf.

    Spark ML reports leaves by their position among the leaves of a tree, in the
    order of node ids; a small table turns positions into nodes.
    """
    st = store(spark, tables_dir)
    model = st.load(path)
    raw = raw_session_table(spark, tables_dir, "validate")
    rows = with_file_position(raw).filter(scorable()).select("row_id", KEY, *model.feature_cols)
    forest = pipeline_for(st, model.model_id).copy()
    forest.stages[-1].setLeafCol("_leaves")
    reached = forest.transform(rows).select("row_id", KEY, F.posexplode(vector_to_array("_leaves")).alias("treeID", "_place"))
    place = F.row_number().over(Window.partitionBy("treeID").orderBy("id")) - 1
    leaves = (st.nodes.filter((F.col("model_id") == model.model_id) & (F.col("leftChild") < 0))
              .select("treeID", place.cast("double").alias("_place"), F.col("id").alias("leaf_id"),
                      F.col("prediction").alias("leaf_value")))
    # no more leaves than the model holds that every executor has just scored with
    return reached.join(F.broadcast(leaves), ["treeID", "_place"]).select("row_id", KEY, "treeID", "leaf_id", "leaf_value")


def top_predicted_sessions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k session keys with the most predicted hits (a key counts once, at its best)."""
    model = current_ridge(spark, tables_dir)
    rows = (session_table(spark, tables_dir, "score")
            .filter(scorable() & F.col(KEY).isNotNull())
            .select(KEY, F.exp(ridge_prediction(model)).alias("hits")))
    best = rows.groupBy(KEY).agg(F.max("hits").alias("hits"))
    top = best.orderBy(F.col("hits").desc(), F.col(KEY).asc()).limit(k)
    w = Window.orderBy(F.col("hits").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "hits")


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k usable validation rows with the largest count-scale squared error."""
    model = current_ridge(spark, tables_dir)
    rows = with_file_position(raw_session_table(spark, tables_dir, "validate")).filter(usable())
    scored = rows.select("row_id", KEY, F.exp(LABEL).alias("actual"),
                         F.exp(ridge_prediction(model)).alias("predicted"))
    scored = scored.withColumn("sq_err", F.pow(F.col("actual") - F.col("predicted"), 2))
    order = [F.col("sq_err").desc(), F.col("row_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "row_id", KEY, "actual", "predicted", "sq_err")


def predictions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean predicted hits per UTC day of session start, scoring table."""
    model = current_ridge(spark, tables_dir)
    rows = usable_rows(session_table(spark, tables_dir, "score", extra=[START]), label=None)
    hits = rows.select(utc_date(START).alias("day"), F.exp(ridge_prediction(model)).alias("hits"))
    return hits.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"),
                                   F.sum("hits").alias("total_hits"),
                                   F.avg("hits").alias("mean_hits"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_hits_quantiles(spark: SparkSession, tables_dir: str,
                          quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of predicted hits over the scoring table.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so the rank error stays within ``1 / accuracy`` of the row count.
    """
    model = current_ridge(spark, tables_dir)
    rows = usable_rows(session_table(spark, tables_dir, "score"), label=None)
    hits = rows.select(F.exp(ridge_prediction(model)).alias("hits"))
    qs = hits.agg(F.percentile_approx("hits", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("hits"))
    return qs.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.hits").alias("hits"))


def write_predictions_query(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current-ridge predictions as ``row_num;hits`` text twice, then read them back.

    The second write replaces the first, so the result holds one copy.
    """
    path = f"{out_dir or run_dir(spark, 'write_predictions')}/predictions"
    preds = predict_hits(spark, tables_dir)
    write_predictions(preds, path)
    write_predictions(preds, path)
    return read_predictions(spark, path)



def tree_contributions(spark: SparkSession, tables_dir: str, path: str = "models/forest") -> DataFrame:
    """How much each feature raises or lowers the stored tree model's log-scale prediction, for every usable scoring session.

    A row's contributions and the model's mean prediction over its training weights
    add up to its prediction. Features the model never splits on contribute 0.
    """
    models = store(spark, tables_dir)
    model = models.ensemble(models.load(path).model_id)
    explainer = spark.sparkContext.broadcast(Explainer(model))
    rows = with_file_position(raw_session_table(spark, tables_dir, "score")).filter(scorable())

    def explain(vectors: pa.Array) -> pa.Array:
        values = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
        return pa.array(list(explainer.value.explain(values)), pa.list_(pa.float64()))

    parts = arrow_udf(explain, "array<double>")(feature_array(model.feature_cols))
    explained = rows.select("row_id", KEY, F.posexplode(parts).alias("feature_index", "contribution"))
    return explained.select("row_id", KEY, "feature_index", F.get(F.array(*map(F.lit, model.feature_cols)), "feature_index").alias("feature"), "contribution")
