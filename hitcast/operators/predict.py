"""Score several stored models over one scan of a feature table.

Linear models are compiled into arithmetic expressions. Tree ensembles are
written out once per session as Spark ML pipelines and applied with Spark
ML's own ``transform``: the model is broadcast to the executors once and each
row is walked by compiled JVM code, which is far cheaper than expanding a
50-tree, depth-10 forest into a nested SQL expression. All models share one
assembled feature vector and add one prediction column each, so N models
cost one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcast.functions.models import ridge_prediction
from hitcast.session import run_dir
from hitcast.sources.model_files import export_model
from hitcast.sources.model_store import ModelStore, RidgeModel, TreeModel

_LOADED: dict[tuple, PipelineModel] = {}


def pipeline_for(store: ModelStore, model_id: int) -> PipelineModel:
    """The stored model as a loaded Spark ML pipeline, written out once per session and save."""
    spark, saved = store.spark, store.entry(model_id)
    key = (spark.sparkContext.applicationId, store.tables_dir, int(model_id), saved["uid"], saved["saved_at"])
    if key not in _LOADED:
        path = export_model(store, int(model_id), f"{run_dir(spark, 'models')}/{model_id}")
        _LOADED[key] = PipelineModel.load(path)
    return _LOADED[key]


def pred_col(model_id: int) -> str:
    return f"p_{model_id}".replace("-", "m")


def with_predictions(df: DataFrame, store: ModelStore,
                     models: Sequence[RidgeModel | TreeModel]) -> DataFrame:
    """Append one log-scale prediction column per model, named ``p_<model_id>``.

    ``df`` must hold each model's feature columns with finite values.
    """
    trees = [m for m in models if not isinstance(m, RidgeModel)]
    out = df
    vectors: dict[tuple[str, ...], str] = {}
    for m in models:
        if isinstance(m, RidgeModel):
            out = out.withColumn(pred_col(m.model_id), ridge_prediction(m))
            continue
        cols = tuple(m.feature_cols)
        if cols not in vectors:
            vectors[cols] = f"_features{len(vectors)}"
            out = VectorAssembler(inputCols=list(cols), outputCol=vectors[cols],
                                  handleInvalid="error").transform(out)
        regressor = pipeline_for(store, m.model_id).stages[-1].copy()
        regressor.setFeaturesCol(vectors[cols]).setPredictionCol(pred_col(m.model_id))
        out = regressor.transform(out)
    return out.drop(*vectors.values())


def long_predictions(df: DataFrame, models: Sequence[RidgeModel | TreeModel],
                     keep: Sequence[str], out: str = "prediction") -> DataFrame:
    """One row per (model, input row) from the wide prediction columns."""
    pairs = F.array(*[F.struct(F.lit(m.model_id).cast("long").alias("model_id"),
                               F.col(pred_col(m.model_id)).alias(out)) for m in models])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(
        "_p.model_id", *keep, f"_p.{out}")
