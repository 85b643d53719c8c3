"""Session features from the event log, and the scoring feed: predictions, hourly totals, and a keyed prediction table.

Each streaming query runs its job over the whole scoring table, stops, starts again
from its checkpoint (which must find nothing new to do) and returns what the
job wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcast.functions.columns import scorable, utc_date
from hitcast.functions.models import ridge_prediction
from hitcast.operators.sessions import page_views, session_features, unusable_views
from hitcast.schema import KEY, OUT_KEY, OUT_VALUE, RECEIVED, START
from hitcast.session import run_dir, table_path
from hitcast.sources.prediction_table import PredictionTable
from hitcast.streaming.scoring_stream import (hourly_result, read_predictions_output, read_stream,
                                              start_hourly_hits, start_predictions)
from hitcast.streaming.training_feed import refresh_training_table, start_labels, start_sessions
from hitcast.plans.common import current_ridge, raw_session_table


def build_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the event log into the session feature table that model jobs read, and return it.

    The table replaces what is at ``<out_dir>/features``; events without a user, time or
    page go to ``<out_dir>/quarantine`` with the reason.
    """
    out = out_dir or run_dir(spark, "build_features")
    views = page_views(spark.read.parquet(table_path(tables_dir, "events"))).withColumn("reason", unusable_views())
    views.where("reason is not null").write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist(StorageLevel.DISK_ONLY))
        return kept[-1]

    try:
        session_features(views.where("reason is null"), keep).write.mode("overwrite").parquet(f"{out}/features")
    finally:
        for rows in kept:
            rows.unpersist()
    return spark.read.parquet(f"{out}/features")


def streaming_predict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the scoring table through the current ridge model into an exactly-once sink."""
    out = out_dir or run_dir(spark, "streaming_predict")
    model = current_ridge(spark, tables_dir)
    source = table_path(tables_dir, "sessions_score")
    for _ in range(2):  # the second start resumes from the checkpoint
        q = start_predictions(read_stream(spark, source), model, out)
        q.awaitTermination()
    return read_predictions_output(spark, out)


def streaming_hourly_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly predicted-hit totals from the scoring stream, late rows dropped and counted."""
    out = out_dir or run_dir(spark, "streaming_hourly_hits")
    model = current_ridge(spark, tables_dir)
    source = table_path(tables_dir, "sessions_score")
    for _ in range(2):  # the second start resumes from the checkpoint
        start_hourly_hits(read_stream(spark, source), model, out).awaitTermination()
    return hourly_result(spark, out)


def training_feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream scored sessions and their labels into a training table, each session with its key's latest label."""
    out = out_dir or run_dir(spark, "training_feed")
    for _ in range(2):  # the second start resumes from the checkpoints
        running = [start(read_stream(spark, table_path(tables_dir, name)), out)
                   for start, name in ((start_sessions, "sessions_score"), (start_labels, "score_labels"))]
        for query in running:
            query.awaitTermination()
    return refresh_training_table(spark, out)


def upsert_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge current-ridge predictions of the scoring table into a keyed prediction table.

    The same batch is merged twice; the second merge is recognised and skipped.
    """
    out = out_dir or run_dir(spark, "upsert_predictions")
    model = current_ridge(spark, tables_dir)
    rows = (raw_session_table(spark, tables_dir, "score")
            .filter(scorable() & F.col(KEY).isNotNull())
            .select(F.col(KEY).alias(OUT_KEY), F.exp(ridge_prediction(model)).alias(OUT_VALUE), RECEIVED, START))
    table = PredictionTable(spark, f"{out}/predictions")
    batch = f"sessions_score@{tables_dir}"
    table.merge(rows, batch)
    table.merge(rows, batch)
    return table.read().select(OUT_KEY, OUT_VALUE, RECEIVED, "versions")


def prediction_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each UTC day's arrivals into the stored predictions and list the predictions that are new or changed.

    Days are merged in order. After a stop, a rerun with the same ``out_dir`` skips
    the days that are done and returns the same changes.
    """
    out = out_dir or run_dir(spark, "prediction_changes")
    arrived = utc_date(RECEIVED)
    rows = (raw_session_table(spark, tables_dir, "score").filter(scorable() & F.col(KEY).isNotNull())
            .select(F.col(KEY).alias(OUT_KEY), F.exp(ridge_prediction(current_ridge(spark, tables_dir))).alias(OUT_VALUE), RECEIVED, START, arrived.alias("day"))
            .persist(StorageLevel.MEMORY_AND_DISK))  # read and scored once, not once a day
    table, changes = PredictionTable(spark, f"{out}/predictions"), []
    for day in sorted(r[0] for r in rows.select("day").distinct().collect()):
        table.merge(rows.where(F.col("day") == F.lit(day)), day.isoformat())
        changes.append(table.changes(day.isoformat()).select(F.lit(day).alias("day"), OUT_KEY, f"old_{OUT_VALUE}", OUT_VALUE))
    rows.unpersist()
    return reduce(DataFrame.unionByName, changes) if changes else spark.createDataFrame(
        [], f"day date, {OUT_KEY} string, old_{OUT_VALUE} double, {OUT_VALUE} double")
