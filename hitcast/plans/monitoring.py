"""What to expect of predictions whose labels are still to come: ranges, drift and correction."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcast.functions.columns import utc_date
from hitcast.functions.models import ridge_prediction
from hitcast.operators.exact_ranks import values_at_ranks
from hitcast.operators.labels import latest_labels, with_labels
from hitcast.operators.quality import usable_rows
from hitcast.plans.common import current_ridge, session_table
from hitcast.schema import KEY, LABEL, OUT_KEY, OUT_VALUE, START
from hitcast.session import run_dir
from hitcast.sources.prediction_files import write_predictions
from hitcast.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def prediction_intervals(spark: SparkSession, tables_dir: str, tenths: int = 9) -> DataFrame:
    """Predicted hits of every usable scoring session with a range that should hold the true number.

    The range is as wide, on the log scale, as the error that ``tenths`` in ten of
    the validation sessions stay within (split conformal prediction: with n errors,
    the one at rank ceil(tenths * (n + 1) / 10)). With too few sessions to tell, it
    reaches from 0 to infinity.
    """
    predicted = ridge_prediction(current_ridge(spark, tables_dir))
    judged = usable_rows(session_table(spark, tables_dir, "validate"))
    found = values_at_ranks(judged, F.abs(F.col(LABEL) - predicted), F.array(F.ceil(tenths * (F.col("n") + 1) / 10))).first()
    reach = float("inf") if found is None or found["value"] is None else found["value"]
    rows = usable_rows(session_table(spark, tables_dir, "score"), label=None).select(F.col(KEY).alias(OUT_KEY), predicted.alias("p"))
    return rows.select(OUT_KEY, F.exp("p").alias(OUT_VALUE), F.exp(F.col("p") - reach).alias("low"), F.exp(F.col("p") + reach).alias("high"))


def prediction_drift(spark: SparkSession, tables_dir: str, percentiles=PERCENTILES) -> DataFrame:
    """Percentiles of each scoring day's predicted hits beside those of the validation table; a ``ratio`` of 1 is no drift.

    A percentile is the value at rank ceil(k * n / 100), without interpolation. Rows
    need no label. Without usable validation rows the comparison is null.
    """
    predicted = ridge_prediction(current_ridge(spark, tables_dir))
    ranks = F.array(*[F.ceil(k * F.col("n") / 100) for k in percentiles])
    scored = usable_rows(session_table(spark, tables_dir, "score", extra=(START,)), label=None)
    daily = values_at_ranks(scored, predicted, ranks, utc_date(START)).withColumnRenamed("value", "p")
    before = values_at_ranks(usable_rows(session_table(spark, tables_dir, "validate"), label=None), predicted, ranks)
    both = daily.join(F.broadcast(before.select("place", F.col("value").alias("q"))), "place", "left")
    return both.select(F.col("group").alias("day"), F.get(F.array(*map(F.lit, percentiles)), "place").alias("percentile"), F.col("n").alias("sessions"),
                       F.exp("p").alias("score_hits"), F.exp("q").alias("validate_hits"), F.exp(F.col("p") - F.col("q")).alias("ratio"))


def recalibrate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted hits of every usable scoring session, as the current model gives them and corrected.

    The correction never falls as predictions rise, and has the least squared error in
    hits on the validation sessions (isotonic regression). In ``out_dir`` the job
    saves it as ``correction``, writes the corrected ``predictions`` as
    ``row_num;hits`` text, and reports in ``check`` the error before and after on the
    scoring sessions whose labels have come in. Without validation sessions nothing
    is saved, and corrected hits are null.
    """
    out = out_dir or run_dir(spark, "recalibrate")
    predicted = ridge_prediction(current_ridge(spark, tables_dir)).alias("p")
    known = usable_rows(session_table(spark, tables_dir, "validate")).select(predicted, F.exp(LABEL).alias("actual"))
    rows = usable_rows(session_table(spark, tables_dir, "score"), label=None).select(KEY, predicted)
    if known.isEmpty():
        return rows.select(F.col(KEY).alias(OUT_KEY), F.exp("p").alias("raw_hits"), F.lit(None).cast("double").alias(OUT_VALUE))
    fitted = IsotonicRegression(featuresCol="p", labelCol="actual", predictionCol=OUT_VALUE).fit(known)
    fitted.write().overwrite().save(f"{out}/correction")
    corrected = IsotonicRegressionModel.load(f"{out}/correction").transform(rows)
    write_predictions(corrected.select(F.col(KEY).alias(OUT_KEY), OUT_VALUE), f"{out}/predictions")
    labelled = with_labels(corrected, latest_labels(read_table(spark, tables_dir, "score_labels")), "inner")
    error = lambda hits: F.sqrt(F.avg(F.pow(F.exp(LABEL) - hits, 2)))
    (labelled.agg(F.count("*").alias("rows"), error(F.exp("p")).alias("rmse_before"), error(F.col(OUT_VALUE)).alias("rmse_after"))
     .write.mode("overwrite").parquet(f"{out}/check"))
    return corrected.select(F.col(KEY).alias(OUT_KEY), F.exp("p").alias("raw_hits"), OUT_VALUE)
