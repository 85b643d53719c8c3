"""Score the scoring feed as a stream, and total predicted hits per session hour.

Both jobs read a Parquet table as a file stream with the table's own schema
and keep their progress in a checkpoint folder, so a stopped job resumes where
it left off. The model is compiled once, when the job starts, and stays fixed
for the run.

* :func:`start_predictions` appends predictions with exactly-once output:
  each micro-batch writes its predictions and its quarantined rows into
  folders named after the batch id, replacing them, so a batch replayed after
  a failure rewrites the same files instead of adding copies.
* :func:`start_hourly_hits` adds up each micro-batch by the UTC hour of session
  start and keeps these partial sums under the batch id. An hour is reported
  once arrivals have passed its deadline, again if one of its rows is delivered
  later still, and otherwise when the input is drained, so no row is lost
  however the feed is ordered or cut into files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitcast.functions.columns import scorable, utc_hour_start
from hitcast.functions.models import ridge_prediction
from hitcast.operators.quality import quarantine
from hitcast.schema import KEY, OUT_KEY, OUT_VALUE, RECEIVED, START
from hitcast.sources.model_store import RidgeModel

# A row counts for its session-start hour if it arrives by then: the hour itself
# and two hours of allowed lateness.
DEADLINE = timedelta(hours=3)


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of them, as a file stream.

    ``max_files`` limits the files of one micro-batch; without it a batch takes
    all that have come in.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def start_predictions(stream: DataFrame, model: RidgeModel, out_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start appending ``(row_num, hits, received_at)`` for every usable streamed row.

    Rows with a null or non-finite feature go to ``<out_dir>/quarantine``.
    """
    pred = ridge_prediction(model)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            good = batch.filter(scorable()).select(
                F.col(KEY).alias(OUT_KEY), F.exp(pred).alias(OUT_VALUE), RECEIVED)
            good.write.mode("overwrite").parquet(f"{out_dir}/predictions/batch={epoch}")
            quarantine(batch, label=None).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch={epoch}")
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/predictions")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_predictions_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the prediction stream has written so far."""
    return spark.read.parquet(f"{out_dir}/predictions").select(OUT_KEY, OUT_VALUE, RECEIVED)


def _partial_sums(rows: DataFrame, model: RidgeModel) -> DataFrame:
    """Per hour of some rows: on-time usable rows and their hits, late rows, and the newest arrival."""
    hour = utc_hour_start(START)
    late = F.col(RECEIVED) > hour + F.lit(DEADLINE)
    counted = scorable() & ~late
    return (rows.select(hour.alias("hour"), late.alias("late"), counted.alias("counted"), RECEIVED,
                        F.when(counted, F.exp(ridge_prediction(model))).alias("hits"))
            .groupBy("hour").agg(F.count_if("counted").alias("sessions"), F.sum("hits").alias("total_hits"),
                                 F.count_if("late").alias("late_dropped"), F.max(RECEIVED).alias("newest")))


def _report_hours(spark: SparkSession, out_dir: str, epoch: int | None) -> None:
    """Write the totals of the hours that are due after batch ``epoch``, or with None of all that are still open.

    Reports are numbered; the last one of an hour holds. Partial sums have a row
    per hour and batch, so this reads little however large the feed is.
    """
    sums = spark.read.parquet(f"{out_dir}/partial")
    if epoch is not None:
        sums = sums.filter(F.col("batch") <= epoch)
    last, newest, before = sums.agg(F.max("batch"), F.max("newest"),
                                    F.max(F.when(F.col("batch") != F.lit(epoch), F.col("newest")))).first()
    if last is None:
        return
    totals = sums.groupBy("hour").agg(
        F.sum("sessions").alias("sessions"), F.coalesce(F.sum("total_hits"), F.lit(0.0)).alias("total_hits"),
        F.sum("late_dropped").alias("late_dropped"), F.max("batch").alias("touched"))
    closed = lambda arrival: F.coalesce(F.col("hour") + F.lit(DEADLINE) < F.lit(arrival), F.lit(False))
    due = ~closed(newest) if epoch is None else closed(newest) & (~closed(before) | (F.col("touched") == epoch))
    number = 2 * last + (epoch is None)
    totals.filter(due & (F.col("sessions") + F.col("late_dropped") > 0)).drop("touched").write.mode("overwrite").parquet(f"{out_dir}/hourly/report={number}")


def start_hourly_hits(stream: DataFrame, model: RidgeModel, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start totalling predicted hits by hour. A replayed batch replaces its own sums and report."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        _partial_sums(batch, model).write.mode("overwrite").parquet(f"{out_dir}/partial/batch={epoch}")
        _report_hours(batch.sparkSession, out_dir, epoch)

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoints/hourly")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def hourly_result(spark: SparkSession, out_dir: str, drained: bool = True) -> DataFrame:
    """The current total of every hour reported. ``drained`` first reports the hours still open, as no more will come."""
    if drained:
        _report_hours(spark, out_dir, None)
    totals = F.struct("sessions", "total_hits", "late_dropped")
    return (spark.read.parquet(f"{out_dir}/hourly").groupBy("hour").agg(F.max_by(totals, "report").alias("last"))
            .select("hour", "last.*"))
