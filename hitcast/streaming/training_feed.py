"""Grow a training table from two streams: scored sessions, and their labels days later.

Each stream only files what it brings, under the number of its micro-batch, so a
batch replayed after a stop replaces its own rows. Labels are reduced to one per
key and batch on the way. :func:`refresh_training_table` then joins what both have
filed so far. The streams keep no state in memory however late a label comes, and
neither has to wait for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitcast.operators.labels import LABELLED, latest_labels, with_labels
from hitcast.schema import FEATURES, KEY, LABEL, START


def _start_filing(stream: DataFrame, name: str, out_dir: str, reduce, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, epoch: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={epoch}")

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def start_sessions(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start filing sessions that have a key. Rows equal in every column are one."""
    return _start_filing(stream, "sessions", out_dir, lambda rows: rows.where(F.col(KEY).isNotNull()).distinct(), available_now)


def start_labels(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start filing labels: of each batch, every key's last finite one."""
    return _start_filing(stream, "labels", out_dir, lambda rows: latest_labels(rows, keep_time=True).select(KEY, LABEL, LABELLED), available_now)


def refresh_training_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Replace ``<out_dir>/training`` by all filed sessions whose key has a label, with its latest one, and return it."""
    sessions, labels = (spark.read.parquet(f"{out_dir}/{name}").drop("batch") for name in ("sessions", "labels"))
    rows = with_labels(sessions.distinct(), latest_labels(labels), how="inner")
    rows.select(KEY, *FEATURES, LABEL, START).write.mode("overwrite").parquet(f"{out_dir}/training")
    return spark.read.parquet(f"{out_dir}/training")
