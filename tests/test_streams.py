"""Streams over a feed split into several files: many micro-batches and a restart."""

import os

import numpy as np
import pandas as pd

from hitcast.plans import predictions
from hitcast.schema import FEATURES
from hitcast.sources.model_store import ModelStore
from hitcast.streaming.training_feed import refresh_training_table, start_labels, start_sessions
from hitcast.streaming.scoring_stream import (hourly_result, read_predictions_output, read_stream,
                                              start_hourly_hits, start_predictions)


def _split_feed(tables_dir, folder, parts, only=None):
    """Cut the scoring table, in file order, into ``parts`` files named in arrival order.

    ``only`` writes just those part numbers (to deliver the feed in stages).
    """
    s = pd.read_parquet(os.path.join(tables_dir, "sessions_score.parquet"))
    chunks = np.array_split(np.arange(len(s)), parts)
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks):
        if only is None or i in only:
            s.iloc[idx].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)
    return s


def test_prediction_stream_over_many_batches_with_restart(spark, medium, out_dir):
    feed = os.path.join(out_dir, "feed")
    model = ModelStore(spark, medium).load("models/ridge")
    sink = os.path.join(out_dir, "sink")
    for stage in ({0, 1, 2}, {3, 4, 5}):  # stop after three files, then resume with the rest
        _split_feed(medium, feed, 6, only=stage)
        start_predictions(read_stream(spark, feed, max_files=1), model, sink).awaitTermination()
    got = read_predictions_output(spark, sink)
    want = predictions.predict_hits(spark, medium)
    assert got.count() == want.count()
    assert got.select("row_num", "hits").exceptAll(want).count() == 0
    assert len([d for d in os.listdir(os.path.join(sink, "predictions")) if d.startswith("batch=")]) == 6


def test_hourly_stream_over_many_batches_matches_pandas(spark, medium, out_dir):
    feed = os.path.join(out_dir, "feed")
    s = _split_feed(medium, feed, 8)
    model = ModelStore(spark, medium).load("models/ridge")
    sink = os.path.join(out_dir, "hourly")
    start_hourly_hits(read_stream(spark, feed, max_files=1), model, sink).awaitTermination()
    got = hourly_result(spark, sink).toPandas().set_index("hour").sort_index()
    hour = s["session_start"].dt.floor("h").dt.tz_localize(None)
    late = (s["received_at"].dt.tz_localize(None) > hour + pd.Timedelta(hours=3))
    x = s[list(FEATURES)].astype(float)
    ok = np.isfinite(x).all(axis=1)
    hits = np.exp(x.to_numpy() @ np.array(model.coefficients) + model.intercept)
    frame = pd.DataFrame({"hour": hour, "counted": ok & ~late, "late": late, "hits": np.where(ok & ~late, hits, 0)})
    want = frame.groupby("hour").agg(sessions=("counted", "sum"), late_dropped=("late", "sum"),
                                     total_hits=("hits", "sum"))
    got.index = pd.to_datetime(got.index)
    assert list(got.index) == list(want.index)
    assert (got["sessions"].to_numpy() == want["sessions"].to_numpy()).all()
    assert (got["late_dropped"].to_numpy() == want["late_dropped"].to_numpy()).all()
    counted = want["sessions"] > 0
    assert np.allclose(got["total_hits"][counted].to_numpy(), want["total_hits"][counted].to_numpy(), rtol=1e-9)


def test_hourly_stream_loses_no_row_of_a_feed_out_of_order(spark, small, out_dir):
    """Rows delivered after their hour was reported correct it, and half a second too late is late."""
    feed, sink = os.path.join(out_dir, "feed"), os.path.join(out_dir, "hourly")
    s = pd.read_parquet(os.path.join(small, "sessions_score.parquet")).dropna(subset=list(FEATURES))
    row = s[np.isfinite(s[list(FEATURES)].astype(float)).all(axis=1)].iloc[[0]]
    hour = pd.Timestamp("2025-03-10 10:00", tz=s["session_start"].dt.tz)
    arrivals = {"a": [10, 180], "b": [600], "c": [20, 180 + 0.5 / 60], "d": [30]}  # minutes after the hour
    os.makedirs(feed)
    model = ModelStore(spark, small).load("models/ridge")
    for name, minutes in arrivals.items():
        rows = pd.concat([row] * len(minutes))
        rows["session_start"] = hour if name != "b" else hour + pd.Timedelta(hours=9)
        rows["received_at"] = [hour + pd.Timedelta(minutes=m) for m in minutes]
        rows.astype({"session_start": s["session_start"].dtype, "received_at": s["received_at"].dtype}).to_parquet(
            os.path.join(feed, f"{name}.parquet"), index=False)
        start_hourly_hits(read_stream(spark, feed), model, sink).awaitTermination()
    got = hourly_result(spark, sink).orderBy("hour").collect()
    assert [(r["sessions"], r["late_dropped"]) for r in got] == [(4, 1), (1, 0)]
    assert len([d for d in os.listdir(os.path.join(sink, "hourly")) if d.startswith("report=")]) >= 3


def test_streams_read_a_table_stored_as_a_folder(spark, small, out_dir):
    from hitcast.plans import feeds
    tables = os.path.join(out_dir, "tables")
    for name in ("sessions_score", "model_catalog", "ridge_coefficients", "model_nodes", "model_trees"):
        table = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(tables, f"{name}.parquet"))
    for query, key in ((feeds.streaming_predict, "row_num"), (feeds.streaming_hourly_hits, "hour")):
        got, want = (query(spark, path).drop("total_hits") for path in (tables, small))
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_training_feed_takes_late_labels_and_recounts(spark, small, out_dir):
    """Labels ahead of their sessions, labels days behind, and a recount; deliveries with stops between them."""
    rows = spark.read.parquet(os.path.join(small, "sessions_score.parquet")).limit(1).drop("mixid")
    feeds = {name: os.path.join(out_dir, name) for name in ("in_sessions", "in_labels")}

    def deliver(keys, labels):
        sessions = spark.createDataFrame([(k,) for k in keys], "mixid string").crossJoin(rows)
        sessions.coalesce(1).write.mode("append").parquet(feeds["in_sessions"])
        known = spark.createDataFrame(labels, "mixid string, y double, day int").selectExpr("mixid", "y", "timestamp_seconds(day * 86400) labelled_at")
        known.coalesce(1).write.mode("append").parquet(feeds["in_labels"])
        for start, name in ((start_labels, "in_labels"), (start_sessions, "in_sessions")):
            start(read_stream(spark, feeds[name], max_files=1), out_dir).awaitTermination()
        return sorted((r["mixid"], r["y"]) for r in refresh_training_table(spark, out_dir).collect())

    assert deliver(["a", "b", None], [("a", 1.0, 5), ("c", 2.0, 1), ("b", float("nan"), 9), (None, 4.0, 9)]) == [("a", 1.0)]
    assert deliver(["a", "c", "A"], [("a", 9.0, 4), ("b", 3.0, 9), ("b", 3.5, 9)]) == [("a", 1.0), ("b", 3.5), ("c", 2.0)]
    assert deliver(["c "], [("a", 0.5, 6)]) == [("a", 0.5), ("b", 3.5), ("c", 2.0)]
