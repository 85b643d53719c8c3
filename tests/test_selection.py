"""Labels as of a cut-off, exact ranks, and the jobs that choose between models, against pandas and NumPy."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitcast.operators.exact_ranks import values_at_ranks
from hitcast.operators.labels import latest_labels, with_labels
from hitcast.plans import jobs, monitoring
from hitcast.schema import FEATURES

CUTOFF = pd.Timestamp("2025-04-04")


def read(folder, name):
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    for c in frame.select_dtypes("datetimetz"):
        frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return frame


def usable(frame, label=True):
    return frame[np.isfinite(frame[[*FEATURES, *(["y"] if label else [])]].astype(float)).all(axis=1)]


def last_labels(folder, before=None):
    labels = read(folder, "score_labels")
    labels = labels[np.isfinite(labels.y.astype(float)) & labels.mixid.notna()]
    if before is not None:
        labels = labels[labels.labelled_at < before]
    return labels.sort_values(["labelled_at", "y"]).groupby("mixid").y.last()


def ridge(frame):
    x, y = frame[list(FEATURES)].to_numpy(float), frame.y.to_numpy(float)
    c, b = np.cov(x.T, bias=True), np.zeros(len(FEATURES))
    live = x.min(0) < x.max(0)
    a = c[np.ix_(live, live)]
    b[live] = np.linalg.solve(a + 0.3 / y.std() * np.diag(np.diag(a)), ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)[live])
    return b, y.mean() - x.mean(0) @ b


def stored_ridge(folder):
    coefficients = read(folder, "ridge_coefficients").set_index("model_id")
    saves = read(folder, "model_catalog").query("path == 'models/ridge'")
    saved = coefficients.loc[saves[saves.model_id.isin(coefficients.index)].sort_values("saved_at").model_id.iloc[-1]]
    return np.array(saved.coefficients, float), saved.intercept


def predict(frame, model):
    return frame[list(FEATURES)].to_numpy(float) @ model[0] + model[1]


def errors(y, p):
    with np.errstate(over="ignore", invalid="ignore"):
        return math.sqrt(np.mean((np.exp(y) - np.exp(p)) ** 2)), math.sqrt(np.mean((y - p) ** 2))


def folders(small):
    odd = os.path.join(os.path.dirname(small), "odd")
    return [small] + ([odd] if os.path.isdir(odd) else [])


def test_the_label_is_the_latest_one_known_at_the_time(spark):
    rows = [("a", 1.0, 1), ("a", 2.0, 3), ("a", 9.0, 3), ("a", None, 8), ("b", float("nan"), 1), (None, 1.0, 1), ("A", 5.0, 2), ("c", 4.0, 9), ("c", 4.0, 9)]
    labels = spark.createDataFrame(rows, "mixid string, y double, day int").selectExpr("mixid", "y", "timestamp'2025-01-01' + make_dt_interval(day) labelled_at")
    assert {r["mixid"]: r["y"] for r in latest_labels(labels).collect()} == {"a": 9.0, "A": 5.0, "c": 4.0}
    assert {r["mixid"]: r["y"] for r in latest_labels(labels, "2025-01-04").collect()} == {"a": 1.0, "A": 5.0}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_key_with_half_of_all_rows_is_spread(spark, how):
    rows = [("hot", i) for i in range(500)] + [(None, i) for i in range(100)] + [(f"k{i % 90}", i) for i in range(400)]
    sessions = spark.createDataFrame(rows, "mixid string, n int")
    labels = spark.createDataFrame([("hot", 1.0), *[(f"k{i}", float(i)) for i in range(0, 90, 2)]], "mixid string, y double")
    got = with_labels(sessions, labels, how, hot_rows=20)
    known = {r["mixid"]: r["y"] for r in labels.collect()}
    want = [(k, n, known.get(k)) for k, n in rows if how == "left" or k in known]
    assert got.columns == ["mixid", "n", "y"] and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_values_at_ranks_equal_sorted_values(spark):
    draw = np.random.default_rng(1)
    groups = {"ties": np.repeat([1.0, 2.0, 2.5], 700), "far": np.append(draw.normal(size=3000) ** 3, [1e300, -1e300, 5e-324, 0.0, -0.0]),
              "near": 1e9 + np.arange(900) * 2.0**-20, "one": np.array([7.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double").repartition(5)
    ranks = F.array(F.lit(1).cast("long"), F.ceil(F.col("n") / 3), F.ceil(F.col("n") * 0.99), F.col("n"), F.col("n") + 1, F.lit(0).cast("long"))
    got = values_at_ranks(rows, F.col("v"), ranks, F.col("g")).collect()
    assert len(got) == 6 * len(groups)
    for r in got:
        values = np.sort(groups[r["group"]])
        assert r["n"] == len(values) and r["value"] == (values[r["rank"] - 1] if 1 <= r["rank"] <= len(values) else None)
    assert values_at_ranks(rows.limit(0), F.col("v"), ranks).isEmpty()


def test_intervals_reach_as_far_as_nine_errors_in_ten(spark, small):
    for folder in folders(small):
        model, validate = stored_ridge(folder), usable(read(folder, "sessions_validate"))
        gaps = np.sort(np.abs(validate.y - predict(validate, model)))
        rank = -(-9 * (len(gaps) + 1) // 10)
        reach = gaps[rank - 1] if rank <= len(gaps) else np.inf
        score = usable(read(folder, "sessions_score"), label=False)
        p = predict(score, model)
        got = monitoring.prediction_intervals(spark, folder).toPandas()
        assert sorted(got.row_num.fillna("")) == sorted(score.mixid.fillna("")) and (got.low <= got.hits).all() and (got.hits <= got.high).all()
        with np.errstate(over="ignore"):
            for name, shift in (("hits", 0), ("low", -reach), ("high", reach)):
                assert np.allclose(np.sort(got[name]), np.sort(np.exp(p + shift)), rtol=1e-9)


def test_daily_percentiles_equal_sorted_predictions(spark, small):
    for folder in folders(small):
        model = stored_ridge(folder)
        score, validate = (usable(read(folder, f"sessions_{s}"), label=False) for s in ("score", "validate"))
        base = np.sort(predict(validate, model))
        score["p"] = predict(score, model)
        got = monitoring.prediction_drift(spark, folder).toPandas().set_index(["day", "percentile"])
        assert len(got) == 7 * score.session_start.dt.date.nunique()
        for day, rows in score.groupby(score.session_start.dt.date):
            values = np.sort(rows.p)
            for k in monitoring.PERCENTILES:
                a, b = values[-(-k * len(values) // 100) - 1], base[-(-k * len(base) // 100) - 1]
                with np.errstate(over="ignore"):
                    assert tuple(got.loc[(day, k)]) == pytest.approx((len(values), np.exp(a), np.exp(b), np.exp(a - b)))


def test_tree_fits_ignore_the_number_of_shuffle_partitions(spark, small):
    train, text = jobs._usable(spark, small, "train"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            text.append(jobs.fit_trees(train, "forest", numTrees=3).stages[-1].toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert text[0] == text[1]


def test_boosting_keeps_no_node_ids_and_fits_the_same_trees(spark, small):
    train = jobs._usable(spark, small, "train")
    models = [jobs.fit_trees(train, "boosted", maxIter=2, **given).stages[-1] for given in ({}, {"cacheNodeIds": True})]
    assert not models[0].getCacheNodeIds()
    assert len({m.toDebugString.split("\n", 1)[1] for m in models}) == 1


def test_all_presets_learn_from_one_prepared_copy(spark, small, out_dir, monkeypatch):
    made, prepare = [], jobs.prepare
    monkeypatch.setattr(jobs, "prepare", lambda rows: made.append(prepare(rows)) or made[-1])
    jobs.train_validate_all(spark, small, out_dir)
    assert len(made) == 1 and not made[0].is_cached
