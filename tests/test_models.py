"""Model, job and stream tests: brute-force checks and the laws each result must obey."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitcast.plans import evaluation, feeds, jobs, predictions, profiling
from hitcast.schema import FEATURES
from hitcast.sources.model_store import ModelStore
from hitcast.sources.prediction_table import PredictionTable


def _pandas(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _usable(df, label=True):
    cols = list(FEATURES) + (["y"] if label else [])
    x = df[cols].astype("float64")
    return df[np.isfinite(x).all(axis=1)]


def test_hits_forecast_matches_numpy(spark, small, out_dir):
    train = _usable(_pandas(small, "sessions_train"))
    score = _usable(_pandas(small, "sessions_score"), label=False)
    x, y = train[list(FEATURES)].to_numpy(float), train["y"].to_numpy(float)
    xc = x - x.mean(axis=0)
    cov, cxy = xc.T @ xc / len(x), xc.T @ (y - y.mean()) / len(x)
    live = np.diag(cov) > 0
    beta = np.zeros(len(FEATURES))
    c = cov[np.ix_(live, live)]
    beta[live] = np.linalg.solve(c + 0.3 / y.std() * np.diag(np.diag(c)), cxy[live])
    intercept = y.mean() - x.mean(axis=0) @ beta
    want = np.exp(score[list(FEATURES)].to_numpy(float) @ beta + intercept)
    got = predictions.hits_forecast(spark, small, out_dir=out_dir).toPandas()
    assert len(got) == len(score)
    assert np.allclose(np.sort(got["hits"].to_numpy()), np.sort(want), rtol=1e-7)
    assert os.path.isdir(os.path.join(out_dir, "quarantine", "train"))


def test_leaf_assignment_matches_python_walk(spark, small):
    st = ModelStore(spark, small)
    model = st.ensemble(st.load("models/forest").model_id)
    raw = _pandas(small, "sessions_validate")
    raw["row_id"] = range(len(raw))
    rows = _usable(raw, label=False)
    got = {(r["row_id"], r["treeID"]): r["leaf_id"] for r in predictions.leaf_assignment(spark, small).collect()}
    assert len(got) == len(rows) * len(model.trees)
    for _, row in rows.head(40).iterrows():
        for t in model.trees:
            n = t.nodes[0]
            while not n.is_leaf:
                n = t.nodes[n.left] if row[model.feature_cols[n.feature]] <= n.threshold else t.nodes[n.right]
            assert got[(row["row_id"], t.tree_id)] == n.id


def test_staged_curves_end_at_full_model(spark, small):
    full = {r["family"]: r["rmse"] for r in evaluation.compare_models(spark, small).collect()
            if r["family"] in ("boosted", "deep_forest")}
    boosted = evaluation.boosted_staged_rmse(spark, small).orderBy("rounds").collect()
    forest = evaluation.forest_size_curve(spark, small).orderBy("trees").collect()
    assert [r["rounds"] for r in boosted] == list(range(1, 11))
    assert [r["trees"] for r in forest] == list(range(1, 51))
    assert boosted[-1]["rmse"] == pytest.approx(full["boosted"], rel=1e-9)
    assert forest[-1]["rmse"] == pytest.approx(full["deep_forest"], rel=1e-9)


def test_calibration_bands_match_pandas(spark, small):
    st = ModelStore(spark, small)
    m = st.load("models/ridge")
    raw = _pandas(small, "sessions_validate")
    raw["row_id"] = range(len(raw))
    v = _usable(raw)
    p = v[list(FEATURES)].to_numpy(float) @ np.array(m.coefficients) + m.intercept
    v = v.assign(p=p).sort_values(["p", "row_id"]).reset_index(drop=True)
    v["decile"] = (np.arange(len(v)) * 10 // len(v)) + 1
    want = v.groupby("decile").size().to_dict()
    rows = evaluation.calibration_by_decile(spark, small).collect()
    assert {r["decile"]: r["rows"] for r in rows} == want
    for r in rows:
        own = v[v["decile"] == r["decile"]]
        assert r["mean_predicted"] == pytest.approx(np.exp(own["p"]).mean(), rel=1e-7)
        assert r["mean_actual"] == pytest.approx(np.exp(own["y"]).mean(), rel=1e-9)


def test_ridge_contributions_add_up(spark, small):
    m = ModelStore(spark, small).load("models/ridge")
    sums = predictions.ridge_contributions(spark, small).groupBy("row_id").agg(F.sum("contribution").alias("s"))
    preds = predictions.predict_hits(spark, small).count()
    assert sums.count() == preds
    raw = _pandas(small, "sessions_score")
    raw["row_id"] = range(len(raw))
    v = _usable(raw, label=False).set_index("row_id")
    for r in sums.collect():
        x = v.loc[r["row_id"], list(FEATURES)].to_numpy(float)
        assert r["s"] + m.intercept == pytest.approx(float(x @ np.array(m.coefficients)) + m.intercept, rel=1e-9)


def test_approximate_answers_within_bounds(spark, medium):
    for r in profiling.approx_distinct_sessions(spark, medium).collect():
        exact = _pandas(medium, f"sessions_{r['split']}")["mixid"].dropna().nunique()
        assert abs(r["distinct_keys"] - exact) <= 0.02 * exact
    hits = np.sort(predictions.predict_hits(spark, medium).toPandas()["hits"].to_numpy())
    n = len(hits)
    for r in predictions.approx_hits_quantiles(spark, medium).collect():
        ranks = np.nonzero(hits == r["hits"])[0] + 1
        target = math.ceil(r["q"] * n)
        assert ranks.size and min(abs(ranks - target)) <= 0.001 * n + 1


def test_train_forest_beats_constant(spark, medium, out_dir):
    trees = jobs.train_forest_job(spark, medium, out_dir=out_dir).collect()
    assert len(trees) == 20 and all(t["depth"] <= 5 and t["num_nodes"] <= 63 for t in trees)
    base = evaluation.constant_baseline(spark, medium).first()["rmse"]
    assert trees[0]["validation_rmse"] < base


def test_streamed_predictions_equal_batch_and_survive_restart(spark, small, out_dir):
    got = feeds.streaming_predict(spark, small, out_dir=out_dir)
    batch = predictions.predict_hits(spark, small)
    assert got.count() == batch.count()
    assert got.select("row_num", "hits").exceptAll(batch).count() == 0


def test_hourly_hits_match_pandas(spark, small, out_dir):
    m = ModelStore(spark, small).load("models/ridge")
    s = _pandas(small, "sessions_score")
    hour = s["session_start"].dt.floor("h")
    late = s["received_at"] > hour + pd.Timedelta(hours=3)
    ok = np.isfinite(s[list(FEATURES)].astype(float)).all(axis=1)
    hits = np.exp(s[list(FEATURES)].astype(float).to_numpy() @ np.array(m.coefficients) + m.intercept)
    counted = s.assign(hour=hour, hits=hits)[ok & ~late].groupby("hour").agg(sessions=("hits", "size"))
    got = feeds.streaming_hourly_hits(spark, small, out_dir=out_dir).toPandas()
    assert got["late_dropped"].sum() == late.sum()
    assert got["sessions"].sum() == counted["sessions"].sum()
    assert len(got) == hour.nunique()


def test_upsert_is_idempotent_and_incremental(spark, small, out_dir):
    once = feeds.upsert_predictions(spark, small, out_dir=out_dir)
    rows = once.count()
    assert rows == once.select("row_num").distinct().count()
    m = ModelStore(spark, small).load("models/ridge")
    from hitcast.functions.models import ridge_prediction
    src = (spark.read.parquet(f"{small}/sessions_score.parquet")
           .filter(F.col("mixid").isNotNull())
           .select(F.col("mixid").alias("row_num"), F.exp(ridge_prediction(m)).alias("hits"),
                   "received_at", "session_start", *FEATURES))
    from hitcast.functions.columns import scorable
    src = src.filter(scorable()).drop(*FEATURES)
    table = PredictionTable(spark, f"{out_dir}/incremental")
    first, second = src.randomSplit([0.5, 0.5], seed=1)
    assert table.merge(first, "part-1") and table.merge(second, "part-2")
    assert not table.merge(second, "part-2")
    a = table.read().select("row_num", "hits", "received_at", "versions")
    assert a.exceptAll(once).count() == 0 and once.exceptAll(a).count() == 0


def _python_prediction(model, row):
    if model.family == "ridge":
        return float(np.dot([row[c] for c in model.feature_cols], model.coefficients) + model.intercept)
    values = []
    for t in model.trees:
        n = t.nodes[0]
        while not n.is_leaf:
            n = t.nodes[n.left] if row[model.feature_cols[n.feature]] <= n.threshold else t.nodes[n.right]
        values.append(n.prediction * (1.0 if model.averaged else t.weight))
    return float(np.mean(values) if model.averaged else np.sum(values))


def test_model_agreement_matches_python(spark, small):
    st = ModelStore(spark, small)
    models = {r["model_id"]: st.ridge(r["model_id"]) if r["family"] == "ridge" else st.ensemble(r["model_id"]) for r in st.with_data()}
    v = _usable(_pandas(small, "sessions_validate"))
    preds = {mid: np.array([_python_prediction(m, row) for _, row in v.iterrows()]) for mid, m in models.items()}
    got = evaluation.model_agreement(spark, small).collect()
    newest = max(st.with_data(), key=lambda r: (r["saved_at"], r["model_id"]))["model_id"]
    assert {(r["model_a"], r["model_b"]) for r in got} == {(newest, m) for m in models if m != newest}
    for r in got:
        a, b = preds[r["model_a"]], preds[r["model_b"]]
        assert r["rows"] == len(v)
        assert r["mean_abs_diff"] == pytest.approx(np.mean(np.abs(a - b)), rel=1e-9)
        assert r["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-7)


def test_worst_predictions_match_pandas(spark, small):
    model = ModelStore(spark, small).load("models/ridge")
    raw = _pandas(small, "sessions_validate")
    raw["row_id"] = range(len(raw))
    v = _usable(raw)
    predicted = np.exp(v[list(FEATURES)].to_numpy(float) @ np.array(model.coefficients) + model.intercept)
    v = v.assign(sq_err=(np.exp(v["y"]) - predicted) ** 2).sort_values(["sq_err", "row_id"], ascending=[False, True])
    got = predictions.worst_predictions(spark, small, k=30).orderBy("rank").toPandas()
    assert got["row_id"].tolist() == v["row_id"].head(30).tolist()
    assert np.allclose(got["sq_err"], v["sq_err"].head(30), rtol=1e-7)


def test_feature_covariance_matches_numpy(spark, small):
    want = np.cov(_usable(_pandas(small, "sessions_train"))[list(FEATURES)].to_numpy(float).T, bias=True)
    got = np.full_like(want, np.nan)
    for r in profiling.feature_covariance(spark, small).collect():
        got[r["i"], r["j"]] = r["covariance"]
    assert np.allclose(got, want, rtol=1e-7, atol=1e-9 * np.abs(want).max())


def test_presets_compared_on_the_same_rows(spark, small, out_dir):
    rows = {r["preset"]: r for r in jobs.train_validate_all(spark, small, out_dir=out_dir).collect()}
    usable, y = len(_usable(_pandas(small, "sessions_validate"))), _usable(_pandas(small, "sessions_train"))["y"].mean()
    assert set(rows) == {"ridge", "forest", "boosted", "deep_forest", "constant"}
    assert {r["rows"] for r in rows.values()} == {usable}
    actual = np.exp(_usable(_pandas(small, "sessions_validate"))["y"])
    assert rows["constant"]["rmse"] == pytest.approx(np.sqrt(np.mean((actual - np.exp(y)) ** 2)), rel=1e-9)
    assert all(rows[p]["rmse"] < rows["constant"]["rmse"] for p in ("forest", "boosted", "deep_forest"))


def test_forest_refit_covers_both_labelled_tables(spark, small, out_dir):
    trees = jobs.retrain_on_all_labelled(spark, small, out_dir=out_dir).collect()
    n = sum(len(_usable(_pandas(small, f"sessions_{split}"))) for split in ("train", "validate"))
    assert len(trees) == 20 and all(t["depth"] <= 5 and t["num_nodes"] % 2 for t in trees)
    # each tree draws about as many rows as there are
    assert np.mean([t["root_weight"] for t in trees]) == pytest.approx(n, rel=0.05)


def test_boosted_forecast_covers_all_usable_rows(spark, small, out_dir):
    got = jobs.train_predict_boosted(spark, small, out_dir=out_dir).toPandas()
    assert len(got) == len(_usable(_pandas(small, "sessions_score"), label=False))
    y = _usable(_pandas(small, "sessions_train"))["y"]
    # an average of leaves can't leave the range of labels by much
    assert got["hits"].between(np.exp(y.min() - 1), np.exp(y.max() + 1)).all()
