"""Models replace each other on disk, and jobs say what they did."""

import os

import numpy as np
import pytest

from hitcast import session
from hitcast.plans import evaluation, jobs
from hitcast.schema import FEATURES
from hitcast.sources.model_files import PathExistsError, export_model, load_model
from hitcast.sources.model_store import ModelStore


def stages(path):
    return len(os.listdir(os.path.join(path, "stages")))


def test_a_saved_model_replaces_one_of_another_family(spark, small, out_dir):
    store, path = ModelStore(spark, small), os.path.join(out_dir, "model")
    forest, ridge = (store.current(f"models/{name}")["model_id"] for name in ("forest", "ridge"))
    export_model(store, forest, path)
    with pytest.raises(PathExistsError):
        export_model(store, ridge, path)
    assert load_model(spark, path)[1] == "forest"
    for model_id, family in ((ridge, "ridge"), (forest, "forest")):
        export_model(store, model_id, path, overwrite=True)
        assert load_model(spark, path)[1] == family
        assert stages(path) == 2
    out = jobs.train_ridge_job(spark, small, out_dir)
    assert out.count() == len(FEATURES) + 1
    assert load_model(spark, path)[1] == "ridge" and stages(path) == 2


def test_a_taken_path_is_refused_before_the_fit(spark, small, out_dir, monkeypatch):
    os.makedirs(os.path.join(out_dir, "model"))
    monkeypatch.setattr(jobs, "fit_trees", lambda *a, **k: pytest.fail("it began to fit"))
    with pytest.raises(PathExistsError):
        jobs.train_deep_forest_job(spark, small, out_dir)


def test_round_trip_scores_rows_without_a_label_and_reads_the_family(spark, small):
    rows = {r["model_id"]: r for r in jobs.save_load_roundtrip(spark, small).collect()}
    catalog = {r["model_id"]: r["family"] for r in ModelStore(spark, small).catalog.collect()}
    usable = spark.read.parquet(session.table_path(small, "sessions_validate")).filter(jobs.scorable()).count()
    assert all(r["rows"] == usable and r["mismatches"] == 0 and r["family"] == catalog[i] for i, r in rows.items())


def test_a_session_without_shared_folder_is_told_what_to_set():
    class Bare:
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir.*out_dir"):
        session.run_dir(Bare(), "job")


@pytest.mark.parametrize("family", ["ridge", "forest", "boosted", "deep_forest"])
def test_a_trained_model_can_be_validated_and_used(spark, small, out_dir, family):
    report = getattr(jobs, f"train_{family}_job")(spark, small, f"{out_dir}/train").collect()
    path, other = f"{out_dir}/train/model", session.table_path(small, "sessions_train")
    got = getattr(jobs, f"validate_{family}_job")(spark, small, path, f"{out_dir}/validate").first()
    catalog = getattr(jobs, f"validate_{family}_job")(spark, small).first()
    assert (got["rows"], got["quarantined"]) == (catalog["rows"], catalog["quarantined"])
    on_train = getattr(jobs, f"validate_{family}_job")(spark, small, path, f"{out_dir}/other", other).first()
    assert on_train["rows"] == jobs._usable(spark, small, "train").count()
    hits = jobs.predict_job(spark, small, path, f"{out_dir}/predict")
    assert hits.count() == jobs._usable(spark, small, "score").count()
    if family == "ridge":
        return
    trees, depth = {"forest": (20, 5), "boosted": (10, 5), "deep_forest": (50, 10)}[family]
    assert len(report) == trees and max(r["depth"] for r in report) <= depth
    assert all(r["num_nodes"] % 2 == 1 for r in report)
    if family == "boosted":
        assert [r["weight"] for r in sorted(report)] == [1.0] + [0.1] * 9
    assert got["rmse"] == pytest.approx(report[0]["validation_rmse"])
    assert got["rmse"] < evaluation.constant_baseline(spark, small).first()["rmse"]
    nodes = spark.read.parquet(f"{out_dir}/validate/tree_nodes")
    assert nodes.count() == sum(r["num_nodes"] for r in report)
    assert nodes.where("depth is null or (not is_leaf and feature is null)").isEmpty()
    if family != "deep_forest":
        shares = [r["importance"] for r in spark.read.parquet(f"{out_dir}/validate/importances").collect()]
        assert len(shares) == len(FEATURES) and sum(shares) == pytest.approx(1)
