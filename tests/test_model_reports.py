"""Contributions, error ranges, corrections, locale models and the change table, against plain versions."""

import glob
import itertools
import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from hitcast.operators.contributions import Explainer
from hitcast.operators.resampling import resampled_errors
from hitcast.plans import feeds, jobs, predictions
from hitcast.schema import FAMILIES, FEATURES
from hitcast.sources.model_store import ModelStore, Node, Tree, TreeEnsemble
from hitcast.sources.prediction_table import MOST_CHANGES, PredictionTable
from test_selection import  predict, read, ridge, stored_ridge, usable


def grown(draw, features, depth):
    """A made-up tree over a few features, with inner weights that need not equal the sum of the leaves'."""
    nodes, waiting, number = {}, [(0, 0)], itertools.count(1)
    while waiting:
        node, level = waiting.pop()
        leaf = level == depth or (level and draw.random() < 0.2)
        left, right = (-1, -1) if leaf else (next(number), next(number))
        nodes[node] = Node(node, float(draw.normal()), 0.0, (float(draw.integers(1, 9)), 0.0, 0.0), 1, 0.0, left, right,
                           -1 if leaf else int(draw.integers(features)), None if leaf else float(draw.normal()))
        if not leaf:
            waiting += [(left, level + 1), (right, level + 1)]
    return nodes


def expected(nodes, row, known, node=0):
    n = nodes[node]
    if n.is_leaf:
        return n.prediction
    if n.feature in known:
        return expected(nodes, row, known, n.left if row[n.feature] <= n.threshold else n.right)
    a, b = (nodes[c].impurity_stats[0] for c in (n.left, n.right))
    return (a * expected(nodes, row, known, n.left) + b * expected(nodes, row, known, n.right)) / (a + b)


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_contributions_equal_the_mean_over_all_orders(family):
    draw = np.random.default_rng(5)
    trees = tuple(Tree(i, 0.1 + i, grown(draw, 4, 4)) for i in range(3))
    model = TreeEnsemble(1, family, ("a", "b", "c", "d"), trees)
    rows = draw.normal(size=(20, 4))
    got = Explainer(model).explain(rows)
    value = lambda row, known: sum(expected(t.nodes, row, known) * (1 / 3 if family == "forest" else t.weight) for t in trees)
    for row, parts in zip(rows, got):
        want = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for i, f in enumerate(order):
                want[f] += (value(row, order[:i + 1]) - value(row, order[:i])) / 24
        assert np.allclose(parts, want)


def test_contributions_add_up_to_the_stored_models_prediction(spark, small):
    score = usable(read(small, "sessions_score"), label=False)
    store = ModelStore(spark, small)
    model = store.ensemble(store.load("models/forest").model_id)
    got = predictions.tree_contributions(spark, small).toPandas()
    assert len(got) == 19 * len(score) and set(got.feature) == set(FEATURES)
    base = np.mean([expected(t.nodes, None, ()) for t in model.trees])
    total = got.groupby("row_id").contribution.sum() + base
    for position in list(total.index)[::40]:
        row = score.loc[position, list(FEATURES)].to_numpy(float)
        assert total[position] == pytest.approx(np.mean([expected(t.nodes, row, range(19)) for t in model.trees]))


def test_resampled_errors_are_like_numpys_and_ignore_partitions(spark):
    draw = np.random.default_rng(1)
    a, b = draw.gamma(2, size=4000), draw.gamma(2.2, size=4000)
    rows = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))], "row_number long, a double, b double")
    one, many = (resampled_errors(rows.repartition(n), ["a", "b"]) for n in (1, 7))
    assert one.shape == (1000, 2) and np.allclose(one, many, rtol=1e-12)
    want = np.sqrt([a[draw.integers(4000, size=4000)].mean() for _ in range(1000)])
    assert np.allclose(np.percentile(one[:, 0], [2.5, 50, 97.5]), np.percentile(want, [2.5, 50, 97.5]), rtol=0.01)


def pooled(x, y):
    """Least-squares non-decreasing values of y at each distinct x, pooling neighbours by hand."""
    frame = pd.DataFrame({"x": x, "y": y}).groupby("x").y.agg(["mean", "size"])
    blocks = []
    for mean, size in frame.to_numpy():
        blocks.append([mean, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, s, n = blocks.pop()
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + m * s) / (blocks[-1][1] + s), blocks[-1][1] + s, blocks[-1][2] + n]
    return frame.index.to_numpy(), np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def test_each_preset_is_used_by_its_path_alone(spark, small, out_dir):
    got = jobs.train_validate_predict_job(spark, small, out_dir).toPandas().set_index("preset")
    assert tuple(got.index) == FAMILIES
    sizes = [len(usable(read(small, f"sessions_{s}"), label=s != "score")) for s in ("train", "validate", "score")]
    assert (got[["train_rows", "validate_rows", "predicted_rows"]] == sizes).all(axis=None) and (got.rmse > 0).all()


def test_changes_follow_the_days_arrivals(spark, small, out_dir):
    score = usable(read(small, "sessions_score"), label=False)
    score = score[score.mixid.notna()].assign(hits=lambda f: np.exp(predict(f, stored_ridge(small))), day=lambda f: f.received_at.dt.date)
    current, want = {}, []
    for day, rows in score.sort_values(["received_at", "session_start", "hits"]).groupby("day"):
        for key, hits in rows.groupby("mixid").hits.last().items():
            if current.get(key) is None or not np.isclose(current[key], hits, rtol=1e-12):
                want.append((day, key, current.get(key), hits))
            current[key] = hits
    for _ in range(2):  # the second run finds every day merged
        got = sorted(map(tuple, feeds.prediction_changes_job(spark, small, out_dir).collect()))
        assert [r[:2] for r in got] == [r[:2] for r in sorted(want)]
        assert np.allclose([[r[2] or 0, r[3]] for r in got], [[r[2] or 0, r[3]] for r in sorted(want)], rtol=1e-9)


def test_a_small_merge_writes_only_its_own_rows(spark, out_dir):
    moment = datetime(2025, 1, 1)
    rows = lambda keys, n: spark.createDataFrame([(f"k{k}", float(n), moment + timedelta(n), moment) for k in keys],
                                                 "row_num string, hits double, received_at timestamp, session_start timestamp")
    table = PredictionTable(spark, f"{out_dir}/t", buckets=16)
    table.merge(rows(range(500), 0), "0")
    for n in range(1, MOST_CHANGES + 3):  # far enough for the changes to be folded once
        assert table.merge(rows([n, n, 1000 + n], n), str(n))
        change, = glob.glob(f"{out_dir}/t/change-{n:06d}")
        assert len(os.listdir(change)) <= 2 + 2 and spark.read.parquet(change).count() == 2
        assert {tuple(r) for r in table.changes(str(n)).collect()} == {(f"k{n}", 0.0, float(n)), (f"k{1000 + n}", None, float(n))}
    assert len(glob.glob(f"{out_dir}/t/base-*")) == 1
    got = {r["row_num"]: (r["hits"], r["versions"]) for r in table.read().collect()}
    assert len(got) == 500 + n and got["k3"] == (3.0, 3) and got["k1003"] == (3.0, 1) and got["k400"] == (0.0, 1)
