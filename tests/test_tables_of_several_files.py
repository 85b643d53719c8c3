"""Queries that number rows by their place in a table give the same result for one file and for several."""

import os

import numpy as np
import pandas as pd
import pytest

from hitcast.plans import evaluation, predictions
from hitcast.schema import FEATURES


@pytest.fixture()
def layouts(small, out_dir):
    """The same made-up sessions as one file and as three, each beside the stored models."""
    draw = np.random.default_rng(3)
    rows = pd.DataFrame({name: draw.integers(0, 20, 90) for name in FEATURES} | {"mixid": [f"m{i % 80}" for i in range(90)], "y": draw.uniform(0, 3, 90)})
    rows.loc[40, FEATURES[0]] = None
    for layout, files in (("one", [rows]), ("three", [rows[:20], rows[20:70], rows[70:]])):
        for split in ("validate", "score"):
            folder = f"{out_dir}/{layout}/sessions_{split}.parquet"
            os.makedirs(folder)
            for i, part in enumerate(files):
                part.to_parquet(f"{folder}/part-{i}.parquet", index=False)
        for table in ("model_catalog", "ridge_coefficients", "model_nodes", "model_trees"):
            os.symlink(f"{small}/{table}.parquet", f"{out_dir}/{layout}/{table}.parquet")
    return f"{out_dir}/one", f"{out_dir}/three"


@pytest.mark.parametrize("query, key", [
    (evaluation.calibration_by_decile, ["decile"]),
    (predictions.leaf_assignment, ["row_id", "treeID"]),
    (predictions.ridge_contributions, ["row_id", "feature_index"]),
    (predictions.tree_contributions, ["row_id", "feature_index"]),
    (predictions.worst_predictions, ["rank"]),
])
def test_files_do_not_matter(spark, layouts, query, key):
    one, three = (query(spark, folder).toPandas().sort_values(key, ignore_index=True) for folder in layouts)
    assert len(one) and not one.duplicated(key).any()
    pd.testing.assert_frame_equal(one, three, rtol=1e-9)
