"""Bootstrap ranges of model errors from one scan.

Drawing n rows with replacement gives each row an almost independent Poisson count.
Here that count is worked out from a hash of the row's number and the resample's, so
every model is judged on the same resamples, a lost task repeats itself exactly, and
nothing but one sum per model and resample leaves a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RESAMPLES = 1000
#: Rows weighted at once.
SLICE = 4096


def _sums(models: list[str], resamples: int):
    def sums(batches):
        total = None
        for batch in batches:
            errors = np.stack([batch.column(m).to_numpy(zero_copy_only=False) for m in models], axis=1)
            numbers = batch.column("row_number").to_numpy(zero_copy_only=False)
            for start in range(0, len(numbers), SLICE):
                counts = np.stack([np.random.default_rng([7, int(n)]).poisson(1, resamples) for n in numbers[start:start + SLICE]])
                own = errors[start:start + SLICE]
                finite = np.where(np.isfinite(own), own, 0.0)
                part = np.concatenate([counts.T @ finite, counts.sum(0)[:, None], counts.T @ ~np.isfinite(own)], axis=1)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), pa.array(list(total))], ["resample", "sums"])

    return sums


def resampled_errors(rows: DataFrame, models: list[str], resamples: int = RESAMPLES) -> np.ndarray:
    """Root mean squared error of each model on each resample, as an array (resamples, models).

    ``rows`` has the squared errors of every model in the columns ``models`` and a
    whole ``row_number`` that stays the same however the rows are read. An infinite
    error makes the resamples that drew it infinite.
    """
    found = rows.select("row_number", *models).mapInArrow(_sums(models, resamples), "resample long, sums array<double>").collect()
    total = np.zeros((resamples, 2 * len(models) + 1))
    for r in found:
        total[r["resample"]] += r["sums"]
    size = len(models)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = total[:, :size] / total[:, size:size + 1]
    return np.sqrt(np.where(total[:, size + 1:] > 0, np.inf, mean))
