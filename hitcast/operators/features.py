"""Feature vectors: pack the feature columns, and convert vector <-> array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcast.functions.columns import all_present
from hitcast.schema import FEATURES


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "features",
             keep_invalid: bool = True) -> DataFrame:
    """Pack ``cols``, in order and unscaled, into an ML vector column ``out``.

    Rows with a null feature are dropped first. With ``keep_invalid`` NaN and
    infinite values pass through; otherwise they fail the job at run time.
    """
    present = df.filter(all_present(cols))
    asm = VectorAssembler(inputCols=list(cols), outputCol=out,
                          handleInvalid="keep" if keep_invalid else "error")
    return asm.transform(present)


def to_arrays(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ML vector column with ``array<double>``, values unchanged."""
    return df.withColumn(col, vector_to_array(col))


def to_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ``array<double>`` column with a dense ML vector, values unchanged."""
    return df.withColumn(col, array_to_vector(col))


def same_values(a: str, b: str):
    """Element-wise equality of two double arrays, NaN equal to NaN."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))
