"""Near-duplicate vectors by randomly rotated binary codes.

Every vector is turned by one random rotation into a few hundred directions and
keeps only their signs, with a correction factor: the inner product of the unit
vector and its own sign vector. With the factor, signs of one vector and the
small-integer form of another give an unbiased estimate of their cosine and a
bound on its error. Signs in other random directions, used once each, serve as
bucket keys, so that estimates are made only inside buckets. A pair is dropped when
even the upper bound is below the threshold; for what remains, cosines are computed
again exactly, in double precision, from the original vectors. Codes travel between
machines once per bucket table; vectors once, or as often as they found a match if
they belong to a long chain of weak matches.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.groups import broadcast_if_small, comparison_tasks, connected_components, cut_lineage, link_rows, sides
from hitcast.session import table_path

#: Signs kept of each vector, at least.
BITS = 256
#: Standard errors by which an estimate may miss before a pair is lost.
DEVIATIONS = 4.0
#: Chance of missing a pair that lies exactly at the threshold, over all bucket tables.
MISS = 1e-4
#: Distinct vectors of a bucket, on average over unrelated ones.
BUCKET = 1024
#: Codes, and floats of original vectors, compared in one task.
TASK_CODES, TASK_FLOATS = 32_768, 400_000


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """``size`` rows of a random rotation of a space with as many directions as signs."""
    bits = max(BITS, -(-size // 64) * 64)
    q, r = np.linalg.qr(np.random.default_rng(20_17).standard_normal((bits, size)))
    return (q * np.sign(np.diag(r))).T


@lru_cache(maxsize=4)
def directions(size: int, number: int) -> np.ndarray:
    """``number`` independent random directions, as columns: tables that share none miss a pair independently."""
    return np.random.default_rng(number).standard_normal((size, number))


def bucket_tables(rows: int, cosine: float) -> tuple[int, int]:
    """Signs per key and number of tables for ``rows`` vectors, by the miss probability at the threshold."""
    signs = max(4, math.ceil(math.log2(max(rows, 1) / BUCKET)))
    equal = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISS) / math.log1p(-equal))


def encode(vectors: np.ndarray, signs: int, tables: int) -> tuple[np.ndarray, ...]:
    """Packed signs, correction factors, small-integer vectors with their scale and rounding error, bucket keys."""
    size = vectors.shape[1]
    units = vectors / np.abs(vectors).max(1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    turned = units @ rotation(size)
    positive = turned > 0
    factor = np.abs(turned).sum(1) / math.sqrt(turned.shape[1])
    scale = np.abs(units).max(1) / 127
    small = np.rint(units / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(units - small * scale[:, None], axis=1)
    places = 1 << np.arange(signs, dtype=np.int64)
    keys = np.stack([(part > 0) @ places for part in np.split(units @ directions(size, signs * tables), tables, axis=1)], axis=1)
    keys += np.arange(tables, dtype=np.int64) << signs
    return np.packbits(positive, axis=1), factor, small, scale, error, keys


def _codes(signs: int, tables: int):
    def codes(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(vectors.value_lengths())
        out: list = [None] * len(vectors)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            values = np.asarray(vectors.take(pa.array(rows)).flatten(), np.float64).reshape(-1, size)
            packed, factor, small, scale, error, keys = encode(values, signs, tables)
            keys = keys ^ np.int64(xxhash.xxh64_intdigest(str(size)) >> 2)  # vectors of other lengths meet elsewhere
            for i, row in enumerate(rows):
                out[row] = {"signs": packed[i].tobytes(), "factor": factor[i], "small": small[i].tobytes(),
                            "scale": scale[i], "error": error[i], "keys": keys[i]}
        return pa.array(out, pa.struct([("signs", pa.binary()), ("factor", pa.float64()), ("small", pa.binary()),
                                        ("scale", pa.float64()), ("error", pa.float64()), ("keys", pa.list_(pa.int64()))]))

    return codes


def upper_bounds(signs: np.ndarray, factor: np.ndarray, values: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Upper confidence bounds of the cosine of each coded row with each row of ``values`` (unit vectors, rounded)."""
    bits = signs.shape[1]
    estimate = signs @ (values @ rotation(values.shape[1]).astype(np.float32)).T / (math.sqrt(bits) * factor[:, None])
    spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(bits - 1)
    return estimate + (DEVIATIONS * spread)[:, None] + error / factor[:, None]


def _propose(cosine: float):
    """Per bucket of a task, the codes that may lie at ``cosine`` or above of another one, each with one of its group."""

    def propose(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("id", ignore_index=True)
        first = np.arange(len(task))
        for left, right in sides(task["bucket"].to_numpy(), task["part"].to_numpy(), task["low"][0], task["high"][0]):
            both = np.union1d(left, right)
            bits = np.unpackbits(np.frombuffer(b"".join(task["signs"].iloc[both]), np.uint8).reshape(len(both), -1), axis=1)
            bits = bits.astype(np.float32) * 2 - 1
            values = np.frombuffer(b"".join(task["small"].iloc[both]), np.int8).reshape(len(both), -1)
            values = values * task["scale"].to_numpy()[both, None].astype(np.float32)
            factor, error = (task[c].to_numpy()[both].astype(np.float32) for c in ("factor", "error"))
            place = np.zeros(len(task), np.int64)
            place[both] = np.arange(len(both))
            columns = place[right]

            def alike(rows: np.ndarray) -> np.ndarray:
                rows_at = place[rows]
                near = upper_bounds(bits[rows_at], factor[rows_at], values[columns], error[columns]) >= cosine
                return near & (rows[:, None] != right)

            link_rows(left, right, first, alike)
        grouped = np.bincount(first, minlength=len(task))[first] > 1
        found = task.loc[grouped, ["id", "number", "bucket"]]
        return found.assign(low_id=task["id"].to_numpy()[first[grouped]])

    return propose


def _met_before(mine: np.ndarray, others: np.ndarray, number: int) -> np.ndarray:
    """Which rows share a bucket in a table before ``number``. Both sides have a column per table, -1 for no bucket."""
    met = np.zeros((len(mine), len(others)), bool)
    for table in range(number):
        met |= (mine[:, table, None] == others[:, table]) & (mine[:, table, None] >= 0)
    return met


def _confirm(cosine: float):
    """Per vector of a task: how many it is linked with, and one vector of its group.

    Where vectors meet in several buckets (``met`` holds them), a pair counts in the first.
    """

    def confirm(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("id", ignore_index=True)
        ids, copies = task["id"].to_numpy(), task["copies"].to_numpy()
        labels, links = np.arange(len(task)), np.zeros(len(task), np.int64)
        low, high = task["low"][0], task["high"][0]
        for left, right in sides(task["meeting"].to_numpy(), task["part"].to_numpy(), low, high):
            both = np.union1d(left, right)
            units = np.stack(task["vector"].iloc[both]).astype(np.float64)
            units /= np.abs(units).max(1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            place = np.zeros(len(task), np.int64)
            place[both] = np.arange(len(both))
            met = np.stack(task["met"].iloc[both]) if "met" in task else None

            def alike(rows: np.ndarray) -> np.ndarray:
                near = (units[place[rows]] @ units[place[right]].T >= cosine) & (rows[:, None] != right)
                if met is not None and len(some := np.flatnonzero(near.any(1))):
                    near[some] &= ~_met_before(met[place[rows[some]]], met[place[right]], task["number"][right[0]])
                links[rows] += near @ copies[right]
                if low != high:
                    links[right] += copies[rows] @ near
                return near

            link_rows(left, right, labels, alike)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "low_id": ids[labels[linked]]})

    return confirm


def _confirmed(distinct: DataFrame, met: DataFrame, tables: int, cosine: float) -> DataFrame:
    """``id, links, low_id`` from exact cosines of all pairs that the bounds let through.

    A candidate group is compared whole if it fits into one task, or if that is less
    work than comparing it bucket by bucket, as for a dense group. A long chain of weak
    matches is compared only within the buckets in which the bounds found matches.
    """
    met = cut_lineage(met)
    rows = cut_lineage(connected_components(met.select("id", "low_id"))
                       .join(distinct.select("id", F.size("vector").alias("weight")), "id"))
    buckets = cut_lineage(met.select("id", "number", "bucket").distinct().join(rows, "id"))
    square = F.pow(F.sum("weight").cast("double"), 2)
    apart = (buckets.groupBy("component", "bucket").agg(square.alias("work")).groupBy("component").agg(F.sum("work").alias("apart")))
    whole = rows.groupBy("component").agg(F.sum("weight").alias("total"), square.alias("whole"))
    chains = cut_lineage(whole.where(F.col("total") > TASK_FLOATS).join(apart, "component").where("apart < whole").select("component"))

    def compare(members: DataFrame, meeting: str) -> DataFrame:
        tasks = comparison_tasks(members.withColumn("meeting", F.col(meeting)), "meeting", "id", "weight", TASK_FLOATS)
        return (tasks.drop("component", "bucket", "weight").join(distinct, "id").groupBy("unit", "low", "high")
                .applyInPandas(_confirm(cosine), "id long, links long, low_id long"))

    if chains.isEmpty():
        return compare(rows, "component")
    few = broadcast_if_small(chains)
    chained = buckets.join(few, "component", "left_semi")
    held = F.map_from_entries(F.collect_list(F.struct("number", "bucket")))
    places = chained.groupBy("id").agg(held.alias("held")).select("id", F.transform(
        F.sequence(F.lit(0), F.lit(tables - 1)), lambda table: F.coalesce(F.element_at("held", table), F.lit(-1))).alias("met"))
    return (compare(rows.join(few, "component", "left_anti"), "component")
            .union(compare(cut_lineage(chained.join(places, "id")), "bucket")))


def linked_vectors(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """``row_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine is ``cosine`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row that has it. Ids are distinct
    integers. Vectors that are null, empty or zero, or hold null, NaN or infinite
    components are linked with nothing, and vectors of different lengths never
    with each other. Other columns are not read; no rows give no rows.
    """
    rows = vectors.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = cut_lineage(rows.withColumn("vector", F.when(usable, F.col("vector"))))
    # equal vectors go on as one row with a count
    distinct = cut_lineage(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    signs, tables = bucket_tables(distinct.count(), cosine)
    coded = arrow_udf(_codes(signs, tables), "struct<signs: binary, factor: double, small: binary, scale: double, "
                                             "error: double, keys: array<bigint>>")
    codes = cut_lineage(distinct.select("id", coded("vector").alias("code")).select("id", "code.*"))
    buckets = codes.select("*", F.posexplode("keys").alias("number", "bucket")).drop("keys").withColumn("weight", F.lit(1))
    met = (comparison_tasks(buckets, "bucket", "id", "weight", TASK_CODES).drop("weight").groupBy("unit", "low", "high")
           .applyInPandas(_propose(cosine), "id long, number int, bucket long, low_id long"))
    confirmed = cut_lineage(_confirmed(distinct, met, tables, cosine))
    links = confirmed.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "id", "left").join(connected_components(confirmed.select("id", "low_id")), "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(groups, "vector", "left")
            .select(F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(row_id) == F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal vectors among all embeddings, whatever their labels."""
    return linked_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
