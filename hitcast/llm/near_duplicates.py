"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles. One hash of each
shingle serves a whole signature: the hash range is cut into bins and each bin
keeps its minimum; an empty bin borrows from a bin chosen by a hash of its own
number and the attempt ("optimal densification"). Signatures are cut into bands;
documents with an equal band meet in a bucket, and each bucket adds only the
edges of a star around its first document, however many it holds. Components of
these edges are the candidate groups, and links are decided on full shingle sets.
A group that fits into one task is compared whole. In a larger one, perhaps a chain
of weak matches, each document is first compared with the centre of one star; what
is left are pairs that share a bucket and are not joined yet, so a star never costs
a link and the work follows the buckets, not the group.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.groups import (broadcast_if_small, comparison_tasks, connected_components, cut_lineage, link_rows,
                                sides)
from hitcast.session import table_path

WORDS = 5
#: Minima in a band, and the chance that documents exactly at the threshold share no band.
ROWS, MISS = 6, 5e-5
#: Shingles whose documents are compared in one task.
TASK_SHINGLES = 400_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are separated by ASCII white space and A-Z lower-cased. With fewer
    than five words the whole sequence is one shingle; without words, none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total * _MIX[0] + hashes[k:len(words) - width + 1 + k])
    return np.unique(total)


def band_count(percent: int) -> int:
    """Bands needed to find pairs at a similarity of ``percent``: 21 for 85, 33 for 80."""
    return math.ceil(math.log(MISS) / math.log1p(-(percent / 100) ** ROWS))


@lru_cache(maxsize=4)
def _edges(bins: int) -> np.ndarray:
    return (np.arange(bins + 1, dtype=object) * 2**64 // bins)[1:-1].astype(np.uint64)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One minimum per bin of the hash range; empty bins borrow from full ones."""
    starts = np.concatenate([[0], np.searchsorted(shingles, _edges(bins))])
    ends = np.append(starts[1:], len(shingles))
    full = ends > starts
    source = np.arange(bins)
    empty = np.flatnonzero(~full)
    for attempt in count(1):
        if not len(empty):
            return shingles[starts[source]]
        chosen = (_mix(empty.astype(np.uint64) * _MIX[0] + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        source[empty[full[chosen]]] = chosen[full[chosen]]
        empty = empty[~full[chosen]]


def band_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of the signature."""
    rows = signature(shingles, bands * ROWS).reshape(bands, ROWS)
    key = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        key = _mix(key * _MIX[0] + column)
    return key.view(np.int64)


def _sketch(n_bands: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, names, bands = [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_hashes(shingles, n_bands) if len(shingles) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "set_id", "bands"])

    return sketch


def _compare_sets(percent: int):
    """Star edges between the documents of a task whose sets overlap by ``percent`` of their union or more.

    Pairs of one ``joined`` group, and those that differ too much in size, are skipped.
    """

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("id", ignore_index=True)
        sets = {i: shingle_set(text) for i, text in zip(task["id"], task["text"])}
        sets = [sets[i] for i in task["id"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        _, first, group = np.unique(task["joined"].to_numpy(), return_index=True, return_inverse=True)
        labels = first[group]
        for left, right in sides(pd.factorize(task["meeting"])[0], task["part"].to_numpy(), task["low"][0], task["high"][0]):
            both = np.union1d(left, right)
            counts = _overlaps([sets[i] for i in both])
            place = np.zeros(len(task), np.int64)
            place[both] = np.arange(len(both))

            def alike(rows: np.ndarray) -> np.ndarray:
                near = np.zeros((len(rows), len(right)), bool)
                fits = (100 * sizes[right] >= percent * sizes[rows].min()) & (percent * sizes[right] <= 100 * sizes[rows].max())
                if len(np.unique(labels[rows])) == 1:
                    fits &= labels[right] != labels[rows[0]]
                if len(others := np.flatnonzero(fits)):
                    shared = counts(place[rows], place[right[others]])
                    union = sizes[rows][:, None] + sizes[right[others]] - shared
                    near[:, others] = (100 * shared >= percent * union) & (rows[:, None] != right[others])
                return near

            link_rows(left[np.argsort(sizes[left], kind="stable")], right, labels, alike)
        ids = task["id"].to_numpy()
        edges = pd.DataFrame({"a": ids, "b": ids[labels]})
        return edges[edges["a"] != edges["b"]].drop_duplicates()

    return compare


def _compare_with_centre(percent: int):
    """Edges between a star's centre and those of its documents that are linked with it."""

    def compare(star: pd.DataFrame) -> pd.DataFrame:
        centre = star["centre"][0]
        core = shingle_set(star["text"][star["id"] == centre].iloc[0])
        linked = []
        for row_id, text in zip(star["id"], star["text"]):
            if row_id != centre:
                shingles = shingle_set(text)
                shared = len(np.intersect1d(core, shingles, assume_unique=True))
                if 100 * shared >= percent * (len(core) + len(shingles) - shared):
                    linked.append(row_id)
        return pd.DataFrame({"a": np.array(linked, np.int64), "b": np.full(len(linked), centre, np.int64)})

    return compare


def _overlaps(sets: list[np.ndarray]):
    """A function giving the intersection sizes of some sets with others, as exact matrix products.

    Only shingles held by two sets or more can add to an intersection, so the
    0/1 matrix has columns for those alone, in slices of bounded width.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 1024
    slices = []
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        slices.append((owner[a:b], column[a:b] - start))

    def counts(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        total = np.zeros((len(rows), len(others)), np.float32)
        for who, where in slices:
            matrix = np.zeros((len(sets), min(width, int(where.max()) + 1)), np.float32)
            matrix[who, where] = 1
            total += matrix[rows] @ matrix[others].T
        return total

    return counts


def _linked_sets(documents: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Edges that join all linked documents among ``rows`` of one ``meeting``, other than those ``joined`` before."""
    tasks = comparison_tasks(rows, "meeting", "id", "n_shingles", TASK_SHINGLES).drop("n_shingles")
    return (documents.join(broadcast_if_small(cut_lineage(tasks)), "id").groupBy("unit", "low", "high")
            .applyInPandas(_compare_sets(percent), "a long, b long"))


def _linked_in_large(documents: DataFrame, stars: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """The same for candidate groups too large for one task: first one centre each, then what still shares a bucket."""
    met = cut_lineage(stars.join(large.select(F.col("id").alias("first"), "n_shingles"), "first"))
    nearest = met.where("first > centre").groupBy(F.col("first").alias("id")).agg(F.min("centre").alias("centre"), F.first("n_shingles").alias("n_shingles"))
    parts = nearest.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("parts"))
    members = nearest.join(parts, "centre").select("id", "centre", F.pmod(F.xxhash64("id"), "parts").alias("slice"))
    cores = parts.select(F.col("centre").alias("id"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("slice"))
    sure = cut_lineage(documents.join(broadcast_if_small(cut_lineage(members.union(cores))), "id").groupBy("centre", "slice")
                       .applyInPandas(_compare_with_centre(percent), "a long, b long"))
    rows = met.join(connected_components(sure).withColumnRenamed("id", "first"), "first", "left").select(
        F.col("first").alias("id"), "n_shingles", F.col("bucket").alias("meeting"), F.coalesce("component", "first").alias("joined"))
    rows = cut_lineage(rows)
    open_buckets = rows.groupBy("meeting").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high").select("meeting")
    return sure.union(_linked_sets(documents, rows.join(open_buckets, "meeting"), percent))


def duplicate_groups(documents: DataFrame, row_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``row_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets. ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks the row that has it. Ids are distinct integers. A null or
    blank text has no shingles and is linked with nothing; other columns are not
    read. An empty table gives an empty result.
    """
    documents = documents.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketch = arrow_udf(_sketch(band_count(percent)), "struct<n_shingles: bigint, set_id: binary, bands: array<bigint>>")
    sketches = cut_lineage(documents.select("id", sketch("text").alias("s")).select("id", "s.*"))
    # equal sets go on as one document, so copies cost nothing from here on
    distinct = (sketches.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")))
    distinct = cut_lineage(distinct)
    bands = distinct.select("first", F.explode("bands").alias("bucket"))
    centres = bands.groupBy("bucket").agg(F.min("first").alias("centre"), F.max("first").alias("last")).where("centre < last")
    stars = cut_lineage(bands.join(centres, "bucket").select("first", "centre", "bucket"))
    candidates = connected_components(stars.where("first > centre").select("first", "centre"))
    candidates = cut_lineage(candidates.join(distinct.select(F.col("first").alias("id"), "n_shingles"), "id"))
    sizes = candidates.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    large = cut_lineage(candidates.join(sizes.where(F.col("total") > TASK_SHINGLES), "component", "left_semi"))
    whole = candidates.join(large, "id", "left_anti").select("id", "n_shingles", F.col("component").alias("meeting"), F.col("id").alias("joined"))
    links = _linked_sets(documents, whole, percent)
    if not large.isEmpty():
        links = links.union(_linked_in_large(documents, stars, large, percent))
    linked = connected_components(links)
    groups = (distinct.join(linked, distinct["first"] == linked["id"], "left")
              .select("set_id", F.coalesce("component", "first").alias("component_id")))
    return (sketches.drop("bands").join(groups, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(row_id), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at similarity 0.85."""
    return duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), percent=85)
