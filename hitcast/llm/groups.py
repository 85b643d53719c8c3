"""Linking rows into groups without pairing everything with everything.

Near-duplicate search works in three moves that this module shares out over the
cluster: sketches propose *edges* between rows, :func:`connected_components`
joins edges into groups, and :func:`comparison_tasks` lays each group out as
tasks of bounded size in which rows are compared exactly. A group too large for
one task is cut into blocks, and every pair of blocks becomes a task, so no
group is ever gathered whole and no pair of its rows is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from hitcast.session import shared_dir

#: Rows of (long, long) up to which a table is broadcast; about 30 MB in a task.
BROADCAST_ROWS = 1_000_000


def cut_lineage(rows: DataFrame) -> DataFrame:
    """``rows`` written to the session's checkpoint folder and read back.

    The folder is the one that ``spark.checkpoint.dir`` names; a session without it
    is told to set it, as only the caller knows what storage the cluster shares.
    """
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` (narrow, already checkpointed) marked for broadcast if they are few, else unchanged."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (two long columns), component being the smallest id reachable.

    Alternates large-star and small-star steps: each node points its larger
    neighbours, then its smaller ones, at the smallest node it knows. Both are a
    grouped minimum and a join, so a node with very many neighbours is never
    collected. Self links and nulls are ignored; no edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = cut_lineage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                        .where((a != b)).distinct())
    seen = _mark(stars)
    while seen[0]:
        both = stars.union(stars.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (large.join(lowest, "node").where("low != root")
                 .select(F.col("low").alias("node"), F.col("root").alias("low"))
                 .union(lowest.select("node", "root")))
        stars = cut_lineage(small.distinct())
        if (now := _mark(stars)) == seen:
            break
        seen = now
    return (stars.select(F.col("node").alias("id"), F.col("low").alias("component"))
            .union(stars.select("low", "low").distinct()))


def _mark(stars: DataFrame) -> tuple[int, int]:
    """Row count and an order-free fingerprint, equal when a step changed nothing."""
    row = stars.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "low")), F.lit(0))).first()
    return row[0], row[1]


def comparison_tasks(rows: DataFrame, group: str, row_id: str, weight: str, limit: int) -> DataFrame:
    """``rows`` with columns ``unit, low, high, part``: the comparison task(s) of each row.

    ``weight`` sums to at most about ``limit`` per task. Small groups share a
    unit, whole. A larger group is dealt into parts by a hash of ``row_id``, and
    its rows are repeated for every task ``(low, high)`` that pairs their part
    with another or with itself. Grouping by ``unit, low, high`` gives the tasks.
    """
    totals = cut_lineage(rows.groupBy(F.col(group).alias("unit")).agg(F.sum(weight).alias("total")))
    units = int((totals.agg(F.sum("total")).first()[0] or 0) // limit) + 1
    # at most total / limit groups are over the limit, whatever the data hold
    large = cut_lineage(totals.where(F.col("total") > limit).select(
        F.col("unit").alias("_group"), F.ceil(2 * F.col("total") / limit).cast("int").alias("_parts")))
    dealt = (rows.join(broadcast_if_small(large), F.col(group) == F.col("_group"), "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64(row_id), "_parts").cast("int"), F.lit(0)))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts") - 1, F.lit(0))))))
    return dealt.select(
        *rows.columns, "part",
        F.when(F.col("_group").isNull(), F.pmod(F.xxhash64(group), F.lit(units))).otherwise(F.xxhash64(group, F.lit(1))).alias("unit"),
        F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high"))


def sides(group: np.ndarray, part: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of a task, the positions of its rows on either side of the comparison."""
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if low == high:
            if len(rows) > 1:
                yield rows, rows
        elif len(left := rows[part[rows] == low]) and len(right := rows[part[rows] == high]):
            yield left, right


def link_rows(left: np.ndarray, right: np.ndarray, labels: np.ndarray,
              alike: Callable[[np.ndarray], np.ndarray], step: int = 512) -> None:
    """Join in ``labels`` every row of ``left`` with the rows of ``right`` it is alike.

    ``alike`` takes a few positions of ``left`` and returns a boolean matrix
    against ``right``. ``labels`` starts as ``arange`` and ends with one value
    per set of rows linked so far.
    """
    for start in range(0, len(left), step):
        rows = left[start:start + step]
        near = alike(rows)
        for row in np.flatnonzero(near.any(1)):
            found = np.unique(labels[np.append(right[near[row]], rows[row])])
            if len(found) > 1:
                mine = np.concatenate([left, right])
                labels[mine[np.isin(labels[mine], found)]] = found[0]
