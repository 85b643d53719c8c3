"""Exact values at given ranks, without sorting.

The range of values is cut into bins that are counted; the bin that holds a rank
becomes the next range, until it holds a single value. Only bin counts are
shuffled, so neither the table nor any of its groups has to fit into one task, and
the answer is the same for any order and partitioning of the rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def _bin(first: bool) -> Column:
    """Number of a value's bin between ``low`` and ``high``; larger values never have smaller numbers."""
    def scale(c: str) -> Column:  # the first bins are evenly spread over magnitudes, as outliers may reach far
        return F.signum(c) * F.log1p(F.abs(c)) if first else F.col(c)
    share = F.try_divide(scale("value") - scale("low"), scale("high") - scale("low"))
    return F.least(F.floor(F.coalesce(share, F.lit(0.0)) * BINS), F.lit(BINS - 1))


def values_at_ranks(rows: DataFrame, value: Column, ranks: Column, group: Column | None = None) -> DataFrame:
    """``group, n, place, rank, value``: the values at some ascending ranks, counted from 1, of every group.

    ``ranks`` is an array of whole numbers made from ``n``, the group's number of
    rows, and ``place`` the position in it, from 0. A rank below 1 or above ``n``
    gives a null value. ``value`` must be finite; equal values take a rank each.
    Groups may be of any size, but the number of groups times ranks must fit on
    the driver. Without rows there are no groups.
    """
    spark = rows.sparkSession
    key = F.lit(0) if group is None else group
    values = rows.select(key.alias("group"), value.cast("double").alias("value")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = values.groupBy("group").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    wanted = sizes.select("*", F.posexplode(ranks).alias("place", "rank")).collect()
    # each open range: its rows' rank offset, and the ranks sought in it
    found, spans, first = {}, {}, True
    for r in wanted:
        if not 1 <= r["rank"] <= r["n"]:
            found[r["group"], r["rank"]] = None
        else:
            spans.setdefault((r["group"], r["low"], r["high"], 0), set()).add(int(r["rank"]))
    kind = values.schema["group"].dataType.simpleString()
    while True:
        for (name, low, high, _), sought in list(spans.items()):
            if low == high:
                found |= {(name, rank): low for rank in sought}
        spans = {s: sought for s, sought in spans.items() if s[1] < s[2]}
        if not spans:
            break
        listed = list(spans)
        table = spark.createDataFrame([(i, *s[:3], [rank - s[3] for rank in spans[s]]) for i, s in enumerate(listed)],
                                      f"span int, group {kind}, low double, high double, sought array<bigint>")
        inside = values.join(F.broadcast(table), values["group"].eqNullSafe(table["group"]) & F.col("value").between(F.col("low"), F.col("high")))
        bins = inside.groupBy("span", "sought", _bin(first).alias("bin")).agg(
            F.count("*").alias("rows"), F.min("value").alias("from"), F.max("value").alias("to"))
        upto = F.sum("rows").over(Window.partitionBy("span").orderBy("bin"))
        holding = bins.withColumn("upto", upto).withColumn(
            "here", F.filter("sought", lambda rank: (rank <= F.col("upto")) & (rank > F.col("upto") - F.col("rows")))).where(F.size("here") > 0)
        narrowed = {}
        for r in holding.collect():
            name, _, _, before = listed[r["span"]]
            narrowed[name, r["from"], r["to"], before + r["upto"] - r["rows"]] = {before + rank for rank in r["here"]}
        spans, first = narrowed, False
    values.unpersist()
    return spark.createDataFrame([(r["group"], r["n"], r["place"], int(r["rank"]), found[r["group"], r["rank"]]) for r in wanted],
                                 f"group {kind}, n bigint, place int, rank bigint, value double")
