"""Exact global row ranks without funnelling rows through one task.

A window ordered over the whole table (``row_number() OVER (ORDER BY ...)``)
moves every row into one partition. Instead the rows are range-partitioned
and sorted by the ordering, each partition numbers its own rows (the lower
33 bits of ``monotonically_increasing_id``), and the per-partition row counts
- one small row per partition - are turned into offsets and broadcast back.
The numbered rows are checkpointed to the session's shared checkpoint folder
first, so the counts and the numbering come from one materialisation and a
lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitcast.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank0",
                     partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which must be total).

    ``order`` must break every tie, or equal rows may be numbered either way.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mono = F.monotonically_increasing_id()
    shared_dir(df.sparkSession)
    numbered = (ranged.withColumn("_mono", mono)
                .withColumn("_part", F.shiftright(F.col("_mono"), 33))
                .withColumn("_local", F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mono", "_part", "_local", "_offset"))
