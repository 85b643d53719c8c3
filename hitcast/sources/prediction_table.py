"""A keyed table of current predictions, updated by merge (upsert).

The table keeps one row per session key: the prediction from the row that
arrived last (latest ``received_at``, then latest ``session_start``, then the
larger prediction) and how many rows have been seen for the key.

Keys are dealt into hash buckets. A merge reads only the buckets that its rows fall
into and writes only the rows it brings, as a change file; readers take each key's
newest row. After some merges the changes are folded into a new base. A small commit
record names the files that make up the table and the batch it applied; readers use
the newest commit. A batch id that is already committed is skipped, so rerunning a
merge after a stop, or merging the same batch twice, leaves the table as it was. A
merge interrupted before its commit record leaves files that readers never see.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcast.schema import OUT_KEY, OUT_VALUE, RECEIVED, START

SCHEMA = (f"{OUT_KEY} string, {OUT_VALUE} double, {RECEIVED} timestamp, "
          f"{START} timestamp, versions bigint")
_STORED = f"{SCHEMA}, old_{OUT_VALUE} double, version bigint, bucket int"
#: Change files after which a merge folds them into a new base.
MOST_CHANGES = 8


def _order(prefix: str = ""):
    """Sort key of a version of a key's row: later arrival wins, then later start, larger hits."""
    return F.struct(F.col(f"{prefix}{RECEIVED}").alias("r"), F.col(f"{prefix}{START}").alias("s"),
                    F.col(f"{prefix}{OUT_VALUE}").alias("h"))


class PredictionTable:
    """Keyed prediction table stored under ``path``, in ``buckets`` parts (the same number at every use)."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _commits(self) -> list[dict]:
        try:
            lines = self.spark.read.text(f"{self.path}/_commits/*").collect()
        except Exception as e:  # no commit yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise
        return sorted((json.loads(r[0]) for r in lines), key=lambda c: c["version"])

    def _files(self, names: list[str]) -> DataFrame:
        frames = [self.spark.read.schema(_STORED).parquet(f"{self.path}/{name}") for name in names]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], _STORED)

    def _newest(self, commits: list[dict], buckets: list[int] | None = None) -> DataFrame:
        stored = self._files(commits[-1]["files"] if commits else [])
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))  # picks folders, so other buckets aren't read
        if not commits or len(commits[-1]["files"]) == 1:
            return stored
        rest = [c for c in stored.columns if c not in (OUT_KEY, "version")]
        return (stored.groupBy(OUT_KEY).agg(F.max(F.struct("version", *rest)).alias("last"))
                .select(OUT_KEY, "last.*"))

    def read(self) -> DataFrame:
        """The current predictions (empty before the first merge)."""
        return self._newest(self._commits()).select(OUT_KEY, OUT_VALUE, RECEIVED, START, "versions")

    def changes(self, batch_id: str) -> DataFrame:
        """``row_num, old_hits, hits`` of the keys whose prediction a merged batch set or changed; a new key's old one is null."""
        mine = [c["change"] for c in self._commits() if c["batch_id"] == batch_id]
        return (self._files(mine).where(~F.col(f"old_{OUT_VALUE}").eqNullSafe(F.col(OUT_VALUE)))
                .select(OUT_KEY, f"old_{OUT_VALUE}", OUT_VALUE))

    def merge(self, rows: DataFrame, batch_id: str) -> bool:
        """Merge prediction rows ``(row_num, hits, received_at, session_start)``.

        Returns False (and changes nothing) when ``batch_id`` was merged before.
        Rows with a null key are ignored.
        """
        commits = self._commits()
        if any(c["batch_id"] == batch_id for c in commits):
            return False
        version = commits[-1]["version"] + 1 if commits else 0
        incoming = (rows.filter(F.col(OUT_KEY).isNotNull()).groupBy(OUT_KEY)
                    .agg(F.max(_order()).alias("best"), F.count(F.lit(1)).alias("in_versions"))
                    .select(OUT_KEY, F.col("best.h").alias(f"in_{OUT_VALUE}"), F.col("best.r").alias(f"in_{RECEIVED}"),
                            F.col("best.s").alias(f"in_{START}"), "in_versions",
                            F.pmod(F.xxhash64(OUT_KEY), F.lit(self.buckets)).cast("int").alias("bucket"))
                    .persist(StorageLevel.MEMORY_AND_DISK))
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        current = self._newest(commits, touched).drop("version", "bucket", f"old_{OUT_VALUE}")
        merged = incoming.join(current, OUT_KEY, "left")
        take_new = F.col("versions").isNull() | (_order("in_") >= _order())
        change = merged.select(
            OUT_KEY,
            *[F.when(take_new, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c) for c in (OUT_VALUE, RECEIVED, START)],
            (F.coalesce("versions", F.lit(0)) + F.col("in_versions")).alias("versions"),
            F.col(OUT_VALUE).alias(f"old_{OUT_VALUE}"), F.lit(version).cast("long").alias("version"), "bucket")
        name = f"change-{version:06d}"
        self._write(change, name)
        incoming.unpersist()
        files = (commits[-1]["files"] if commits else []) + [name]
        if len(files) > MOST_CHANGES:
            self._write(self._newest([{"files": files}]), f"base-{version:06d}")
            files = [f"base-{version:06d}"]
        record = {"version": version, "batch_id": batch_id, "change": name, "files": files,
                  "committed_at": int(time.time() * 1000)}
        (self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{self.path}/_commits/{version:06d}"))
        return True

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{name}")
