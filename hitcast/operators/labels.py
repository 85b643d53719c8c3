"""Labels that arrive after their sessions, joined as they were known at a point in time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitcast.functions.columns import finite
from hitcast.schema import KEY, LABEL

LABELLED = "labelled_at"
#: Rows of one session key from which on the key is spread over several tasks.
HOT_ROWS = 1_000_000


def moment(when: str | datetime) -> Column:
    """A point in time as a timestamp, read as UTC unless it names a zone."""
    at = datetime.fromisoformat(when) if isinstance(when, str) else when
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(round(at.timestamp() * 1e6)))


def latest_labels(labels: DataFrame, before: str | datetime | None = None, keep_time: bool = False) -> DataFrame:
    """``mixid, y``: each key's finite label with the latest ``labelled_at`` (ties: the larger).

    With ``before``, only labels that came in earlier count. With ``keep_time``,
    ``labelled_at`` is returned, too. Repeated rows change nothing, and a key's rows are reduced where they are read.
    """
    known = labels.where(F.col(KEY).isNotNull() & finite(LABEL))
    if before is not None:
        known = known.where(F.col(LABELLED) < moment(before))
    last = known.groupBy(KEY).agg(F.max(F.struct(LABELLED, LABEL)).alias("last"))
    return last.select(KEY, *[f"last.{c}" for c in ([LABELLED, LABEL] if keep_time else [LABEL])])


def with_labels(sessions: DataFrame, labels: DataFrame, how: str = "left", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``sessions`` with the label ``y`` of their key from ``labels`` (one row per key).

    Keys match exactly as stored and null matches nothing. A key with more than
    ``hot_rows`` sessions is dealt into parts, its label going to each of them, so
    that no task has to take all rows of one key.
    """
    hot = (sessions.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where(F.col("count") > hot_rows)
           .select(KEY, F.ceil(F.col("count") / hot_rows).cast("long").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = sessions.join(hot, KEY, "left").withColumn(
        "_part", F.when(F.col(KEY).isNull(), F.xxhash64(*sessions.columns)).otherwise(F.pmod(F.xxhash64(*sessions.columns), parts)))
    copies = labels.join(hot, KEY, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [KEY, "_part"], how).drop("_part")
