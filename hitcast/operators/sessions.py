"""Sessions and their features from an event log.

A user's events are first gathered by hour. Events of one hour never belong to
different sessions, so sessions are told apart on one row per user and hour, and a
user with very many events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitcast.functions.columns import utc_hour, utc_weekday
from hitcast.schema import FEATURES, KEY, START

#: Microseconds of an hour, and of the longest pause within a session.
HOUR = 3_600_000_000
PAUSE = 12 * HOUR


def utc_micros(rows: DataFrame, name: str) -> Column:
    """Microseconds since 1970 of a UTC time, stored with or without a time zone."""
    c = F.col(name)
    if rows.schema[name].dataType.typeName() != "timestamp_ntz":
        return F.unix_micros(c)
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def page_views(events: DataFrame) -> DataFrame:
    """``events`` with ``page``, the integer ``k`` in ``props``, null where there is none."""
    return events.withColumn("page", F.get_json_object("props", "$.k").try_cast("int"))


def unusable_views() -> Column:
    """Why a page view belongs to no session, or null: the first of its missing parts."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"no_{c}")) for c in ("user_id", "ts", "page")])


def session_features(views: DataFrame, keep: Callable[[DataFrame], DataFrame] = DataFrame.persist) -> DataFrame:
    """One row per session of usable page views: key, the 19 features, start and user.

    Views equal in user, time, event id and page count once. A new session begins after
    a pause of over twelve hours. Locale, agent and traffic type stand for properties
    that the log lacks, and are taken from the user id. No views give no rows. ``keep`` stores the
    three tables that are read more than once.
    """
    user_hour = ["user_id", "hour"]
    order = ["at", "event_id", "page"]
    steps = views.select("user_id", utc_micros(views, "ts").alias("at"), "event_id", "page").distinct()
    steps = steps.withColumn("hour", F.floor(F.col("at") / HOUR))
    steps = keep(steps.withColumn("next", F.lead("page").over(Window.partitionBy(*user_hour).orderBy(*order))))

    hours = steps.groupBy(*user_hour).agg(F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"), F.count("*").alias("views"))
    by_user = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(by_user))
    hours = hours.withColumn("before", F.when(F.col("first.at") - F.col("before.at") <= PAUSE, F.col("before")))
    hours = keep(hours.withColumn("session", F.sum(F.col("before").isNull().cast("int")).over(by_user)))

    seen = steps.groupBy(*user_hour, "page").agg(F.count("*").alias("times"))
    shares = seen.groupBy("page").agg(F.sum("times").alias("total"))
    likelihood = F.sum(F.col("times") * F.log(F.col("total") / F.lit(steps.count())))
    likely = seen.join(shares, "page").groupBy(*user_hour).agg(likelihood.alias("logLikelihood"))

    pairs = (steps.where("next is not null").groupBy(*user_hour, "page", "next").agg(F.count("*").alias("times"))
             .union(hours.where("before is not null").select(*user_hour, "before.page", F.col("first.page").alias("next"), F.lit(1).cast("long"))))
    follows = pairs.groupBy("page", "next").agg(F.sum("times").alias("total"))
    followed = pairs.join(follows, ["page", "next"]).groupBy(*user_hour).agg(F.sum(F.col("times") * F.col("total")).alias("cocounts"))

    sessions = keep(hours.join(likely, user_hour).join(followed, user_hour, "left").groupBy("user_id", "session")
                    .agg(F.min("first").alias("first"), F.max("last.at").alias("end"), F.sum("views").alias("countLength"),
                         F.sum("logLikelihood").alias("logLikelihood"), F.coalesce(F.sum("cocounts"), F.lit(0).cast("long")).alias("cocounts"))
                    .withColumn("entry_page", F.col("first.page")))
    entries = sessions.groupBy("entry_page").agg((F.count("*") / F.lit(sessions.count())).alias("entry_share"))
    return _with_features(sessions.join(entries, "entry_page"))


def _with_features(sessions: DataFrame) -> DataFrame:
    """The feature columns that follow from a session's own totals."""
    user, start = F.col("user_id"), F.col("first.at")
    rows = sessions.select(
        "*", F.timestamp_micros(start).alias(START), F.concat_ws("-", user, start).alias(KEY),
        F.floor((F.col("end") - start) / 1_000_000).alias("session_duration"),
        *[F.pmod(user, F.lit(n)).cast("int").alias(c) for c, n in (("locale", 12), ("agent_id", 40), ("traffic_type", 8))])
    rows = rows.withColumns({"day_of_week": utc_weekday(START), "hour_of_day": utc_hour(START)})
    hour = F.col("hour_of_day")
    rows = rows.withColumns({
        "durPerPage": F.col("session_duration") / F.col("countLength"),
        "logPosterior": F.col("logLikelihood") + F.log("entry_share"),
        "weekend": (F.col("day_of_week") >= 5).cast("int"),
        "am": (hour < 12).cast("int"),
        "peakHours": hour.between(9, 17).cast("int"),
        "evening": (hour >= 18).cast("int"),
        "sleepHours": (hour < 6).cast("int"),
        "durCo": F.col("session_duration") * F.col("cocounts"),
        "avgCocounts": F.col("cocounts") / F.col("countLength"),
    })
    return rows.select(KEY, *FEATURES, START, "user_id")
