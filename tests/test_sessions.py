"""Sessions built from an event log, on views made up for the test."""

import datetime as dt
import math

from hitcast.operators.sessions import page_views, session_features, unusable_views

START = dt.datetime(2024, 3, 30, 22, 30, tzinfo=dt.timezone.utc)  # a Saturday; clocks change in Europe that night


def log(spark, views):
    rows = [(event, None if minutes is None else START + dt.timedelta(minutes=minutes), user, props) for event, minutes, user, props in views]
    return page_views(spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, props string"))


def test_sessions_end_after_a_pause_and_keep_pairs_across_hours(spark):
    views = [(1, 0, 13, '{"k": 1}'), (2, 50, 13, '{"k": 2}'), (2, 50, 13, '{"k": 2}'),  # the repeat counts once
             (3, 50 + 12 * 60, 13, '{"k": 1}'),  # a pause of exactly twelve hours
             (4, 51 + 24 * 60, 13, '{"k": 2}'), (5, 0, 7, '{"k": 2}')]
    got = {(r["user_id"], r["session_start"].timestamp()): r for r in session_features(log(spark, views)).collect()}
    assert len(got) == 3 and len({r["mixid"] for r in got.values()}) == 3
    first = got[13, START.timestamp()]
    assert (first["countLength"], first["session_duration"], first["cocounts"], first["durCo"]) == (3, 46_200, 2, 92_400)
    assert math.isclose(first["logLikelihood"], 2 * math.log(2 / 5) + math.log(3 / 5))
    assert math.isclose(first["logPosterior"], first["logLikelihood"] + math.log(1 / 3))
    assert [first[c] for c in ("entry_page", "day_of_week", "hour_of_day", "weekend", "am", "peakHours", "evening", "sleepHours")] == [1, 5, 22, 1, 0, 0, 1, 0]
    assert [first[c] for c in ("locale", "agent_id", "traffic_type")] == [1, 13, 5]


def test_views_without_user_time_or_page_are_told_apart(spark):
    views = [(1, None, None, None), (2, 1, None, '{"k": 1}'), (3, None, 1, '{"k": 1}'), (4, 1, 1, '{"k": "x"}'), (5, 1, 1, None), (6, 1, 1, '{"k": 3}')]
    got = log(spark, views).select("event_id", unusable_views().alias("reason")).collect()
    assert dict(map(tuple, got)) == {1: "no_user_id", 2: "no_user_id", 3: "no_ts", 4: "no_page", 5: "no_page", 6: None}
    assert session_features(log(spark, [])).count() == 0
