"""Operator tests on small rows built here, including awkward ones."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitcast.functions.columns import quarantine_reason, utc_hour, utc_weekday
from hitcast.operators.evaluation import metric_columns, require_rows
from hitcast.operators.quality import quarantine, usable_rows
from hitcast.operators.ranking import with_global_rank
from hitcast.schema import FEATURES
from hitcast.sources.tables import FeatureSchemaError, check_features

ROW_SCHEMA = ", ".join(["mixid string"] + [f"{c} double" for c in FEATURES] + ["y double"])


def feature_row(key, value=1.0, y=0.5, **over):
    vals = {c: value for c in FEATURES}
    vals.update(over)
    return tuple([key] + [vals[c] for c in FEATURES] + [y])


def test_count_scale_metrics_small_case(spark):
    rows = [(math.log(a), math.log(p)) for a, p in ((1, 2), (10, 8), (100, 100))]
    df = spark.createDataFrame(rows, "y double, p double")
    r = df.agg(*metric_columns("p")).first()
    assert r["mse"] == pytest.approx(5 / 3, rel=1e-9)
    assert r["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert r["log_rmse"] == pytest.approx(0.420415, abs=1e-6)


def test_evaluation_refuses_empty_input(spark):
    df = spark.createDataFrame([], "y double, p double")
    out = df.agg(F.count(F.lit(1)).alias("rows")).select(require_rows(F.col("rows")))
    with pytest.raises(Exception):
        out.collect()


def test_quarantine_reasons_in_order(spark):
    rows = [
        feature_row("ok"),
        feature_row("null-first", locale=None, durPerPage=float("nan")),
        feature_row("nan", avgCocounts=float("nan")),
        feature_row("inf", logLikelihood=float("-inf"), durPerPage=float("inf")),
        feature_row("label-null", y=None),
        feature_row("label-nan", y=float("nan")),
        feature_row("ok"),  # a repeated row
    ]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    q = {r["mixid"]: (r["reason"], r["column"]) for r in quarantine(df).collect()}
    assert q == {"null-first": ("null_feature", "locale"), "nan": ("nonfinite_feature", "avgCocounts"),
                 "inf": ("nonfinite_feature", "logLikelihood"), "label-null": ("bad_label", "y"),
                 "label-nan": ("bad_label", "y")}
    assert usable_rows(df).count() + len(q) == df.count()
    assert df.select(quarantine_reason().alias("q")).filter("q IS NULL").count() == 2


def test_schema_check_rejects_missing_and_string_features(spark):
    good = spark.createDataFrame([feature_row("a")], ROW_SCHEMA)
    check_features(good)
    with pytest.raises(FeatureSchemaError):
        check_features(good.drop("entry_page"))
    with pytest.raises(FeatureSchemaError):
        check_features(good.withColumn("entry_page", F.lit("x")))


def test_global_rank_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vals = [(i, float(v)) for i, v in enumerate(rng.integers(0, 20, size=500))]  # many ties on v
    df = spark.createDataFrame(vals, "id long, v double").repartition(7)
    ranked = with_global_rank(df, [F.col("v").asc(), F.col("id").asc()], "k", partitions=5)
    got = {r["id"]: r["k"] for r in ranked.collect()}
    want = {i: k for k, (i, _) in enumerate(sorted(vals, key=lambda t: (t[1], t[0])))}
    assert got == want


def test_utc_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-03 23:30:00",)], "s string").select(
        F.to_utc_timestamp(F.to_timestamp("s"), "UTC").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = df.select(utc_weekday("t").alias("wd"), utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["wd"], r["h"]) == (0, 23)
