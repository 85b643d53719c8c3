"""Data profiling queries over the session feature tables.

Each report is one or a few global or grouped aggregations: the per-column
statistics of a table come out of a single scan (one wide aggregate) and are
then turned into rows with ``inline``; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitcast.functions.columns import finite, utc_date, utc_hour, utc_weekday
from hitcast.operators.features import assemble, same_values, to_arrays, to_vectors
from hitcast.operators.quality import quarantine, usable_rows
from hitcast.operators.ridge import shifted_sums, wide_codegen
from hitcast.schema import FEATURES, KEY, LABEL, RECEIVED, START
from hitcast.session import run_dir, table_path
from hitcast.sources.tables import read_features
from hitcast.plans.common import SPLITS, raw_session_table, session_table


def scan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation table as read: key, the 19 features with their stored types, label.

    A missing or non-numeric feature column raises instead of returning rows.
    """
    return read_features(spark, table_path(tables_dir, "sessions_validate"))


def quarantine_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the training table no model job can use, with the first reason.

    The full rows, every column kept, are also written beside the reason to
    ``<out_dir>/quarantine``.
    """
    q = quarantine(raw_session_table(spark, tables_dir, "train"))
    path = f"{out_dir or run_dir(spark, 'quarantine_rows')}/quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(KEY, "reason", "column")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the training table (NaN and infinity are not null)."""
    df = raw_session_table(spark, tables_dir, "train")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    per = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                             F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return counts.select(F.inline(per))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring rows with every feature present, packed into one vector (as an array)."""
    rows = session_table(spark, tables_dir, "score")
    return to_arrays(assemble(rows)).select(KEY, "features")


def labelled_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with every feature present: label as stored and the feature vector."""
    rows = session_table(spark, tables_dir, "train")
    return to_arrays(assemble(rows)).select(LABEL, "features")


def scoring_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring rows with every feature present: key as stored and the feature vector."""
    rows = session_table(spark, tables_dir, "score")
    return to_arrays(assemble(rows)).select(KEY, "features")


def convert_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector -> array -> vector -> array for every validation row; ``same`` checks no value moved."""
    v = assemble(session_table(spark, tables_dir, "validate"))
    first = to_arrays(v).withColumnRenamed("features", "first").withColumn("features", F.col("first"))
    again = to_arrays(to_vectors(first))
    return again.select(KEY, "features", same_values("features", "first").alias("same"))


def _all_stats(spark, tables_dir) -> DataFrame:
    """Per table and column: rows, nulls, non-finite values and finite-value statistics.

    The three tables are stacked (the scoring table has no label) and
    aggregated by table in one grouped aggregation; each column's statistics
    are then turned into rows.
    """
    cols = list(FEATURES) + [LABEL]
    stacked = None
    for split in SPLITS:
        t = session_table(spark, tables_dir, split).withColumn("split", F.lit(split))
        stacked = t if stacked is None else stacked.unionByName(t, allowMissingColumns=True)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        ok = finite(c)
        fx = F.when(ok, F.col(c).cast("double"))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nl{i}"),
                 F.count_if(F.col(c).isNotNull() & ~ok).alias(f"nf{i}"),
                 F.avg(fx).alias(f"mu{i}"), F.stddev_pop(fx).alias(f"sd{i}"),
                 F.min(fx).alias(f"lo{i}"), F.max(fx).alias(f"hi{i}")]
    per = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"nl{i}").alias("nulls"),
                             F.col(f"nf{i}").alias("nonfinite"), F.col(f"mu{i}").alias("mean"),
                             F.col(f"sd{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
                             F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])
    out = stacked.groupBy("split").agg(*aggs).select("split", "rows", F.inline(per))
    out = out.filter(~((F.col("split") == "score") & (F.col("feature") == LABEL)))
    return out.select("split", "feature", "rows", "nulls", "nonfinite", "mean", "stddev", "min", "max")


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: rows, nulls, non-finite values and finite-value statistics."""
    df = _all_stats(spark, tables_dir)
    with wide_codegen(spark):
        df = df.checkpoint(eager=True)
    return df


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's mean shift on validate and score, in training standard deviations."""
    stats = feature_summary(spark, tables_dir).filter(F.col("feature") != LABEL)
    rate = (F.col("nulls") / F.col("rows"))
    train = stats.filter(F.col("split") == "train").select(
        "feature", F.col("mean").alias("train_mean"), F.col("stddev").alias("_sd"),
        rate.alias("null_rate_train"))
    other = stats.filter(F.col("split") != "train").select(
        "split", "feature", F.col("mean").alias("split_mean"), rate.alias("null_rate_split"))
    shift = F.when(F.col("_sd") != 0, (F.col("split_mean") - F.col("train_mean")) / F.col("_sd"))
    return other.join(train, "feature").select(
        "split", "feature", "train_mean", "split_mean", shift.alias("shift"),
        "null_rate_train", "null_rate_split")


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population covariance and Pearson correlation of each feature with the label."""
    rows = usable_rows(session_table(spark, tables_dir, "train"))
    y = F.col(LABEL)
    aggs = []
    for i, c in enumerate(FEATURES):
        x = F.col(c).cast("double")
        aggs += [F.covar_pop(x, y).alias(f"c{i}"), F.corr(x, y).alias(f"r{i}"),
                 F.var_pop(x).alias(f"v{i}")]
    per = F.array(*[F.struct(F.lit(i).alias("feature_index"), F.lit(c).alias("feature"),
                             F.col(f"c{i}").alias("covariance"),
                             F.when(F.col(f"v{i}") > 0, F.col(f"r{i}")).alias("correlation"))
                    for i, c in enumerate(FEATURES)])
    return rows.agg(*aggs).select(F.inline(per))


def feature_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population covariance matrix of the 19 features over usable training rows."""
    rows = usable_rows(session_table(spark, tables_dir, "train"))
    n, _, cov = shifted_sums(rows, list(FEATURES))
    if n == 0:
        raise ValueError("no usable training rows")
    k = len(FEATURES)
    data = [(i, j, float(cov[i, j])) for i in range(k) for j in range(k)]
    return spark.createDataFrame(data, "i int, j int, covariance double")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many training sessions have each number of hits (rounded exp of the label)."""
    rows = session_table(spark, tables_dir, "train").filter(finite(LABEL))
    hits = rows.select(F.round(F.exp(LABEL)).cast("long").alias("hits"))
    counts = hits.groupBy("hits").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per distinct hit count: a small table, so a plain window is fine.
    total = F.sum("sessions").over(Window.partitionBy(F.lit(1)))
    return counts.select("hits", "sessions", (F.col("sessions") / total).alias("share"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the scoring table held by two or more rows, and how many distinct versions.

    Equal rows are collapsed first (NaN equal to NaN), before they are sent
    anywhere, and are dealt by the whole row; a key held by a large share of the
    rows does not overload one task.
    """
    df = raw_session_table(spark, tables_dir, "score").filter(F.col(KEY).isNotNull())
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows"))
    return (versions.groupBy(KEY).agg(F.sum("rows").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("occurrences") >= 2)
            .withColumn("conflicting", F.col("versions") > 1))


def time_feature_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows whose weekday or hour feature disagrees with the UTC session start."""
    out = None
    for split in SPLITS:
        df = raw_session_table(spark, tables_dir, split)
        wd, hr = F.col("day_of_week"), F.col("hour_of_day")
        s = df.agg(F.lit(split).alias("split"), F.count(F.lit(1)).alias("rows"),
                   F.count_if(wd.isNotNull() & (wd != utc_weekday(START))).alias("weekday_mismatch"),
                   F.count_if(hr.isNotNull() & (hr != utc_hour(START))).alias("hour_mismatch"),
                   F.count_if(hr.isNull()).alias("hour_null"))
        out = s if out is None else out.unionByName(s)
    return out


LATENESS_BANDS = (("under_1h", 3600), ("1h_to_6h", 6 * 3600), ("6h_to_24h", 24 * 3600))


def lateness_band(lag_micros: Column) -> Column:
    band = None
    for name, limit in LATENESS_BANDS:
        test = lag_micros < F.lit(limit * 1_000_000)
        band = F.when(test, F.lit(name)) if band is None else band.when(test, F.lit(name))
    return band.otherwise(F.lit("over_24h"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start and lateness band: scoring rows and the largest lag."""
    df = raw_session_table(spark, tables_dir, "score")
    lag = F.unix_micros(F.col(RECEIVED)) - F.unix_micros(F.col(START))
    rows = df.select(utc_date(START).alias("day"), lateness_band(lag).alias("band"), lag.alias("_lag"))
    return rows.groupBy("day", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"))


def approx_distinct_sessions(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Rows (exact) and distinct non-null session keys (HyperLogLog++ estimate) per table."""
    out = None
    for split in SPLITS:
        df = raw_session_table(spark, tables_dir, split).select(KEY)
        s = df.agg(F.lit(split).alias("split"), F.count(F.lit(1)).alias("rows"),
                   F.approx_count_distinct(KEY, rsd).alias("distinct_keys"))
        out = s if out is None else out.unionByName(s)
    return out

