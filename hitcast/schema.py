"""Column names and model presets shared by every job."""

from __future__ import annotations

# The 19 session features, in the order they are packed into a feature vector.
# Coefficients, split feature indexes and importances all refer to this order.
FEATURES: tuple[str, ...] = (
    "locale", "day_of_week", "hour_of_day", "agent_id", "entry_page", "traffic_type",
    "session_duration", "countLength", "logLikelihood", "durPerPage", "logPosterior",
    "weekend", "am", "peakHours", "evening", "sleepHours",
    "durCo", "cocounts", "avgCocounts",
)

LABEL = "y"          # ln(hits)
KEY = "mixid"        # session key, compared exactly as stored
START = "session_start"
RECEIVED = "received_at"

# Output names of a prediction file.
OUT_KEY = "row_num"
OUT_VALUE = "hits"

# Model families and the Spark ML regressor class each one is saved as.
FAMILIES = ("ridge", "forest", "boosted", "deep_forest")
TREE_FAMILIES = ("forest", "boosted", "deep_forest")
STAGE_CLASS = {
    "ridge": "org.apache.spark.ml.regression.LinearRegressionModel",
    "forest": "org.apache.spark.ml.regression.RandomForestRegressionModel",
    "deep_forest": "org.apache.spark.ml.regression.RandomForestRegressionModel",
    "boosted": "org.apache.spark.ml.regression.GBTRegressionModel",
}

# Training presets: the hyperparameters each model family is fitted with.
PRESETS: dict[str, dict] = {
    "ridge": {"regParam": 0.3, "maxIter": 10, "elasticNetParam": 0.0,
              "standardization": True, "fitIntercept": True},
    "forest": {"numTrees": 20, "maxDepth": 5, "maxBins": 32,
               "featureSubsetStrategy": "auto", "impurity": "variance"},
    "boosted": {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1,
                "lossType": "squared"},
    "deep_forest": {"numTrees": 50, "maxDepth": 10, "maxBins": 32,
                    "featureSubsetStrategy": "auto", "impurity": "variance"},
}

DEFAULT_SEED = 42
