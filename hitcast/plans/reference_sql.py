"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent, plain-SQL statement of a query's result over
the same tables registered as views under their table names. The tests run
these in DuckDB and compare them with the Spark plans. Repetitive pieces (one
term per feature) are generated from the feature list.
"""

from __future__ import annotations

from hitcast.schema import FEATURES


def _finite(c: str) -> str:
    return f"({c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE)))"


SCORABLE = " AND ".join(_finite(c) for c in FEATURES)
USABLE = f"{SCORABLE} AND {_finite('y')}"
FEATURE_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "]"
PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)

# The linear model a load of 'models/ridge' returns: latest save that has coefficients.
CURRENT_RIDGE = """
current_ridge AS (
  SELECT r.model_id, r.intercept, r.coefficients
  FROM ridge_coefficients r JOIN model_catalog c USING (model_id)
  WHERE c.path = 'models/ridge'
  ORDER BY c.saved_at DESC, c.model_id DESC LIMIT 1)"""


def _dot(model: str) -> str:
    terms = " + ".join(f"{model}.coefficients[{i + 1}] * CAST({c} AS DOUBLE)" for i, c in enumerate(FEATURES))
    return f"(({terms}) + {model}.intercept)"


RIDGE_P = _dot("m")

PREDICTED_HITS = f"""
WITH {CURRENT_RIDGE}
SELECT s.mixid AS row_num, exp({RIDGE_P}) AS hits
FROM sessions_score s, current_ridge m
WHERE {SCORABLE}
"""

ACTUAL_VS_PREDICTED = f"""
WITH {CURRENT_RIDGE}
SELECT v.mixid, exp(v.y) AS actual, exp({RIDGE_P}) AS predicted
FROM sessions_validate v, current_ridge m
WHERE {USABLE}
"""

SQUARED_ERROR = f"""
WITH {CURRENT_RIDGE}
SELECT v.mixid, pow(exp(v.y) - exp({RIDGE_P}), 2) AS sq_err
FROM sessions_validate v, current_ridge m
WHERE {USABLE}
"""

RESIDUALS = f"""
WITH {CURRENT_RIDGE}
SELECT t.mixid, t.y - {RIDGE_P} AS residual
FROM sessions_train t, current_ridge m
WHERE {USABLE}
"""

RIDGE_SCORES = f"""
SELECT m.model_id, v.mixid, v.y, {RIDGE_P} AS prediction
FROM sessions_validate v, ridge_coefficients m
WHERE {SCORABLE}
"""

VALIDATION_METRICS = f"""
WITH {CURRENT_RIDGE},
scored AS (SELECT v.y, {RIDGE_P} AS p FROM sessions_validate v, current_ridge m WHERE {USABLE})
SELECT count(*) AS rows, avg(pow(exp(y) - exp(p), 2)) AS mse,
       sqrt(avg(pow(exp(y) - exp(p), 2))) AS rmse, sqrt(avg(pow(y - p, 2))) AS log_rmse
FROM scored
"""

CONSTANT_BASELINE = f"""
WITH m AS (SELECT avg(y) AS train_mean_y FROM sessions_train WHERE {USABLE})
SELECT m.train_mean_y, count(*) AS rows, sqrt(avg(pow(exp(v.y) - exp(m.train_mean_y), 2))) AS rmse
FROM sessions_validate v, m WHERE {USABLE} GROUP BY m.train_mean_y
"""

SEGMENT_ERRORS = f"""
WITH {CURRENT_RIDGE},
scored AS (SELECT v.*, exp(v.y) AS a, exp({RIDGE_P}) AS q FROM sessions_validate v, current_ridge m WHERE {USABLE}),
long AS (
  SELECT 'locale' AS dimension, CAST(locale AS INTEGER) AS value, a, q FROM scored
  UNION ALL SELECT 'agent_id', CAST(agent_id AS INTEGER), a, q FROM scored
  UNION ALL SELECT 'traffic_type', CAST(traffic_type AS INTEGER), a, q FROM scored
  UNION ALL SELECT 'entry_page', CAST(entry_page AS INTEGER), a, q FROM scored)
SELECT dimension, value, count(*) AS rows, avg(a) AS mean_actual, avg(q) AS mean_predicted,
       sqrt(avg(pow(a - q, 2))) AS rmse
FROM long GROUP BY dimension, value
"""

DAILY_PREDICTED_HITS = f"""
WITH {CURRENT_RIDGE}
SELECT CAST(timezone('UTC', s.session_start) AS DATE) AS day, count(*) AS sessions,
       sum(exp({RIDGE_P})) AS total_hits, avg(exp({RIDGE_P})) AS mean_hits
FROM sessions_score s, current_ridge m
WHERE {SCORABLE}
GROUP BY 1
"""

TOP_PREDICTED_KEYS = f"""
WITH {CURRENT_RIDGE},
best AS (SELECT s.mixid, max(exp({RIDGE_P})) AS hits
         FROM sessions_score s, current_ridge m WHERE {SCORABLE} AND s.mixid IS NOT NULL GROUP BY s.mixid)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, encode(mixid)) AS INTEGER) AS rank, mixid, hits
FROM best ORDER BY hits DESC, encode(mixid) LIMIT 100
"""

SCANNED_FEATURES = f"SELECT mixid, {', '.join(FEATURES)}, y FROM sessions_validate"

_NULL_COL = "CASE " + " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in FEATURES) + " END"
_BAD_COL = "CASE " + " ".join(f"WHEN NOT isfinite(CAST({c} AS DOUBLE)) THEN '{c}'" for c in FEATURES) + " END"
QUARANTINED_ROWS = f"""
SELECT mixid,
       CASE WHEN {_NULL_COL} IS NOT NULL THEN 'null_feature'
            WHEN {_BAD_COL} IS NOT NULL THEN 'nonfinite_feature' ELSE 'bad_label' END AS reason,
       CASE WHEN {_NULL_COL} IS NOT NULL THEN {_NULL_COL}
            WHEN {_BAD_COL} IS NOT NULL THEN {_BAD_COL} ELSE 'y' END AS "column"
FROM sessions_train
WHERE NOT ({USABLE})
"""

_TRAIN_COLUMNS = ("mixid",) + FEATURES + ("y", "session_start")
COLUMN_NULLS = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM sessions_train"
    for i, c in enumerate(_TRAIN_COLUMNS))

ASSEMBLED_SCORING = f"SELECT mixid, {FEATURE_ARRAY} AS features FROM sessions_score WHERE {PRESENT}"
LABELLED_VECTORS = f"SELECT y, {FEATURE_ARRAY} AS features FROM sessions_train WHERE {PRESENT}"
CONVERTED_VECTORS = (f"SELECT mixid, {FEATURE_ARRAY} AS features, true AS same "
                     f"FROM sessions_validate WHERE {PRESENT}")


def _summary(split: str, col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    ok = f"isfinite({x})"
    return (f"SELECT '{split}' AS split, '{col}' AS feature, count(*) AS rows, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT {ok}) AS nonfinite, "
            f"avg({x}) FILTER (WHERE {ok}) AS mean, stddev_pop({x}) FILTER (WHERE {ok}) AS stddev, "
            f"min({x}) FILTER (WHERE {ok}) AS min, max({x}) FILTER (WHERE {ok}) AS max "
            f"FROM sessions_{split}")


FEATURE_STATISTICS = " UNION ALL ".join(
    _summary(s, c) for s in ("train", "validate", "score")
    for c in FEATURES + (("y",) if s != "score" else ()))

FEATURE_SHIFTS = f"""
WITH s AS ({FEATURE_STATISTICS}),
t AS (SELECT feature, mean AS train_mean, stddev AS sd, nulls / rows AS null_rate_train FROM s WHERE split = 'train')
SELECT s.split, s.feature, t.train_mean, s.mean AS split_mean,
       CASE WHEN t.sd <> 0 THEN (s.mean - t.train_mean) / t.sd END AS shift,
       t.null_rate_train, s.nulls / s.rows AS null_rate_split
FROM s JOIN t USING (feature) WHERE s.split <> 'train' AND s.feature <> 'y'
"""

LABEL_CORRELATIONS = " UNION ALL ".join(
    f"SELECT {i} AS feature_index, '{c}' AS feature, covar_pop(CAST({c} AS DOUBLE), y) AS covariance, "
    f"CASE WHEN var_pop(CAST({c} AS DOUBLE)) > 0 THEN corr(CAST({c} AS DOUBLE), y) END AS correlation "
    f"FROM sessions_train WHERE {USABLE}"
    for i, c in enumerate(FEATURES))

HITS_HISTOGRAM = """
WITH h AS (SELECT CAST(round(exp(y)) AS BIGINT) AS hits FROM sessions_train WHERE y IS NOT NULL AND isfinite(y))
SELECT hits, count(*) AS sessions, count(*) / (SELECT count(*) FROM h) AS share FROM h GROUP BY hits
"""

KEY_REPEATS = """
WITH versions AS (SELECT mixid, count(*) AS n FROM sessions_score WHERE mixid IS NOT NULL GROUP BY ALL_COLUMNS)
SELECT mixid, sum(n) AS occurrences, count(*) AS versions, count(*) > 1 AS conflicting
FROM versions GROUP BY mixid HAVING sum(n) >= 2
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(("mixid",) + FEATURES + ("session_start", "received_at")))

CALENDAR_MISMATCHES = " UNION ALL ".join(
    f"SELECT '{s}' AS split, count(*) AS rows, "
    f"count(*) FILTER (WHERE day_of_week IS NOT NULL AND day_of_week <> isodow(timezone('UTC', session_start)) - 1) "
    f"AS weekday_mismatch, "
    f"count(*) FILTER (WHERE hour_of_day IS NOT NULL AND hour_of_day <> hour(timezone('UTC', session_start))) "
    f"AS hour_mismatch, count(*) FILTER (WHERE hour_of_day IS NULL) AS hour_null FROM sessions_{s}"
    for s in ("train", "validate", "score"))

LATENESS_BANDS = """
WITH l AS (SELECT CAST(timezone('UTC', session_start) AS DATE) AS day,
                  epoch_us(received_at) - epoch_us(session_start) AS lag FROM sessions_score)
SELECT day, CASE WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 21600000000 THEN '1h_to_6h'
                 WHEN lag < 86400000000 THEN '6h_to_24h' ELSE 'over_24h' END AS band,
       count(*) AS rows, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1, 2
"""

# Tree models: node depth from a recursive walk over parent -> child edges.
_NODES = """
raw_nodes AS (SELECT DISTINCT model_id, treeID, nodeData FROM model_nodes),
checked AS (
  SELECT r.*, r.nodeData.leftChild < 0 OR (
           EXISTS (SELECT 1 FROM raw_nodes c WHERE c.model_id = r.model_id AND c.treeID = r.treeID
                   AND c.nodeData.id = r.nodeData.leftChild)
           AND EXISTS (SELECT 1 FROM raw_nodes c WHERE c.model_id = r.model_id AND c.treeID = r.treeID
                       AND c.nodeData.id = r.nodeData.rightChild)) AS valid
  FROM raw_nodes r),
picked AS (SELECT model_id, treeID, nodeData FROM checked
           QUALIFY row_number() OVER (PARTITION BY model_id, treeID, nodeData.id
                                      ORDER BY valid DESC, nodeData DESC) = 1),
nodes AS (SELECT model_id, treeID, nodeData.id AS id, nodeData.leftChild AS l, nodeData.rightChild AS r,
                 nodeData.split.featureIndex AS f, nodeData.split.leftCategoriesOrThreshold AS thr,
                 nodeData.prediction AS prediction, nodeData.gain AS gain, nodeData.impurityStats[1] AS w
          FROM picked)"""

_DEPTHS = """
depths(model_id, treeID, id, depth) AS (
  SELECT model_id, treeID, id, 0 FROM nodes WHERE id = 0
  UNION ALL
  SELECT n.model_id, n.treeID, c.id, d.depth + 1
  FROM depths d JOIN nodes n ON n.model_id = d.model_id AND n.treeID = d.treeID AND n.id = d.id
  JOIN nodes c ON c.model_id = n.model_id AND c.treeID = n.treeID AND (c.id = n.l OR c.id = n.r)
  WHERE n.l >= 0)"""

FLAT_TREE_NODES = f"""
WITH RECURSIVE {_NODES}, {_DEPTHS},
trees AS (SELECT DISTINCT model_id, treeID, weight FROM model_trees)
SELECT n.model_id, n.treeID, n.id AS node_id, d.depth, n.l < 0 AS is_leaf,
       CASE WHEN n.l >= 0 THEN n.f END AS feature_index,
       CASE WHEN n.l >= 0 THEN c.feature_cols[n.f + 1] END AS feature,
       CASE WHEN n.l >= 0 THEN n.thr[1] END AS threshold, n.prediction,
       CASE WHEN n.l >= 0 THEN n.gain END AS gain, n.w AS node_weight, n.l AS left_child, n.r AS right_child,
       t.weight AS tree_weight
FROM nodes n LEFT JOIN depths d USING (model_id, treeID, id)
LEFT JOIN model_catalog c USING (model_id) LEFT JOIN trees t USING (model_id, treeID)
"""

TREE_SHAPES = f"""
WITH RECURSIVE {_NODES}, {_DEPTHS}
SELECT n.model_id, c.family, CAST(count(DISTINCT n.treeID) AS INTEGER) AS trees, count(*) AS total_nodes,
       count(*) FILTER (WHERE n.l < 0) AS leaves, CAST(max(d.depth) AS INTEGER) AS max_depth,
       count(*) FILTER (WHERE n.l < 0) / count(DISTINCT n.treeID) AS mean_leaves_per_tree
FROM nodes n JOIN depths d USING (model_id, treeID, id) LEFT JOIN model_catalog c USING (model_id)
GROUP BY n.model_id, c.family
"""

LEVEL_PROFILE = f"""
WITH RECURSIVE {_NODES}, {_DEPTHS}
SELECT n.model_id, CAST(d.depth AS INTEGER) AS depth, count(*) AS nodes, count(*) FILTER (WHERE n.l >= 0) AS splits,
       count(*) FILTER (WHERE n.l < 0) AS leaves, coalesce(sum(n.w) FILTER (WHERE n.l < 0), 0) AS training_weight
FROM nodes n JOIN depths d USING (model_id, treeID, id)
GROUP BY 1, 2
"""

SPLIT_USAGE = f"""
WITH {_NODES}
SELECT n.model_id, n.f AS feature_index, c.feature_cols[n.f + 1] AS feature, count(*) AS splits,
       count(DISTINCT n.thr[1]) AS distinct_thresholds, min(n.thr[1]) AS min_threshold,
       max(n.thr[1]) AS max_threshold, sum(n.gain * n.w) AS total_gain
FROM nodes n LEFT JOIN model_catalog c USING (model_id)
WHERE n.l >= 0 GROUP BY 1, 2, 3
"""


def _importance(families: str, per_tree: bool) -> str:
    tree_norm = ("CASE WHEN sum(g) OVER (PARTITION BY model_id, treeID) <> 0 "
                 "THEN g / sum(g) OVER (PARTITION BY model_id, treeID) ELSE g END") if per_tree else "g"
    return f"""
WITH {_NODES},
models AS (SELECT c.model_id, c.feature_cols FROM model_catalog c
           WHERE c.family IN ({families}) AND c.model_id IN (SELECT model_id FROM nodes)),
per_tree AS (SELECT model_id, treeID, f AS feature_index, sum(gain * w) AS g
             FROM nodes WHERE l >= 0 AND model_id IN (SELECT model_id FROM models) GROUP BY 1, 2, 3),
normed AS (SELECT model_id, feature_index, {tree_norm} AS g FROM per_tree),
per_feature AS (SELECT model_id, feature_index, sum(g) AS g FROM normed GROUP BY 1, 2),
shares AS (SELECT model_id, feature_index, g / sum(g) OVER (PARTITION BY model_id) AS importance FROM per_feature),
grid AS (SELECT model_id, CAST(generate_subscripts(feature_cols, 1) - 1 AS INTEGER) AS feature_index,
                unnest(feature_cols) AS feature FROM models)
SELECT g.model_id, g.feature_index, g.feature, coalesce(s.importance, 0.0) AS importance
FROM grid g LEFT JOIN shares s USING (model_id, feature_index)
"""


FOREST_FEATURE_SHARES = _importance("'forest', 'deep_forest'", per_tree=True)
BOOSTED_FEATURE_SHARES = _importance("'boosted'", per_tree=False)

SAVED_PATHS = """
WITH sizes AS (
  SELECT model_id, CAST(count(DISTINCT treeID) AS INTEGER) AS trees, count(*) AS nodes
  FROM (SELECT DISTINCT model_id, treeID, nodeData.id AS id FROM model_nodes) GROUP BY model_id
  UNION ALL SELECT DISTINCT model_id, 0, 0 FROM ridge_coefficients),
cat AS (SELECT c.*, s.trees, s.nodes, s.model_id IS NOT NULL AS has_data
        FROM model_catalog c LEFT JOIN sizes s USING (model_id)),
cur AS (SELECT path, model_id AS current_model_id, family, trees, nodes, saved_at AS cur_at,
               row_number() OVER (PARTITION BY path ORDER BY saved_at DESC, model_id DESC) AS k
        FROM cat WHERE has_data)
SELECT p.path, cur.current_model_id, cur.family, cur.trees, cur.nodes,
       CAST(count(*) FILTER (WHERE NOT p.has_data AND (cur.cur_at IS NULL OR p.saved_at > cur.cur_at)) AS INTEGER)
         AS interrupted,
       CAST(count(*) FILTER (WHERE p.has_data AND p.saved_at < cur.cur_at) AS INTEGER) AS superseded
FROM cat p LEFT JOIN (SELECT * FROM cur WHERE k = 1) cur USING (path)
GROUP BY p.path, cur.current_model_id, cur.family, cur.trees, cur.nodes
"""

HOURLY_RESIDUALS = f"""
WITH {CURRENT_RIDGE},
r AS (SELECT hour(timezone('UTC', v.session_start)) AS hour, v.y - {RIDGE_P} AS residual
      FROM sessions_validate v, current_ridge m WHERE {USABLE})
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS rows, avg(residual) AS mean_residual,
       sqrt(avg(pow(residual, 2))) AS rmse
FROM r GROUP BY hour
"""


def _tree_scores(families: str, where: str = "") -> str:
    """Per usable-feature validation row and tree model: the walked log-scale prediction."""
    return f"""
WITH RECURSIVE {_NODES},
vrows AS (SELECT row_number() OVER () AS rid, mixid, y, {FEATURE_ARRAY} AS x
          FROM sessions_validate WHERE {SCORABLE} {where}),
models AS (SELECT model_id, family FROM model_catalog
           WHERE family IN ({families}) AND model_id IN (SELECT model_id FROM nodes)),
roots AS (SELECT DISTINCT model_id, treeID FROM nodes WHERE model_id IN (SELECT model_id FROM models)),
walk(rid, model_id, treeID, id) AS (
  SELECT v.rid, t.model_id, t.treeID, 0 FROM vrows v, roots t
  UNION ALL
  SELECT w.rid, w.model_id, w.treeID, CASE WHEN v.x[n.f + 1] <= n.thr[1] THEN n.l ELSE n.r END
  FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.treeID = w.treeID AND n.id = w.id
  JOIN vrows v ON v.rid = w.rid
  WHERE n.l >= 0),
leaf_values AS (SELECT w.rid, w.model_id, w.treeID, n.prediction AS value
                FROM walk w JOIN nodes n USING (model_id, treeID, id) WHERE n.l < 0),
weights AS (SELECT DISTINCT model_id, treeID, weight FROM model_trees),
tree_scores AS (
  SELECT l.rid, l.model_id,
         CASE WHEN m.family = 'boosted' THEN sum(t.weight * l.value) ELSE avg(l.value) END AS prediction
  FROM leaf_values l JOIN models m USING (model_id) LEFT JOIN weights t USING (model_id, treeID)
  GROUP BY l.rid, l.model_id, m.family)"""


FOREST_SCORES = _tree_scores("'forest'") + """
SELECT s.model_id, v.mixid, v.y, s.prediction FROM tree_scores s JOIN vrows v USING (rid)
"""
BOOSTED_SCORES = _tree_scores("'boosted'") + """
SELECT s.model_id, v.mixid, v.y, s.prediction FROM tree_scores s JOIN vrows v USING (rid)
"""
DEEP_FOREST_SCORES = _tree_scores("'deep_forest'") + """
SELECT s.model_id, v.mixid, v.y, s.prediction FROM tree_scores s JOIN vrows v USING (rid)
"""

_ALL_SCORES = _tree_scores("'forest', 'boosted', 'deep_forest'", "AND isfinite(y)") + f""",
ridge_models AS (SELECT r.* FROM ridge_coefficients r WHERE r.model_id IN (SELECT model_id FROM model_catalog)),
all_scores AS (
  SELECT s.model_id, v.y, s.prediction FROM tree_scores s JOIN vrows v USING (rid)
  UNION ALL
  SELECT m.model_id, v.y, {_dot("m")} AS prediction
  FROM sessions_validate v, ridge_models m WHERE {USABLE}),
metrics AS (
  SELECT a.model_id, c.family, c.path, c.saved_at, count(*) AS rows,
         avg(pow(exp(a.y) - exp(a.prediction), 2)) AS mse,
         sqrt(avg(pow(exp(a.y) - exp(a.prediction), 2))) AS rmse,
         sqrt(avg(pow(a.y - a.prediction, 2))) AS log_rmse
  FROM all_scores a JOIN model_catalog c USING (model_id)
  GROUP BY a.model_id, c.family, c.path, c.saved_at)"""

MODEL_COMPARISON = _ALL_SCORES + """
SELECT model_id, family, path, rows, mse, rmse, log_rmse FROM metrics
"""

LOG_SCALE_ERRORS = _ALL_SCORES + """
SELECT model_id, family, log_rmse FROM metrics
"""

BEST_MODEL = _ALL_SCORES + """,
ranked AS (SELECT *, rmse <= min(rmse) OVER () * (1 + 1e-12) AS tie,
                  row_number() OVER (ORDER BY rmse, model_id) AS pos FROM metrics)
SELECT model_id, family, rmse, (SELECT rmse FROM ranked WHERE pos = 2) AS runner_up_rmse
FROM ranked ORDER BY tie DESC, saved_at DESC, model_id DESC LIMIT 1
"""


def _validate_job(path: str) -> str:
    return _ALL_SCORES + f""",
current AS (SELECT model_id FROM metrics WHERE path = '{path}' ORDER BY saved_at DESC, model_id DESC LIMIT 1)
SELECT m.model_id, m.rows, (SELECT count(*) FROM sessions_validate WHERE NOT ({USABLE})) AS quarantined,
       m.mse, m.rmse
FROM metrics m JOIN current USING (model_id)
"""


RIDGE_VALIDATION = _validate_job("models/ridge")
FOREST_VALIDATION = _validate_job("models/forest")
BOOSTED_VALIDATION = _validate_job("models/boosted")
DEEP_FOREST_VALIDATION = _validate_job("models/deep_forest")

STREAMED_PREDICTIONS = f"""
WITH {CURRENT_RIDGE}
SELECT s.mixid AS row_num, exp({RIDGE_P}) AS hits, s.received_at
FROM sessions_score s, current_ridge m
WHERE {SCORABLE}
"""

HOURLY_STREAM_TOTALS = f"""
WITH {CURRENT_RIDGE},
h AS (SELECT date_trunc('hour', timezone('UTC', s.session_start)) AS hour,
             timezone('UTC', s.received_at) > date_trunc('hour', timezone('UTC', s.session_start)) + INTERVAL 3 HOUR
               AS late,
             {SCORABLE} AS usable, exp({RIDGE_P}) AS hits
      FROM sessions_score s, current_ridge m)
SELECT hour, count(*) FILTER (WHERE usable AND NOT late) AS sessions,
       coalesce(sum(hits) FILTER (WHERE usable AND NOT late), 0) AS total_hits,
       count(*) FILTER (WHERE late) AS late_dropped
FROM h GROUP BY hour
HAVING count(*) FILTER (WHERE late OR usable) > 0
"""

CURRENT_PREDICTIONS = f"""
WITH {CURRENT_RIDGE},
p AS (SELECT s.mixid AS row_num, exp({RIDGE_P}) AS hits, s.received_at, s.session_start
      FROM sessions_score s, current_ridge m WHERE {SCORABLE} AND s.mixid IS NOT NULL)
SELECT row_num, arg_max(hits, (received_at, session_start, hits)) AS hits, max(received_at) AS received_at,
       count(*) AS versions
FROM p GROUP BY row_num
"""


def _ridge_fit(penalties: str) -> str:
    """CTEs ``fits(lam, b, intercept)``: the ridge solution per penalty, by Gauss-Jordan.

    The system (C + (lam / sy) diag(C)) b = c is built from covar_pop over the
    usable training rows; a zero-variance feature gets a unit row and b = 0.
    The matrix is symmetric positive definite, so no pivoting is needed.
    """
    n = len(FEATURES)
    x = [f"CAST({c} AS DOUBLE)" for c in FEATURES]
    cov = "[" + ", ".join("[" + ", ".join(f"covar_pop({x[i]}, {x[j]})" for j in range(n)) + "]"
                          for i in range(n)) + "]"
    cxy = "[" + ", ".join(f"covar_pop({x[i]}, y)" for i in range(n)) + "]"
    mx = "[" + ", ".join(f"avg({x[i]})" for i in range(n)) + "]"
    return f"""
train_stats AS (
  SELECT {cov} AS cm, {cxy} AS cy, stddev_pop(y) AS sy, {mx} AS mx, avg(y) AS my
  FROM sessions_train WHERE {USABLE}),
penalties AS (SELECT CAST(unnest({penalties}) AS DOUBLE) AS lam),
augmented AS (
  SELECT lam, mx, my, list_transform(range(1, {n + 1}), lambda i:
           list_transform(range(1, {n + 2}), lambda j:
             CASE WHEN j = {n + 1} THEN (CASE WHEN cm[i][i] > 0 THEN cy[i] ELSE 0.0 END)
                  WHEN cm[i][i] = 0 THEN (CASE WHEN i = j THEN 1.0 ELSE 0.0 END)
                  WHEN i = j THEN cm[i][j] * (1 + lam / sy)
                  ELSE cm[i][j] END)) AS m
  FROM train_stats, penalties),
elimination(lam, k, m) AS (
  SELECT lam, 1, m FROM augmented
  UNION ALL
  SELECT lam, k + 1, list_transform(range(1, {n + 1}), lambda r:
           CASE WHEN r = k THEN list_transform(m[k], lambda v: v / m[k][k])
                ELSE list_transform(range(1, {n + 2}), lambda j: m[r][j] - m[r][k] * (m[k][j] / m[k][k])) END)
  FROM elimination WHERE k <= {n}),
solved AS (SELECT lam, list_transform(m, lambda row: row[{n + 1}]) AS b FROM elimination WHERE k = {n + 1}),
fits AS (
  SELECT s.lam, s.b, a.my - list_sum(list_transform(range(1, {n + 1}), lambda i: a.mx[i] * s.b[i])) AS intercept
  FROM solved s JOIN augmented a USING (lam))"""


def _fit_dot(fit: str) -> str:
    terms = " + ".join(f"{fit}.b[{i + 1}] * CAST({c} AS DOUBLE)" for i, c in enumerate(FEATURES))
    return f"(({terms}) + {fit}.intercept)"


FORECAST_HITS = f"""
WITH RECURSIVE {_ridge_fit("[0.3]")}
SELECT s.mixid AS row_num, exp({_fit_dot("f")}) AS hits
FROM sessions_score s, fits f
WHERE {SCORABLE}
"""

RIDGE_COEFFICIENTS = f"""
WITH RECURSIVE {_ridge_fit("[0.3]")}
SELECT -1 AS feature_index, '(intercept)' AS feature, intercept AS coefficient FROM fits
UNION ALL
SELECT CAST(i - 1 AS INTEGER), ({list(FEATURES)})[i], b[i] FROM fits, range(1, {len(FEATURES) + 1}) t(i)
"""

PENALTY_PATH = f"""
WITH RECURSIVE {_ridge_fit("[0.0, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0]")}
SELECT f.lam AS reg_param, f.intercept, sqrt(list_sum(list_transform(f.b, lambda v: v * v))) AS l2_norm,
       sqrt(avg(pow(exp(v.y) - exp({_fit_dot("f")}), 2))) AS rmse
FROM fits f, sessions_validate v
WHERE {USABLE}
GROUP BY f.lam, f.intercept, f.b
"""


LEAF_RULES = f"""
WITH RECURSIVE {_NODES},
forest AS (SELECT c.model_id, c.feature_cols FROM model_catalog c
           WHERE c.path = 'models/forest' AND c.model_id IN (SELECT model_id FROM nodes)
           ORDER BY c.saved_at DESC, c.model_id DESC LIMIT 1),
fn AS (SELECT n.* FROM nodes n JOIN forest USING (model_id)),
edges AS (
  SELECT p.treeID, p.id AS parent, e.child,
         (SELECT feature_cols FROM forest)[p.f + 1] || IF(e.side = 0, ' <= ', ' > ') || CAST(p.thr[1] AS VARCHAR)
           AS cond
  FROM fn p, (SELECT 0 AS side UNION ALL SELECT 1) s,
       LATERAL (SELECT s.side AS side, IF(s.side = 0, p.l, p.r) AS child) e
  WHERE p.l >= 0),
paths(treeID, id, rule) AS (
  SELECT treeID, id, CAST(NULL AS VARCHAR) FROM fn WHERE id = 0
  UNION ALL
  SELECT e.treeID, e.child, IF(w.rule IS NULL, e.cond, w.rule || ' AND ' || e.cond)
  FROM paths w JOIN edges e ON e.treeID = w.treeID AND e.parent = w.id)
SELECT n.treeID, n.id AS leaf_id, n.prediction, n.w AS training_weight, coalesce(p.rule, 'TRUE') AS rule
FROM fn n JOIN paths p USING (treeID, id) WHERE n.l < 0
"""


def _staged_sql(family: str, averaged: bool, k_name: str, with_log: bool) -> str:
    step = "sum(l.value) OVER w / count(*) OVER w" if averaged else "sum(t.weight * l.value) OVER w"
    log = ", sqrt(avg(pow(y - p, 2))) AS log_rmse" if with_log else ""
    return _tree_scores(f"'{family}'", "AND isfinite(y)") + f""",
latest AS (SELECT model_id FROM model_catalog WHERE family = '{family}' AND model_id IN (SELECT model_id FROM models)
           ORDER BY saved_at DESC, model_id DESC LIMIT 1),
staged AS (
  SELECT l.rid, CAST(row_number() OVER w AS INTEGER) AS k, {step} AS p
  FROM leaf_values l JOIN latest USING (model_id) LEFT JOIN weights t USING (model_id, treeID)
  WINDOW w AS (PARTITION BY l.rid ORDER BY l.treeID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT k AS {k_name}, sqrt(avg(pow(exp(y) - exp(p), 2))) AS rmse{log}
FROM staged JOIN vrows USING (rid) GROUP BY k
"""


BOOSTED_ROUNDS = _staged_sql("boosted", averaged=False, k_name="rounds", with_log=True)
FOREST_SIZES = _staged_sql("deep_forest", averaged=True, k_name="trees", with_log=False)

# Scored sessions with the latest finite label of their key.
LABELLED_SESSIONS = """
WITH labels AS (
  SELECT DISTINCT ON (mixid) mixid, y FROM score_labels WHERE mixid IS NOT NULL AND isfinite(y)
  ORDER BY mixid, labelled_at DESC NULLS LAST, y DESC)
SELECT s.* EXCLUDE (session_start, received_at), y, session_start
FROM (SELECT DISTINCT * FROM sessions_score) s JOIN labels USING (mixid)
"""

# Sessions of the event log with their features.
SESSION_FEATURES = """
WITH views AS (
  SELECT DISTINCT user_id, ts, event_id, TRY_CAST(props->>'$.k' AS INTEGER) AS page FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND TRY_CAST(props->>'$.k' AS INTEGER) IS NOT NULL),
stepped AS (
  SELECT *, lag(ts) OVER w AS before, lag(page) OVER w AS page_before FROM views
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, page)),
numbered AS (
  SELECT *, coalesce(ts - before > INTERVAL 12 HOUR, true) AS starts,
    sum(CASE WHEN ts - before <= INTERVAL 12 HOUR THEN 0 ELSE 1 END) OVER (
      PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, page ROWS UNBOUNDED PRECEDING) AS session
  FROM stepped),
pages AS (SELECT page, ln(count(*) / (SELECT count(*) FROM views)) AS weight FROM views GROUP BY page),
follows AS (SELECT page_before, page, count(*) AS total FROM numbered WHERE NOT starts GROUP BY ALL),
sessions AS (
  SELECT user_id, min(ts) AS start, max(n.page) FILTER (starts) AS entry_page, count(*) AS views,
    floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000)::BIGINT AS seconds,
    sum(weight) AS likelihood, coalesce(sum(total) FILTER (NOT starts), 0)::BIGINT AS cocounts
  FROM numbered n JOIN pages USING (page)
  LEFT JOIN follows f ON f.page_before = n.page_before AND f.page = n.page
  GROUP BY user_id, session),
entries AS (SELECT entry_page, ln(count(*) / (SELECT count(*) FROM sessions)) AS weight FROM sessions GROUP BY entry_page)
SELECT user_id || '-' || epoch_us(start) AS mixid, (user_id % 12)::INTEGER AS locale, (isodow(start) - 1)::INTEGER AS day_of_week,
  hour(start)::INTEGER AS hour_of_day, (user_id % 40)::INTEGER AS agent_id, entry_page, (user_id % 8)::INTEGER AS traffic_type,
  seconds AS session_duration, views AS countLength, likelihood AS logLikelihood, seconds / views AS durPerPage,
  likelihood + weight AS logPosterior, (isodow(start) > 5)::INTEGER AS weekend, (hour(start) < 12)::INTEGER AS am,
  (hour(start) BETWEEN 9 AND 17)::INTEGER AS peakHours, (hour(start) >= 18)::INTEGER AS evening, (hour(start) < 6)::INTEGER AS sleepHours,
  seconds * cocounts AS durCo, cocounts, cocounts / views AS avgCocounts, start AS session_start, user_id
FROM sessions JOIN entries USING (entry_page)
"""

# Query name -> reference SQL, for the queries SQL can state exactly.
BY_QUERY: dict[str, str] = {
    "predict_hits": PREDICTED_HITS,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED,
    "squared_error": SQUARED_ERROR,
    "residuals": RESIDUALS,
    "score_ridge": RIDGE_SCORES,
    "validation_metrics": VALIDATION_METRICS,
    "constant_baseline": CONSTANT_BASELINE,
    "error_by_segment": SEGMENT_ERRORS,
    "predictions_by_day": DAILY_PREDICTED_HITS,
    "top_predicted_sessions": TOP_PREDICTED_KEYS,
    "scan_features": SCANNED_FEATURES,
    "quarantine_rows": QUARANTINED_ROWS,
    "null_counts": COLUMN_NULLS,
    "assemble_features": ASSEMBLED_SCORING,
    "scoring_set": ASSEMBLED_SCORING,
    "labelled_set": LABELLED_VECTORS,
    "convert_vectors": CONVERTED_VECTORS,
    "feature_summary": FEATURE_STATISTICS,
    "feature_drift": FEATURE_SHIFTS,
    "feature_label_correlation": LABEL_CORRELATIONS,
    "label_distribution": HITS_HISTOGRAM,
    "duplicate_keys": KEY_REPEATS,
    "time_feature_consistency": CALENDAR_MISMATCHES,
    "late_arrivals": LATENESS_BANDS,
    "residuals_by_hour": HOURLY_RESIDUALS,
    "score_forest": FOREST_SCORES,
    "score_boosted": BOOSTED_SCORES,
    "score_deep_forest": DEEP_FOREST_SCORES,
    "compare_models": MODEL_COMPARISON,
    "log_rmse": LOG_SCALE_ERRORS,
    "champion_model": BEST_MODEL,
    "validate_ridge_job": RIDGE_VALIDATION,
    "validate_forest_job": FOREST_VALIDATION,
    "validate_boosted_job": BOOSTED_VALIDATION,
    "validate_deep_forest_job": DEEP_FOREST_VALIDATION,
    "streaming_predict": STREAMED_PREDICTIONS,
    "streaming_hourly_hits": HOURLY_STREAM_TOTALS,
    "upsert_predictions": CURRENT_PREDICTIONS,
    "hits_forecast": FORECAST_HITS,
    "train_ridge_job": RIDGE_COEFFICIENTS,
    "ridge_regularization_path": PENALTY_PATH,
    "boosted_staged_rmse": BOOSTED_ROUNDS,
    "forest_size_curve": FOREST_SIZES,
    "build_features_job": SESSION_FEATURES,
    "training_feed_job": LABELLED_SESSIONS,
    "predict_job": PREDICTED_HITS,
    "write_predictions": PREDICTED_HITS,
}
