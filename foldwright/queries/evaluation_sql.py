"""DuckDB reference SQL for the ``evaluation`` queries."""

from foldwright.queries.common_sql import present

PRICE_ERRORS = """(
    SELECT model, fold, prediction, written_at, prediction - price AS error
    FROM (SELECT DISTINCT * FROM price_oof WHERE NOT isnan(prediction))
    JOIN price_train USING (id))"""

VALID_GRADE_SCORES = """(
    SELECT DISTINCT * FROM grade_scores
    WHERE len(probabilities) = 4 AND len(list_filter(probabilities, lambda p: NOT isnan(p))) = 4)"""

_RAIN_PREDICTIONS = """(
    SELECT model, fold, probability, rainfall, (probability >= 0.5)::INT AS label
    FROM (SELECT DISTINCT * FROM rain_scores WHERE NOT isnan(probability))
    JOIN weather_train USING (id))"""


def _mean_log_loss(probability: str) -> str:
    return f"avg(-ln(least(greatest({probability}, pow(2, -52)), 1 - pow(2, -52)))) AS mean_loss"


def _auc(group_cols: str) -> str:
    """Return SQL for the rank-sum AUC, using the average rank for tied scores."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (rainfall = 1) AS positives,
        count(*) FILTER (rainfall = 0) AS negatives,
        (sum(middle_rank * rainfall) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS middle_rank
        FROM {_RAIN_PREDICTIONS})
    GROUP BY {group_cols}"""


REGRESSION_METRICS = f"""
SELECT model, count(*) AS row_count, avg(error * error) AS mse, sqrt(mse) AS rmse,
    avg(abs(error)) AS mae, avg(prediction) AS mean_prediction
FROM {PRICE_ERRORS} GROUP BY model
"""

FOLD_RMSE = f"""
SELECT *, avg(rmse) OVER (PARTITION BY model) AS mean_rmse
FROM (
    SELECT model, fold, count(*) AS row_count, sqrt(avg(error * error)) AS rmse
    FROM {PRICE_ERRORS} GROUP BY ALL)
"""

ROC_AUC = _auc("model")

FOLD_AUC = f"""
SELECT model, fold, positives + negatives AS row_count, auc,
    avg(auc) OVER (PARTITION BY model) AS mean_auc
FROM ({_auc("model, fold")})
"""

BINARY_SCORES = f"""
SELECT model, count(*) AS row_count, {_mean_log_loss("if(rainfall = 1, probability, 1 - probability)")},
    avg((label = rainfall)::INT) AS accuracy
FROM {_RAIN_PREDICTIONS} GROUP BY model
"""

MULTICLASS_SCORES = f"""
SELECT fold, count(*) AS row_count, {_mean_log_loss("probabilities[grade + 1]")},
    avg((list_position(probabilities, list_max(probabilities)) = grade + 1)::INT) AS accuracy
FROM {VALID_GRADE_SCORES} JOIN price_train USING (id) GROUP BY fold
"""

CONFUSION_COUNTS = f"""
SELECT model, actual, count(*) FILTER (rainfall = actual AND label = 0) AS predicted_0,
    count(*) FILTER (rainfall = actual AND label = 1) AS predicted_1
FROM {_RAIN_PREDICTIONS}, (VALUES (0), (1)) classes(actual) GROUP BY ALL
"""

CLASS_REPORT = f"""
WITH shares AS (
    SELECT model, class, count(*) FILTER (rainfall = class) AS support,
        coalesce(avg((rainfall = class)::INT) FILTER (label = class), 0) AS p,
        coalesce(avg((label = class)::INT) FILTER (rainfall = class), 0) AS r
    FROM {_RAIN_PREDICTIONS}, (VALUES (0), (1)) classes(class) GROUP BY ALL
), classes AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1 FROM shares)
SELECT model, class::TEXT AS entry, p AS class_precision, r AS class_recall, f1, support
    FROM classes
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model
UNION ALL SELECT model, 'accuracy', NULL, NULL, avg((label = rainfall)::INT), count(*)
    FROM {_RAIN_PREDICTIONS} GROUP BY model
"""

LABELS = f"""
SELECT model, id, (p >= 0.5)::INT AS threshold_label, (p > 0.5)::INT AS rounded_label
FROM (SELECT DISTINCT model, id, {present("probability")} AS p FROM rain_scores)
"""

BEST_TRIALS = """
SELECT study, objective, count(*) OVER (PARTITION BY study, objective) AS usable_trials,
    trial AS best_trial, list_avg(fold_scores) AS best_score,
    params.learning_rate, params.max_depth, params.trees
FROM (SELECT DISTINCT * FROM tuning_trials)
WHERE status = 'complete' AND objective IN ('regression', 'binary', 'multiclass')
    AND len(fold_scores) > 0
    AND len(list_filter(fold_scores, lambda s: NOT isnan(s))) = len(fold_scores)
QUALIFY row_number() OVER (PARTITION BY study, objective
    ORDER BY if(objective = 'regression', best_score, -best_score), trial) = 1
"""
