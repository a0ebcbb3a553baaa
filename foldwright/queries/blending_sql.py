"""DuckDB reference SQL for the ``blending`` queries."""

from foldwright.queries.common_sql import each, present
from foldwright.queries.evaluation_sql import VALID_GRADE_SCORES

STANDARD_BLEND = "0.5 * pred_0 + 0.3 * pred_1 + 0.2 * pred_2"


def _distinct_predictions(table: str) -> str:
    return f"(SELECT DISTINCT id, model, fold, {present('prediction')} AS prediction FROM {table})"


def model_means(table: str) -> str:
    """Return SQL for each of the three models' mean prediction per id."""
    return f"""(
    SELECT id, count(prediction)::INT AS prediction_count,
        avg(prediction) FILTER (model = 'alder') AS pred_0,
        avg(prediction) FILTER (model = 'birch') AS pred_1,
        avg(prediction) FILTER (model = 'cedar') AS pred_2
    FROM {_distinct_predictions(table)} WHERE model IN ('alder', 'birch', 'cedar') GROUP BY id)"""


def _submission_number(prefix: str) -> str:
    return rf"TRY_CAST(regexp_extract(file_name, '^{prefix}([0-9]{{1,18}})\.csv\z', 1) AS BIGINT)"


ALIGNED_PREDICTIONS = f"""
SELECT id, price, pred_0, pred_1, pred_2, coalesce(prediction_count = 3, false) AS is_complete
FROM price_train LEFT JOIN {model_means("price_oof")} USING (id)
"""

FOLD_MEANS = f"""
SELECT model, id, count(prediction)::INT AS fold_count, avg(prediction) AS prediction
FROM {_distinct_predictions("price_fold_preds")} GROUP BY ALL
"""

FOLD_MEAN_PROBABILITIES = f"""
SELECT *, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_grade
FROM (
    SELECT id, count(*)::INT AS fold_count,
        [{each("avg(probabilities[$])", range(1, 5))}] AS probabilities
    FROM {VALID_GRADE_SCORES} GROUP BY id)
"""

STORED_PREDICTIONS = f"""
SELECT 'oof' AS kind, model, id, prediction FROM {_distinct_predictions("price_oof")}
UNION ALL SELECT 'test', model, id, prediction FROM ({FOLD_MEANS})
"""

STANDARDIZED_PREDICTIONS = f"""
SELECT if(kind = 'oof', 'train', 'test') AS dataset, model, id,
    (prediction - avg(prediction) OVER own)
        / coalesce(nullif(stddev_pop(prediction) OVER own, 0), 1) AS scaled_own,
    (prediction - avg(of_train) OVER whole)
        / coalesce(nullif(stddev_pop(of_train) OVER whole, 0), 1) AS scaled_by_train
FROM (SELECT *, if(kind = 'oof', prediction, NULL) AS of_train FROM ({STORED_PREDICTIONS}))
WHERE prediction IS NOT NULL
WINDOW own AS (PARTITION BY model, kind), whole AS (PARTITION BY model)
"""

BLEND_FOLD_QUALITY = f"""
SELECT *, avg(rmse) OVER () AS mean_rmse
FROM (
    SELECT fold, count(*) AS row_count, avg({STANDARD_BLEND}) AS mean_blend,
        sqrt(avg(pow({STANDARD_BLEND} - price, 2))) AS rmse
    FROM ({ALIGNED_PREDICTIONS}) JOIN {_distinct_predictions("price_oof")} USING (id)
    WHERE is_complete AND model = 'alder' GROUP BY fold)
"""

SUBMISSION_NUMBERS = f"""
SELECT folder, last_number, if(list_contains(names, 'submission' || last_number || '.csv'),
        'submission' || last_number || '.csv', NULL) AS last_file,
    coalesce(last_number, 0) + 1 AS next_number, next_ensemble_number
FROM (
    SELECT folder, list(file_name) AS names, max({_submission_number("submission")}) AS last_number,
        coalesce(max({_submission_number("ensemble_submission")}), 0) + 1 AS next_ensemble_number
    FROM output_files GROUP BY folder)
"""

NUMBERED_SUBMISSION = f"""
SELECT id, {STANDARD_BLEND} AS price,
    (SELECT 'submission' || coalesce(max({_submission_number("submission")}), 0) + 1 || '.csv'
        FROM output_files WHERE folder = 'main/submissions') AS file_name
FROM price_test LEFT JOIN {model_means("price_fold_preds")} USING (id)
"""
