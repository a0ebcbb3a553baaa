"""DuckDB reference SQL for the final results of the ``streams`` queries."""

from foldwright.queries.blending_sql import STANDARD_BLEND, model_means
from foldwright.queries.evaluation_sql import PRICE_ERRORS
from foldwright.queries.profiling_sql import missing_counts
from foldwright.queries.weather_sql import (
    LAG_COLUMNS,
    ROLLING_MEAN_COLUMNS,
    readings_from_clause,
)

STATION_FEATURES = f"""
SELECT id, station, {ROLLING_MEAN_COLUMNS}, {LAG_COLUMNS} {readings_from_clause("weather_test", "PARTITION BY station")}
"""

MISSING_SUMMARY = f"""
SELECT * EXCLUDE (table_name) FROM ({missing_counts("weather_train")}) WHERE row_count > 0
"""

REGRESSION_METRICS = f"""
SELECT model, count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    max(written_at) AS last_written_at
FROM {PRICE_ERRORS} GROUP BY model
"""

BLENDED_PRICES = f"""
SELECT *, {STANDARD_BLEND} AS price
FROM {model_means("price_fold_preds")} WHERE prediction_count > 0
"""
