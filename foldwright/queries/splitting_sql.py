"""DuckDB reference SQL for the only non-random ``splitting`` query."""

PURGED_TIME_SPLITS = """
WITH placed AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS place, count(*) OVER () AS n
    FROM weather_train
), bounded AS (
    SELECT *, n - (6 - split_no) * (n // 6) AS first_val
    FROM placed, (SELECT range::INT AS split_no FROM range(1, 6)) WHERE n >= 6
)
SELECT split_no, id, if(place < first_val, 'fit', 'val') AS split_role
FROM bounded WHERE place != first_val - 1 AND place < first_val + n // 6
"""
