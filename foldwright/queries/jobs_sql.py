"""DuckDB SQL equivalents of the ``jobs`` queries that need no training or random sampling."""

from foldwright.queries.catalog import NUMERIC_FEATURES, TEXT_FEATURES
from foldwright.queries.common_sql import LISTINGS, each, present
from foldwright.queries.preparation_sql import FILLED_BY_TYPE, digits, preprocess_sql


def _standardize(value: str, partition_clause: str = "") -> str:
    over_train_rows = (
        f"(if(dataset = 'train', {value}, NULL)) OVER ({partition_clause})"
    )
    return f"({value} - avg{over_train_rows}) / coalesce(nullif(stddev_pop{over_train_rows}, 0), 1)"


_FEATURE_DIGITS_TEMPLATE = (
    "list(scaled ORDER BY place) FILTER (feature = '$') AS $_code"
)

FILLED_ENCODED_SCALED = f"""
WITH filled AS ({FILLED_BY_TYPE}),
texts AS (
    UNPIVOT (SELECT dataset, id, {each("$", TEXT_FEATURES)} FROM filled)
    ON {each("$", TEXT_FEATURES)} INTO NAME feature VALUE level),
codes AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY min(id)) AS code
    FROM texts WHERE dataset = 'train' GROUP BY feature, level),
coded AS (
    SELECT dataset, id, feature, {digits("code", "levels", 2)} AS bits
    FROM texts LEFT JOIN codes USING (feature, level)
    JOIN (SELECT feature, count(*) AS levels FROM codes GROUP BY feature) USING (feature)),
scaled AS (
    SELECT *, {_standardize("digit", "PARTITION BY feature, place")} AS scaled
    FROM (SELECT *, unnest(bits) AS digit, generate_subscripts(bits, 1) AS place FROM coded)),
gathered AS (SELECT dataset, id, {each(_FEATURE_DIGITS_TEMPLATE, TEXT_FEATURES)} FROM scaled GROUP BY ALL)
SELECT dataset, id, {each("coalesce($_code, []) AS $_code", TEXT_FEATURES)},
    {each(_standardize("$") + " AS $", NUMERIC_FEATURES)}, price
FROM filled LEFT JOIN gathered USING (dataset, id)
JOIN (SELECT dataset, id, price FROM {LISTINGS}) USING (dataset, id)
"""

PREPARED_SECOND_SOURCE = preprocess_sql(
    "price_train",
    f"""(
    SELECT row_number() OVER (ORDER BY line_no) AS id, line_no, price,
        {each("coalesce($, '-99') AS $", TEXT_FEATURES)},
        {each(f"coalesce({present('$')}, -99) AS $", NUMERIC_FEATURES)}
    FROM price_underlying WHERE NOT isnan(price))""",
    "id, line_no, price",
)
