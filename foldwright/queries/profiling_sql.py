"""DuckDB SQL equivalents of the ``profiling`` queries."""

from collections.abc import Callable

from foldwright.queries.catalog import SCHEMAS
from foldwright.queries.common_sql import each, percent, present

_LISTING_TABLES = ("price_train", "price_test", "price_underlying")
_ROLES = {"id": "id", "line_no": "id", "price": "target", "grade": "target"}


def _per_column(build_aggregates: Callable[[str, str], str], *tables: str) -> str:
    """Build SQL that returns one row of aggregates for each column in ``tables``.

    ``build_aggregates`` takes a column's name and type and returns SQL over its values, ``v``.
    """
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {build_aggregates(name, data_type)}
        FROM (SELECT {present(name) if data_type == "double" else name} AS v FROM {table})"""
        for table in tables
        for name, data_type in map(str.split, SCHEMAS[table].split(", "))
    )


def _profile_aggregates(name: str, data_type: str) -> str:
    role = _ROLES.get(name, "categorical" if data_type == "string" else "numeric")
    numeric_expr = "v::DOUBLE" if role in ("numeric", "target") else "NULL::DOUBLE"
    return f"""'{role}' AS column_role, count(*) AS row_count, count(v) AS present_count,
        min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value"""


def _downcast_types_sql(unsigned: bool, *tables: str) -> str:
    def build_aggregates(_: str, data_type: str) -> str:
        if data_type == "string":
            return "'category' AS narrow_type, count(*) * NULL AS bytes_before"
        if data_type == "double":
            type_expr = "if(max(abs(v)) < 3.4028234663852886e38, 'float32', 'float64')"
        else:
            type_expr = f"""CASE WHEN count(v) = 0 THEN if('{data_type}' = 'int', 'int32', 'int64')
                WHEN {unsigned} AND min(v) >= 0 THEN CASE WHEN max(v) < 255 THEN 'uint8'
                    WHEN max(v) < 65535 THEN 'uint16'
                    WHEN max(v) < 4294967295 THEN 'uint32' ELSE 'uint64' END
                WHEN min(v) > -128 AND max(v) < 127 THEN 'int8'
                WHEN min(v) > -32768 AND max(v) < 32767 THEN 'int16'
                WHEN min(v) > -2147483648 AND max(v) < 2147483647 THEN 'int32' ELSE 'int64' END"""
        byte_width = 4 if data_type == "int" else 8
        return f"{type_expr} AS narrow_type, count(*) * {byte_width} AS bytes_before"

    column_stats_sql = _per_column(
        lambda *column: f"{build_aggregates(*column)}, count(*) AS n", *tables
    )
    return f"""SELECT * EXCLUDE (n),
        n * TRY_CAST(regexp_extract(narrow_type, '[0-9]+') AS INT) // 8 AS bytes_after
        FROM ({column_stats_sql})"""


def missing_counts(*tables: str) -> str:
    """Build SQL for each column's row count and its count and percentage of missing values."""
    count_exprs = "count(*) AS row_count, count(*) - count(v) AS missing_count"
    return f"""SELECT *, {percent("missing_count", "row_count")} AS missing_percent
        FROM ({_per_column(lambda *_: count_exprs, *tables)})"""


def _classification_task_sql(target: str, table: str) -> str:
    return f"""
    SELECT '{target}', if(count(*) = 2, 'binary', 'multiclass'),
        if(count(*) = 2, 'binary_logloss', 'multi_logloss'), nullif(count(*), 2)::INT,
        coalesce(list(label ORDER BY label), []), coalesce(list(n ORDER BY label), [])
    FROM (SELECT {target} AS label, count(*) AS n FROM {table} GROUP BY ALL)"""


COLUMN_PROFILE = f"""
SELECT *, (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM ({_per_column(_profile_aggregates, *_LISTING_TABLES)})
"""

MISSING_SUMMARY = f"""
SELECT * EXCLUDE (row_count) FROM ({missing_counts("weather_train", "weather_test")})
"""

FIRST_ROWS = f"""
SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS row_no,
    * EXCLUDE (price, grade) REPLACE ({each(present("$") + " AS $", ["weight_kg", "tax_rate"])})
FROM price_train ORDER BY id LIMIT 5
"""

TASK_TYPES = f"""
SELECT 'price' AS target, 'regression' AS objective, 'l2' AS metric, NULL::INT AS num_class,
    NULL::INT[] AS class_labels, NULL::BIGINT[] AS class_counts
UNION ALL {_classification_task_sql("grade", "price_train")}
UNION ALL {_classification_task_sql("rainfall", "weather_train")}
"""

UNSIGNED_TYPES = f"""
SELECT * FROM ({_downcast_types_sql(True, *_LISTING_TABLES)}) WHERE narrow_type != 'category'
"""

SIGNED_TYPES = f"""
SELECT *, coalesce(100 * sum(bytes_before - bytes_after) OVER whole
    / nullif(sum(bytes_before) OVER whole, 0), 0) AS table_saved_percent
FROM ({_downcast_types_sql(False, "weather_train", "price_train")})
WINDOW whole AS (PARTITION BY table_name)
"""
