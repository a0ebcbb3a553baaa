"""Data profiling: table shape, value ranges, cardinalities and row previews."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from foldwright.functions.sql import double, join_identifiers, quoted
from foldwright.operators.missing import nan_to_null_sql
from foldwright.operators.summaries import per_column

# A theta sketch of 2^15 entries is exact up to that many values, with about 0.6% error beyond.
SKETCH_SIZE_LOG2 = 15


def column_profile(
    df: DataFrame, ids: Collection[str] = (), targets: Collection[str] = ()
) -> DataFrame:
    """Return each column's role, non-missing count, min, max and mean, plus the table shape."""

    def infer_role(field: StructField) -> str:
        if field.name in ids:
            return "id"
        if field.name in targets:
            return "target"
        return "categorical" if isinstance(field.dataType, StringType) else "numeric"

    def build_metrics(field: StructField) -> dict[str, str]:
        value_expr = nan_to_null_sql(field)
        has_range = field.name not in ids and isinstance(field.dataType, NumericType)
        numeric_aggs = {"min_value": "min", "max_value": "max", "mean_value": "avg"}
        return {
            "column_role": f"'{infer_role(field)}'",
            "row_count": "count(*)",
            "column_count": str(len(df.columns)),
            "present_count": f"count({value_expr})",
            **{
                name: (
                    f"{function}(CAST({value_expr} AS DOUBLE))"
                    if has_range
                    else double(None)
                )
                for name, function in numeric_aggs.items()
            },
        }

    return per_column(df, build_metrics)


def approx_level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count and the number of bits needed to binary-encode it.

    Only sketches are shuffled. The estimate depends only on the set of values.
    """

    def build_metrics(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        # Hash the values first: the sketch skips empty strings, which count as a level here.
        hash_expr = f"if({name} IS NULL, NULL, xxhash64({name}))"
        sketch_expr = f"theta_sketch_agg({hash_expr}, {SKETCH_SIZE_LOG2})"
        return {"level_count": f"theta_sketch_estimate({sketch_expr})"}

    counts_df = per_column(df.select(*map(quoted, columns)), build_metrics)
    return counts_df.selectExpr(
        "*", "if(level_count = 0, 0, length(bin(level_count))) AS digit_count"
    )


def first_rows(df: DataFrame, order_by: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with a 0-based ``row_no``."""
    sort_key = quoted(order_by)
    rows_expr = f"sort_array(collect_list(struct({sort_key} AS key, struct({join_identifiers(df.columns)}) AS row)))"
    return (
        df.orderBy(sort_key)
        .limit(count)
        .agg(F.expr(f"{rows_expr} AS head"))
        .selectExpr("posexplode(head.row) AS (row_no, row)")
        .select("row_no", "row.*")
    )


def table_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)
