"""Consecutive row numbering for data that already has a per-file or per-block counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import quoted
from foldwright.operators.lookup import Lookup
from foldwright.operators.ordering import (
    OrderSpec,
    with_row_number,
    with_exclusive_prefix_sum,
)
from foldwright.runtime import materialize_with_metrics


def renumber(
    df: DataFrame, output_col: str, order: OrderSpec, *, start: int = 0
) -> DataFrame:
    """Number rows like ``with_row_number`` when the last sort key is a counter, e.g. a line number.

    If the counter is contiguous, each file is offset by the row count of the preceding files, which
    avoids shuffling the rows. Otherwise this falls back to a sort. The remaining sort keys and the
    group keys identify the file and must not be null.
    """
    *file_keys, counter_col = order.keys
    file_cols = [*order.groups, *file_keys]
    counter_expr = quoted(counter_col)
    file_stats_df, metrics = materialize_with_metrics(
        df.groupBy(*map(quoted, file_cols)).agg(
            F.expr("count(*) AS _length"),
            F.expr(f"min({counter_expr}) AS _first"),
            F.expr(
                f"try_subtract(max({counter_expr}), min({counter_expr})) <=> count(*) - 1 AS _is_whole"
            ),
        ),
        files="count(*)",
        rows="coalesce(sum(_length), 0)",
        files_with_gaps="count_if(NOT _is_whole)",
    )
    if metrics["files_with_gaps"]:
        return with_row_number(
            df, output_col, order, start=start, row_count=metrics["rows"]
        )
    if file_keys:
        file_order = OrderSpec(file_keys, order.groups)
        offsets_df = with_exclusive_prefix_sum(
            file_stats_df, "_before", "_length", file_order, row_count=metrics["files"]
        )
    else:
        offsets_df = file_stats_df.withColumn("_before", F.lit(0))
    row_number_expr = (
        f"{counter_expr} - _first + _before + ({start}L) AS {quoted(output_col)}"
    )
    return (
        Lookup.measure(offsets_df.drop("_length", "_is_whole"), file_cols)
        .attach(df, spread_by=[counter_col])
        .selectExpr(*map(quoted, df.columns), row_number_expr)
    )


def get_max_id(df: DataFrame, id_column: str = "id") -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({quoted(id_column)}), 0)").first()[0]
