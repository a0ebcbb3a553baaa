"""Detect, count and drop missing values. Both null and NaN are treated as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from foldwright.functions.numeric import rounded_percent
from foldwright.functions.sql import quoted
from foldwright.operators.summaries import per_column


def nan_to_null_sql(field: StructField) -> str:
    """Build a SQL expression that replaces NaN with null, preserving the column's type."""
    name = quoted(field.name)
    can_be_nan = isinstance(field.dataType, FloatType | DoubleType)
    return f"if(isnan({name}), NULL, {name})" if can_be_nan else name


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.selectExpr(
        *[f"{nan_to_null_sql(f)} AS {quoted(f.name)}" for f in df.schema]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all columns)."""
    return df.na.drop(subset=[quoted(name) for name in columns or df.columns])


def missing_summary(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``missing_count`` and ``missing_percent`` per column.

    Uses a single aggregation, so it also works on streaming DataFrames.
    """
    counts_df = per_column(
        df,
        lambda field: {
            "row_count": "count(*)",
            "missing_count": f"count(*) - count({nan_to_null_sql(field)})",
        },
    )
    return counts_df.withColumn(
        "missing_percent", rounded_percent("missing_count", "row_count")
    )


def missing_summary_by_subset(
    df: DataFrame, subsets: Mapping[str, Column]
) -> DataFrame:
    """Compute ``missing_summary`` for each named subset in one pass.

    Subsets may overlap or be empty. The ``part`` output column holds the subset name.
    """
    flags = {f"_in_{i}": condition for i, condition in enumerate(subsets.values())}

    def build_counts_sql(flag: str) -> str:
        missing_sql = ", ".join(
            f"count_if({flag} AND {nan_to_null_sql(f)} IS NULL)" for f in df.schema
        )
        return f"struct(count_if({flag}) AS row_count, array({missing_sql}) AS gaps)"

    summaries = F.expr(f"array({', '.join(map(build_counts_sql, flags))})")
    missing_by_column = F.map_from_arrays(F.lit(df.columns), "value.gaps")
    return (
        df.withColumns(flags)
        .agg(F.map_from_arrays(F.lit(list(subsets)), summaries).alias("parts"))
        .selectExpr("explode(parts) AS (part, value)")
        .select("*", F.explode(missing_by_column).alias("column_name", "missing_count"))
        .select("part", "column_name", "value.row_count", "missing_count")
        .withColumn("missing_percent", rounded_percent("missing_count", "row_count"))
    )


def columns_with_missing_values(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``missing_count`` for columns that have missing values."""
    return (
        missing_summary(df)
        .where("missing_count > 0")
        .select("column_name", "missing_count")
    )


def count_missing_values(df: DataFrame) -> dict[str, int]:
    """Collect the nonzero missing value counts by column, for use in job reports."""
    return dict(columns_with_missing_values(df).collect())
