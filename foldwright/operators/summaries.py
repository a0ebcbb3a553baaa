"""Per-column summary statistics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def per_column(
    df: DataFrame, build_aggs: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Evaluate named SQL aggregates in a single pass, returning one row per ``column_name``."""
    structs = ", ".join(
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in build_aggs(field).items())
        + ")"
        for field in df.schema
    )
    entries = F.map_from_arrays(F.lit(df.columns), F.expr(f"array({structs})"))
    return (
        df.agg(entries.alias("entries"))
        .selectExpr("explode(entries) AS (column_name, measures)")
        .select("column_name", "measures.*")
    )
