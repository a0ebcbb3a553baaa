"""Counts of categorical levels (distinct values), computed once for all imputers and encoders."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldwright.functions.sql import quoted
from foldwright.runtime import materialize


@dataclass(frozen=True)
class LevelSummary:
    """A column's non-null level statistics, null count and the sort key of its first null."""

    levels: int = 0
    text_bytes: int = 0
    most_frequent: str | None = None
    null_rows: int = 0
    first_null: Any = None


def count_levels(
    df: DataFrame, columns: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Count rows per ``feature`` (its index in ``columns``) and ``level``, including null.

    ``row_count`` is the level's frequency and ``first_seen`` is its minimum ``order_by`` value.
    All columns share one shuffle, and map-side aggregation prevents skew from frequent levels.
    """
    casts_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    return (
        df.selectExpr(
            f"{quoted(order_by) if order_by else 0} AS place",
            f"posexplode(CAST(array({casts_sql}) AS ARRAY<STRING>)) AS (feature, level)",
        )
        .groupBy("feature", "level")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(place) AS first_seen"))
    )


def summarize_levels(
    counts_df: DataFrame, columns: Sequence[str]
) -> dict[str, LevelSummary]:
    """Summarize ``count_levels`` output per column, breaking frequency ties by smallest string."""
    summary_df = counts_df.groupBy("feature").agg(
        F.expr("count(level)"),
        F.expr("coalesce(sum(octet_length(level)), 0)"),
        F.expr(
            "(min(struct(-row_count, level)) FILTER (WHERE level IS NOT NULL)).level"
        ),
        F.expr("sum(if(level IS NULL, row_count, 0))"),
        F.expr("min(first_seen) FILTER (WHERE level IS NULL)"),
    )
    summaries = {
        feature: LevelSummary(*stats) for feature, *stats in summary_df.collect()
    }
    return {
        name: summaries.get(feature, LevelSummary())
        for feature, name in enumerate(columns)
    }


def frequent_levels(
    df: DataFrame, columns: Sequence[str], limit: int, min_rows: int = 1
) -> dict[str, list[str]]:
    """Return each column's top ``limit`` levels in descending order of frequency.

    Nulls and levels with fewer than ``min_rows`` rows are excluded.
    """
    rank_sql = "row_number() OVER (PARTITION BY feature{} ORDER BY row_count DESC, level) AS rank"
    # Take the top levels per hash bucket first, so no single task ranks all of a column's levels.
    top_levels_df = (
        count_levels(df, columns)
        .where(f"level IS NOT NULL AND row_count >= {min_rows}")
        .selectExpr(
            "feature",
            "level",
            "row_count",
            rank_sql.format(", shiftright(hash(level), 22)"),
        )
        .where(f"rank <= {limit}")
        .selectExpr("feature", rank_sql.format(""), "level")
        .where(f"rank <= {limit}")
    )
    levels: dict[str, list[str]] = {name: [] for name in columns}
    for feature, _, level in sorted(top_levels_df.collect()):
        levels[columns[feature]].append(level)
    return levels


@dataclass(frozen=True)
class Levels:
    """Materialized ``count_levels`` output and its per-column summaries, in feature order."""

    counts: DataFrame
    summaries: Mapping[str, LevelSummary]
    order_by: str

    @classmethod
    def count(cls, df: DataFrame, columns: Sequence[str], order_by: str) -> Self:
        counts_df = materialize(count_levels(df, columns, order_by))
        return cls(counts_df, summarize_levels(counts_df, columns), order_by)

    def filled_with_most_frequent(self) -> Self:
        """Return the counts as they would be after imputing nulls with the most frequent level."""

        def get_feature_stat(attribute: str, type_col: str) -> Column:
            values = [
                getattr(summary, attribute) for summary in self.summaries.values()
            ]
            array_type = ArrayType(self.counts.schema[type_col].dataType)
            return F.get(F.lit(values).cast(array_type), "feature")

        is_mode = F.col("level") == get_feature_stat("most_frequent", "level")
        imputed_count = F.when(
            is_mode, get_feature_stat("null_rows", "row_count")
        ).otherwise(0)
        first_imputed = F.when(is_mode, get_feature_stat("first_null", "first_seen"))
        counts_df = (
            self.counts.where("level IS NOT NULL")
            .withColumn("row_count", F.col("row_count") + imputed_count)
            .withColumn("first_seen", F.least("first_seen", first_imputed))
        )
        summaries = {
            name: replace(summary, null_rows=0, first_null=None)
            for name, summary in self.summaries.items()
        }
        return replace(self, counts=counts_df, summaries=summaries)
