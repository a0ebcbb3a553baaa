"""Mergeable count, mean and variance statistics for numeric columns, computed in a single pass."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import present_double, quoted

# Moments are grouped by fold or dataset, never by feature value.
MAX_GROUPS = 1_000


@dataclass(frozen=True)
class Moments:
    """Column summary statistics. ``squares`` is the sum of squared deviations from the mean."""

    present: int = 0
    missing: int = 0
    mean: float = 0.0
    squares: float = 0.0

    @property
    def deviation(self) -> float:
        """The population standard deviation, with 0 replaced by 1 to avoid division by zero."""
        return (math.sqrt(self.squares / self.present) if self.present else 0.0) or 1.0

    def filled_with_mean(self) -> Self:
        """Return the moments after mean imputation."""
        return replace(self, present=self.present + self.missing, missing=0)

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        present = self.present + other.present
        missing = self.missing + other.missing
        if not (self.present and other.present):
            return replace(self if self.present else other, missing=missing)
        delta = other.mean - self.mean
        weight = other.present / present
        sum_squares = (
            self.squares + other.squares + delta * delta * self.present * weight
        )
        return Moments(present, missing, self.mean + delta * weight, sum_squares)


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass."""
    return _compute_moments(df, columns, "true")[True]


def moments_by(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[Any, dict[str, Moments]]:
    """Compute column moments in a single pass, grouped by a low-cardinality column."""
    return dict(_compute_moments(df, columns, quoted(group_col)))


def exact_mean(expr: str) -> str:
    """Build SQL for the mean that avoids rounding error when all values are equal."""
    return f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))"


def _compute_moments(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[Any, dict[str, Moments]]:
    group_moments = defaultdict(lambda: dict.fromkeys(columns, Moments()))
    if not columns:
        return group_moments
    # Unpivot to (column, value) pairs so the aggregate's generated code stays small on wide tables.
    unpivot_expr = f"posexplode(array({', '.join(map(present_double, columns))})) AS (place, value)"
    summary_df = (
        df.selectExpr(f"{group_expr} AS grp", unpivot_expr)
        .groupBy("grp", "place")
        .agg(
            F.expr("count(value)"),
            F.expr("count(*) - count(value)"),
            F.expr(f"coalesce({exact_mean('value')}, 0)"),
            F.expr("coalesce(var_pop(value) * count(value), 0)"),
        )
    )
    for key, col_index, *stats in summary_df.orderBy("grp").take(
        MAX_GROUPS * len(columns) + 1
    ):
        group_moments[key][columns[col_index]] = Moments(*stats)
    if len(group_moments) > MAX_GROUPS:
        raise ValueError(f"Moments can be kept for at most {MAX_GROUPS} groups.")
    return group_moments
