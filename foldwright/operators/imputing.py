"""Impute missing values with a constant, the mean or the most frequent value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from foldwright.functions.sql import quoted
from foldwright.operators.fitted import FittedStep, replace_columns
from foldwright.operators.levels import LevelSummary, count_levels, summarize_levels
from foldwright.operators.moments import Moments, column_moments
from foldwright.operators.schema import Roles, feature_roles


@dataclass(frozen=True)
class Placeholder:
    """Constant fill values for numeric and string columns."""

    number: int
    text: str


MISSING_MARKER_FILL = Placeholder(-1, "missing")
OUT_OF_RANGE_FILL = Placeholder(-99, "-99")
ZERO_FILL = Placeholder(0, "0")

_FILL_SQL_TYPES = {float: "DOUBLE", str: "STRING"}


@dataclass(frozen=True)
class Imputer(FittedStep):
    """Replaces missing values with a per-column fill value.

    An integer fill value preserves the column's type; a float casts the column to double.
    """

    fills: Mapping[str, int | float | str]

    @classmethod
    def constant(cls, roles: Roles, fill_values: Placeholder) -> Self:
        numeric_fills = dict.fromkeys(roles.numeric, fill_values.number)
        return cls(numeric_fills | dict.fromkeys(roles.categorical, fill_values.text))

    @classmethod
    def fit_mean(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls.from_moments(column_moments(df, columns))

    @classmethod
    def fit_most_frequent(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls.from_levels(summarize_levels(count_levels(df, columns), columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Self:
        """Create a mean imputer. Columns with no observed values are filled with 0."""
        return cls({name: float(m.mean) for name, m in moments.items()})

    @classmethod
    def from_levels(cls, summaries: Mapping[str, LevelSummary]) -> Self:
        """Create a mode imputer. Columns with no observed values are left unchanged."""
        return cls({name: s.most_frequent for name, s in summaries.items() if s.levels})

    def transform(self, df: DataFrame) -> DataFrame:
        def build_cast_sql(name: str) -> str:
            target_type = _FILL_SQL_TYPES.get(type(self.fills[name]))
            return (
                f"CAST({quoted(name)} AS {target_type})"
                if target_type
                else quoted(name)
            )

        cast_df = replace_columns(
            df, {name: {name: build_cast_sql(name)} for name in self.fills}
        )
        return cast_df.na.fill(
            {quoted(name): fill for name, fill in self.fills.items()}
        )


def fill_constant(
    df: DataFrame, fill_values: Placeholder, exclude: Sequence[str] = ()
) -> DataFrame:
    """Fill missing values in numeric and string columns with constants, preserving their types."""
    return Imputer.constant(feature_roles(df, exclude), fill_values).transform(df)
