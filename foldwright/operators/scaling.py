"""Standardization of numeric columns by their mean and population standard deviation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldwright.functions.sql import double, named, present_double, quoted
from foldwright.operators.fitted import FittedStep, replace_columns
from foldwright.operators.moments import Moments, column_moments, moments_by


@dataclass(frozen=True)
class Scaler(FittedStep):
    """Z-score scaler. Constant columns are only centred, and missing values become null.

    ``after_imputer`` skips the NaN check, which is half of the generated code for a wide table.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]
    after_imputer: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], after_imputer: bool = False
    ) -> Self:
        return cls.from_moments(column_moments(df, columns), after_imputer)

    @classmethod
    def from_moments(
        cls, moments: Mapping[str, Moments], after_imputer: bool = False
    ) -> Self:
        means = {
            c: m.mean if m.present or after_imputer else None
            for c, m in moments.items()
        }
        return cls(
            means, {name: m.deviation for name, m in moments.items()}, after_imputer
        )

    def formula(self, column: str) -> str:
        """Build the SQL expression that scales a column."""
        value_expr = quoted(column) if self.after_imputer else present_double(column)
        return f"({value_expr} - {double(self.means[column])}) * {double(1 / self.deviations[column])}"

    def transform(self, df: DataFrame) -> DataFrame:
        return replace_columns(
            df, {name: {name: self.formula(name)} for name in self.means}
        )


def scale_out_of_fold(
    df: DataFrame, columns: Sequence[str], fold_col: str
) -> DataFrame:
    """Standardize each fold using statistics from the other folds to avoid data leakage.

    Per-fold moments are computed in a single pass and merged into out-of-fold statistics.
    """
    fold_moments = moments_by(df, columns, fold_col)

    def build_scaler(held_out_fold: int) -> Scaler:
        train_moments = [
            moments for fold, moments in fold_moments.items() if fold != held_out_fold
        ]
        return Scaler.from_moments(
            {
                name: sum((moments[name] for moments in train_moments), Moments())
                for name in columns
            }
        )

    def build_fold_lookup(values: Iterable[float | None]) -> str:
        return f"get(CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>), _place)"

    def build_scaling_expr(name: str) -> str:
        mean = build_fold_lookup(scaler.means[name] for scaler in scalers)
        factor = build_fold_lookup(1 / scaler.deviations[name] for scaler in scalers)
        return f"({present_double(name)} - {mean}) * {factor}"

    scalers = [build_scaler(fold) for fold in fold_moments]
    folds = F.lit(list(fold_moments)).cast(ArrayType(df.schema[fold_col].dataType))
    indexed_df = df.withColumn(
        "_place", (F.array_position(folds, named(fold_col)) - 1).cast("int")
    )
    return replace_columns(
        indexed_df, {name: {name: build_scaling_expr(name)} for name in columns}
    ).drop("_place")
