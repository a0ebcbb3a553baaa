"""Base class and shared helpers for fitted preprocessing steps."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import quoted
from foldwright.operators.schema import SchemaError, require_columns
from foldwright.sources import files


class FittedStep(ABC):
    """Base class for dataclasses that hold serializable fitted state and apply it row by row."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the fitted columns. Other columns pass through unchanged."""

    def output_columns(self, column: str) -> Sequence[str]:
        """Return the names of the output columns that replace ``column``."""
        return [column]

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, f"{path}.json"))


def replace_columns(
    df: DataFrame, replacements: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace each given column with zero or more new columns, preserving column order.

    ``replacements`` maps each input column to ``{output name: SQL expression}``.
    """
    require_columns(df, replacements, "The table to transform")
    select_exprs: dict[str, str] = {}
    for column in df.columns:
        for name, sql in replacements.get(column, {column: quoted(column)}).items():
            if name in select_exprs:
                raise SchemaError(f"Two columns would be named {name!r}.")
            select_exprs[name] = sql
    return df.selectExpr(
        *[f"{sql} AS {quoted(name)}" for name, sql in select_exprs.items()]
    )
