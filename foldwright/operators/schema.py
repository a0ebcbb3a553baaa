"""Column name cleaning, feature role inference, schema validation and union helpers."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foldwright.functions.sql import quoted


class SchemaError(ValueError):
    """Raised when a table's columns don't meet a step's requirements."""


@dataclass(frozen=True)
class TableSpec:
    """The non-feature columns of a dataset. Ids must be unique and non-null.

    ``multi_line`` indicates that quoted fields in the dataset's CSV files may contain line breaks.
    """

    target: str | None = None
    id_column: str = "id"
    ignore: tuple[str, ...] = ()
    multi_line: bool = False

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Self:
        return cls(**{**data, "ignore": tuple(data["ignore"])})

    @property
    def reserved(self) -> tuple[str, ...]:
        return tuple(
            name for name in (self.id_column, self.target, *self.ignore) if name
        )


@dataclass(frozen=True)
class Roles:
    """Feature columns, grouped by the preprocessing they require."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def feature_roles(df: DataFrame, exclude: Collection[str] = ()) -> Roles:
    """Infer numeric and categorical (string) features from the schema, ignoring other types."""
    fields = [field for field in df.schema if field.name not in exclude]
    return Roles(
        numeric=tuple(f.name for f in fields if isinstance(f.dataType, NumericType)),
        categorical=tuple(f.name for f in fields if isinstance(f.dataType, StringType)),
    )


def clean_names(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Strip punctuation from column names and replace spaces with underscores."""

    def clean(name: str) -> str:
        return name if name in keep else re.sub(r"[^\w\s-]", "", name).replace(" ", "_")

    names = [clean(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"Several columns would get the same name: {duplicates}.")
    return df if names == df.columns else df.toDF(*names)


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` naming ``table_name`` if any required column is missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"{table_name} lacks the columns {missing_cols}.")


def split_target(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split into feature and target DataFrames, keeping the id column in both."""
    require_columns(df, [spec.id_column, spec.target], "The labelled table")
    return df.drop(spec.target), df.select(quoted(spec.id_column), quoted(spec.target))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, tagging each row with its source's key in a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def union_same_columns(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by name, raising ``SchemaError`` if their column sets differ."""
    mismatched_cols = sorted(set(first.columns) ^ set(second.columns))
    if mismatched_cols:
        raise SchemaError(
            f"The tables can't be combined: only one of them has {mismatched_cols}."
        )
    return first.unionByName(second)


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters don't recompute it.

    Catalyst inlines a regular column's expression into every predicate it pushes down, but it
    doesn't push predicates through a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
