"""Shared test assertions and brute-force reference implementations."""

import csv
import math
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from foldwright.queries.catalog import SCHEMAS, location
from foldwright.runtime import create_small_df


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    results = dict(df.repartition(2).select("place", function(df.value)).collect())
    return [results[index] for index in range(len(values))]


def to_sorted_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by the given columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def stored(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table with pandas, indexed and sorted by id."""
    return pd.read_parquet(location(data_dir, table)).set_index("id").sort_index()


def write_tables(
    spark: SparkSession, output_dir: Path, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write every catalog table as Parquet; tables not in ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        table = create_small_df(spark, rows_by_table.get(name, []), schema).toArrow()
        pq.write_table(table, location(str(output_dir), name))
    return str(output_dir)


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files by relative path, preserving their line endings."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8", newline="")
    return str(root)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_rows(path: str | Path) -> list[dict[str, str]]:
    """Read a directory of CSV part files in file order, without Spark."""
    rows = []
    for part_path in sorted(Path(path).glob("part-*.csv")):
        with part_path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{location(data_dir, table)}'"
            )
        expected = connection.sql(sql)
        assert sorted(df.columns) == sorted(expected.columns)
        actual = df.select(*expected.columns).toArrow()
        assert_same_rows(list(zip(*actual.to_pydict().values())), expected.fetchall())


def pairwise_auc(labels: Any, scores: Any) -> float | None:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not (len(positives) and len(negatives)):
        return None
    concordant_pairs = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return concordant_pairs / len(positives) / len(negatives)


def rmse(labels: Any, predictions: Any) -> float:
    """Compute the root mean squared error."""
    return math.sqrt(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2))


def best_rmse_on_grid(labels: np.ndarray, predictions: np.ndarray) -> float:
    """Grid-search blend weights for three models in 1% steps and return the lowest RMSE."""
    grid = [
        np.array([a, b, 100 - a - b]) / 100 for a in range(101) for b in range(101 - a)
    ]
    return min(rmse(labels, predictions @ weights) for weights in grid)


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        value for value in row if isinstance(value, int | str) or value is None
    ]
    return repr(exact_values), repr(row)


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-10) or (a != a and b != b)
    return type(a) is type(b) and a == b
