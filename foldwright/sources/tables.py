"""Read job input tables from Parquet or CSV."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import quoted
from foldwright.operators.numbering import renumber
from foldwright.operators.ordering import OrderSpec
from foldwright.operators.schema import TableSpec, feature_roles, require_columns
from foldwright.runtime import materialize, new_scratch_path, store
from foldwright.sources import files
from foldwright.sources.csv_files import (
    POSITION_COLUMNS,
    scan_csv,
    with_position_columns,
)
from foldwright.sources.rejects import quarantine_rejects
from foldwright.sources.runs import Run


def contains_csv(spark: SparkSession, location: str, subdir_glob: str = "") -> bool:
    """Return whether the location is a CSV file or has CSV files under ``subdir_glob``."""
    if location.rstrip("/").endswith((".csv", ".parquet")):
        return location.rstrip("/").endswith(".csv")
    return bool(files.find(spark, location, f"{subdir_glob}/*.csv".lstrip("/")))


def read_with_positions(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    as_text: Collection[str] = (),
    run: Run | None = None,
) -> DataFrame:
    """Read Parquet, or CSV with schema inference, and add each row's ``POSITION_COLUMNS``.

    For CSV, the ``as_text`` columns are read as strings. Malformed records are quarantined in
    ``run`` and counted in its report, or in the shared scratch directory if no run is given.
    """
    if not contains_csv(spark, location):
        return with_position_columns(spark.read.parquet(location))
    declared_types = dict.fromkeys(as_text, "string")
    df, rejects_df = scan_csv(
        spark, location, declared_types, multi_line=spec.multi_line
    )
    reject_stats = run.report.setdefault("malformed_records", []) if run else []
    path = (
        run.location(f"malformed/{len(reject_stats)}")
        if run
        else new_scratch_path(spark, "malformed")
    )
    count = quarantine_rejects(
        rejects_df, path, f"Records of {location} with surplus fields or an open quote"
    )
    reject_stats.append({"source": location, "count": count, "path": path})
    return df


def read_table(
    spark: SparkSession,
    location: str,
    spec: TableSpec = TableSpec(),
    as_text: Collection[str] = (),
    run: Run | None = None,
) -> DataFrame:
    """Read a table via ``read_with_positions``, assigning ids from 0 in file order if it has none.

    CSV is converted to Parquet here so that it is parsed only once.
    """
    df = read_with_positions(spark, location, spec, as_text, run)
    has_ids = spec.id_column in df.columns
    df = (
        df.drop(*POSITION_COLUMNS)
        if has_ids
        else number_in_file_order(df, spec.id_column)
    )
    return store(df, "table") if contains_csv(spark, location) else df


def number_in_file_order(
    df: DataFrame, output_column: str, start: int = 0, *, per_file: bool = False
) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with a row number ordered by file path, then position in file."""
    # Generated ids follow file order within a block, but depend on how blocks are packed into
    # tasks, so materialize them before use.
    order = (
        OrderSpec(["_block", "_row"], groups=["_file"])
        if per_file
        else OrderSpec(list(POSITION_COLUMNS))
    )
    numbered_df = renumber(materialize(df), output_column, order, start=start)
    return numbered_df.select(
        *map(quoted, [output_column, *df.drop(*POSITION_COLUMNS).columns])
    )


def read_train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    spec: TableSpec,
    run: Run | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the train and test tables with ids, dropping ignored columns.

    The target column is required in train and dropped from test.
    """
    train_df = read_table(spark, train_path, spec, run=run)
    require_columns(train_df, [spec.target], train_path)
    # String columns in train stay strings in test, even if all their test values are numeric.
    test_df = read_table(
        spark, test_path, spec, feature_roles(train_df).categorical, run
    )
    return train_df.drop(*spec.ignore), test_df.drop(spec.target, *spec.ignore)
