"""Readers that parse external models' prediction files from a table of CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions import csv
from foldwright.operators.lookup import Lookup
from foldwright.operators.numbering import renumber
from foldwright.operators.ordering import OrderSpec
from foldwright.operators.predictions import PREDICTION
from foldwright.sources.csv_lines import (
    FILE,
    FOLDER_ORDER,
    LINE,
    data_lines,
    headers,
    place_of,
)
from foldwright.sources.rejects import ScanResult

# File name prefix that identifies test predictions, and the starting id for those without ids.
TEST_PREFIX = "test"
FIRST_TEST_ID = 300_000


def load_prediction_files(
    lines: DataFrame,
    target: str,
    id_column: str = "id",
    first_test_id: int = FIRST_TEST_ID,
) -> ScanResult:
    """Parse ``id`` and ``prediction`` from every data line of files with differing schemas.

    The value column is ``target``, falling back to the only non-id column. Files with neither are
    rejected. Missing ids are generated sequentially from 0, or ``first_test_id`` for test files,
    when a file has no id column.
    """
    rows, rejects = scan_predictions(
        lines, target, id_column, OrderSpec(["line_no"], groups=FILE)
    )
    first_id = F.when(
        F.col("file_name").startswith(TEST_PREFIX), first_test_id
    ).otherwise(0)
    resolved_id = F.coalesce("id", first_id + F.col("position"))
    return ScanResult(rows.select(*LINE, resolved_id.alias("id"), PREDICTION), rejects)


def scan_predictions(
    lines: DataFrame,
    target: str,
    id_column: str = "id",
    order: OrderSpec = FOLDER_ORDER,
) -> ScanResult:
    """Parse predictions like ``load_prediction_files``, but without generating ids.

    Rows from files with no id column get a ``position`` based on ``order`` instead.
    """
    non_id_cols = F.array_remove(F.array_distinct("names"), id_column)
    fallback_index = F.when(F.size(non_id_cols) == 1, place_of(F.get(non_id_cols, 0)))
    column_indices = headers(lines).select(
        *FILE,
        place_of(id_column).alias("id_at"),
        F.coalesce(place_of(target), fallback_index).alias("value_at"),
    )
    index_lookup = Lookup.measure(column_indices.where("value_at IS NOT NULL"), FILE)
    numbered_lines = renumber(data_lines(lines), "position", order)
    rows = (
        index_lookup.attach(numbered_lines, ["line_no"], how="inner", row_keys=lines)
        .withColumn("fields", csv.split_fields(F.col("line")))
        .select(
            *LINE,
            csv.to_integer(F.get("fields", "id_at")).alias("id"),
            F.expr("if(id_at IS NULL, position, NULL) AS position"),
            csv.to_decimal(F.get("fields", "value_at")).alias(PREDICTION),
        )
    )
    all_files = (
        lines.select(*FILE).distinct().join(index_lookup.table, list(FILE), "left")
    )
    return ScanResult(rows, all_files.where("value_at IS NULL").select(*FILE))


def scan_bare_predictions(lines: DataFrame) -> DataFrame:
    """Parse files with a single number per line into rows like those of ``scan_predictions``.

    Headers are ignored, and non-numeric lines keep their position.
    """
    value = csv.to_decimal(F.col("line"))
    null_id = F.lit(None).cast("bigint")
    predictions = data_lines(lines).select(
        *LINE, null_id.alias("id"), value.alias(PREDICTION)
    )
    return renumber(predictions, "position", FOLDER_ORDER)
