"""Queries that read, validate and write raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.queries.catalog import read_csv_folder, table
from foldwright.runtime import new_scratch_path
from foldwright.sources import csv_files, csv_lines, prediction_files
from foldwright.sources.rejects import quarantine_rejects

PRICE_EXPORT_SCHEMA = (
    "id bigint, name string, brand string, size_class string,"
    " drawers int, weight_kg double, price double"
)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported listings with their declared schema, quarantining malformed lines."""
    lines_df = read_csv_folder(spark, data_dir, "price_export")
    parsed_df, malformed_df = csv_lines.scan_by_position(
        lines_df, StructType.fromDDL(PRICE_EXPORT_SCHEMA)
    )
    quarantine_rejects(
        malformed_df, new_scratch_path(spark, "malformed_lines"), "Malformed lines"
    )
    return parsed_df.drop("folder")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, role and missing-value count of each column in each CSV file."""
    return csv_lines.infer_column_types(table(spark, data_dir, "csv_lines"))


def csv_clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's trimmed and cleaned column names, flagging collisions."""
    return csv_lines.header_names(table(spark, data_dir, "csv_lines"))


def csv_check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for an id, a target and the columns of the other files in its folder."""
    return csv_lines.check_columns(
        table(spark, data_dir, "csv_lines"), "id", ["Price", "rainfall"]
    )


def csv_write_and_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training listings to CSV and read them back as a downstream stage would."""
    output_dir = new_scratch_path(spark, "listings_csv")
    csv_files.publish_csv(table(spark, data_dir, "price_train"), output_dir)
    return csv_files.read_published_csv(spark, output_dir)


def load_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ids and prices from external prediction files; quarantine the names of invalid files."""
    lines_df = read_csv_folder(spark, data_dir, "outside_preds")
    predictions_df, rejected_df = prediction_files.load_prediction_files(
        lines_df, "Price"
    )
    quarantine_rejects(
        rejected_df,
        new_scratch_path(spark, "rejected_files"),
        "Rejected prediction files",
    )
    return predictions_df.selectExpr(
        "file_name", "line_no", "id", "prediction AS price"
    )
