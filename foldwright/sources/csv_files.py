"""Readers and writers for CSV files with a header row and RFC 4180 quoting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from foldwright.functions import csv
from foldwright.functions.sql import join_identifiers, named
from foldwright.operators.lookup import Lookup
from foldwright.operators.missing import nan_to_null
from foldwright.operators.schema import SchemaError
from foldwright.runtime import materialize, materialize_with_metrics
from foldwright.sources.rejects import ScanResult
from foldwright.sources.runs import Run

# Cap the file size because multiline CSV is not splittable: a single task reads each file.
MAX_ROWS_PER_FILE = 1_000_000

# Columns that identify a row's position in a file scan.
POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
    "_row": "monotonically_increasing_id()",
}

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # If this is unset, the NUL character is treated as a special character.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_DIR = "rows"


def write_csv(df: DataFrame, path: str, *, quote_all: bool = False) -> None:
    """Write CSV files with headers to a new directory. Null and NaN become empty fields."""
    options = {
        **_DIALECT,
        "quoteAll": quote_all,
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    }
    nan_to_null(df).write.options(**options, lineSep="\n").csv(path)


def with_position_columns(df: DataFrame) -> DataFrame:
    """Add the ``POSITION_COLUMNS`` to a file scan."""
    return df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in POSITION_COLUMNS.items()]
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
) -> ScanResult:
    """Read external CSV files, parsing missing-value tokens as null. All headers must match.

    Valid rows include the ``POSITION_COLUMNS``. Types not given in ``declared_types`` are inferred
    from all values in the column. Records with extra fields or an unclosed quote are returned as
    rejects with ``file`` and ``record`` columns. Blank lines are skipped, and short records are
    padded with nulls.

    By default, files are split across tasks, so a line break always ends a record. If that leaves
    any unclosed quotes, short records are also rejected, as they may be fragments of multiline
    fields. With ``multi_line``, quoted fields may span lines, but a single task reads each file.
    """
    columns = _csv_reader(spark, multi_line).csv(path).columns
    records = (
        _read_multiline_records(spark, path, columns)
        if multi_line
        else _read_single_line_records(spark, path)
    )
    records, metrics = materialize_with_metrics(
        records, open_quotes="count_if(fields IS NULL)"
    )
    min_fields = len(columns) if metrics["open_quotes"] else 0
    is_valid = F.expr(
        f"coalesce(array_size(fields) BETWEEN {min_fields} AND {len(columns)}, false)"
    )
    fields = [F.get("fields", index).alias(name) for index, name in enumerate(columns)]
    raw_df, types = records.where(is_valid).select(*fields, *POSITION_COLUMNS), dict(
        declared_types or {}
    )
    types |= infer_types(raw_df.drop(*types, *POSITION_COLUMNS))
    typed_cols = [
        csv.to_type(named(name), DataType.fromDDL(types[name])).alias(name)
        for name in columns
    ]
    rejects = records.where(~is_valid).selectExpr("_file AS file", "record")
    return ScanResult(raw_df.select(*typed_cols, *POSITION_COLUMNS), rejects)


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column."""
    if not raw_df.columns:
        return {}
    inferred_types = dict(
        raw_df.selectExpr(
            f"posexplode(array({join_identifiers(raw_df.columns)})) AS (place, field)"
        )
        .groupBy("place")
        .agg(csv.inferred_type(F.max(csv.type_rank(F.col("field")))))
        .collect()
    )
    return {
        name: inferred_types.get(index, "double")
        for index, name in enumerate(raw_df.columns)
    }


def publish_csv(df: DataFrame, output_dir: str) -> Run:
    """Publish ``df`` as CSV for a downstream stage, superseding any previous output."""
    run = Run.start(df.sparkSession, output_dir)
    write_csv(df, run.declare(_ROWS_DIR, df), quote_all=True)
    return run.finish()


def read_published_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``publish_csv``. Only empty fields are null; 'NA' is kept as a value."""
    run = Run.require(spark, output_dir)
    # An explicit line separator preserves carriage returns inside fields.
    reader = _csv_reader(spark, multi_line=True).options(lineSep="\n", mode="FAILFAST")
    return reader.schema(run.schema(_ROWS_DIR)).csv(run.location(_ROWS_DIR))


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**_DIALECT, multiLine=multi_line, enforceSchema=False)


def _read_single_line_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each data line as a raw ``record`` and its ``fields`` (null if a quote is unclosed)."""
    lines = with_position_columns(spark.read.text(path)).where("value != ''")
    lines = materialize(lines.withColumn("fields", csv.closed_fields(F.col("value"))))
    first_line = F.expr("min(struct(_row, fields)) AS header")
    headers = Lookup.measure(
        lines.where("_block = 0").groupBy("_file").agg(first_line), ["_file"]
    )
    distinct_headers = headers.table.select("header.fields").distinct().take(2)
    if len(distinct_headers) > 1:
        raise SchemaError(
            f"The headers in {path} differ: {distinct_headers[0][0]} and {distinct_headers[1][0]}."
        )
    return (
        headers.attach(lines, ["_row"])
        .where("_block > 0 OR _row > header._row")
        .selectExpr(*POSITION_COLUMNS, "value AS record", "fields")
    )


def _read_multiline_records(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read multiline CSV as ``record`` and ``fields``.

    The raw ``record`` text is kept only for rows with the wrong number of fields.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, "_record"]]
    )
    reader = _csv_reader(spark, multi_line=True).option(
        "columnNameOfCorruptRecord", "_record"
    )
    record = F.btrim("_record", F.lit("\r\n"))
    fields = F.when(record.isNull(), F.array(*map(named, columns)))
    fields = fields.otherwise(csv.closed_fields(record))
    raw_df = with_position_columns(reader.schema(schema).csv(path))
    return raw_df.select(
        *POSITION_COLUMNS, record.alias("record"), fields.alias("fields")
    )
