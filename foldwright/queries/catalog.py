"""Input table definitions and output formatting helpers shared by the queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import join_identifiers
from foldwright.operators.schema import TableSpec, union_tagged
from foldwright.operators.weather import MEASUREMENTS

TEXT_FEATURES = ("name", "brand", "material", "size_class", "currency")
NUMERIC_FEATURES = ("drawers", "weight_kg", "stock_change", "page_views", "tax_rate")
GRADES = (0, 1, 2, 3)

PRICE = TableSpec("price", ignore=("grade",))
GRADE = TableSpec("grade", ignore=("price",))
RAIN = TableSpec("rainfall")
RAIN_FROM_MEASUREMENTS = TableSpec("rainfall", ignore=("station", "day"))

# External price models and their default blend weights, used unless weights are fitted.
PRICE_MODEL_WEIGHTS = {"alder": 0.5, "birch": 0.3, "cedar": 0.2}
PRICE_MODELS = tuple(PRICE_MODEL_WEIGHTS)
RAIN_SOURCE_FOLDER = "rain_source"

_LISTING_SCHEMA = (
    "name string, brand string, material string, size_class string, currency string,"
    " drawers int, weight_kg double, stock_change bigint, page_views bigint, tax_rate double"
)
_READING_SCHEMA = "id bigint, station string, day int, " + ", ".join(
    f"{m} double" for m in MEASUREMENTS
)
_PREDICTION_SCHEMA_TEMPLATE = (
    "id bigint, model string, fold int, {} double, written_at timestamp_ntz"
)

SCHEMAS = {
    "price_train": f"id bigint, {_LISTING_SCHEMA}, price double, grade int",
    "price_test": f"id bigint, {_LISTING_SCHEMA}",
    "price_underlying": f"line_no bigint, {_LISTING_SCHEMA}, price double",
    "weather_train": f"{_READING_SCHEMA}, rainfall int",
    "weather_test": _READING_SCHEMA,
    "csv_lines": "folder string, file_name string, line_no bigint, line string",
    "price_oof": _PREDICTION_SCHEMA_TEMPLATE.format("prediction"),
    "price_fold_preds": _PREDICTION_SCHEMA_TEMPLATE.format("prediction"),
    "rain_scores": _PREDICTION_SCHEMA_TEMPLATE.format("probability"),
    "grade_scores": "id bigint, fold int, probabilities array<double>",
    "tuning_trials": (
        "study string, trial bigint, objective string, status string, fold_scores array<double>,"
        " params struct<learning_rate: double, max_depth: int, trees: int>,"
        " finished_at timestamp_ntz"
    ),
    "output_files": "folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz",
}


def location(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(location(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: table(spark, data_dir, name) for name in names}


def read_csv_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the raw CSV lines for one folder."""
    lines_df = table(spark, data_dir, "csv_lines")
    return lines_df.where(lines_df.folder == folder)


def load_train_test(
    spark: SparkSession, data_dir: str, table_prefix: str
) -> list[DataFrame]:
    """Load the train and test tables for 'price' or 'weather'."""
    return [
        table(spark, data_dir, f"{table_prefix}_{split}") for split in ("train", "test")
    ]


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test, recording each row's source in the ``dataset`` column."""
    return union_tagged({"train": train_df, "test": test_df}, "dataset")


def listing_feature_exprs(
    columns_by_feature: Mapping[str, Sequence[str]],
    suffix: str = "bits",
    digit_type: str = "int",
) -> list[str]:
    """Return SQL expressions for one digit array per text feature, then the numeric features.

    ``columns_by_feature`` maps each feature to its preprocessed columns. Packing the digits into
    arrays keeps the output schema stable regardless of feature cardinality.
    """
    array_exprs = [
        f"CAST(array({join_identifiers(columns)}) AS ARRAY<{digit_type}>) AS {feature}_{suffix}"
        for feature, columns in columns_by_feature.items()
        if feature not in NUMERIC_FEATURES
    ]
    return [
        *array_exprs,
        *(feature for feature in columns_by_feature if feature in NUMERIC_FEATURES),
    ]
