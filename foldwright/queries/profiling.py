"""Queries that profile tables before preprocessing or training."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.learning.task import MULTICLASS, infer_task
from foldwright.operators import missing, profile
from foldwright.operators.narrowing import CATEGORY, Narrowing
from foldwright.operators.schema import union_tagged
from foldwright.queries.catalog import TEXT_FEATURES, table, tables
from foldwright.runtime import map_concurrently, new_scratch_path, create_small_df
from foldwright.sources.runs import Run

LISTING_TABLES = ("price_train", "price_test", "price_underlying")
TARGET_TABLES = {
    "price": "price_train",
    "grade": "price_train",
    "rainfall": "weather_train",
}

_COLUMN_SIZES_SCHEMA = (
    "table_name string, column_name string, narrow_type string,"
    " bytes_before bigint, bytes_after bigint"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the listing tables and each column's role, range and mean."""
    profiles = {
        name: profile.column_profile(
            df, ids=("id", "line_no"), targets=("price", "grade")
        )
        for name, df in tables(spark, data_dir, *LISTING_TABLES).items()
    }
    return union_tagged(profiles, "table_name")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of missing values in each column of the weather tables."""
    weather_tables = tables(spark, data_dir, "weather_train", "weather_test")
    summaries = {
        name: missing.missing_summary(df) for name, df in weather_tables.items()
    }
    return union_tagged(summaries, "table_name").drop("row_count")


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text feature's cardinality and the number of bits needed to encode it."""
    return profile.approx_level_counts(
        table(spark, data_dir, "price_train"), TEXT_FEATURES
    )


def first_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the features of the first five training listings, ordered by ID."""
    features = table(spark, data_dir, "price_train").drop("price", "grade")
    return missing.nan_to_null(profile.first_rows(features, "id"))


def detect_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each target's task type (regression, binary or multiclass) and loss function."""

    def describe_target(target: str) -> tuple:
        task, counts = infer_task(table(spark, data_dir, TARGET_TABLES[target]), target)
        num_class = len(counts) if task.objective == MULTICLASS else None
        class_distribution = (
            (list(counts), list(counts.values())) if task.has_classes else (None, None)
        )
        return target, task.objective, task.loss, num_class, *class_distribution

    return create_small_df(
        spark,
        map_concurrently(spark, describe_target, TARGET_TABLES),
        "target string, objective string, metric string, num_class int,"
        " class_labels array<int>, class_counts array<bigint>",
    )


def narrow_types_unsigned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each numeric listing column's smallest type (unsigned if possible) and bytes saved.

    The downcast tables are written as a run in ``output``.
    """
    listing_tables = tables(spark, data_dir, *LISTING_TABLES)
    downcasts = _write_downcast_tables(spark, listing_tables, output, unsigned=True)
    rows = [
        (name, *size)
        for name, downcast in downcasts.items()
        for size in downcast.sizes()
    ]
    return create_small_df(spark, rows, _COLUMN_SIZES_SCHEMA)


def narrow_types_signed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each training column's smallest signed type (categorical for text) and bytes saved.

    The downcast tables are written as a run in ``output``.
    """
    train_tables = tables(spark, data_dir, "weather_train", "price_train")
    rows = [
        (name, *size, downcast.saved_percent)
        for name, downcast in _write_downcast_tables(
            spark, train_tables, output, unsigned=False
        ).items()
        for size in [
            *downcast.sizes(),
            *((column, CATEGORY, None, None) for column in downcast.categories),
        ]
    ]
    return create_small_df(
        spark, rows, f"{_COLUMN_SIZES_SCHEMA}, table_saved_percent double"
    )


def _write_downcast_tables(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    output: str | None,
    unsigned: bool,
) -> dict[str, Narrowing]:
    run = Run.start(spark, output or new_scratch_path(spark, "narrowed"))

    def downcast_and_write(name: str) -> Narrowing:
        downcast = Narrowing.measure(sources[name], unsigned=unsigned)
        run.write(name, downcast.apply(sources[name]))
        return downcast

    downcasts = dict(zip(sources, map_concurrently(spark, downcast_and_write, sources)))
    run.finish(
        {
            "saved_percent": {
                name: downcast.saved_percent for name, downcast in downcasts.items()
            }
        }
    )
    return downcasts
