"""Queries that assign training rows to holdout, k-fold and time series splits."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import splits
from foldwright.operators.imputing import ZERO_FILL, fill_constant
from foldwright.operators.scaling import scale_out_of_fold
from foldwright.operators.splits import FOLD, SPLIT
from foldwright.operators.weather import MEASUREMENTS
from foldwright.queries.catalog import table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the listings to 'val' and the rest to 'fit'."""
    listings = table(spark, data_dir, "price_train").select("id")
    return listings.withColumn(SPLIT, splits.assign_holdout(listings))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the readings to 'val', stratified by rainfall."""
    readings = table(spark, data_dir, "weather_train").select("id", "rainfall")
    return readings.withColumn(
        SPLIT, splits.assign_holdout(readings, stratify="rainfall")
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the listings to five equal-sized folds."""
    listings = table(spark, data_dir, "price_train").select("id")
    return listings.withColumn(FOLD, splits.assign_folds(listings))


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the readings to five equal-sized folds, stratified by rainfall."""
    readings = table(spark, data_dir, "weather_train").select("id", "rainfall")
    return readings.withColumn(FOLD, splits.assign_folds(readings, stratify="rainfall"))


def purged_time_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the readings to five expanding-window splits, purging one row before validation."""
    readings = table(spark, data_dir, "weather_train").select("id")
    split_roles = splits.with_split_roles(readings, splits.purged_time_splits(readings))
    return split_roles.select("split_no", "id", "split_role")


def scale_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill measurements and standardise each stratified fold with out-of-fold statistics."""
    readings = table(spark, data_dir, "weather_train")
    fold = splits.assign_folds(readings, stratify="rainfall").alias(FOLD)
    imputed = fill_constant(
        readings.select("id", fold, *MEASUREMENTS), ZERO_FILL, exclude=["id", FOLD]
    )
    return scale_out_of_fold(imputed, MEASUREMENTS, FOLD)
