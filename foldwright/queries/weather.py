"""Queries that derive features from weather readings and combine their two sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions import calendar
from foldwright.operators import weather
from foldwright.operators.missing import columns_with_missing_values
from foldwright.operators.ordering import OrderSpec
from foldwright.operators.sequences import SequenceFeature, with_sequence_features
from foldwright.queries.catalog import (
    RAIN_SOURCE_FOLDER,
    union_train_test,
    read_csv_folder,
    table,
    load_train_test,
)
from foldwright.runtime import new_scratch_path
from foldwright.sources.csv_lines import data_lines
from foldwright.sources.rejects import quarantine_rejects
from foldwright.sources.weather_source import union_sources


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive month, weekday, weekend and season features, treating day 1 as 1970-01-01."""
    days = table(spark, data_dir, "weather_train").select("id", "day")
    return weather.with_calendar_features(days).drop("day")


def calendar_features_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from the leading date on each line of the secondary source.

    Invalid dates are parsed as null.
    """
    parsed_date = calendar.date_from_text(F.substring_index("line", ",", 1))
    lines = data_lines(read_csv_folder(spark, data_dir, RAIN_SOURCE_FOLDER))
    dates_df = lines.select("file_name", "line_no", parsed_date.alias("observed_on"))
    return dates_df.withColumns(calendar.calendar_columns(F.col("observed_on")))


def weather_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level temperature, dew point, wind and interaction features."""
    readings = table(spark, data_dir, "weather_train")
    return weather.with_row_features(readings).select("id", *weather.ROW_FEATURES)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-row rolling means over all readings as a single sequence."""
    return _sequence_features(spark, data_dir, weather.rolling_features())


def lags_and_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and first differences over all readings as a single sequence."""
    return _sequence_features(
        spark, data_dir, weather.lag_features() | weather.trend_features()
    )


def station_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, lags and first differences per station, regardless of its size."""
    return _sequence_features(spark, data_dir, weather.sequence_features(), "station")


def weather_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table, treating train and test as separate sequences."""
    readings = union_train_test(*load_train_test(spark, data_dir, "weather")).drop(
        "station"
    )
    return weather.weather_features(readings, sequences=["dataset"])


def features_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List training features with missing values, including nulls from rolling means and lags."""
    readings = table(spark, data_dir, "weather_train").drop("station")
    return columns_with_missing_values(weather.weather_features(readings))


def union_weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the primary readings with valid secondary readings and quarantine incomplete files."""
    lines = read_csv_folder(spark, data_dir, RAIN_SOURCE_FOLDER)
    readings, incomplete_files = union_sources(
        table(spark, data_dir, "weather_train"), lines
    )
    quarantine_rejects(
        incomplete_files,
        new_scratch_path(spark, "incomplete_files"),
        "Incomplete files",
    )
    return readings


def _sequence_features(
    spark: SparkSession,
    data_dir: str,
    features: Mapping[str, SequenceFeature],
    *group_cols: str
) -> DataFrame:
    readings = weather.with_avg_temp(table(spark, data_dir, "weather_train"))
    features_df = with_sequence_features(
        readings, features, OrderSpec(["id"], group_cols)
    )
    return features_df.select("id", *group_cols, *features)
