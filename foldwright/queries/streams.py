"""Queries that read a table as a stream, process the available data and return the output."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import weather
from foldwright.operators.predictions import ANSWER, PREDICTION
from foldwright.operators.preprocessing import Preprocessor
from foldwright.queries.catalog import (
    PRICE_MODEL_WEIGHTS,
    SCHEMAS,
    listing_feature_exprs,
    location,
    table,
)
from foldwright.queries.preparation import save_listing_preprocessor
from foldwright.queries.rain_models import fit_logistic_model
from foldwright.runtime import new_scratch_path
from foldwright.streaming import monitors, scoring
from foldwright.streaming.runner import read_stream
from foldwright.streaming.sequences import track_sequence_features


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved preprocessor to a stream of test listings."""
    preprocessor_path = save_listing_preprocessor(spark, data_dir)
    listings, output_dir = _create_input_stream(spark, data_dir, "price_test")
    preprocessed = scoring.preprocess_stream(
        listings, preprocessor_path, output_dir
    ).result()
    return preprocessed.selectExpr(
        "id",
        *listing_feature_exprs(Preprocessor.load(spark, preprocessor_path).columns),
    )


def stream_score_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of test readings with a saved logistic regression model."""
    model_path = new_scratch_path(spark, "rain_model")
    fit_logistic_model(spark, data_dir).save(spark, model_path)
    readings, output_dir = _create_input_stream(spark, data_dir, "weather_test")
    scored = scoring.score_stream(readings, model_path, output_dir).result()
    return scored.selectExpr(
        "id", f"{PREDICTION} AS probability", f"{ANSWER} AS predicted_label"
    )


def stream_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and lags per station, updating them when late readings arrive."""
    readings, output_dir = _create_input_stream(spark, data_dir, "weather_test")
    features = weather.rolling_features() | weather.lag_features()
    inputs = weather.with_avg_temp(readings).select(
        "id", "station", "avg_temp", "windspeed", "humidity"
    )
    features_df = track_sequence_features(
        inputs, features, "station", output_dir
    ).result()
    return features_df.select("id", "station", *features)


def stream_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running counts of missing values per column in a stream of readings."""
    return monitors.track_missing_values(
        *_create_input_stream(spark, data_dir, "weather_train")
    ).result()


def stream_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running error metrics per regressor, handling late and duplicate predictions."""
    predictions, output_dir = _create_input_stream(spark, data_dir, "price_oof")
    prices = table(spark, data_dir, "price_train")
    metrics = monitors.track_regression_errors(
        predictions, prices, "price", output_dir
    ).result()
    return metrics.select("model", "row_count", "rmse", "mae", "last_written_at")


def stream_blend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert blended test prices by id as fold predictions arrive."""
    predictions, output_dir = _create_input_stream(spark, data_dir, "price_fold_preds")
    return monitors.track_blend(
        predictions, PRICE_MODEL_WEIGHTS, "price", output_dir
    ).result()


def _create_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return the table as a stream, and a new directory for a query's checkpoint and output."""
    stream = read_stream(spark, location(data_dir, table_name), SCHEMAS[table_name])
    return stream, new_scratch_path(spark, f"{table_name}_stream")
