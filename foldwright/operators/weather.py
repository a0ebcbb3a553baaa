"""Feature engineering for daily weather readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foldwright.functions import calendar
from foldwright.functions.sql import quoted
from foldwright.operators.missing import nan_to_null
from foldwright.operators.ordering import OrderSpec
from foldwright.operators.schema import columns_with_prefix
from foldwright.operators.sequences import (
    Difference,
    Lag,
    RollingMean,
    SequenceFeature,
    with_sequence_features,
)

# Measurement columns; "temparature" matches the spelling in the source data.
MEASUREMENTS = (
    "pressure",
    "maxtemp",
    "temparature",
    "mintemp",
    "dewpoint",
    "humidity",
    "cloud",
    "sunshine",
    "winddirection",
    "windspeed",
)

# North American wind chill index, with inputs in degrees Celsius and kilometres per hour.
_WIND = "if(windspeed < 0, NULL, pow(windspeed, 0.16D))"
_WIND_CHILL = f"13.12D + 0.6215D * temparature - 11.37D * {_WIND} + 0.3965D * temparature * {_WIND}"
_AVG_TEMP = "((maxtemp + mintemp) / 2)"

# SQL expressions for row-level features, keyed by output column name.
ROW_FEATURES = {
    "temp_range": "maxtemp - mintemp",
    "avg_temp": _AVG_TEMP,
    "temp_deviation": f"temparature - {_AVG_TEMP}",
    "dew_point_depression": "temparature - dewpoint",
    "wind_dir_sin": "sin(radians(winddirection))",
    "wind_dir_cos": "cos(radians(winddirection))",
    "wind_chill": _WIND_CHILL,
    "humidity_temp": "humidity * temparature",
    "cloud_sunshine": "cloud * sunshine",
    "pressure_temp_interaction": f"pressure * {_AVG_TEMP}",
    "windspeed_temp_interaction": f"windspeed * {_AVG_TEMP}",
    "sunshine_cloud_interaction": "cloud * sunshine",
}

# Measurements used for lag and difference features.
TREND_COLUMNS = ("pressure", "maxtemp", "temparature", "humidity")


def rolling_features(window_size: int = 7) -> dict[str, SequenceFeature]:
    """Return rolling mean features for temperature, wind speed and humidity."""
    return {
        "rolling_temp_mean": RollingMean("avg_temp", window_size),
        "rolling_wind_mean": RollingMean("windspeed", window_size),
        "rolling_humidity_mean": RollingMean("humidity", window_size),
    }


def lag_features(offset: int = 1) -> dict[str, SequenceFeature]:
    """Return lag features for temperature, humidity and wind speed."""
    return {
        f"temp_lag_{offset}": Lag("avg_temp", offset),
        f"humidity_lag_{offset}": Lag("humidity", offset),
        f"windspeed_lag_{offset}": Lag("windspeed", offset),
    }


def trend_features(offset: int = 1) -> dict[str, SequenceFeature]:
    """Return lag and difference features for each column in ``TREND_COLUMNS``."""
    return {
        f"{name}_{suffix}{offset}": feature_cls(name, offset)
        for name in TREND_COLUMNS
        for suffix, feature_cls in (("shift", Lag), ("diff", Difference))
    }


def sequence_features() -> dict[str, SequenceFeature]:
    """Return all features that depend on earlier readings."""
    return rolling_features() | lag_features() | trend_features()


def with_row_features(df: DataFrame) -> DataFrame:
    """Replace NaN with null and add ``ROW_FEATURES``; a feature is null if any input is null."""
    feature_exprs = [f"{sql} AS {name}" for name, sql in ROW_FEATURES.items()]
    return nan_to_null(df).selectExpr("*", *feature_exprs)


def with_avg_temp(df: DataFrame) -> DataFrame:
    """Add ``avg_temp``, the only row-level feature the sequence features depend on."""
    return df.selectExpr("*", f"{_AVG_TEMP} AS avg_temp")


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features from ``day``, which may hold day numbers, date strings or dates."""
    day = F.col("day")
    day_type = df.schema["day"].dataType
    if isinstance(day_type, NumericType):
        day = calendar.date_from_day_number(day)
    elif isinstance(day_type, StringType):
        day = calendar.date_from_text(day)
    return (
        df.withColumn("_date", day)
        .withColumns(calendar.calendar_columns(F.col("_date")))
        .withColumns(calendar.season_flags(F.col("season")))
        .drop("_date")
    )


def weather_features(
    df: DataFrame, sequences: Sequence[str] = (), *, row_count: int | None = None
) -> DataFrame:
    """Add all weather features, replacing ``day`` and passing the other columns through.

    Readings are partitioned by the ``sequences`` columns and ordered by ``id``. Row-level features
    are added after the shuffle to minimise the amount of data shuffled.
    """
    order = OrderSpec(["id"], groups=sequences)
    sequence_df = with_sequence_features(
        with_avg_temp(df), sequence_features(), order, row_count=row_count
    )
    features_df = with_calendar_features(
        with_row_features(sequence_df.drop("avg_temp"))
    )
    passthrough_cols = [quoted(name) for name in df.columns if name != "day"]
    derived_cols = [
        *ROW_FEATURES,
        *sequence_features(),
        *columns_with_prefix(features_df, "season_"),
    ]
    return features_df.select(
        *passthrough_cols, "month", "day_of_week", "is_weekend", *derived_cols
    )
