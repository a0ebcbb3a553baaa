"""DuckDB reference SQL for the ``weather`` queries."""

from foldwright.operators.weather import MEASUREMENTS
from foldwright.queries.common_sql import (
    parse_double,
    each,
    fields,
    is_well_quoted,
    present,
    strip_whitespace,
)

_CALENDAR_COLUMNS = """
    month(d)::INT AS month, (isodow(d) - 1)::INT AS day_of_week,
    coalesce(isodow(d) >= 6, false)::INT AS is_weekend,
    CASE WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer'
        WHEN month(d) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season"""

_SEASON_FLAGS = each(
    "(lower(season) = '$')::INT AS season_$", ["spring", "summer", "winter"]
)

_ROW_FEATURE_COLUMNS = """
    maxtemp - mintemp AS temp_range, t AS avg_temp, temparature - t AS temp_deviation,
    temparature - dewpoint AS dew_point_depression,
    sin(radians(winddirection)) AS wind_dir_sin, cos(radians(winddirection)) AS wind_dir_cos,
    CASE WHEN windspeed >= 0 THEN 13.12 + 0.6215 * temparature
        + (0.3965 * temparature - 11.37) * pow(windspeed, 0.16) END AS wind_chill,
    humidity * temparature AS humidity_temp, cloud * sunshine AS cloud_sunshine,
    pressure * t AS pressure_temp_interaction, windspeed * t AS windspeed_temp_interaction,
    cloud * sunshine AS sunshine_cloud_interaction"""

ROLLING_MEAN_COLUMNS = """
    if(count(t) OVER week = 7, avg(t) OVER week, NULL) AS rolling_temp_mean,
    if(count(windspeed) OVER week = 7, avg(windspeed) OVER week, NULL) AS rolling_wind_mean,
    if(count(humidity) OVER week = 7, avg(humidity) OVER week, NULL) AS rolling_humidity_mean"""

LAG_COLUMNS = """
    lag(t) OVER past AS temp_lag_1, lag(humidity) OVER past AS humidity_lag_1,
    lag(windspeed) OVER past AS windspeed_lag_1"""

_TREND_COLUMNS = each(
    "lag($) OVER past AS $_shift1, $ - lag($) OVER past AS $_diff1",
    ["pressure", "maxtemp", "temparature", "humidity"],
)


def readings_from_clause(table: str, partition_clause: str = "") -> str:
    """Build the FROM and WINDOW clauses for the readings, with NaN replaced by null.

    Defines the date ``d``, the mean temperature ``t`` and the ``past`` and ``week`` windows.
    """
    return f"""
    FROM (
        SELECT * REPLACE ({each(present("$") + " AS $", MEASUREMENTS)}),
            {present("(maxtemp + mintemp) / 2")} AS t,
            DATE '1970-01-01' + (if(day BETWEEN 1 AND 2932897, day, NULL) - 1) AS d
        FROM {table})
    WINDOW past AS ({partition_clause} ORDER BY id), week AS ({partition_clause} ORDER BY id ROWS 6 PRECEDING)"""


def _all_features_sql(table: str, target_expr: str) -> str:
    return f"""
    SELECT * EXCLUDE (season) FROM (
        SELECT id, {each("$", MEASUREMENTS)}, {target_expr} AS rainfall, {_CALENDAR_COLUMNS}, {_ROW_FEATURE_COLUMNS},
            {ROLLING_MEAN_COLUMNS}, {LAG_COLUMNS}, {_TREND_COLUMNS}, {_SEASON_FLAGS}
        {readings_from_clause(table)})"""


CALENDAR_FEATURES = f"SELECT id, {_CALENDAR_COLUMNS}, {_SEASON_FLAGS} {readings_from_clause('weather_train')}"

CALENDAR_FEATURES_FROM_TEXT = f"""
SELECT file_name, line_no, d AS observed_on, {_CALENDAR_COLUMNS}
FROM (
    SELECT *, trim(split_part(line, ',', 1), ' ') AS written,
        if(regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND written BETWEEN '1678' AND '2262', TRY_CAST(written AS DATE), NULL) AS d
    FROM csv_lines WHERE folder = 'rain_source' AND line_no > 0)
"""

ROW_FEATURES = (
    f"SELECT id, {_ROW_FEATURE_COLUMNS} {readings_from_clause('weather_train')}"
)

ROLLING_MEANS = (
    f"SELECT id, {ROLLING_MEAN_COLUMNS} {readings_from_clause('weather_train')}"
)

LAGS_AND_DIFFERENCES = f"SELECT id, {LAG_COLUMNS}, {_TREND_COLUMNS} {readings_from_clause('weather_train')}"

STATION_FEATURES = f"""
SELECT id, station, {ROLLING_MEAN_COLUMNS}, {LAG_COLUMNS}, {_TREND_COLUMNS}
{readings_from_clause("weather_train", "PARTITION BY station")}
"""

FEATURE_TABLE = f"""
SELECT 'train' AS dataset, * FROM ({_all_features_sql("weather_train", "rainfall")})
UNION ALL SELECT 'test', * FROM ({_all_features_sql("weather_test", "NULL::INT")})
"""

FEATURES_WITH_MISSING_VALUES = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM ({_all_features_sql("weather_train", "rainfall")}))
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
WHERE missing_count > 0
"""

COMBINED_SOURCES = f"""
WITH lines AS (SELECT *, {fields()} AS f FROM csv_lines WHERE folder = 'rain_source'),
headers AS (
    SELECT file_name, list_transform(f, lambda n: {strip_whitespace("n")}) AS names
    FROM lines WHERE line_no = 0),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS day FROM lines WHERE line_no > 0),
parsed AS (
    SELECT day + (SELECT coalesce(max(id), 0) FROM weather_train) AS id, day,
        {each(parse_double("f[list_position(names, '$')]") + " AS $", MEASUREMENTS)},
        CASE f[list_position(names, 'rainfall')] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS rainfall
    FROM numbered JOIN headers USING (file_name)
    WHERE len(f) = len(names) AND {is_well_quoted()})
SELECT *, 0 AS synthetic_indicator FROM parsed WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT id, day, {each(present("$"), MEASUREMENTS)}, rainfall, 1 FROM weather_train
"""
