"""Data profiling queries and reports on observed AQI."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.models import studies
from hazecast.plans import features, hourly, profiles, reports
from hazecast.plans.features import DEFAULT_FEATURE_SPEC
from hazecast.queries.features import (
    FEATURE_VIEW_TRAINING_DATA_SQL,
    LATEST_FEATURE_VECTORS_SQL,
    SPLIT_ROWS_SQL,
)
from hazecast.queries.histories import ADD_AQI_SQL, AQI_SERIES_SQL, HOURLY_AQI_TABLE_SQL
from hazecast.queries.inputs import (
    load_aligned_hours,
    load_training_rows,
    load_aqi_series,
    sensor_hours,
    load_materialized_aqi,
    load_materialized_series,
)
from hazecast.schemas import HOUR_KEY, WEATHER_VALUE_COLUMNS
from hazecast.sources.feature_store import to_examples
from hazecast.sources.tables import Tables, stage

_STATISTICS_SQL = """avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of raw PM2.5 per sensor."""
    return profiles.describe_readings(Tables(spark, data_dir)["pm25_readings"])


DESCRIBE_READINGS_SQL = f"""
SELECT sensor_id, count(value) AS n_values, {_STATISTICS_SQL}
FROM (SELECT sensor_id, if(isfinite(pm25), pm25, NULL) AS value FROM pm25_readings) GROUP BY ALL
"""


def hourly_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the cleaned hourly AQI table: type, counts and exact statistics."""
    hourly_df = hourly.with_aqi(hourly.clean_hours(sensor_hours(spark, data_dir)))
    return profiles.table_profile(hourly_df).drop("is_target")


HOURLY_TABLE_PROFILE_SQL = f"WITH hours AS ({ADD_AQI_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, '{dtype}' AS kind, count({name}) AS n_present,
    count(*) - count({name}) AS n_missing, {_STATISTICS_SQL}
FROM (SELECT {name}, ({value_expr})::DOUBLE AS value FROM hours)
"""
    for name, dtype, value_expr in (
        ("datetime_local", "timestamp", "NULL"),
        ("datetime_utc", "timestamp", "NULL"),
        ("aqi", "int", "aqi"),
        *(
            (n, "double", f"if(isfinite({n}), {n}, NULL)")
            for n in (*WEATHER_VALUE_COLUMNS, "pm25")
        ),
    )
)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the training table's 100 columns: type, counts and exact statistics."""
    return profiles.table_profile(load_training_rows(spark, data_dir))


FEATURE_TABLE_PROFILE_SQL = f"""
WITH examples AS ({FEATURE_VIEW_TRAINING_DATA_SQL}),
    numbers AS (
        SELECT unnest({[*DEFAULT_FEATURE_SPEC.feature_names, *DEFAULT_FEATURE_SPEC.target_names]}) AS column_name,
            unnest(features || labels) AS value
        FROM examples)
SELECT column_name,
    CASE WHEN column_name LIKE 'datetime%' THEN 'timestamp'
        WHEN regexp_matches(column_name, '^(aqi$|aqi_lag|target|hour|day|month|year|is_)')
        THEN 'int' ELSE 'double' END AS kind,
    column_name LIKE 'target%' AS is_target, (SELECT count(*) FROM examples) AS n_present,
    0::BIGINT AS n_missing, {_STATISTICS_SQL}
FROM (
    SELECT unnest(['datetime_local', 'datetime_utc']
        || {[*DEFAULT_FEATURE_SPEC.feature_names, *DEFAULT_FEATURE_SPEC.target_names]}) AS column_name)
LEFT JOIN (FROM numbers WHERE isfinite(value)) USING (column_name)
GROUP BY column_name
"""


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the 26 features with the target AQI at each of the 72 horizons."""
    return profiles.feature_target_correlation(load_training_rows(spark, data_dir))


FEATURE_TARGET_CORRELATION_SQL = f"""
SELECT feature_name, horizon::INT AS horizon, count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (
    SELECT *, unnest(range(1, 73)) AS horizon
    FROM (SELECT unnest({list(DEFAULT_FEATURE_SPEC.feature_names)}) AS feature_name))
LEFT JOIN (
    SELECT feature_name, x, unnest(range(1, 73)) AS horizon, unnest(labels) AS y
    FROM (
        SELECT unnest({list(DEFAULT_FEATURE_SPEC.feature_names)}) AS feature_name, unnest(features) AS x, labels
        FROM ({FEATURE_VIEW_TRAINING_DATA_SQL}))
    WHERE isfinite(x)) USING (feature_name, horizon)
GROUP BY feature_name, horizon
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the training table's 98 numeric columns."""
    return profiles.estimate_training_quartiles(load_training_rows(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of PM2.5, per monthly window and overall."""
    return profiles.estimate_reading_quantiles(Tables(spark, data_dir)["pm25_readings"])


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensor and sensor-hour counts per month, per year and overall."""
    return profiles.estimate_reporting_coverage(
        Tables(spark, data_dir)["pm25_readings"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the validation, test and live sets against the training set."""
    series = load_materialized_series(spark, data_dir)
    examples = to_examples(
        features.forecast_features(series), HOUR_KEY, DEFAULT_FEATURE_SPEC.feature_names
    )
    vectors = stage(features.latest_feature_vectors(series), "vectors")
    return profiles.feature_drift(studies.split_examples(examples), vectors)


_DRIFTING_SQL = ", ".join(
    (
        f"round({name}, 6) AS {name}"
        if name in DEFAULT_FEATURE_SPEC.rolling_names
        else f"{name}::DOUBLE AS {name}"
    )
    for name in DEFAULT_FEATURE_SPEC.feature_names
)

FEATURE_DRIFT_SQL = f"""
WITH sets AS (
    SELECT split AS row_set, {_DRIFTING_SQL} FROM ({SPLIT_ROWS_SQL})
    UNION ALL SELECT 'live', {_DRIFTING_SQL} FROM ({LATEST_FEATURE_VECTORS_SQL})),
cells AS (
    SELECT row_set, unnest({list(DEFAULT_FEATURE_SPEC.feature_names)}) AS feature_name,
        unnest([{", ".join(DEFAULT_FEATURE_SPEC.feature_names)}]) AS value
    FROM sets),
sides AS (
    SELECT unnest(if(row_set = 'train', ['validation', 'test', 'live'], [row_set])) AS compared,
        feature_name, value, if(row_set = 'train', value, NULL) AS old,
        if(row_set = 'train', NULL, value) AS new
    FROM cells WHERE isfinite(value)),
shares AS (
    SELECT *,
        count(old) OVER below / count(old) OVER whole
            - count(new) OVER below / count(new) OVER whole AS gap,
        new < min(old) OVER whole OR new > max(old) OVER whole AS outside
    FROM sides WINDOW whole AS (PARTITION BY compared, feature_name),
        below AS (PARTITION BY compared, feature_name ORDER BY value))
SELECT compared AS row_set, feature_name, count(old) AS n_train, count(new) AS n_values,
    avg(old) AS train_mean, avg(new) AS mean_value, max(abs(gap)) AS max_share_gap,
    count(*) FILTER (outside) AS n_outside
FROM shares GROUP BY ALL HAVING n_train > 0 AND n_values > 0
"""


def daily_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize AQI per sensor and local date, including the peak and hour counts per band."""
    return reports.daily_summary(load_aqi_series(spark, data_dir))


DAILY_AQI_SUMMARY_SQL = f"""
SELECT sensor_id, datetime_local::DATE AS local_date, count(*) AS n_hours, avg(pm25) AS mean_pm25,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    first(datetime_local ORDER BY aqi DESC, datetime_local) AS peak_time,
    count(*) FILTER (aqi BETWEEN 0 AND 50) AS hours_band_1,
    count(*) FILTER (aqi BETWEEN 51 AND 100) AS hours_band_2,
    count(*) FILTER (aqi BETWEEN 101 AND 150) AS hours_band_3,
    count(*) FILTER (aqi BETWEEN 151 AND 200) AS hours_band_4,
    count(*) FILTER (aqi BETWEEN 201 AND 300) AS hours_band_5,
    count(*) FILTER (aqi BETWEEN 301 AND 400) AS hours_band_6,
    count(*) FILTER (aqi BETWEEN 401 AND 500) AS hours_band_7
FROM ({AQI_SERIES_SQL}) GROUP BY ALL
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's runs of consecutive hours with an AQI of at least 151."""
    return reports.pollution_episodes(load_materialized_aqi(spark, data_dir))


POLLUTION_EPISODES_SQL = f"""
SELECT sensor_id, min(datetime_local) AS first_hour, max(datetime_local) AS last_hour,
    count(*) AS n_hours, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
    first(datetime_local ORDER BY aqi DESC, datetime_local) AS peak_time
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
        OVER (PARTITION BY sensor_id ORDER BY datetime_local) AS episode
    FROM (
        SELECT *, lag(aqi) OVER w >= 151
            AND lag(datetime_local) OVER w = datetime_local - INTERVAL 1 HOUR AS goes_on
        FROM ({AQI_SERIES_SQL}) WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime_local)))
WHERE aqi >= 151 GROUP BY sensor_id, episode
"""


def aqi_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide mean and median AQI by month, weekend flag and hour of day."""
    return reports.calendar_profile(load_aqi_series(spark, data_dir))


AQI_CALENDAR_PROFILE_SQL = f"""
SELECT month(datetime_local)::INT AS month, (isodow(datetime_local) > 5)::INT AS is_weekend,
    hour(datetime_local)::INT AS hour, count(*) AS n_hours, count(DISTINCT sensor_id) AS n_sensors,
    avg(aqi) AS mean_aqi, quantile_cont(aqi, 0.5) AS median_aqi
FROM ({AQI_SERIES_SQL}) GROUP BY ALL
"""


def aqi_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI from the monthly chunks by sensor, wind sector and precipitation flag."""
    return reports.aqi_by_weather(
        hourly.hours_with_aqi(load_aligned_hours(spark, data_dir))
    )


AQI_BY_WEATHER_SQL = f"""
SELECT sensor_id, floor((wind_direction + 22.5) / 45)::INT % 8 AS wind_sector,
    precipitation > 0 AS is_wet, count(*) AS n_hours, avg(pm25) AS mean_pm25, avg(aqi) AS mean_aqi,
    max(aqi) AS max_aqi
FROM ({HOURLY_AQI_TABLE_SQL})
WHERE wind_direction BETWEEN 0 AND 360 AND precipitation IS NOT NULL GROUP BY ALL
"""
