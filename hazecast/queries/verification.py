"""Queries that verify issued forecasts against observations and compute model baselines."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.errors import horizon_errors, overall_errors, report_lines
from hazecast.plans import baselines, verification
from hazecast.queries.features import SPLIT_ROWS_SQL
from hazecast.queries.histories import AQI_SERIES_SQL
from hazecast.queries.inputs import (
    load_training_rows,
    load_aqi_series,
    load_materialized_aqi,
)
from hazecast.sources.tables import Tables

_ERRORS_SQL = """avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ** 2)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT actual) = 1 THEN bool_and(predicted = actual)::DOUBLE
        ELSE 1 - sum((predicted - actual) ** 2) / regr_sxx(actual, actual) END AS r2"""

_OVERALL_SQL = "avg(mae) AS mae, sqrt(avg(rmse ** 2)) AS rmse, avg(r2) AS r2"


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.get_latest_forecasts(
        Tables(spark, data_dir)["issued_forecasts"]
    )


def forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly prediction to the AQI observed at its target time."""
    series = load_aqi_series(spark, data_dir)
    return verification.forecast_actual_pairs(_forecasts(spark, data_dir), series)


FORECAST_ACTUAL_PAIRS_SQL = f"""
SELECT f.sensor_id, model_version, f.datetime_local, horizon, s.datetime_local AS target_time,
    predicted[horizon] AS predicted, aqi AS actual
FROM (
    SELECT *, unnest(range(1, 73))::INT AS horizon FROM issued_forecasts
    WHERE forecast_id IN (
        SELECT max(forecast_id) FROM issued_forecasts
        GROUP BY sensor_id, model_version, datetime_local)) f
JOIN ({AQI_SERIES_SQL}) s
    ON s.sensor_id = f.sensor_id AND s.datetime_local = f.datetime_local + to_hours(horizon)
WHERE isfinite(predicted[horizon])
"""


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model version and horizon."""
    return horizon_errors(forecast_actual_pairs(spark, data_dir), ["model_version"])


HORIZON_METRICS_SQL = f"""
SELECT model_version, horizon, count(*) AS n_pairs, {_ERRORS_SQL}
FROM ({FORECAST_ACTUAL_PAIRS_SQL}) GROUP BY model_version, horizon
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall error metrics per model version, weighting all horizons equally."""
    return overall_errors(horizon_metrics(spark, data_dir), ["model_version"])


FORECAST_METRICS_SQL = f"""
SELECT model_version, count(*) AS n_horizons, sum(n_pairs)::BIGINT AS n_pairs, {_OVERALL_SQL}
FROM ({HORIZON_METRICS_SQL}) GROUP BY model_version
"""


def horizon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the rounded error metrics at eight horizons as report lines."""
    return report_lines(horizon_metrics(spark, data_dir), ["model_version"])


HORIZON_REPORT_SQL = f"""
SELECT *, printf('+%02dh | MAE: %.2f | RMSE: %.2f | R²: %s', horizon, mae, rmse,
    coalesce(printf('%.4f', if(r2 = 0, 0, r2)), 'nan')) AS report_line
FROM (
    SELECT model_version, horizon, round(mae, 2) AS mae, round(rmse, 2) AS rmse, round(r2, 4) AS r2
    FROM ({HORIZON_METRICS_SQL}) WHERE horizon IN (1, 6, 12, 24, 36, 48, 60, 72))
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence (no-change) baseline on the validation and test splits."""
    return baselines.persistence_errors(load_training_rows(spark, data_dir))


PERSISTENCE_BASELINE_SQL = f"""
WITH errors AS (
    SELECT split, horizon, count(*) AS n_rows, {_ERRORS_SQL}
    FROM (
        SELECT split, aqi AS predicted, unnest(targets) AS actual,
            unnest(range(1, 73))::INT AS horizon
        FROM ({SPLIT_ROWS_SQL}) WHERE split <> 'train')
    GROUP BY split, horizon)
SELECT * FROM errors
UNION ALL
SELECT split, 0, n_rows, {_OVERALL_SQL} FROM errors GROUP BY split, n_rows
"""


def forecast_skill_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's MAE with the persistence baseline per sensor and forecast day."""
    return verification.skill_by_sensor(
        _forecasts(spark, data_dir), load_aqi_series(spark, data_dir)
    )


FORECAST_SKILL_BY_SENSOR_SQL = f"""
SELECT sensor_id, model_version, ceil(horizon / 24)::INT AS day_ahead, count(*) AS n_pairs,
    avg(abs(predicted - actual)) AS mae, avg(abs(aqi - actual)) AS persistence_mae,
    mae / nullif(persistence_mae, 0) AS mae_ratio
FROM ({FORECAST_ACTUAL_PAIRS_SQL}) JOIN ({AQI_SERIES_SQL}) USING (sensor_id, datetime_local)
GROUP BY sensor_id, model_version, day_ahead
"""


def forecast_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of AQI bands per model version and forecast day."""
    return verification.band_confusion_matrix(forecast_actual_pairs(spark, data_dir))


FORECAST_BAND_CONFUSION_SQL = f"""
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY model_version, day_ahead, actual_band) AS share
FROM (
    SELECT model_version, ceil(horizon / 24)::INT AS day_ahead,
        1 + len(list_filter(limits, lambda top: actual > top))::INT AS actual_band,
        1 + len(list_filter(limits, lambda top: round_even(predicted, 0) > top))::INT
            AS predicted_band,
        count(*) AS n_pairs
    FROM (SELECT *, [50, 100, 150, 200, 300, 400] AS limits FROM ({FORECAST_ACTUAL_PAIRS_SQL}))
    GROUP BY ALL)
"""


def three_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean and peak AQI of each sensor's latest complete forecast."""
    return verification.three_day_outlook(Tables(spark, data_dir)["issued_forecasts"])


THREE_DAY_OUTLOOK_SQL = """
SELECT sensor_id, ceil(h / 24)::INT AS day_ahead, forecast_id, datetime_local,
    avg(predicted[h]) AS mean_aqi, max(predicted[h]) AS max_aqi,
    first(datetime_local + to_hours(h) ORDER BY predicted[h] DESC, h) AS peak_time
FROM (
    SELECT *, unnest(range(1, 73)) AS h
    FROM (
        SELECT * FROM issued_forecasts
        WHERE len(list_filter(predicted[1:72], lambda value: isfinite(value))) = 72
        QUALIFY row_number() OVER (PARTITION BY sensor_id
            ORDER BY datetime_local DESC, model_version DESC, forecast_id DESC) = 1))
GROUP BY ALL
"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's next 72 hours by recursively applying a fitted AR(1) model."""
    return baselines.recursive_forecast(load_materialized_aqi(spark, data_dir))


RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE series AS ({AQI_SERIES_SQL}),
    steps AS (
        SELECT x.sensor_id, max(x.datetime_local) AS datetime_local, 0 AS horizon,
            regr_intercept(y.aqi, x.aqi) AS intercept, regr_slope(y.aqi, x.aqi) AS slope,
            arg_max(x.aqi, x.datetime_local)::DOUBLE AS predicted
        FROM series x
        LEFT JOIN series y
            ON y.sensor_id = x.sensor_id AND y.datetime_local = x.datetime_local + INTERVAL 1 HOUR
        GROUP BY x.sensor_id HAVING count(DISTINCT x.aqi) FILTER (y.aqi IS NOT NULL) > 1
        UNION ALL
        SELECT * REPLACE (
            horizon + 1 AS horizon,
            least(greatest(intercept + slope * predicted, 0), 500) AS predicted)
        FROM steps WHERE horizon < 72)
SELECT * FROM steps WHERE horizon > 0
"""
