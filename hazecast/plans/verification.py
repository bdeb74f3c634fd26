"""Summarize issued forecasts and evaluate them against the observed AQI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.aqi import aqi_band
from hazecast.functions.clock import add_hours
from hazecast.functions.numbers import is_finite, is_finite_sql
from hazecast.operators.rows import latest_rows
from hazecast.schemas import HOUR_KEY

FORECAST_DAYS = 3
FORECAST_HOURS = 24 * FORECAST_DAYS
FORECAST_KEY = ("sensor_id", "model_version", "datetime_local")

_DAY_AHEAD = "int((horizon + 23) div 24) AS day_ahead"


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest version of each forecast, even if that version is empty."""
    return latest_rows(forecasts, FORECAST_KEY, ["forecast_id"])


def forecast_actual_pairs(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Join each finite prediction to the `actual` AQI, dropping hours with no observation."""
    columns = [
        name for name in forecasts.columns if name not in ("forecast_id", "predicted")
    ]
    actuals = series.selectExpr(
        "sensor_id", "datetime_local AS target_time", "aqi AS actual"
    )
    # Force a sort-merge join: both sides are far larger in memory than on disk, so neither is safe
    # to broadcast.
    return (
        forecasts.selectExpr(
            *columns, f"posexplode(slice(predicted, 1, {FORECAST_HOURS}))"
        )
        .selectExpr(*columns, "pos + 1 AS horizon", "col AS predicted")
        .where(is_finite("predicted"))
        .withColumn("target_time", add_hours("datetime_local", "horizon"))
        .join(actuals.hint("merge"), ["sensor_id", "target_time"])
        .select(*columns, "horizon", "target_time", "predicted", "actual")
    )


def skill_by_sensor(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compare forecast MAE with a persistence baseline per sensor, model and forecast day."""
    with_baseline = forecasts.join(
        series.selectExpr(*HOUR_KEY, "aqi AS unchanged"), list(HOUR_KEY)
    )
    return (
        forecast_actual_pairs(with_baseline, series)
        .groupBy("sensor_id", "model_version", F.expr(_DAY_AHEAD))
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(abs(predicted - actual)) AS mae"),
            F.expr("avg(abs(unchanged - actual)) AS persistence_mae"),
        )
        .withColumn("mae_ratio", F.try_divide("mae", "persistence_mae"))
    )


def band_confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Count each combination of actual and predicted band, with its share of the actual band."""
    actual_band_window = Window.partitionBy("model_version", "day_ahead", "actual_band")
    return (
        pairs.groupBy(
            "model_version",
            F.expr(_DAY_AHEAD),
            aqi_band("actual").alias("actual_band"),
            aqi_band("predicted").alias("predicted_band"),
        )
        .agg(F.count("*").alias("n_pairs"))
        .withColumn(
            "share", F.col("n_pairs") / F.sum("n_pairs").over(actual_band_window)
        )
    )


def error_sums(pairs: DataFrame) -> DataFrame:
    """Sum errors per sensor, model and target date, so each group can be updated independently."""
    return pairs.groupBy(
        "sensor_id", F.expr("date(target_time) AS local_date"), "model_version"
    ).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("sum(abs(predicted - actual)) AS absolute_error"),
        F.expr("sum(pow(predicted - actual, 2)) AS squared_error"),
    )


def daily_errors(partial_sums: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per model and target date from `error_sums` output."""
    return partial_sums.groupBy(
        "model_version", F.col("local_date").alias("target_date")
    ).agg(
        F.expr("sum(n_pairs) AS n_pairs"),
        F.expr("sum(absolute_error) / sum(n_pairs) AS mae"),
        F.expr("sqrt(sum(squared_error) / sum(n_pairs)) AS rmse"),
    )


def three_day_outlook(forecasts: DataFrame) -> DataFrame:
    """Compute the daily mean and earliest peak from each sensor's latest complete forecast."""
    complete = forecasts.where(
        f"size(predicted) >= {FORECAST_HOURS}"
        f" AND forall(slice(predicted, 1, {FORECAST_HOURS}), value -> {is_finite_sql('value')})"
    )
    return (
        latest_rows(
            complete, ["sensor_id"], ["datetime_local", "model_version", "forecast_id"]
        )
        .selectExpr("*", f"explode(sequence(1, {FORECAST_DAYS})) AS day_ahead")
        .selectExpr("*", "slice(predicted, 24 * day_ahead - 23, 24) AS day")
        .selectExpr(
            "*",
            "24 * (day_ahead - 1) + array_position(day, array_max(day)) AS peak_hour",
        )
        .select(
            "sensor_id",
            "day_ahead",
            "forecast_id",
            "datetime_local",
            F.expr(
                "aggregate(day, 0D, (total, value) -> total + value) / 24 AS mean_aqi"
            ),
            F.array_max("day").alias("max_aqi"),
            add_hours("datetime_local", "peak_hour").alias("peak_time"),
        )
    )
