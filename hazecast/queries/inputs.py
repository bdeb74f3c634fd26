"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import features, histories, hourly
from hazecast.schemas import HOUR_KEY
from hazecast.session import concurrently
from hazecast.sources.tables import Tables, stage


def load_monthly_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the sensor, monthly weather and monthly PM2.5 tables."""
    tables = Tables(spark, data_dir)
    return tables["sensors"], tables["weather_hours"], tables["pm25_readings"]


def load_materialized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the consolidated reading history so its timestamps are parsed only once."""
    return stage(
        histories.reading_history(Tables(spark, data_dir)["pm25_readings"]), "readings"
    )


def load_aligned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly weather joined to the nearest reading, including the time difference."""
    tables = Tables(spark, data_dir)
    weather_df, readings_df = concurrently(
        spark,
        lambda: stage(histories.weather_history(tables["weather_hours"]), "weather"),
        lambda: load_materialized_readings(spark, data_dir),
    )
    return histories.align_weather_with_readings(
        tables["sensors"], weather_df, readings_df
    )


def sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw hourly sensor records."""
    return Tables(spark, data_dir)["sensor_hours"]


def load_aqi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per sensor and hour, dropping those with a null AQI."""
    return hourly.aqi_series(sensor_hours(spark, data_dir))


def load_materialized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the AQI series to avoid recomputation in plans that read it repeatedly."""
    return hourly.materialize_aqi_series(sensor_hours(spark, data_dir))


def load_materialized_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_materialized_series`, but with only the sensor, hour and AQI columns."""
    return hourly.materialize_aqi_series(
        sensor_hours(spark, data_dir), [*HOUR_KEY, "aqi"]
    )


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly records that have all features and all 72 targets."""
    return features.forecast_features(load_materialized_series(spark, data_dir))
