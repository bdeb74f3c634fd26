"""Queries for consolidated reading and weather histories, time alignment and hourly AQI."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import preparation
from hazecast.plans import histories, hourly
from hazecast.queries.fragments import (
    AQI_SQL,
    PM25_WITHOUT_NAN_SQL,
    WEATHER_SQL,
    WEATHER_WITHOUT_NAN_SQL,
    instant_sql,
    wall_clock_sql,
)
from hazecast.queries.inputs import load_monthly_inputs, sensor_hours
from hazecast.session import new_scratch_path
from hazecast.sources.csv_files import store_csv
from hazecast.sources.tables import Tables

WEATHER_PERIOD = (date(2019, 12, 23), date(2020, 1, 23))


def consolidate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, typed, row-numbered PM2.5 history per sensor."""
    readings_df = Tables(spark, data_dir)["pm25_readings"]
    return preparation.consolidate_readings(
        readings_df, new_scratch_path(spark, "readings")
    ).table


CONSOLIDATE_READINGS_SQL = f"""
SELECT sensor_id,
    row_number() OVER (PARTITION BY sensor_id ORDER BY utc, clock, pm25) - 1 AS row_no,
    utc AS datetime_utc, clock AS datetime_local, pm25
FROM (
    SELECT *, {instant_sql("datetime_utc")} AS utc, {wall_clock_sql("datetime_local")} AS clock
    FROM (
        SELECT DISTINCT sensor_id, datetime_utc, datetime_local, {PM25_WITHOUT_NAN_SQL}
        FROM pm25_readings))
WHERE (utc IS NULL) = (datetime_utc IS NULL) AND (clock IS NULL) = (datetime_local IS NULL)
"""


def consolidate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, typed, row-numbered weather history per station."""
    weather_df = Tables(spark, data_dir)["weather_hours"]
    return preparation.consolidate_weather(
        weather_df, new_scratch_path(spark, "weather")
    ).table


CONSOLIDATE_WEATHER_SQL = f"""
SELECT location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY clock, {WEATHER_SQL}) - 1 AS row_no,
    clock AS datetime_local, {WEATHER_SQL}
FROM (
    SELECT *, {wall_clock_sql("datetime_local")} AS clock
    FROM (
        SELECT DISTINCT location_id, datetime_local, {WEATHER_WITHOUT_NAN_SQL} FROM weather_hours))
WHERE (clock IS NULL) = (datetime_local IS NULL)
"""


def weather_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather data for all stations from 2019-12-23 to 2020-01-23, inclusive."""
    return histories.weather_between(
        Tables(spark, data_dir)["weather_hours"], *WEATHER_PERIOD
    )


WEATHER_BETWEEN_DATES_SQL = f"""
SELECT * EXCLUDE (row_no) FROM ({CONSOLIDATE_WEATHER_SQL})
WHERE datetime_local::DATE BETWEEN DATE '2019-12-23' AND DATE '2020-01-23'
"""


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest readings for each sensor, with their AQI."""
    history_df = histories.reading_history(Tables(spark, data_dir)["pm25_readings"])
    return hourly.with_aqi(histories.first_readings(history_df))


FIRST_READINGS_SQL = f"""
SELECT *, {AQI_SQL} AS aqi FROM ({CONSOLIDATE_READINGS_SQL}) WHERE row_no < 10
"""


def align_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each PM2.5 sensor's hourly weather to its nearest reading within 30 minutes."""
    output_path = new_scratch_path(spark, "aligned")
    return preparation.align_weather_readings(
        *load_monthly_inputs(spark, data_dir), output_path
    ).table


NEAREST_READINGS_SQL = f"""
SELECT s.sensor_id, w.datetime_local, {WEATHER_SQL}, r.datetime_utc, r.pm25,
    abs(epoch(r.datetime_local) - epoch(w.datetime_local)) AS seconds_away
FROM sensors s
JOIN ({CONSOLIDATE_WEATHER_SQL}) w USING (location_id)
LEFT JOIN ({CONSOLIDATE_READINGS_SQL}) r ON r.sensor_id = s.sensor_id
    AND r.datetime_local >= w.datetime_local - INTERVAL 30 MINUTE
    AND r.datetime_local <= w.datetime_local + INTERVAL 30 MINUTE
WHERE s.parameter_name = 'pm25'
QUALIFY row_number() OVER (
    PARTITION BY s.sensor_id, w.row_no
    ORDER BY seconds_away, r.datetime_local,
        if(r.datetime_local <= w.datetime_local, -r.row_no, r.row_no)) = 1
"""

ALIGN_WEATHER_READINGS_SQL = (
    f"SELECT * EXCLUDE (seconds_away) FROM ({NEAREST_READINGS_SQL})"
)


def hourly_aqi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned hourly records whose nearest reading has a non-null AQI."""
    output_path = new_scratch_path(spark, "hours")
    return preparation.hourly_aqi_table(
        *load_monthly_inputs(spark, data_dir), output_path
    ).table


HOURLY_AQI_TABLE_SQL = f"""
SELECT *, {AQI_SQL} AS aqi FROM ({ALIGN_WEATHER_READINGS_SQL}) WHERE aqi IS NOT NULL
"""


def clean_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record per sensor and hour, then drop records with missing PM2.5."""
    hourly_df = sensor_hours(spark, data_dir)
    return preparation.clean_sensor_hours(
        hourly_df, new_scratch_path(spark, "clean")
    ).table


CLEAN_SENSOR_HOURS_SQL = f"""
SELECT sensor_id, datetime_local, {WEATHER_WITHOUT_NAN_SQL}, datetime_utc, pm25
FROM sensor_hours
QUALIFY pm25::VARCHAR NOT LIKE '%nan' AND row_number() OVER (
    PARTITION BY sensor_id, datetime_local ORDER BY load_no DESC, record_id DESC) = 1
"""


def add_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add AQI to the cleaned hourly records, with null outside the breakpoint ranges."""
    hourly_df = sensor_hours(spark, data_dir)
    return preparation.add_aqi(hourly_df, new_scratch_path(spark, "indexed")).table


ADD_AQI_SQL = f"SELECT *, {AQI_SQL} AS aqi FROM ({CLEAN_SENSOR_HOURS_SQL})"


def aqi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's AQI series, with one row per hour that has a non-null AQI."""
    hourly_df = sensor_hours(spark, data_dir)
    return preparation.export_aqi_series(
        hourly_df, new_scratch_path(spark, "series")
    ).table


AQI_SERIES_SQL = f"SELECT * FROM ({ADD_AQI_SQL}) WHERE aqi IS NOT NULL"


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw hourly records through CSV; lossless except that NaN becomes null."""
    return store_csv(sensor_hours(spark, data_dir), new_scratch_path(spark, "handover"))


STAGE_CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE ({WEATHER_WITHOUT_NAN_SQL}, {PM25_WITHOUT_NAN_SQL}) FROM sensor_hours
"""
