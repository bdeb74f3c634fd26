"""Aggregate the observed AQI by day, pollution episode, calendar period and weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import PM25_BANDS, aqi_band
from hazecast.functions.clock import calendar_parts
from hazecast.operators.series import add_run_numbers
from hazecast.operators.statistics import describe
from hazecast.plans.hourly import choose_hourly_blocks
from hazecast.schemas import HOUR_KEY

UNHEALTHY_AQI = PM25_BANDS[3].index_low
WIND_SECTORS = 8


def _peak_time() -> Column:
    return F.expr("min_by(datetime_local, struct(-aqi, datetime_local)) AS peak_time")


def daily_summary(series: DataFrame) -> DataFrame:
    """Compute means, the earliest peak and hours per AQI band for each sensor and local date."""
    bands = range(1, len(PM25_BANDS) + 1)
    return (
        series.withColumn("band", aqi_band("aqi"))
        .groupBy("sensor_id", F.expr("date(datetime_local) AS local_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("pm25").alias("mean_pm25"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
            _peak_time(),
            *(
                F.expr(f"count_if(band = {band}) AS hours_band_{band}")
                for band in bands
            ),
        )
    )


def pollution_episodes(series: DataFrame, threshold: int = UNHEALTHY_AQI) -> DataFrame:
    """Summarize runs of consecutive hours with an AQI of at least `threshold`. A gap ends a run."""
    runs = add_run_numbers(
        *choose_hourly_blocks(series.select(*HOUR_KEY, "aqi")),
        offers=f"if(aqi >= {threshold}, datetime_local + INTERVAL 1 HOUR, NULL)",
        needs="datetime_local",
    )
    return (
        runs.where(f"aqi >= {threshold}")
        .groupBy("sensor_id", "run_no")
        .agg(
            F.min("datetime_local").alias("first_hour"),
            F.max("datetime_local").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.max("aqi").alias("max_aqi"),
            F.avg("aqi").alias("mean_aqi"),
            _peak_time(),
        )
        .drop("run_no")
    )


def calendar_profile(series: DataFrame) -> DataFrame:
    """Compute mean and exact median AQI by month, weekend flag and hour, across all sensors."""
    group_keys = ["month", "is_weekend", "hour"]
    df = series.withColumns(calendar_parts("datetime_local"))
    sensor_counts = df.groupBy(*group_keys).agg(
        F.count_distinct("sensor_id").alias("n_sensors")
    )
    return (
        describe(df, group_keys, "aqi", {"median_aqi": 0.5})
        .join(sensor_counts, group_keys)
        .withColumnsRenamed({"n_values": "n_hours", "mean_value": "mean_aqi"})
        .select(*group_keys, "n_hours", "n_sensors", "mean_aqi", "median_aqi")
    )


def aqi_by_weather(hours: DataFrame) -> DataFrame:
    """Aggregate each sensor's AQI by wind sector (0 is north) and precipitation flag."""
    width = 360 / WIND_SECTORS
    sector_sql = (
        f"int(floor((wind_direction + {width / 2}D) / {width}D) % {WIND_SECTORS})"
    )
    return (
        hours.where("wind_direction BETWEEN 0 AND 360 AND precipitation IS NOT NULL")
        .selectExpr("*", f"{sector_sql} AS wind_sector", "precipitation > 0 AS is_wet")
        .groupBy("sensor_id", "wind_sector", "is_wet")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("pm25").alias("mean_pm25"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )
