"""Clean ingested hourly records into the AQI series used by features and reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import PM25_BANDS, Band, pm25_to_aqi
from hazecast.operators.rows import latest_rows, nan_to_null
from hazecast.operators.series import Series, split_skewed_blocks
from hazecast.schemas import HOUR_COLUMNS, HOUR_KEY
from hazecast.sources.tables import stage

# A block spans 2,160 hours, so the default margins of 24 and 72 rows add under 5% to a shuffle.
HOURLY_SERIES = Series.by_wall_clock(
    ["sensor_id"], "datetime_local", timedelta(days=90)
)

# For each sensor and hour, the record that sorts highest on these columns is the latest version.
HOUR_VERSION_COLUMNS = ("load_no", "record_id")


def get_latest_hourly_records(sensor_hours: DataFrame) -> DataFrame:
    """Return the latest record for each sensor and hour, with NaN replaced by null."""
    return nan_to_null(latest_rows(sensor_hours, HOUR_KEY, HOUR_VERSION_COLUMNS))


def clean_hours(sensor_hours: DataFrame) -> DataFrame:
    """Return the latest records that have a PM2.5 value, with no fallback to older versions."""
    return (
        get_latest_hourly_records(sensor_hours)
        .where("pm25 IS NOT NULL")
        .selectExpr(*HOUR_COLUMNS)
    )


def with_aqi(df: DataFrame, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """Add an `aqi` column, which is null where `pm25` falls outside all bands."""
    return df.withColumn("aqi", pm25_to_aqi("pm25", bands))


def hours_with_aqi(hours: DataFrame, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """Add `aqi` and drop the hours where it is null, leaving gaps in the series."""
    return with_aqi(hours.selectExpr(*HOUR_COLUMNS), bands).where("aqi IS NOT NULL")


def aqi_series(
    sensor_hours: DataFrame, bands: Sequence[Band] = PM25_BANDS
) -> DataFrame:
    """Return one row for each sensor and hour whose latest record has an AQI."""
    return hours_with_aqi(get_latest_hourly_records(sensor_hours), bands)


def materialize_aqi_series(
    sensor_hours: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Materialize `aqi_series` for plans that scan it for both block rows and margins."""
    return stage(aqi_series(sensor_hours).select(*columns), "series")


def choose_hourly_blocks(df: DataFrame) -> tuple[DataFrame, Series]:
    """Assign rows to `HOURLY_SERIES` blocks, or to daily blocks for high-frequency sensors."""
    return split_skewed_blocks(df, HOURLY_SERIES, timedelta(days=1))


def get_latest_load_no(sensor_hours: DataFrame) -> int:
    """Return the latest load number, or 0 if nothing has been loaded."""
    return sensor_hours.agg(F.max("load_no")).first()[0] or 0
