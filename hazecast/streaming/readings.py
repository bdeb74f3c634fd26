"""Streaming jobs for out-of-order PM2.5 readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import to_micros, utc_hour
from hazecast.plans import histories
from hazecast.plans.hourly import with_aqi
from hazecast.session import concurrently
from hazecast.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)


def _readings_with_aqi(raw_readings: DataFrame) -> DataFrame:
    """Parse readings and keep those with a valid UTC timestamp and a non-null AQI."""
    projected = raw_readings.select("sensor_id", "datetime_utc", "received_at", "pm25")
    parsed = histories.parse_times(projected).drop("invalid_texts")
    return with_aqi(parsed).where("aqi IS NOT NULL AND datetime_utc IS NOT NULL")


class CurrentAqi(StreamJob):
    """Track each sensor's latest reading with an AQI. Streaming state is one row per sensor."""

    sources = ("pm25_readings",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "sensor_id bigint, datetime_utc timestamp, received_at timestamp, pm25 double, aqi int"
        self.table = self.open_table("current", schema, ["sensor_id"])

    def prepare(self, *streams: DataFrame) -> DataFrame:
        latest = F.max(F.struct("datetime_utc", "received_at", "pm25", "aqi")).alias(
            "newest"
        )
        readings = _readings_with_aqi(super().prepare(*streams))
        return readings.groupBy("sensor_id").agg(latest).select("sensor_id", "newest.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch)


class HourlyReadings(StreamJob):
    """Aggregate deduplicated readings by sensor and UTC hour.

    Lateness is based on each row's arrival time rather than a watermark, so batch order does not
    affect which rows are included.
    """

    sources = ("pm25_readings",)

    def __init__(
        self, spark: SparkSession, location: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, location)
        self.lateness = lateness
        self.readings = self.open_table(
            "readings",
            "sensor_id bigint, datetime_utc timestamp, pm25 double",
            ["sensor_id", "datetime_utc", "pm25"],
            "datetime_utc",
        )
        self.table = self.open_table(
            "hours",
            "sensor_id bigint, hour_utc timestamp, n_readings bigint, mean_pm25 double, "
            "max_aqi int",
            ["sensor_id", "hour_utc"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.unix_micros("received_at") - F.unix_micros(
            "datetime_utc"
        ) > to_micros(self.lateness)
        hour = utc_hour("datetime_utc").alias("hour_utc")
        readings, dates = self.pin(
            "readings", _readings_with_aqi(batch), "datetime_utc"
        )
        on_time = readings.where(~is_late)
        concurrently(
            self.spark,
            lambda: self.set_aside("late_readings", readings.where(is_late), batch_id),
            lambda: self.readings.write(on_time.select(*self.readings.key).distinct()),
        )
        self.table.write(
            with_aqi(self.readings.read(dates).select("*", hour))
            .join(
                on_time.select("sensor_id", hour).distinct(),
                self.table.key,
                "left_semi",
            )
            .groupBy(*self.table.key)
            .agg(
                F.count("*").alias("n_readings"),
                F.avg("pm25").alias("mean_pm25"),
                F.max("aqi").alias("max_aqi"),
            )
        )
