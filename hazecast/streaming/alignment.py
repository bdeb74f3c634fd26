"""Join streams of hourly weather and readings by nearest timestamp."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import wall_clock
from hazecast.plans import histories, refresh
from hazecast.plans.collection import pm25_sensors
from hazecast.plans.refresh import on_dates
from hazecast.schemas import (
    HOUR_COLUMNS,
    READING_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_VALUES_DDL,
)
from hazecast.session import cached, concurrently
from hazecast.sources.dates import Dates
from hazecast.sources.keyed_table import KeyedTable
from hazecast.streaming.job import StreamJob, interleave, rows_from


def _deduplicate_with_date(df: DataFrame, owner: str) -> DataFrame:
    local_date = wall_clock("datetime_local").cast("date")
    return histories.deduplicate_raw_rows(df, owner).withColumn(
        "local_date", local_date
    )


class AlignedHours(StreamJob):
    """Match each hour in the weather stream to its nearest reading in the readings stream.

    Both inputs are stored raw because deduplication compares raw values. Each micro-batch
    recomputes the sensor-days its rows can affect, regardless of which input arrived first.
    """

    sources = ("weather_hours", "pm25_readings")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sensors: DataFrame,
        tolerance: timedelta = histories.TOLERANCE,
    ):
        super().__init__(spark, location)
        self.sensors = pm25_sensors(sensors)
        self.tolerance = tolerance
        self.weather = self.open_table(
            "weather",
            f"location_id bigint, datetime_local string, {WEATHER_VALUES_DDL}, local_date date",
            [*WEATHER_COLUMNS, "local_date"],
            "local_date",
        )
        self.readings = self.open_table(
            "readings",
            "sensor_id bigint, datetime_utc string, datetime_local string, pm25 double, "
            "local_date date",
            [*READING_COLUMNS, "local_date"],
            "local_date",
        )
        self.table = self.open_table(
            "aligned",
            f"sensor_id bigint, datetime_local timestamp_ntz, {WEATHER_VALUES_DDL}, "
            "datetime_utc timestamp, pm25 double, local_date date",
            ["sensor_id", "local_date"],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        weather, readings = streams
        return interleave(
            weather=weather.select(*WEATHER_COLUMNS),
            readings=readings.select(*READING_COLUMNS),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_and_quarantine(
            quarantine_name: str, df: DataFrame, table: KeyedTable
        ) -> None:
            table.write(df)
            self.set_aside(
                quarantine_name,
                histories.filter_invalid_rows(histories.parse_times(df)),
                batch_id,
            )

        with (
            cached(
                _deduplicate_with_date(rows_from(batch, "weather"), "location_id")
            ) as weather,
            cached(
                _deduplicate_with_date(rows_from(batch, "readings"), "sensor_id")
            ) as readings,
        ):
            concurrently(
                self.spark,
                lambda: upsert_and_quarantine("invalid_weather", weather, self.weather),
                lambda: upsert_and_quarantine(
                    "invalid_readings", readings, self.readings
                ),
            )
            station_days = weather.select("location_id", "local_date").distinct()
            affected_days = station_days.join(self.sensors, "location_id").select(
                *self.table.key
            )
            affected_days = affected_days.union(
                self._days_served_by(readings)
            ).distinct()
            days, dates = self.pin("days", affected_days, "local_date")
        self._realign(days, dates)

    def _days_served_by(self, readings: DataFrame) -> DataFrame:
        """Return the sensor-days that overlap the tolerance window of any reading."""
        local_ts = F.col("datetime_local")
        start, end = (
            ts.cast("date")
            for ts in (local_ts - self.tolerance, local_ts + self.tolerance)
        )
        parsed = histories.parse_times(readings.select("sensor_id", "datetime_local"))
        return parsed.select(
            "sensor_id", F.explode(F.sequence(start, end)).alias("local_date")
        )

    def _realign(self, days: DataFrame, dates: Dates) -> None:
        padding_days = math.ceil(self.tolerance / timedelta(days=1))
        station_days = days.join(self.sensors, "sensor_id").select(
            "location_id", "local_date"
        )
        station_days, _ = self.pin("stations", station_days, "local_date")
        search_days = refresh.days_around(days, padding_days, padding_days)
        weather = self.weather.read(
            dates, partial(on_dates, days=station_days, owner="location_id")
        )
        readings = self.readings.read(
            dates.widened(padding_days, padding_days),
            partial(on_dates, days=search_days),
        )
        hours = on_dates(weather.join(self.sensors, "location_id"), days)
        with (
            cached(histories.filter_valid_rows(histories.parse_times(hours))) as hours,
            cached(
                histories.filter_valid_rows(histories.parse_times(readings))
            ) as readings,
        ):
            aligned = histories.match_readings(hours, readings, self.tolerance)
            self.table.write(aligned.select(*HOUR_COLUMNS, "local_date"), cleared=days)

    def result(self) -> DataFrame:
        return self.table.read().drop("local_date")
