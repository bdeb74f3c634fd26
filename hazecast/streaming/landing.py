"""Streaming jobs that ingest raw API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import instant, wall_clock
from hazecast.plans.hourly import with_aqi
from hazecast.schemas import READING_COLUMNS, WEATHER_COLUMNS, WEATHER_VALUES_DDL
from hazecast.session import cached, concurrently
from hazecast.sources.responses import (
    read_documents,
    read_pages,
    get_rejected_responses,
)
from hazecast.streaming.job import StreamJob, keep_newer


class PageReadings(StreamJob):
    """Extract typed, deduplicated readings from valid measurement pages and add their AQI."""

    sources = ("measurement_pages",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = (
            "sensor_id bigint, datetime_utc timestamp, datetime_local timestamp_ntz, "
            "pm25 double, aqi int"
        )
        self.table = self.open_table("readings", schema, READING_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        time_cols = {
            "datetime_utc": instant("datetime_utc"),
            "datetime_local": wall_clock("datetime_local"),
        }
        has_invalid_time = (
            time_cols["datetime_utc"].isNull() | time_cols["datetime_local"].isNull()
        )
        with cached(read_pages(batch)) as pages:
            self.set_aside("unreadable_pages", get_rejected_responses(pages), batch_id)
            results = pages.selectExpr("page_id", "sensor_id", "inline(results)")
            invalid = results.where(has_invalid_time).withColumn(
                "reason", F.lit("invalid_time")
            )
            readings = (
                results.where(~has_invalid_time)
                .withColumns(time_cols)
                .select(*READING_COLUMNS)
            )
            concurrently(
                self.spark,
                lambda: self.set_aside("invalid_results", invalid, batch_id),
                # The key covers every reading column, so the upsert is idempotent.
                lambda: self.table.write(with_aqi(readings.distinct())),
            )


class CurrentWeather(StreamJob):
    """Keep one weather row per station and hour, from the latest valid document for that hour."""

    sources = ("weather_documents",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = (
            f"location_id bigint, datetime_local timestamp_ntz, {WEATHER_VALUES_DDL}, "
            "document_id bigint, fetched_at timestamp, list_position int"
        )
        key_cols = ["location_id", "datetime_local"]
        self.table = self.open_table("weather", schema, key_cols, "datetime_local")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version_cols = ["fetched_at", "document_id", "list_position"]
        with cached(read_documents(batch)) as documents:
            self.set_aside(
                "unsound_documents", get_rejected_responses(documents), batch_id
            )
            hours = (
                documents.where("reason IS NULL")
                .selectExpr("*", "posexplode(hours) AS (list_position, hour)")
                .select("location_id", "hour.*", *version_cols)
                .withColumn("datetime_local", wall_clock("datetime_local"))
            )
            hours, dates = self.pin("hours", hours, "datetime_local")
        valid_hours = hours.where("datetime_local IS NOT NULL")
        keep_newer(self.table, valid_hours, version_cols, dates)

    def result(self) -> DataFrame:
        return self.table.read().select(*WEATHER_COLUMNS, "document_id")
