"""CLI option definitions and the command context built from the parsed arguments."""

import argparse
import json
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.aqi import PM25_BANDS, Band
from hazecast.jobs import ingestion
from hazecast.jobs.forecasting import TRIAL_DEPTHS
from hazecast.jobs.training_tables import TRAINING_TABLE, TRAINING_VIEW
from hazecast.models.forest import ForestSettings
from hazecast.operators.split import SPLIT_POINTS
from hazecast.plans import collection, histories, hourly, network
from hazecast.plans.features import (
    SINGLE_TARGET_ROWS,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
)
from hazecast.queries.catalog import discover_queries
from hazecast.schemas import TABLE_SCHEMAS
from hazecast.sources.feature_store import FeatureStore, Versioned
from hazecast.sources.monthly_files import READING_FILES, WEATHER_FILES, read_folder
from hazecast.sources.tables import Tables
from hazecast.streaming.readings import ALLOWED_LATENESS


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_versioned(text: str) -> Versioned:
    name, version = text.split(":")
    return Versioned(name, int(version))


def _parse_bands(text: str) -> list[Band]:
    return [Band(*band) for band in json.loads(text)]


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _option(help_text: str, arg_type=str, **kwargs) -> dict:
    return {"help": help_text, "type": arg_type, **kwargs}


_DEFAULT_FOREST_SETTINGS = ForestSettings()

OPTIONS = {
    "--master": _option("the Spark master, unless spark-submit gives it"),
    "--conf": _option(
        "a Spark setting", _parse_key_value, action="append", metavar="KEY=VALUE"
    ),
    "name": _option("the query", choices=sorted(discover_queries()), metavar="NAME"),
    "--data": _option("the folder that holds <table>.parquet for each input table"),
    "--input": _option(
        "another location for one table",
        _parse_key_value,
        action="append",
        metavar="TABLE=PATH",
    ),
    "--monthly-readings": _option(
        "the output of ingest-pages, in place of pm25_readings"
    ),
    "--monthly-weather": _option(
        "the output of ingest-weather, in place of weather_hours"
    ),
    "--output": _option("the folder that the job writes to", required=True),
    "--folder": _option("a folder of CSV files", required=True),
    "--location": _option("the folder of a keyed table", required=True),
    "--from-folder": _option("read files from this folder, in place of reading_files"),
    "--weather-folder": _option(
        "read files from this folder, in place of weather_files"
    ),
    "--station": _option(
        "the station of all files, unless they lie under location_id=<id>/", int
    ),
    "--id": _option(
        "the sensor or station that the files belong to", int, required=True
    ),
    "--sensor": _option(
        "the sensor of all files, unless they lie under sensor_id=<id>/", int
    ),
    "--ids": _option("only these sensors or stations", int, nargs="+"),
    "--load": _option(
        "the number of the delivery (default: the newest, or 1 on import)", int
    ),
    "--start": _option(
        "the first instant, with offset", datetime.fromisoformat, required=True
    ),
    "--end": _option(
        "the instant after the last", datetime.fromisoformat, required=True
    ),
    "--first": _option(
        "the first date", date.fromisoformat, default=collection.HISTORY_START
    ),
    "--last": _option(
        "the last date", date.fromisoformat, default=collection.HISTORY_END
    ),
    "--radius": _option(
        "in metres (default: %(default)s)", float, default=network.RADIUS_M
    ),
    "--limit": _option(
        "stations per place (default: 20)", int, default=network.STATIONS_PER_PLACE
    ),
    "--tolerance": _option(
        "in minutes (default: 30)", _parse_minutes, default=histories.TOLERANCE
    ),
    "--bands": _option(
        "JSON rows like [[0, 12.0, 0, 50], …]", _parse_bands, default=PM25_BANDS
    ),
    "--lags": _option(
        "in rows (default: %(default)s)",
        int,
        nargs="+",
        default=DEFAULT_FEATURE_SPEC.lags,
    ),
    "--rolling-sizes": _option(
        "in rows (default: %(default)s)",
        int,
        nargs="+",
        default=DEFAULT_FEATURE_SPEC.rolling_sizes,
    ),
    "--horizons": _option(
        "in hours (default: 1 to 72)",
        int,
        nargs="+",
        default=DEFAULT_FEATURE_SPEC.horizons,
    ),
    "--target-rows": _option(
        "rows to the target (default: 72)", int, default=SINGLE_TARGET_ROWS
    ),
    "--points": _option(
        "where training and validation end", float, nargs=2, default=SPLIT_POINTS
    ),
    "--gap": _option(
        "leave out rows this many hours before a later split", _parse_hours
    ),
    "--store": _option("the folder of the feature store", required=True),
    "--table": _option(
        "the feature table, as NAME:VERSION", _parse_versioned, default=TRAINING_TABLE
    ),
    "--view": _option(
        "the feature view, as NAME:VERSION", _parse_versioned, default=TRAINING_VIEW
    ),
    "--model": _option("the folder of the saved model", required=True),
    "--trees": _option(
        "per horizon (default: %(default)s)",
        int,
        default=_DEFAULT_FOREST_SETTINGS.n_trees,
    ),
    "--max-depth": _option("of a tree (default: no limit, which for MLlib is 30)", int),
    "--seed": _option(
        "of all random choices (default: %(default)s)",
        int,
        default=_DEFAULT_FOREST_SETTINGS.seed,
    ),
    "--min-leaf": _option(
        "the fewest rows in a leaf", int, default=_DEFAULT_FOREST_SETTINGS.min_leaf
    ),
    "--min-split": _option(
        "the fewest rows that are divided",
        int,
        default=_DEFAULT_FOREST_SETTINGS.min_split,
    ),
    "--depths": _option(
        "to try (default: %(default)s)", int, nargs="+", default=TRIAL_DEPTHS
    ),
    "--lateness": _option(
        "in hours (default: 24)", _parse_hours, default=ALLOWED_LATENESS
    ),
    "--every": _option(
        "keep running at this interval, like '1 minute' (default: catch up, stop)"
    ),
    "--files-per-batch": _option("the most files of a table in one batch", int),
}

INPUT_OPTIONS = ("--data", "--input")
MONTHLY_OPTIONS = (*INPUT_OPTIONS, "--monthly-readings", "--monthly-weather")
READING_FOLDER_OPTIONS = ("--from-folder", "--sensor")
WEATHER_FOLDER_OPTIONS = ("--weather-folder", "--station")
FEATURE_SPEC_OPTIONS = ("--lags", "--rolling-sizes", "--horizons")
FOREST_OPTIONS = ("--trees", "--max-depth", "--seed", "--min-leaf", "--min-split")
STREAM_OPTIONS = (*INPUT_OPTIONS, "--output", "--every", "--files-per-batch")


class Request(argparse.Namespace):
    """Parsed CLI arguments, with properties that build job inputs and settings from them."""

    spark: SparkSession

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.data, dict(self.input or ()))

    @property
    def sensor_hours(self) -> DataFrame:
        return self.tables["sensor_hours"]

    @property
    def series(self) -> DataFrame:
        return hourly.materialize_aqi_series(self.sensor_hours)

    @property
    def reading_files(self) -> DataFrame:
        if self.from_folder:
            return read_folder(self.spark, self.from_folder, READING_FILES, self.sensor)
        return self.tables["reading_files"]

    @property
    def weather_files(self) -> DataFrame:
        if self.weather_folder:
            return read_folder(
                self.spark, self.weather_folder, WEATHER_FILES, self.station
            )
        return self.tables["weather_files"]

    @property
    def sensors_of_files(self) -> DataFrame:
        if self.sensor is None or self.station is None:
            return self.tables["sensors"]
        return self.spark.createDataFrame(
            [(self.sensor, self.station, "pm25")], TABLE_SCHEMAS["sensors"]
        )

    @property
    def readings(self) -> DataFrame:
        if self.monthly_readings:
            return ingestion.read_monthly_readings(self.spark, self.monthly_readings)
        return self.tables["pm25_readings"]

    @property
    def weather(self) -> DataFrame:
        if self.monthly_weather:
            return ingestion.read_monthly_weather(self.spark, self.monthly_weather)
        return self.tables["weather_hours"]

    @property
    def monthly(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.tables["sensors"], self.weather, self.readings

    @property
    def feature_store(self) -> FeatureStore:
        return FeatureStore(self.spark, self.store)

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(
            tuple(self.lags), tuple(self.rolling_sizes), tuple(self.horizons)
        )

    @property
    def sizes(self) -> ForestSettings:
        return ForestSettings(
            self.trees, self.max_depth, self.seed, self.min_leaf, self.min_split
        )
