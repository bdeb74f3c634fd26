"""CLI handlers, one per job. Function names become command names and docstrings become help."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.cli.options import (
    INPUT_OPTIONS,
    MONTHLY_OPTIONS,
    READING_FOLDER_OPTIONS,
    FOREST_OPTIONS,
    FEATURE_SPEC_OPTIONS,
    STREAM_OPTIONS,
    WEATHER_FOLDER_OPTIONS,
    Request,
)
from hazecast.jobs import (
    end_to_end,
    forecasting,
    ingestion,
    preparation,
    training_tables,
)
from hazecast.jobs.output import JobOutput, JobResult
from hazecast.models import studies
from hazecast.models.forest import Forest
from hazecast.plans import collection, features, histories, hourly, network
from hazecast.queries.catalog import discover_queries
from hazecast.sources.csv_files import read_csv_inferred
from hazecast.sources.keyed_table import KeyedTable
from hazecast.sources.monthly_files import HOURLY_FILES, WEATHER_FILES, read_folder
from hazecast.streaming import alignment, forecasts, hours, landing, readings
from hazecast.streaming.job import StreamJob
from hazecast.streaming.replay import landing_stream

CommandHandler = Callable[[Request], JobResult]

COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def command(*options: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function as a CLI command with the given options."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


def _write_result(df: DataFrame, request: Request) -> JobResult:
    return JobOutput(request.output).finish(df, as_csv=False)


def _result_with_row_count(df: DataFrame) -> JobResult:
    return JobResult(df, {"rows_in_table": df.count()})


@command(*INPUT_OPTIONS, "--output", "--radius", "--limit")
def nearby_stations(request: Request) -> JobResult:
    """Find the nearest stations within a radius of each place."""
    places_df = request.tables["places"]
    stations_df = request.tables["stations"]
    nearby_df = network.stations_within_radius(
        places_df, stations_df, request.radius, request.limit
    )
    return _write_result(nearby_df, request)


@command(*INPUT_OPTIONS, "--output", "--first", "--last")
def month_windows(request: Request) -> JobResult:
    """List the monthly request windows covering a date range for each PM2.5 sensor."""
    sensors_df = request.tables["sensors"]
    return _write_result(
        collection.build_monthly_windows(sensors_df, request.first, request.last),
        request,
    )


@command(*INPUT_OPTIONS, "--output")
def ingest_pages(request: Request) -> JobResult:
    """Convert completed measurement page downloads to CSV per sensor and month."""
    return ingestion.ingest_measurement_pages(
        request.tables["measurement_pages"], request.output
    )


@command(*INPUT_OPTIONS, "--output")
def ingest_weather(request: Request) -> JobResult:
    """Convert valid weather documents to CSV per station and month."""
    return ingestion.ingest_weather_documents(
        request.tables["weather_documents"], request.output
    )


@command(*INPUT_OPTIONS, "--output", "--start", "--end", "--ids")
def export_readings(request: Request) -> JobResult:
    """Export the downloaded readings between two timestamps as one CSV dataset."""
    pages_df = request.tables["measurement_pages"]
    period = (request.start, request.end)
    return ingestion.export_period_readings(
        pages_df, request.output, *period, request.ids
    )


@command(*MONTHLY_OPTIONS, "--output", "--first", "--last", "--ids")
def export_weather(request: Request) -> JobResult:
    """Export the weather between two local dates (inclusive) as one CSV dataset."""
    weather_df = histories.weather_between(
        request.weather, request.first, request.last, request.ids
    )
    return JobOutput(request.output).finish(weather_df)


@command(*INPUT_OPTIONS, "--output", *READING_FOLDER_OPTIONS)
def merge_files(request: Request) -> JobResult:
    """Merge monthly PM2.5 files with different schemas and deduplicate the readings."""
    return ingestion.merge_reading_files(request.reading_files, request.output)


@command(*INPUT_OPTIONS, "--output", *WEATHER_FOLDER_OPTIONS)
def merge_weather(request: Request) -> JobResult:
    """Merge monthly weather files with different schemas into one sorted history per station."""
    return ingestion.merge_weather_files(request.weather_files, request.output)


@command("--folder", "--output")
def import_csv(request: Request) -> JobResult:
    """Convert a CSV file with a header to Parquet, inferring the schema."""
    df = read_csv_inferred(request.spark, request.folder)
    return _write_result(df, request).after({"types": dict(df.dtypes)})


@command("--folder", "--id", "--output")
def import_weather(request: Request) -> JobResult:
    """Import one station's monthly weather files as the weather_hours table."""
    files_df = read_folder(request.spark, request.folder, WEATHER_FILES, request.id)
    return ingestion.import_weather_files(files_df, request.output)


@command("--folder", "--id", "--output", "--load")
def import_hours(request: Request) -> JobResult:
    """Import one sensor's hourly weather and PM2.5 files as the sensor_hours table."""
    files_df = read_folder(request.spark, request.folder, HOURLY_FILES, request.id)
    return ingestion.import_hourly_files(files_df, request.output, request.load or 1)


@command(*INPUT_OPTIONS, "--output")
def refresh_chunks(request: Request) -> JobResult:
    """Overwrite only the monthly chunks that were re-downloaded."""
    monthly_df = request.tables["pm25_readings"]
    pages_df = request.tables["measurement_pages"]
    return ingestion.refresh_monthly_chunks(monthly_df, pages_df, request.output)


@command(*MONTHLY_OPTIONS, "--output")
def consolidate_readings(request: Request) -> JobResult:
    """Merge monthly PM2.5 rows into one typed, sorted history per sensor."""
    return preparation.consolidate_readings(request.readings, request.output)


@command(*MONTHLY_OPTIONS, "--output")
def consolidate_weather(request: Request) -> JobResult:
    """Merge monthly weather rows into one typed, sorted history per station."""
    return preparation.consolidate_weather(request.weather, request.output)


@command(*MONTHLY_OPTIONS, "--output", "--tolerance")
def align(request: Request) -> JobResult:
    """Join each hourly weather row to the PM2.5 reading nearest in time."""
    return preparation.align_weather_readings(
        *request.monthly, request.output, request.tolerance
    )


@command(*MONTHLY_OPTIONS, "--output", "--tolerance", "--bands")
def hourly_aqi(request: Request) -> JobResult:
    """Build the hourly weather and AQI table from the monthly rows."""
    params = request.tolerance, request.bands
    return preparation.hourly_aqi_table(*request.monthly, request.output, *params)


@command(*INPUT_OPTIONS, "--output")
def clean_hours(request: Request) -> JobResult:
    """Audit the ingested hourly rows and keep the current versions that have a PM2.5 value."""
    return preparation.clean_sensor_hours(request.sensor_hours, request.output)


@command(*INPUT_OPTIONS, "--output", "--bands")
def add_aqi(request: Request) -> JobResult:
    """Add the AQI to the cleaned hourly rows and list those where it cannot be computed."""
    return preparation.add_aqi(request.sensor_hours, request.output, request.bands)


@command(*INPUT_OPTIONS, "--output", "--bands")
def aqi_series(request: Request) -> JobResult:
    """Build the hourly AQI time series for each sensor."""
    return preparation.export_aqi_series(
        request.sensor_hours, request.output, request.bands
    )


@command(*INPUT_OPTIONS, "--output", *FEATURE_SPEC_OPTIONS, "--target-rows")
def single_target_features(request: Request) -> JobResult:
    """Build the training table with a single target a fixed number of rows ahead."""
    return training_tables.single_target_features(
        request.sensor_hours, request.output, request.spec, request.target_rows
    )


@command(*INPUT_OPTIONS, "--output", *FEATURE_SPEC_OPTIONS)
def forecast_features(request: Request) -> JobResult:
    """Build the training table with one target per horizon."""
    return training_tables.forecast_features(
        request.sensor_hours, request.output, request.spec
    )


@command(*MONTHLY_OPTIONS, "--output", *FEATURE_SPEC_OPTIONS)
def build_training_table(request: Request) -> JobResult:
    """Build the multi-horizon training table from the monthly PM2.5 and weather rows."""
    return training_tables.build_training_table(
        *request.monthly, request.output, request.spec
    )


@command(*INPUT_OPTIONS, "--output", *FEATURE_SPEC_OPTIONS, "--points")
def split(request: Request) -> JobResult:
    """Split each sensor's training rows chronologically into train, validation and test sets."""
    features_df = features.forecast_features(request.series, request.spec)
    return _write_result(
        features.chronological_split(features_df, request.spec, request.points), request
    )


@command(*INPUT_OPTIONS, "--store", "--table", *FEATURE_SPEC_OPTIONS)
def publish_features(request: Request) -> JobResult:
    """Build training rows from the ingested hourly data and upsert them into a feature table."""
    table = training_tables.publish_hours(
        request.feature_store, request.sensor_hours, request.table, request.spec
    )
    return _result_with_row_count(table.read())


@command(*INPUT_OPTIONS, "--store", "--table", *FEATURE_SPEC_OPTIONS, "--load")
def refresh_features(request: Request) -> JobResult:
    """Incrementally refresh a feature table with the changes from a given load onward."""
    hourly_df = request.sensor_hours
    table = request.feature_store.table(request.table)
    start_load_no = (
        hourly.get_latest_load_no(hourly_df) if request.load is None else request.load
    )
    incremental_df = hourly_df.where(F.col("load_no") >= start_load_no)
    return training_tables.refresh_training_table(
        table, hourly_df, incremental_df, request.spec
    )


@command(*INPUT_OPTIONS, "--output", "--store", "--table", *FEATURE_SPEC_OPTIONS)
def payloads_to_features(request: Request) -> JobResult:
    """Run or resume the pipeline from raw API responses to the feature table."""
    table_names = "measurement_pages", "weather_documents", "sensors"
    inputs = (request.tables[name] for name in table_names)
    return end_to_end.payloads_to_feature_table(
        *inputs, request.feature_store, request.output, request.table, request.spec
    )


@command(
    *INPUT_OPTIONS,
    *READING_FOLDER_OPTIONS,
    *WEATHER_FOLDER_OPTIONS,
    "--output",
    "--store",
    "--model",
    *FOREST_OPTIONS,
    *FEATURE_SPEC_OPTIONS
)
def files_to_forecast(request: Request) -> JobResult:
    """Run the pipeline from monthly CSV files to a trained model and per-sensor forecasts."""
    inputs = request.reading_files, request.weather_files, request.sensors_of_files
    return end_to_end.files_to_forecast(
        *inputs,
        request.feature_store,
        request.model,
        request.output,
        request.sizes,
        request.spec
    )


@command("--store", "--view", "--table", *FEATURE_SPEC_OPTIONS)
def define_view(request: Request) -> JobResult:
    """Define a feature view specifying a feature table's feature and label columns."""
    return training_tables.define_training_view(
        request.feature_store, request.view, request.table, request.spec
    )


@command("--location")
def compact(request: Request) -> JobResult:
    """Compact a keyed table and report the data folder still in use."""
    table = KeyedTable(request.spark, request.location)
    table.compact()
    return JobResult(table.read(), {"folders_in_use": table.folders_in_use()})


@command("--store", "--view", "--model", *FOREST_OPTIONS, "--gap")
def train(request: Request) -> JobResult:
    """Train, evaluate and save one ensemble per horizon of a feature view."""
    view = request.feature_store.view(request.view)
    return forecasting.train_and_evaluate(
        view, request.model, request.sizes, request.gap
    )


@command(
    *INPUT_OPTIONS, "--model", *FOREST_OPTIONS, *FEATURE_SPEC_OPTIONS, "--target-rows"
)
def train_single_target(request: Request) -> JobResult:
    """Train, evaluate and save a single-target ensemble."""
    return forecasting.train_single_target(
        request.sensor_hours,
        request.model,
        request.sizes,
        request.spec,
        request.target_rows,
    )


@command(*INPUT_OPTIONS, "--model", "--output", *FOREST_OPTIONS, *FEATURE_SPEC_OPTIONS)
def train_per_sensor(request: Request) -> JobResult:
    """Train and save one model per sensor, and write their test errors."""
    return forecasting.train_per_sensor(
        request.sensor_hours, request.model, request.output, request.sizes, request.spec
    )


@command(*INPUT_OPTIONS, "--model", "--output", *FOREST_OPTIONS, "--depths")
def tune(request: Request) -> JobResult:
    """Tune the tree depth per forecast day on the validation set and save the best models."""
    return forecasting.tune_on_validation(
        request.sensor_hours,
        request.model,
        request.output,
        request.sizes,
        depths=request.depths,
    )


@command("--store", "--view", "--model", "--output")
def predict(request: Request) -> JobResult:
    """Predict every horizon for a feature view's validation and test sets with a saved model."""
    model = Forest.load(request.spark, request.model)
    view = request.feature_store.view(request.view)
    examples = studies.split_examples(
        forecasting.examples_for(model, view.table.read())
    )
    return forecasting.predict_held_out(model, examples, request.output)


@command(*INPUT_OPTIONS, "--model", "--output", *FEATURE_SPEC_OPTIONS)
def forecast(request: Request) -> JobResult:
    """Generate a forecast for each sensor from a saved model, without retraining."""
    return forecasting.issue_forecasts(
        request.series, request.model, request.output, request.spec
    )


@command(*INPUT_OPTIONS, "--model", "--output", *FEATURE_SPEC_OPTIONS)
def explain(request: Request) -> JobResult:
    """Compute the feature contributions to each forecast value."""
    series_df = request.series
    return forecasting.explain_forecasts(
        series_df, request.model, request.output, request.spec
    )


@command("name", "--data", "--output")
def query(request: Request) -> JobResult:
    """Run a predefined query, such as an audit or a report, and write the result as Parquet."""
    return _write_result(
        discover_queries()[request.name](request.spark, request.data), request
    )


def _run_streaming_job(job: StreamJob, request: Request) -> JobResult:
    streams = (
        landing_stream(
            request.spark, name, request.tables.location(name), request.files_per_batch
        )
        for name in job.sources
    )
    job.start(*streams, every=request.every).awaitTermination()
    return _result_with_row_count(job.result())


@command(*STREAM_OPTIONS)
def stream_pages(request: Request) -> JobResult:
    """Stream measurement pages into a table of deduplicated readings."""
    return _run_streaming_job(
        landing.PageReadings(request.spark, request.output), request
    )


@command(*STREAM_OPTIONS)
def stream_weather(request: Request) -> JobResult:
    """Stream weather documents into a table with one row per station and hour."""
    return _run_streaming_job(
        landing.CurrentWeather(request.spark, request.output), request
    )


@command(*STREAM_OPTIONS, "--lateness")
def stream_hourly(request: Request) -> JobResult:
    """Aggregate streaming readings by sensor and hour."""
    job = readings.HourlyReadings(request.spark, request.output, request.lateness)
    return _run_streaming_job(job, request)


@command(*STREAM_OPTIONS)
def stream_current(request: Request) -> JobResult:
    """Maintain the latest AQI for each sensor."""
    return _run_streaming_job(
        readings.CurrentAqi(request.spark, request.output), request
    )


@command(*STREAM_OPTIONS, "--tolerance")
def stream_align(request: Request) -> JobResult:
    """Incrementally join each hourly weather row to the reading nearest in time."""
    sensors_df = request.tables["sensors"]
    job = alignment.AlignedHours(
        request.spark, request.output, sensors_df, request.tolerance
    )
    return _run_streaming_job(job, request)


@command(*STREAM_OPTIONS, *FEATURE_SPEC_OPTIONS)
def stream_history(request: Request) -> JobResult:
    """Update lag features and rolling statistics as hourly data arrives."""
    return _run_streaming_job(
        hours.HistoryFeatures(request.spark, request.output, request.spec), request
    )


@command(*STREAM_OPTIONS, *FEATURE_SPEC_OPTIONS, "--store")
def stream_training_rows(request: Request) -> JobResult:
    """Update the feature table as hourly data arrives."""
    job = hours.TrainingRows(
        request.spark, request.output, request.spec, request.feature_store
    )
    return _run_streaming_job(job, request)


@command(*STREAM_OPTIONS, *FEATURE_SPEC_OPTIONS, "--model")
def stream_forecasts(request: Request) -> JobResult:
    """Update each sensor's live forecast as hourly data arrives."""
    job = forecasts.LiveForecasts(
        request.spark, request.output, request.model, request.spec
    )
    return _run_streaming_job(job, request)


@command(*STREAM_OPTIONS)
def stream_errors(request: Request) -> JobResult:
    """Update each model version's daily error as forecasts and hourly data arrive."""
    return _run_streaming_job(
        forecasts.ForecastErrors(request.spark, request.output), request
    )
