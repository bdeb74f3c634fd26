"""End-to-end pipelines: raw API responses to the feature table, and CSV files to forecasts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hazecast.jobs import forecasting, ingestion, preparation, training_tables
from hazecast.jobs.output import JobOutput, JobResult
from hazecast.models.forest import Forest, ForestSettings
from hazecast.operators.rows import broadcast_if_small, union_by_name
from hazecast.plans import collection
from hazecast.plans.features import (
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    forecast_features,
    unpack_targets,
)
from hazecast.sources.feature_store import FeatureStore, Versioned
from hazecast.sources.journal import Journal


class _StageRunner:
    """Runs stages in a work folder, skipping those already completed for the same fingerprint."""

    def __init__(self, store: FeatureStore, folder: str, fingerprint: str):
        self._spark = store.spark
        self._folder = folder
        self._journal = Journal(store.spark, folder)
        self._record = self._journal.latest()
        if self._record is None or self._record["fingerprint"] != fingerprint:
            self._record = {"fingerprint": fingerprint, "finished": {}}
            self._journal.append(self._record)
        self.report = {}

    def run(self, name: str, job: Callable[[str], JobResult]) -> DataFrame:
        """Call `job` with its output path unless already completed, and read its Parquet output."""
        output_path = f"{self._folder}/{name}"
        completed = self._record["finished"]
        resumed = name in completed
        if not resumed:
            result = job(output_path)
            completed[name] = {
                "schema": result.table.schema.toDDL(),
                "report": result.report,
            }
            self._journal.append(self._record)
        self.report[name] = {**completed[name]["report"], "resumed": resumed}
        return self._spark.read.schema(completed[name]["schema"]).parquet(
            JobOutput(output_path).data
        )


def _fingerprint(
    pages_df: DataFrame, documents_df: DataFrame, sensors_df: DataFrame
) -> str:
    """Fingerprint the inputs without reading payloads, as a response id identifies its content."""
    inputs = (
        pages_df.select("page_id"),
        documents_df.select("document_id"),
        sensors_df,
    )
    hashes_df = union_by_name(
        df.selectExpr(f"xxhash64({index}, *) AS hash")
        for index, df in enumerate(inputs)
    )
    return "{} rows, {}".format(
        *hashes_df.selectExpr("count(*)", "sum(hash::decimal(28))").first()
    )


def _write_monthly_readings(raw_df: DataFrame, output_path: str) -> JobResult:
    job_output = JobOutput(output_path)
    with ingestion.checked_pages(raw_df, job_output) as (_, pages_df):
        return job_output.finish(collection.extract_readings(pages_df), as_csv=False)


def _write_monthly_weather(raw_df: DataFrame, output_path: str) -> JobResult:
    job_output = JobOutput(output_path)
    with ingestion.checked_documents(raw_df, job_output) as documents_df:
        return job_output.finish(
            collection.extract_weather_hours(documents_df), as_csv=False
        )


def payloads_to_feature_table(
    pages_df: DataFrame,
    documents_df: DataFrame,
    sensors_df: DataFrame,
    store: FeatureStore,
    work_folder: str,
    table: Versioned = training_tables.TRAINING_TABLE,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> JobResult:
    """Build training rows from raw API responses and upsert them into a feature table.

    Each stage is checkpointed in `work_folder`. A rerun resumes from the first incomplete stage,
    or restarts if the input or the spec has changed. Publishing validates the keys and is
    idempotent, so it runs every time.
    """
    runner = _StageRunner(
        store,
        work_folder,
        f"{_fingerprint(pages_df, documents_df, sensors_df)}, {spec}",
    )
    readings_df = runner.run(
        "readings", lambda path: _write_monthly_readings(pages_df, path)
    )
    weather_df = runner.run(
        "weather", lambda path: _write_monthly_weather(documents_df, path)
    )
    hourly_df = runner.run(
        "hours",
        lambda path: preparation.hourly_aqi_table(
            sensors_df, weather_df, readings_df, path
        ),
    )
    training_df = runner.run(
        "training_rows",
        lambda path: training_tables.training_table_from_hours(hourly_df, path, spec),
    )
    return JobResult(
        training_tables.publish(store, training_df, table).read(), runner.report
    )


def files_to_forecast(
    reading_files_df: DataFrame,
    weather_files_df: DataFrame,
    sensors_df: DataFrame,
    store: FeatureStore,
    model_path: str,
    output_path: str,
    settings: ForestSettings = ForestSettings(),
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> JobResult:
    """Merge monthly files, publish their training rows, train on the feature view and forecast.

    Each stage writes its table and quarantined rows under `output_path`, overwriting earlier runs.
    Returns the forecasts joined with each horizon's training row count and mean training target.
    """
    report = {}

    def run_stage(
        name: str, job: Callable[..., JobResult], *inputs: object
    ) -> DataFrame:
        result = job(*inputs, f"{output_path}/{name}")
        report[name] = result.report
        return result.table

    readings_df = run_stage("readings", ingestion.merge_reading_files, reading_files_df)
    weather_df = run_stage("weather", ingestion.import_weather_files, weather_files_df)
    hourly_df = run_stage(
        "hours", preparation.hourly_aqi_table, sensors_df, weather_df, readings_df
    )
    series_df = run_stage("series", training_tables.unambiguous_series, hourly_df)

    training_tables.publish(
        store, unpack_targets(forecast_features(series_df, spec), spec)
    )
    shape = training_tables.define_training_view(store, spec=spec).report["features"][
        "shape"
    ]
    report["training_rows"] = {"rows_in_table": shape[0]}
    view = store.view(training_tables.TRAINING_VIEW)
    report["model"] = forecasting.train_and_evaluate(view, model_path, settings).report

    forecast_job = partial(forecasting.issue_forecasts, spec=spec)
    forecasts_df = run_stage("forecasts", forecast_job, series_df, model_path)
    model = Forest.load(store.spark, model_path)
    train_means_df = broadcast_if_small(model.train_means(), len(model.horizons))
    columns = [
        *forecasts_df.columns[:-1],
        "n_train",
        "baseline AS mean_train_target",
        "predicted",
    ]
    return JobResult(
        forecasts_df.join(train_means_df, "horizon").selectExpr(*columns), report
    )
