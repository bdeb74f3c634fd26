"""Ingestion jobs that flatten raw API responses and CSV files into monthly datasets."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import wall_clock
from hazecast.jobs.output import JobOutput, JobResult
from hazecast.operators.rows import observe_counts, nan_to_null
from hazecast.plans import collection, histories
from hazecast.schemas import (
    HOUR_COLUMNS,
    READING_COLUMNS,
    READING_VALUE_COLUMNS,
    TABLE_SCHEMAS,
)
from hazecast.session import cached
from hazecast.sources import monthly_files
from hazecast.sources.csv_files import read_csv, replace_csv_partitions
from hazecast.sources.keyed_table import KeyedTable
from hazecast.sources.monthly_files import (
    HOURLY_FILES,
    READING_FILES,
    WEATHER_FILES,
    FileSpec,
)
from hazecast.sources.responses import (
    read_documents,
    read_pages,
    get_rejected_responses,
)

MONTHLY_READINGS = "sensor_id bigint, chunk string, datetime_utc string, datetime_local string, pm25 double"
CHUNK_KEY = ("sensor_id", "chunk")


def read_monthly_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written to `output` by `ingest_measurement_pages`."""
    return read_csv(spark, JobOutput(output).data, MONTHLY_READINGS, line_breaks=True)


def read_monthly_weather(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written to `output` by `ingest_weather_documents`."""
    return read_csv(
        spark, JobOutput(output).data, TABLE_SCHEMAS["weather_hours"], line_breaks=True
    )


@contextmanager
def checked_pages(
    landed: DataFrame, out: JobOutput
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Quarantine incomplete downloads and yield the latest complete downloads and their pages."""
    with (
        cached(read_pages(landed)) as pages,
        cached(collection.validate_downloads(pages)) as validated,
    ):
        out.quarantine(
            "incomplete_pages", collection.incomplete_pages(pages, validated)
        )
        downloads = collection.get_latest_complete_downloads(validated)
        yield downloads, collection.get_download_pages(pages, downloads)


@contextmanager
def checked_documents(landed: DataFrame, out: JobOutput) -> Iterator[DataFrame]:
    """Quarantine invalid documents and yield the latest valid ones."""
    with cached(read_documents(landed)) as documents:
        out.quarantine("unsound_documents", get_rejected_responses(documents))
        yield collection.get_latest_valid_documents(documents)


def ingest_measurement_pages(landed: DataFrame, output: str) -> JobResult:
    """Write each window's latest complete download as CSV, partitioned by sensor and chunk.

    Only partitions covered by the input are overwritten, so the job can run incrementally.
    """
    out = JobOutput(output)
    with checked_pages(landed, out) as (downloads, pages):
        rebalanced = pages.hint("rebalance", *CHUNK_KEY)
        rows, observation = observe_counts(
            collection.extract_readings(rebalanced), rows_written="count(*)"
        )
        empty_partitions = (
            downloads.where("n_results = 0").select(*CHUNK_KEY).distinct()
        )
        replace_csv_partitions(rows, empty_partitions, out.data)
    return JobResult(
        read_monthly_readings(landed.sparkSession, output), out.report | observation.get
    )


def ingest_weather_documents(landed: DataFrame, output: str) -> JobResult:
    """Write each window's latest valid document as CSV, partitioned by station and chunk."""
    out = JobOutput(output)
    partition_cols = ("location_id", "chunk")
    with checked_documents(landed, out) as documents:
        rebalanced = documents.hint("rebalance", *partition_cols)
        rows, observation = observe_counts(
            collection.extract_weather_hours(rebalanced), rows_written="count(*)"
        )
        empty_partitions = (
            documents.where("size(hours) = 0").select(*partition_cols).distinct()
        )
        replace_csv_partitions(rows, empty_partitions, out.data)
    return JobResult(
        read_monthly_weather(landed.sparkSession, output), out.report | observation.get
    )


def export_period_readings(
    landed: DataFrame,
    output: str,
    start: datetime,
    end: datetime,
    sensor_ids: Sequence[int] | None = None,
) -> JobResult:
    """Overwrite the CSV output with the downloaded readings from `start` up to `end`."""
    if sensor_ids is not None:
        landed = landed.where(F.col("sensor_id").isin(*sensor_ids))
    with cached(read_pages(landed)) as pages:
        downloads = collection.get_latest_complete_downloads(
            collection.validate_downloads(pages)
        )
        rows = collection.extract_readings(
            collection.get_download_pages(pages, downloads)
        )
        return JobOutput(output).finish(histories.readings_between(rows, start, end))


@contextmanager
def _read_valid_lines(
    files: DataFrame, kind: FileSpec, out: JobOutput, checked_times: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Parse all `.csv` files, quarantine invalid lines with their file name, and yield the rest."""
    files = monthly_files.filter_csv_files(files)
    out.report["files_read"] = files.count()
    invalid_times = (
        F.col(name).isNotNull() & wall_clock(name).isNull() for name in checked_times
    )
    reason = F.coalesce(
        "reason", *(F.when(is_invalid, "invalid_time") for is_invalid in invalid_times)
    )
    validated = monthly_files.parse_file_lines(files, kind).withColumn("reason", reason)
    # The raw line is only needed for quarantined rows.
    with cached(
        validated.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
    ) as lines:
        out.quarantine(
            "bad_lines", lines.where("reason IS NOT NULL").drop(*kind.columns)
        )
        yield lines.where("reason IS NULL").drop("line", "reason")


def merge_reading_files(files: DataFrame, output: str) -> JobResult:
    """Overwrite the CSV output with the deduplicated readings from all `.csv` files."""
    out = JobOutput(output)
    with _read_valid_lines(files, READING_FILES, out) as lines:
        return out.finish(lines.select(*READING_COLUMNS).distinct())


def merge_weather_files(files: DataFrame, output: str) -> JobResult:
    """Deduplicate all weather `.csv` files and overwrite the CSV output, sorted by station and time."""
    out = JobOutput(output)
    with (
        _read_valid_lines(files, WEATHER_FILES, out, WEATHER_FILES.texts) as lines,
        cached(histories.weather_history(lines)) as history,
    ):
        return out.finish(
            histories.sort_and_number_history(history, histories.WEATHER_SERIES)
        )


def import_weather_files(files: DataFrame, output: str) -> JobResult:
    """Turn weather files, named like `weather_2021_04.csv`, into the table `weather_hours`."""
    out = JobOutput(output)
    chunk_expr = "regexp_extract(file_name, '[0-9]{4}_[0-9]{2}', 0) AS chunk"
    with _read_valid_lines(files, WEATHER_FILES, out, WEATHER_FILES.texts) as lines:
        rows = lines.selectExpr("location_id", chunk_expr, *WEATHER_FILES.columns)
        return out.finish(rows, as_csv=False)


def import_hourly_files(files: DataFrame, output: str, load_no: int = 1) -> JobResult:
    """Import combined weather and PM2.5 files as one load of the `sensor_hours` table."""
    out = JobOutput(output)
    with _read_valid_lines(files, HOURLY_FILES, out, HOURLY_FILES.texts) as lines:
        hours = histories.filter_valid_rows(histories.parse_times(lines))
        out.quarantine("rows_without_hour", hours.where("datetime_local IS NULL"))
        rows = hours.where("datetime_local IS NOT NULL").selectExpr(
            f"xxhash64({load_no}, {', '.join(HOUR_COLUMNS)}) AS record_id",
            "sensor_id",
            f"int({load_no}) AS load_no",
            *HOUR_COLUMNS[1:],
        )
        return out.finish(rows.distinct(), as_csv=False)


class ChunkStore:
    """Monthly PM2.5 table partitioned by chunk, supporting overwrites per sensor and chunk."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{MONTHLY_READINGS}, refreshed boolean"
        self.table = KeyedTable.open_or_create(
            spark, location, schema, CHUNK_KEY, ["chunk"]
        )

    def read(self) -> DataFrame:
        """Read all stored rows. `refreshed` is true for rows loaded from API pages."""
        # Partition paths cannot distinguish an empty string from null, and `chunk` is never null.
        return self.table.read().fillna({"chunk": ""})

    def start_with(self, monthly_readings: DataFrame) -> None:
        """Seed the store unless a previous run has already populated it."""
        if not self.table.folders_in_use():
            rows = monthly_readings.selectExpr(
                *CHUNK_KEY, *READING_VALUE_COLUMNS, "false AS refreshed"
            )
            self.table.write(nan_to_null(rows))

    def refresh(self, landed: DataFrame) -> int:
        """Overwrite chunks that have a complete download and return the number of downloads used."""
        with cached(read_pages(landed)) as pages:
            with cached(
                collection.get_latest_complete_downloads(
                    collection.validate_downloads(pages)
                )
            ) as downloads:
                rows = collection.extract_readings(
                    collection.get_download_pages(pages, downloads)
                )
                self.table.write(
                    rows.withColumn("refreshed", F.lit(True)), cleared=downloads
                )
                return downloads.count()


def refresh_monthly_chunks(
    monthly_readings: DataFrame, landed: DataFrame, output: str
) -> JobResult:
    """Overwrite newly downloaded chunks at `output`, seeding an empty store from `monthly_readings`."""
    store = ChunkStore(monthly_readings.sparkSession, output)
    store.start_with(monthly_readings)
    report = {"downloads_used": store.refresh(landed)}
    return JobResult(store.read(), report)
