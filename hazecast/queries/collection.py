"""Ingestion queries: request windows, downloads and the resulting monthly data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import ingestion
from hazecast.operators.rows import union_by_name
from hazecast.plans import collection
from hazecast.queries.fragments import (
    DECIMAL_SQL,
    PM25_WITHOUT_NAN_SQL,
    file_fields_sql,
    instant_sql,
    named_fields_sql,
)
from hazecast.queries.histories import CONSOLIDATE_WEATHER_SQL
from hazecast.schemas import WEATHER_VALUE_COLUMNS
from hazecast.session import truncate_lineage, new_scratch_path
from hazecast.sources.monthly_files import infer_column_types, filter_csv_files
from hazecast.sources.responses import WEATHER_ARRAY_FIELDS, read_documents, read_pages
from hazecast.sources.tables import Tables

EXPORT_PERIOD = (datetime(2019, 5, 23, tzinfo=UTC), datetime(2020, 1, 1, tzinfo=UTC))


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly request windows covering each PM2.5 sensor's history."""
    return collection.build_monthly_windows(Tables(spark, data_dir)["sensors"])


MONTH_WINDOWS_SQL = """
SELECT sensor_id, location_id, window_no, strftime(start_date, '%Y_%m') AS chunk,
    start_date, end_date,
    strftime(start_date, '%Y-%m-%dT00:00:00Z') AS datetime_from,
    strftime(end_date, '%Y-%m-%dT00:00:00Z') AS datetime_to
FROM (
    SELECT *, (DATE '2019-05-23' + to_months(window_no))::DATE AS start_date,
        least((start_date + INTERVAL 1 MONTH)::DATE, DATE '2025-03-04') AS end_date
    FROM (SELECT *, unnest(range(70))::INT AS window_no FROM sensors WHERE parameter_name = 'pm25'))
"""

READ_PAGES_SQL = """
SELECT * EXCLUDE (payload),
    CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS body,
    coalesce(json_type(body) = 'OBJECT', false) AS readable,
    coalesce(json_array_length(body, '$.results'), 0) AS n_results
FROM (SELECT DISTINCT * FROM measurement_pages)
"""

PAGE_RESULTS_SQL = f"""
SELECT sensor_id, datetime_from, fetched_at,
    result ->> '$.period.datetimeFrom.utc' AS datetime_utc,
    result ->> '$.period.datetimeFrom.local' AS datetime_local,
    (result ->> '$.value')::DOUBLE AS pm25
FROM (
    SELECT sensor_id, datetime_from, fetched_at,
        unnest(json_extract(body, '$.results[*]')) AS result
    FROM ({READ_PAGES_SQL}) WHERE readable)
"""


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each measurement download's pagination; mark it used, superseded or incomplete."""
    pages_df = read_pages(Tables(spark, data_dir)["measurement_pages"])
    return collection.classify_downloads(
        truncate_lineage(collection.validate_downloads(pages_df))
    )


DOWNLOAD_AUDIT_SQL = f"""
SELECT * EXCLUDE (complete),
    CASE WHEN NOT complete THEN 'incomplete'
        WHEN rank() OVER (PARTITION BY sensor_id, datetime_from, complete
            ORDER BY fetched_at DESC) = 1 THEN 'used'
        ELSE 'superseded' END AS state
FROM (
    SELECT sensor_id, datetime_from, fetched_at, count(*) AS n_pages,
        count(*) FILTER (NOT readable) AS n_unreadable, sum(n_results)::BIGINT AS n_results,
        bool_and(readable) AND list(page_no ORDER BY page_no) = range(1, count(*) + 1)
            AND list(page_no) FILTER (n_results < 1000) IS NOT DISTINCT FROM [count(*)] AS complete
    FROM ({READ_PAGES_SQL}) GROUP BY sensor_id, datetime_from, fetched_at)
"""

_USED_DOWNLOADS_SQL = f"""
SELECT *, strftime(make_timestamp(epoch_us(datetime_from)), '%Y_%m') AS chunk
FROM ({DOWNLOAD_AUDIT_SQL}) WHERE state = 'used'
"""


def ingest_measurement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings from complete downloads as CSV, partitioned by sensor and month."""
    pages_df = Tables(spark, data_dir)["measurement_pages"]
    return ingestion.ingest_measurement_pages(
        pages_df, new_scratch_path(spark, "readings")
    ).table


INGEST_MEASUREMENT_PAGES_SQL = f"""
SELECT sensor_id, chunk, datetime_utc, datetime_local, pm25
FROM ({PAGE_RESULTS_SQL}) JOIN ({_USED_DOWNLOADS_SQL}) USING (sensor_id, datetime_from, fetched_at)
"""


def ingest_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly rows from valid weather documents as CSV, partitioned by station and month."""
    documents_df = Tables(spark, data_dir)["weather_documents"]
    return ingestion.ingest_weather_documents(
        documents_df, new_scratch_path(spark, "weather")
    ).table


_LISTS_SQL = ", ".join(
    f"(body -> '$.hourly.{source_field}')::DOUBLE[] AS {name}"
    for source_field, name in zip(
        WEATHER_ARRAY_FIELDS, WEATHER_VALUE_COLUMNS, strict=True
    )
)

SOUND_DOCUMENTS_SQL = f"""
SELECT * FROM (
    SELECT document_id, location_id, start_date, fetched_at,
        json_transform(body -> '$.hourly.time', '["VARCHAR"]') AS times, {_LISTS_SQL}
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
        FROM weather_documents WHERE http_status = 200))
WHERE {" AND ".join(f"len({name}) = len(times)" for name in WEATHER_VALUE_COLUMNS)}
"""

UNNEST_WEATHER_SQL = ", ".join(
    f"unnest({name}) AS {name}" for name in WEATHER_VALUE_COLUMNS
)

INGEST_WEATHER_DOCUMENTS_SQL = f"""
SELECT location_id, strftime(start_date, '%Y_%m') AS chunk, unnest(times) AS datetime_local,
    {UNNEST_WEATHER_SQL}
FROM (
    SELECT * FROM ({SOUND_DOCUMENTS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY location_id, start_date ORDER BY fetched_at DESC, document_id DESC) = 1)
"""


def export_period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the downloaded readings for 2019 as a single CSV dataset."""
    pages_df = Tables(spark, data_dir)["measurement_pages"]
    output_path = new_scratch_path(spark, "export")
    return ingestion.export_period_readings(pages_df, output_path, *EXPORT_PERIOD).table


EXPORT_PERIOD_READINGS_SQL = f"""
SELECT sensor_id, datetime_utc, datetime_local, pm25
FROM (SELECT *, {instant_sql("datetime_utc")} AS moment FROM ({INGEST_MEASUREMENT_PAGES_SQL}))
WHERE moment >= TIMESTAMPTZ '2019-05-23 00:00:00+00'
    AND moment < TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""


def merge_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate readings from monthly CSV files with differing schemas."""
    files_df = Tables(spark, data_dir)["reading_files"]
    return ingestion.merge_reading_files(
        files_df, new_scratch_path(spark, "merged")
    ).table


MERGE_READING_FILES_SQL = f"""
SELECT DISTINCT * REPLACE (try_cast(pm25 AS DOUBLE) AS pm25)
FROM (
    SELECT sensor_id, {named_fields_sql("datetime_utc", "datetime_local", "pm25")}
    FROM ({file_fields_sql("reading_files")}) WHERE line_no > 1)
WHERE pm25 IS NULL OR regexp_full_match(pm25, {DECIMAL_SQL})
"""


def merge_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge mixed-schema files into a deduplicated, typed, row-numbered history per station."""
    files_df = Tables(spark, data_dir)["weather_files"]
    return ingestion.merge_weather_files(
        files_df, new_scratch_path(spark, "merged")
    ).table


WEATHER_FILE_LINES_SQL = f"""
SELECT location_id, datetime_local,
    {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in WEATHER_VALUE_COLUMNS)}
FROM (
    SELECT location_id, {named_fields_sql("datetime_local", *WEATHER_VALUE_COLUMNS)}
    FROM ({file_fields_sql("weather_files")}) WHERE line_no > 1) lines
WHERE regexp_full_match(COLUMNS({list(WEATHER_VALUE_COLUMNS)}), {DECIMAL_SQL}) IS NOT FALSE
"""

MERGE_WEATHER_FILES_SQL = f"""
WITH weather_hours AS ({WEATHER_FILE_LINES_SQL}) {CONSOLIDATE_WEATHER_SQL}
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each monthly CSV file: inferred type, missing count and range."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        infer_column_types(filter_csv_files(tables[name])).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("reading_files", "weather_files")
    )


INFER_CSV_TYPES_SQL = f"""
SELECT table_name, file_id, column_no, column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, {DECIMAL_SQL})) THEN 'double'
        ELSE 'string' END AS kind,
    count(*) - 1 AS n_rows, n_rows - count(value) AS n_missing,
    if(kind = 'string', NULL, min(try_cast(value AS DOUBLE))) AS min_value,
    if(kind = 'string', NULL, max(try_cast(value AS DOUBLE))) AS max_value
FROM (
    SELECT table_name, file_id, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS column_name, if(line_no > 1, nullif(unnest(fields), ''), NULL) AS value
    FROM (
        SELECT 'reading_files' AS table_name, * FROM ({file_fields_sql("reading_files")})
        UNION ALL SELECT 'weather_files', * FROM ({file_fields_sql("weather_files")})))
GROUP BY table_name, file_id, column_no, column_name
"""


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly windows that need readings or weather data backfilled."""
    tables = Tables(spark, data_dir)
    return collection.backfill_plan(
        collection.build_monthly_windows(tables["sensors"]),
        tables["pm25_readings"],
        tables["weather_hours"],
        collection.validate_downloads(read_pages(tables["measurement_pages"])),
        read_documents(tables["weather_documents"]),
    )


BACKFILL_PLAN_SQL = f"""
SELECT * FROM (
    SELECT sensor_id, chunk, location_id, start_date, end_date,
        NOT EXISTS (FROM pm25_readings r WHERE r.sensor_id = w.sensor_id AND r.chunk = w.chunk)
        AND NOT EXISTS (
            FROM ({_USED_DOWNLOADS_SQL}) d
            WHERE d.sensor_id = w.sensor_id AND epoch_us(d.datetime_from) = epoch_us(w.start_date)
        ) AS needs_readings,
        NOT EXISTS (FROM weather_hours h WHERE h.location_id = w.location_id AND h.chunk = w.chunk)
        AND NOT EXISTS (
            FROM ({SOUND_DOCUMENTS_SQL}) d
            WHERE d.location_id = w.location_id AND d.start_date = w.start_date
        ) AS needs_weather
    FROM ({MONTH_WINDOWS_SQL}) w)
WHERE needs_readings OR needs_weather
"""


def refresh_monthly_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite monthly chunks with newly downloaded readings and return the full table."""
    tables = Tables(spark, data_dir)
    return ingestion.refresh_monthly_chunks(
        tables["pm25_readings"],
        tables["measurement_pages"],
        new_scratch_path(spark, "chunks"),
    ).table


REFRESH_MONTHLY_CHUNKS_SQL = f"""
SELECT sensor_id, chunk, datetime_utc, datetime_local, {PM25_WITHOUT_NAN_SQL},
    false AS refreshed
FROM pm25_readings ANTI JOIN ({_USED_DOWNLOADS_SQL}) USING (sensor_id, chunk)
UNION ALL
SELECT *, true FROM ({INGEST_MEASUREMENT_PAGES_SQL})
"""
