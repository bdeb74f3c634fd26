"""Data quality queries: missing values, duplicates, conflicts, misalignment and dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import audits, hourly
from hazecast.queries.features import FORECAST_FEATURES_SQL, SINGLE_TARGET_FEATURES_SQL
from hazecast.queries.fragments import (
    AQI_SQL,
    PM25_WITHOUT_NAN_SQL,
    WEATHER_WITHOUT_NAN_SQL,
    instant_sql,
)
from hazecast.queries.histories import (
    AQI_SERIES_SQL,
    CLEAN_SENSOR_HOURS_SQL,
    CONSOLIDATE_READINGS_SQL,
    CONSOLIDATE_WEATHER_SQL,
    NEAREST_READINGS_SQL,
)
from hazecast.queries.inputs import (
    load_aligned_hours,
    load_monthly_inputs,
    sensor_hours,
    load_materialized_aqi,
    load_materialized_readings,
)
from hazecast.schemas import HOUR_KEY
from hazecast.sources.tables import Tables, stage


def _load_raw_series(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {name: tables[name] for name in audits.RAW_SERIES_KEYS}


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values for each column of the three raw time-series tables."""
    return audits.column_null_profile(_load_raw_series(spark, data_dir))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, ordinal_position::INT AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(data_type, ' ', 1)) END AS kind,
    (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT count(*) FROM {table}) - n_present AS n_missing, n_present
FROM (
    UNPIVOT (
        SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)))
        FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE n_present)
JOIN (FROM information_schema.columns WHERE table_name = '{table}') USING (column_name)
""" for table in audits.RAW_SERIES_KEYS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate local timestamps in each raw series."""
    return audits.duplicate_audit(_load_raw_series(spark, data_dir))


_PM25_SQL = f"datetime_utc, {PM25_WITHOUT_NAN_SQL}"

DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, series_id, count(*) AS n_rows,
    count(*) - count(DISTINCT measured) AS duplicate_rows,
    count(*) - count(DISTINCT [datetime_local]) AS duplicate_keys
FROM (SELECT {series_key} AS series_id, datetime_local, {values_sql} FROM {table}) measured
GROUP BY series_id
"""
    for table, series_key, values_sql in (
        ("pm25_readings", "sensor_id", _PM25_SQL),
        ("weather_hours", "location_id", WEATHER_WITHOUT_NAN_SQL),
        ("sensor_hours", "sensor_id", f"{WEATHER_WITHOUT_NAN_SQL}, {_PM25_SQL}"),
    )
)


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time ranges of each PM2.5 sensor's readings and its station's weather data."""
    return audits.time_coverage(*load_monthly_inputs(spark, data_dir))


TIME_COVERAGE_SQL = f"""
SELECT sensor_id, location_id, first_reading, last_reading, first_weather, last_weather,
    CASE WHEN first_reading <= last_weather AND first_weather <= last_reading
        THEN date_diff('second', greatest(first_reading, first_weather),
            least(last_reading, last_weather))
        ELSE 0 END AS overlap_seconds
FROM sensors
LEFT JOIN (
    SELECT sensor_id, min(datetime_local) AS first_reading, max(datetime_local) AS last_reading
    FROM ({CONSOLIDATE_READINGS_SQL}) GROUP BY ALL) USING (sensor_id)
LEFT JOIN (
    SELECT location_id, min(datetime_local) AS first_weather, max(datetime_local) AS last_weather
    FROM ({CONSOLIDATE_WEATHER_SQL}) GROUP BY ALL) USING (location_id)
WHERE parameter_name = 'pm25'
"""


def missing_aqi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings for which no AQI can be computed, with the reason."""
    return audits.missing_aqi_rows(Tables(spark, data_dir)["pm25_readings"])


MISSING_AQI_ROWS_SQL = f"""
SELECT sensor_id, chunk, datetime_utc, datetime_local, {PM25_WITHOUT_NAN_SQL},
    CASE WHEN pm25 IS NULL OR pm25::VARCHAR LIKE '%nan' THEN 'missing' WHEN pm25 < 0 THEN 'negative'
        WHEN pm25 > 500.4 THEN 'above_scale' ELSE 'between_bands' END AS reason
FROM pm25_readings WHERE {AQI_SQL} IS NULL
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UTC timestamps for which a sensor reported conflicting values."""
    return audits.conflicting_readings(Tables(spark, data_dir)["pm25_readings"])


CONFLICTING_READINGS_SQL = f"""
SELECT sensor_id, datetime_utc, count(*) AS n_rows, count(DISTINCT pm25) AS n_values,
    min(pm25) AS min_pm25, max(pm25) AS max_pm25,
    last(pm25 ORDER BY received_at, pm25) AS latest_pm25
FROM (SELECT * REPLACE ({instant_sql("datetime_utc")} AS datetime_utc) FROM pm25_readings)
WHERE isfinite(pm25) AND datetime_utc IS NOT NULL
GROUP BY ALL HAVING n_values > 1
"""


def utc_offset_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into periods with a constant UTC offset."""
    return audits.utc_offset_periods(load_materialized_readings(spark, data_dir))


UTC_OFFSET_PERIODS_SQL = f"""
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY min(row_no)) AS period_no,
    offset_seconds, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
    count(*) AS n_rows
FROM (
    SELECT *, (epoch(datetime_local) - epoch(datetime_utc))::BIGINT AS offset_seconds,
        row_number() OVER (PARTITION BY sensor_id ORDER BY row_no)
            - row_number() OVER (PARTITION BY sensor_id, offset_seconds ORDER BY row_no) AS island
    FROM ({CONSOLIDATE_READINGS_SQL}) WHERE datetime_utc IS NOT NULL AND datetime_local IS NOT NULL)
GROUP BY sensor_id, offset_seconds, island
"""


def alignment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-sensor match counts and time differences for the 30-minute weather join."""
    return audits.alignment_quality(load_aligned_hours(spark, data_dir))


ALIGNMENT_QUALITY_SQL = f"""
SELECT sensor_id, count(*) AS n_hours, count(seconds_away) AS n_matched,
    count(*) FILTER (seconds_away = 0) AS n_exact,
    count(seconds_away) FILTER (pm25 IS NULL) AS n_without_value,
    avg(seconds_away) AS mean_distance_seconds, max(seconds_away)::BIGINT AS max_distance_seconds
FROM ({NEAREST_READINGS_SQL}) GROUP BY ALL
"""


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per sensor after each stage of the training table pipeline."""
    hourly_df = sensor_hours(spark, data_dir)
    return audits.row_loss_funnel(
        hourly_df, stage(hourly.get_latest_hourly_records(hourly_df), "current")
    )


_STAGES_SQL = {
    "n_with_pm25": CLEAN_SENSOR_HOURS_SQL,
    "n_with_aqi": AQI_SERIES_SQL,
    "n_single_target": SINGLE_TARGET_FEATURES_SQL,
    "n_all_targets": FORECAST_FEATURES_SQL,
}
_STAGE_COUNTS_SQL = ", ".join(
    f"(SELECT count(*) FROM ({stage_sql}) s WHERE s.sensor_id = h.sensor_id) AS {name}"
    for name, stage_sql in _STAGES_SQL.items()
)

ROW_LOSS_FUNNEL_SQL = f"""
SELECT *, {_STAGE_COUNTS_SQL}
FROM (
    SELECT sensor_id, count(*) AS n_records, count(DISTINCT datetime_local) AS n_hours
    FROM sensor_hours GROUP BY ALL) h
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each AQI series and count the rows with a missing target due to each gap."""
    return audits.series_gaps(load_materialized_aqi(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH series AS ({AQI_SERIES_SQL})
SELECT *, ceil(epoch(first_after - last_before) / 3600)::BIGINT - 1 AS missing_hours,
    (SELECT count(*) FROM series s
     WHERE s.sensor_id = g.sensor_id AND s.datetime_local <= last_before
        AND s.datetime_local > last_before - INTERVAL 72 HOUR) AS rows_affected
FROM (
    SELECT sensor_id, datetime_local AS last_before,
        lead(datetime_local) OVER (PARTITION BY sensor_id ORDER BY datetime_local) AS first_after
    FROM series QUALIFY first_after > last_before + INTERVAL 1 HOUR) g
"""


def row_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often lag and single-target row offsets differ from the elapsed hours."""
    return audits.row_clock_drift(load_materialized_aqi(spark, data_dir))


ROW_CLOCK_DRIFT_SQL = f"""
WITH series AS (
    SELECT sensor_id, epoch_us(datetime_local) AS clock,
        row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local) AS n
    FROM ({AQI_SERIES_SQL}))
SELECT a.sensor_id, row_shift, count(b.n) AS n_rows,
    count(*) FILTER (b.clock - a.clock <> row_shift * 3600000000) AS n_off_clock,
    max(abs(b.clock - a.clock)) / 3600000000 AS max_hours
FROM (SELECT *, unnest([-24, -12, -6, -3, -1, 72]) AS row_shift FROM series) a
LEFT JOIN series b ON b.sensor_id = a.sensor_id AND b.n = a.n + row_shift
GROUP BY ALL
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least six hourly records in which a sensor reported a constant value."""
    pm25_df = hourly.clean_hours(sensor_hours(spark, data_dir)).select(
        *HOUR_KEY, "pm25"
    )
    return audits.find_flatline_runs(stage(pm25_df, "values"))


STUCK_SENSOR_RUNS_SQL = f"""
SELECT sensor_id, pm25, min(datetime_local) AS first_hour, max(datetime_local) AS last_hour,
    count(*) AS n_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local)
        - row_number() OVER (PARTITION BY sensor_id, pm25 ORDER BY datetime_local) AS island
    FROM ({CLEAN_SENSOR_HOURS_SQL}))
GROUP BY sensor_id, pm25, island HAVING n_hours >= 6
"""
