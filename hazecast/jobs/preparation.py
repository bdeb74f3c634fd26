"""Jobs that merge, align and clean the monthly data, and add the air quality index (AQI)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame

from hazecast.functions.aqi import PM25_BANDS, Band, missing_aqi_reason
from hazecast.jobs.output import JobOutput, JobResult
from hazecast.operators.rows import observe_counts, assert_unique_key, nan_to_null
from hazecast.operators.series import Series
from hazecast.operators.statistics import null_profile
from hazecast.plans import histories, hourly
from hazecast.schemas import HOUR_COLUMNS, HOUR_KEY
from hazecast.session import cached, concurrently


def _consolidate(
    parsed: DataFrame, series: Series, output: str, quarantine_category: str
) -> JobResult:
    out = JobOutput(output)
    with cached(parsed):
        out.quarantine(quarantine_category, histories.filter_invalid_rows(parsed))
        return out.finish(
            histories.sort_and_number_history(
                histories.filter_valid_rows(parsed), series
            )
        )


def consolidate_readings(monthly_readings: DataFrame, output: str) -> JobResult:
    """Overwrite the CSV output with the merged PM2.5 history, sorted by sensor and time."""
    parsed = histories.parse_readings(monthly_readings)
    return _consolidate(parsed, histories.READING_SERIES, output, "invalid_readings")


def consolidate_weather(monthly_weather: DataFrame, output: str) -> JobResult:
    """Overwrite the CSV output with the merged weather history, sorted by station and time."""
    parsed = histories.parse_weather(monthly_weather)
    return _consolidate(parsed, histories.WEATHER_SERIES, output, "invalid_weather")


@contextmanager
def _align_hours(
    sensors: DataFrame,
    monthly_weather: DataFrame,
    monthly_readings: DataFrame,
    out: JobOutput,
    tolerance: timedelta = histories.TOLERANCE,
) -> Iterator[DataFrame]:
    """Quarantine rows with invalid timestamps and yield hourly weather joined to the nearest reading."""
    with (
        cached(histories.parse_weather(monthly_weather)) as weather,
        cached(histories.parse_readings(monthly_readings)) as readings,
    ):
        concurrently(
            sensors.sparkSession,
            lambda: out.quarantine(
                "invalid_weather", histories.filter_invalid_rows(weather)
            ),
            lambda: out.quarantine(
                "invalid_readings", histories.filter_invalid_rows(readings)
            ),
        )
        valid_dfs = histories.filter_valid_rows(weather), histories.filter_valid_rows(
            readings
        )
        yield histories.align_weather_with_readings(
            sensors, *valid_dfs, tolerance
        ).selectExpr(*HOUR_COLUMNS)


def align_weather_readings(
    sensors: DataFrame,
    monthly_weather: DataFrame,
    monthly_readings: DataFrame,
    output: str,
    tolerance: timedelta = histories.TOLERANCE,
) -> JobResult:
    """Overwrite the CSV output with hourly weather joined to readings, sorted by sensor and time."""
    out = JobOutput(output)
    with _align_hours(
        sensors, monthly_weather, monthly_readings, out, tolerance
    ) as hours:
        return out.finish(
            hours.orderBy("sensor_id", hours["datetime_local"].asc_nulls_last()),
            rows_without_pm25="count_if(pm25 IS NULL)",
        )


def hourly_aqi_table(
    sensors: DataFrame,
    monthly_weather: DataFrame,
    monthly_readings: DataFrame,
    output: str,
    tolerance: timedelta = histories.TOLERANCE,
    bands: Sequence[Band] = PM25_BANDS,
) -> JobResult:
    """Overwrite the Parquet output with the aligned hourly rows that have a non-null AQI."""
    out = JobOutput(output)
    with _align_hours(
        sensors, monthly_weather, monthly_readings, out, tolerance
    ) as hours:
        aqi_df, observation = observe_counts(
            hourly.with_aqi(hours, bands),
            rows_aligned="count(*)",
            rows_with_pm25="count(pm25)",
            rows_with_aqi="count(aqi)",
        )
        return out.finish(aqi_df.where("aqi IS NOT NULL"), as_csv=False).after(
            observation.get
        )


def _summarize_table(df: DataFrame) -> dict:
    column_stats = null_profile(df).collect()
    missing_counts = {row.column_name: row.n_missing for row in column_stats}
    return {
        "rows": column_stats[0].n_rows,
        "columns": len(column_stats),
        "missing": missing_counts,
    }


def clean_sensor_hours(sensor_hours: DataFrame, output: str) -> JobResult:
    """Overwrite the CSV output with current hourly rows that have PM2.5; profile input and output."""
    null_count_exprs = {name: f"count_if({name} IS NULL)" for name in HOUR_COLUMNS}
    input_profile, n_distinct, result = concurrently(
        sensor_hours.sparkSession,
        lambda: _summarize_table(sensor_hours),
        nan_to_null(sensor_hours.selectExpr(*HOUR_COLUMNS)).distinct().count,
        lambda: JobOutput(output).finish(
            hourly.clean_hours(sensor_hours), **null_count_exprs
        ),
    )
    output_profile = {
        "rows": result.report["rows_written"],
        "columns": len(HOUR_COLUMNS),
        "missing": {name: result.report[name] for name in HOUR_COLUMNS},
    }
    report = {
        "before": input_profile,
        "repeated_rows": input_profile["rows"] - n_distinct,
        "after": output_profile,
    }
    return JobResult(result.table, report)


def add_aqi(
    sensor_hours: DataFrame, output: str, bands: Sequence[Band] = PM25_BANDS
) -> JobResult:
    """Overwrite the CSV output with cleaned hourly rows plus AQI; copy null-AQI rows to quarantine."""
    out = JobOutput(output)
    with cached(hourly.with_aqi(hourly.clean_hours(sensor_hours), bands)) as hours:
        missing_aqi_df = hours.where("aqi IS NULL").withColumn(
            "reason", missing_aqi_reason("pm25", bands)
        )
        out.quarantine("rows_without_aqi", missing_aqi_df)
        return out.finish(hours)


def export_aqi_series(
    sensor_hours: DataFrame, output: str, bands: Sequence[Band] = PM25_BANDS
) -> JobResult:
    """Overwrite the CSV output with each sensor's AQI series, failing on duplicate sensor-hour keys."""
    series = assert_unique_key(hourly.aqi_series(sensor_hours, bands), HOUR_KEY)
    return JobOutput(output).finish(series)
