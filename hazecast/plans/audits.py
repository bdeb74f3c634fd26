"""Data quality audits of raw and hourly data that show what cleaning will remove, and why."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import PM25_BANDS, Band, missing_aqi_reason
from hazecast.functions.clock import (
    HOUR_MICROS,
    SECOND_MICROS,
    instant,
    to_micros,
    to_utc_wall_clock,
)
from hazecast.functions.numbers import is_finite
from hazecast.operators.nearest import DISTANCE_COLUMN
from hazecast.operators.rows import nan_to_null, union_by_name
from hazecast.operators.series import (
    POSITION_COL,
    RowMargin,
    drop_margins,
    add_run_numbers,
    rebalance_skewed_blocks,
    with_margins,
)
from hazecast.operators.statistics import duplicate_counts, null_profile
from hazecast.plans import features
from hazecast.plans.collection import pm25_sensors
from hazecast.plans.features import (
    SINGLE_TARGET_ROWS,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
)
from hazecast.plans.histories import READING_SERIES, parse_times, filter_valid_rows
from hazecast.plans.hourly import choose_hourly_blocks, hours_with_aqi
from hazecast.schemas import HOUR_KEY, READING_VALUE_COLUMNS

# The series key column of each raw time-series table.
RAW_SERIES_KEYS = {
    "pm25_readings": "sensor_id",
    "weather_hours": "location_id",
    "sensor_hours": "sensor_id",
}

# Ingestion metadata, as opposed to measurements.
INGESTION_COLUMNS = ("chunk", "received_at", "record_id", "load_no")

# Genuine readings rarely stay identical to the decimal for this many consecutive hours.
MIN_FLATLINE_HOURS = 6


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and missing values for every column of the given tables."""
    return union_by_name(
        null_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def duplicate_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows and local timestamps per series, for tables in `RAW_SERIES_KEYS`."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        measurements = df.drop(*INGESTION_COLUMNS).withColumnRenamed(
            RAW_SERIES_KEYS[name], "series_id"
        )
        counts = duplicate_counts(measurements, ["series_id"], "datetime_local")
        return counts.select(F.lit(name).alias("table_name"), "*")

    return union_by_name(audit_table(name, df) for name, df in tables.items())


def time_coverage(
    sensors: DataFrame, weather: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the time ranges of monthly readings and weather, and their overlap, per PM2.5 sensor."""

    def get_time_range(monthly_df: DataFrame, key: str, suffix: str) -> DataFrame:
        valid_df = filter_valid_rows(parse_times(monthly_df))
        return valid_df.groupBy(key).agg(
            F.min("datetime_local").alias(f"first_{suffix}"),
            F.max("datetime_local").alias(f"last_{suffix}"),
        )

    overlap_interval = (
        "least(last_reading, last_weather) - greatest(first_reading, first_weather)"
    )
    either_missing = "first_reading IS NULL OR first_weather IS NULL"
    overlap_seconds = (
        f"if({either_missing}, 0, greatest(bigint({overlap_interval}), 0))"
    )
    return (
        pm25_sensors(sensors)
        .join(get_time_range(readings, "sensor_id", "reading"), "sensor_id", "left")
        .join(get_time_range(weather, "location_id", "weather"), "location_id", "left")
        .selectExpr(
            "sensor_id",
            "location_id",
            "first_reading",
            "last_reading",
            "first_weather",
            "last_weather",
            f"{overlap_seconds} AS overlap_seconds",
        )
    )


def missing_aqi_rows(
    monthly_df: DataFrame, bands: Sequence[Band] = PM25_BANDS
) -> DataFrame:
    """Return the monthly PM2.5 rows for which no AQI can be computed, with the `reason`."""
    readings = nan_to_null(
        monthly_df.select("sensor_id", "chunk", *READING_VALUE_COLUMNS)
    )
    return readings.withColumn("reason", missing_aqi_reason("pm25", bands)).where(
        "reason IS NOT NULL"
    )


def conflicting_readings(monthly_df: DataFrame) -> DataFrame:
    """Find the parsed UTC timestamps at which a sensor reported several distinct finite values."""
    return (
        monthly_df.where(is_finite("pm25"))
        .withColumn("datetime_utc", instant("datetime_utc"))
        .groupBy("sensor_id", "datetime_utc", "pm25")
        .agg(F.count("*").alias("n_rows"), F.max("received_at").alias("received_at"))
        .groupBy("sensor_id", "datetime_utc")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            # This count is 0 for null timestamps, so they are filtered out below.
            F.count("datetime_utc").alias("n_values"),
            F.min("pm25").alias("min_pm25"),
            F.max("pm25").alias("max_pm25"),
            F.max_by("pm25", F.struct("received_at", "pm25")).alias("latest_pm25"),
        )
        .where("n_values > 1")
    )


def utc_offset_periods(readings: DataFrame) -> DataFrame:
    """Return each sensor's runs of consecutive readings with a constant UTC offset."""
    offset = (F.col("datetime_local") - to_utc_wall_clock("datetime_utc")).cast(
        "bigint"
    )
    valid_df = readings.dropna(subset=["datetime_utc", "datetime_local"])
    df, series = rebalance_skewed_blocks(
        valid_df.withColumn("offset_seconds", offset), READING_SERIES
    )
    runs = add_run_numbers(df, series, offers="offset_seconds", needs="offset_seconds")
    return runs.groupBy(
        "sensor_id", F.col("run_no").alias("period_no"), "offset_seconds"
    ).agg(
        F.min("datetime_utc").alias("first_utc"),
        F.max("datetime_utc").alias("last_utc"),
        F.count("*").alias("n_rows"),
    )


def alignment_quality(aligned_df: DataFrame) -> DataFrame:
    """Report per sensor how many weather hours matched a reading, and the time differences."""
    return aligned_df.groupBy("sensor_id").agg(
        F.expr("count(*) AS n_hours"),
        F.expr(f"count({DISTANCE_COLUMN}) AS n_matched"),
        F.expr(f"count_if({DISTANCE_COLUMN} = 0) AS n_exact"),
        F.expr(f"count({DISTANCE_COLUMN}) - count(pm25) AS n_without_value"),
        F.expr(f"avg({DISTANCE_COLUMN} / {SECOND_MICROS}) AS mean_distance_seconds"),
        F.expr(f"max({DISTANCE_COLUMN}) div {SECOND_MICROS} AS max_distance_seconds"),
    )


def row_loss_funnel(
    sensor_hours: DataFrame,
    current_hours: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Count each sensor's remaining rows at every stage, from ingestion to the training tables."""
    aqi_df = hours_with_aqi(current_hours)
    stages = {
        "n_records": sensor_hours,
        "n_hours": current_hours,
        "n_with_pm25": current_hours.where("pm25 IS NOT NULL"),
        "n_with_aqi": aqi_df,
        "n_single_target": features.single_target_features(aqi_df, spec),
        "n_all_targets": features.forecast_features(aqi_df, spec),
    }
    tagged = union_by_name(
        df.selectExpr("sensor_id", f"'{name}' AS stage") for name, df in stages.items()
    )
    return tagged.groupBy("sensor_id").agg(
        *(F.expr(f"count_if(stage = '{name}') AS {name}") for name in stages)
    )


def series_gaps(
    aqi_df: DataFrame, max_horizon: timedelta = DEFAULT_FEATURE_SPEC.reach
) -> DataFrame:
    """Find the gaps in each AQI series and count the preceding rows left with a missing target."""
    df, series = choose_hourly_blocks(aqi_df.select(*HOUR_KEY))
    window = series.over_positions()
    beyond_horizon_frame = (
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(max_horizon)} PRECEDING"
    )
    beyond_horizon_window = series.over_positions(beyond_horizon_frame)
    blocked_df = with_margins(df, series, max_horizon, RowMargin(1)).selectExpr(
        "*",
        f"lead(datetime_local) {window} AS first_after",
        f"lead({POSITION_COL}) {window} - {POSITION_COL} AS step",
        f"count(*) {window} - count(*) {beyond_horizon_window} AS rows_affected",
    )
    return (
        drop_margins(blocked_df)
        .where(f"step > {HOUR_MICROS}")
        .selectExpr(
            "sensor_id",
            "datetime_local AS last_before",
            "first_after",
            f"(step - 1) div {HOUR_MICROS} AS missing_hours",
            "rows_affected",
        )
    )


def row_clock_drift(
    aqi_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    target_offset: int = SINGLE_TARGET_ROWS,
) -> DataFrame:
    """Count how often an N-row offset, as used by lags and the single target, is not N hours."""
    df, series = choose_hourly_blocks(aqi_df.select(*HOUR_KEY))
    offsets = [*(-lag for lag in spec.lags), target_offset]
    deltas_sql = ", ".join(
        f"struct({offset} AS row_shift,"
        f" lead({POSITION_COL}, {offset}) {series.over()} - {POSITION_COL} AS step)"
        for offset in offsets
    )
    blocked_df = with_margins(
        df, series, RowMargin(spec.lags[-1]), RowMargin(target_offset)
    )
    return (
        drop_margins(blocked_df.selectExpr("*", f"array({deltas_sql}) AS steps"))
        .selectExpr("sensor_id", "inline(steps)")
        .groupBy("sensor_id", "row_shift")
        .agg(
            F.expr("count(step) AS n_rows"),
            F.expr(f"count_if(step <> row_shift * {HOUR_MICROS}) AS n_off_clock"),
            F.expr(f"max(abs(step)) / {HOUR_MICROS} AS max_hours"),
        )
    )


def find_flatline_runs(
    hourly_df: DataFrame, min_hours: int = MIN_FLATLINE_HOURS
) -> DataFrame:
    """Find runs of at least `min_hours` rows with the same PM2.5 value. Time gaps do not end a run.

    Cleaning keeps these rows, so a model trained on them learns that the AQI never changes.
    """
    return (
        add_run_numbers(
            *choose_hourly_blocks(hourly_df.select(*HOUR_KEY, "pm25")),
            offers="pm25",
            needs="pm25",
        )
        .groupBy("sensor_id", "run_no", "pm25")
        .agg(
            F.min("datetime_local").alias("first_hour"),
            F.max("datetime_local").alias("last_hour"),
            F.count("*").alias("n_hours"),
        )
        .where(F.col("n_hours") >= min_hours)
        .drop("run_no")
    )
