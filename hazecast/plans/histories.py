"""Parse raw monthly rows into typed histories, and align hourly weather with readings."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import clock_micros_sql, instant, to_micros, wall_clock
from hazecast.operators.nearest import nearest_join
from hazecast.operators.rows import (
    GROUP_COLUMN,
    repartition_by_group,
    nan_to_null,
    top_rows,
)
from hazecast.operators.series import Series, sort_with_row_numbers
from hazecast.plans.collection import pm25_sensors
from hazecast.schemas import (
    HOUR_KEY,
    READING_COLUMNS,
    READING_VALUE_COLUMNS,
    WEATHER_COLUMNS,
)

TOLERANCE = timedelta(minutes=30)

# Exceeds the largest possible difference between two UTC offsets.
_BLOCK_MARGIN = timedelta(days=2)

# Null timestamps sort last, so their block is positioned after any valid date.
_NULLS_LAST_POSITION = 10**18

READING_SERIES = Series(
    keys=("sensor_id",),
    order=READING_VALUE_COLUMNS,
    position=f"coalesce(unix_micros(datetime_utc), {_NULLS_LAST_POSITION})",
    block_size=to_micros(timedelta(days=1)),
)
WEATHER_SERIES = Series(
    keys=("location_id",),
    order=WEATHER_COLUMNS[1:],
    position=f"coalesce({clock_micros_sql('datetime_local')}, {_NULLS_LAST_POSITION})",
    block_size=to_micros(timedelta(days=30)),
)

_TIME_PARSERS = {"datetime_utc": instant, "datetime_local": wall_clock}


def parse_times(df: DataFrame) -> DataFrame:
    """Parse the timestamp columns. Rows that fail keep their raw strings in `invalid_texts`."""
    time_columns = [name for name in _TIME_PARSERS if name in df.columns]
    is_invalid = " OR ".join(
        f"_texts.{name} IS NOT NULL AND {name} IS NULL" for name in time_columns
    )
    parsed = F.struct(
        F.struct(*time_columns).alias("_texts"),
        *(_TIME_PARSERS[c](c).alias(c) for c in time_columns),
    )
    # Filters are not pushed down through a generator, so each string is parsed only once.
    return df.select(
        *(name for name in df.columns if name not in time_columns),
        F.inline(F.array(parsed)),
    ).selectExpr(*df.columns, f"if({is_invalid}, _texts, NULL) AS invalid_texts")


def deduplicate_raw_rows(df: DataFrame, owner: str) -> DataFrame:
    """Drop exact duplicates, co-locating them by the `owner` column and local date prefix."""
    return (
        repartition_by_group(nan_to_null(df), owner, "left(datetime_local, 10)")
        .distinct()
        .drop(GROUP_COLUMN)
    )


def parse_readings(raw_readings: DataFrame) -> DataFrame:
    """Deduplicate monthly PM2.5 rows on their raw values, then parse the timestamps."""
    return parse_times(
        deduplicate_raw_rows(raw_readings.select(*READING_COLUMNS), "sensor_id")
    )


def parse_weather(raw_weather: DataFrame) -> DataFrame:
    """Deduplicate monthly weather rows on their raw values, then parse the timestamps."""
    return parse_times(
        deduplicate_raw_rows(raw_weather.select(*WEATHER_COLUMNS), "location_id")
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows whose timestamp strings were valid or null."""
    return parsed.where("invalid_texts IS NULL").drop("invalid_texts")


def filter_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, with their raw timestamp strings and a `reason`."""
    raw_times = {
        name: F.col(f"invalid_texts.{name}")
        for name in _TIME_PARSERS
        if name in parsed.columns
    }
    return (
        parsed.where("invalid_texts IS NOT NULL")
        .withColumns({**raw_times, "reason": F.lit("invalid_time")})
        .drop("invalid_texts")
    )


def reading_history(raw_readings: DataFrame) -> DataFrame:
    """Return the deduplicated, parsed readings.

    Rows for the same time are all kept if their values or timestamp formats differ.
    """
    return filter_valid_rows(parse_readings(raw_readings))


def weather_history(raw_weather: DataFrame) -> DataFrame:
    """Return the deduplicated, parsed weather rows.

    Rows for the same hour are all kept if their values or timestamp formats differ.
    """
    return filter_valid_rows(parse_weather(raw_weather))


def sort_and_number_history(history: DataFrame, series: Series) -> DataFrame:
    """Sort a history and add `row_no` after its key columns."""
    return sort_with_row_numbers(history, series).select(
        *series.keys, "row_no", *series.order
    )


def first_readings(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each sensor's first `limit` rows of `sort_and_number_history` without a full sort."""
    order = [F.asc_nulls_last(name) for name in READING_SERIES.order]
    ranked = top_rows(history, READING_SERIES.keys, order, limit, "rank")
    return ranked.selectExpr(
        "sensor_id", "bigint(rank - 1) AS row_no", *READING_VALUE_COLUMNS
    )


def _filter_by_date_prefix(
    df: DataFrame, column: str, start: date, end: date
) -> DataFrame:
    """Filter timestamp strings to an inclusive date range, allowing predicate pushdown."""
    return df.where((F.col(column) >= f"{start}") & (F.col(column) < f"{end}~"))


def readings_between(
    raw_readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the raw readings, unchanged, whose UTC timestamp is in [`start`, `end`)."""
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("the start and the end must be instants, with a UTC offset")
    candidates = _filter_by_date_prefix(
        raw_readings,
        "datetime_utc",
        (start - _BLOCK_MARGIN).date(),
        (end + _BLOCK_MARGIN).date(),
    )
    timestamp = instant("datetime_utc")
    return candidates.where((timestamp >= start) & (timestamp < end)).select(
        *READING_COLUMNS
    )


def weather_between(
    raw_weather: DataFrame,
    start: date,
    end: date,
    location_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the `weather_history` rows with local dates from `start` to `end`, inclusive."""
    if location_ids is not None:
        raw_weather = raw_weather.where(F.col("location_id").isin(*location_ids))
    return weather_history(
        _filter_by_date_prefix(raw_weather, "datetime_local", start, end)
    )


def align_weather_with_readings(
    sensors: DataFrame,
    weather: DataFrame,
    readings: DataFrame,
    tolerance: timedelta = TOLERANCE,
) -> DataFrame:
    """Join each PM2.5 sensor's station weather rows to the nearest reading, if any.

    Matching uses local wall-clock time. The nearest reading is used even if its value is null.
    """
    # The next shuffle uses different keys, so Spark can split skewed partitions in this join.
    sensor_weather = (
        pm25_sensors(sensors).join(weather, "location_id").drop("location_id")
    )
    return match_readings(sensor_weather, readings, tolerance)


def match_readings(
    sensor_weather: DataFrame, readings: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Join weather rows that already have a `sensor_id` to the nearest reading, if any."""
    readings = readings.select(*READING_COLUMNS)
    return nearest_join(
        sensor_weather, readings, ["sensor_id"], "datetime_local", tolerance
    )


def deduplicate_hours(hours: DataFrame) -> DataFrame:
    """Keep one row per sensor and hour, setting `is_conflicting` if the source rows differ."""
    values = F.struct(*(name for name in hours.columns if name not in HOUR_KEY))
    by_hour = repartition_by_group(hours, "sensor_id", "date(datetime_local)").groupBy(
        GROUP_COLUMN, *HOUR_KEY
    )
    min_max = by_hour.agg(F.min(values).alias("low"), F.max(values).alias("high"))
    return min_max.selectExpr(*HOUR_KEY, "low.*", "low <> high AS is_conflicting")


def find_conflicting_rows(hours: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the source rows of the conflicts flagged by `deduplicate_hours`, with a `reason`."""
    conflicts = hours.join(deduped.where("is_conflicting"), list(HOUR_KEY), "left_semi")
    return conflicts.withColumn("reason", F.lit("conflicting_hour"))
