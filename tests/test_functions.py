"""Tests for column expressions against hand-computed values."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from hazecast.functions.aqi import (
    PM25_BANDS,
    Band,
    aqi_band,
    missing_aqi_reason,
    pm25_to_aqi,
)
from hazecast.functions.clock import (
    add_hours,
    calendar_parts,
    instant,
    to_utc_wall_clock,
    utc_hour,
    wall_clock,
)
from hazecast.functions.sphere import great_circle_m
from hazecast.queries.fragments import AQI_SQL
from tests.support import INF, NAN, assert_same_rows, make_df, run_sql, collect_sorted


def evaluate(spark, column_ddl, values, expression):
    df = make_df(spark, f"n int, {column_ddl}", list(enumerate(values)))
    return [value for _, value in collect_sorted(df.select("n", expression))]


def test_aqi_is_linear_within_bands_and_rounds_half_to_even(spark):
    values = [0, 3, 9, 12, 12.1, 20, 35.4, 35.5, 100, 500.4]
    cases = dict(zip(values, [0, 12, 38, 50, 51, 68, 100, 101, 174, 500]))
    assert evaluate(spark, "pm25 double", cases, pm25_to_aqi()) == list(cases.values())


def test_aqi_matches_sql_for_all_two_decimal_values(spark, empty_data):
    values_df = spark.range(51_001).selectExpr("id", "id / 100 AS pm25")
    values_sql = "SELECT range AS id, id / 100 AS pm25 FROM range(51001)"
    sql = f"SELECT *, {AQI_SQL} AS aqi FROM ({values_sql})"
    assert_same_rows(
        values_df.withColumn("aqi", pm25_to_aqi()), run_sql(sql, empty_data)
    )


def test_values_outside_bands_have_null_aqi_and_reason(spark):
    cases = {
        None: "missing",
        NAN: "missing",
        -1: "negative",
        12.05: "between_bands",
        500.5: "above_scale",
        INF: "above_scale",
    }
    assert evaluate(spark, "pm25 double", cases, pm25_to_aqi()) == [None] * len(cases)
    reasons = evaluate(spark, "pm25 double", [*cases, 5], missing_aqi_reason())
    assert reasons == [*cases.values(), None]


def test_aqi_bands_are_configurable(spark):
    aqi_col = pm25_to_aqi(bands=[*PM25_BANDS, Band(500.5, 1000.5, 501, 1001)])
    assert evaluate(spark, "pm25 double", [20, 985.5], aqi_col) == [68, 986]
    with pytest.raises(ValueError, match="positive width"):
        pm25_to_aqi(bands=[Band(5, 5, 0, 50)])


def test_maps_predicted_aqi_to_band(spark):
    values = [-3, 50.5, 50.51, 100.5, 151.5, 400, 9000]
    assert evaluate(spark, "value double", values, aqi_band("value")) == [
        1,
        1,
        2,
        2,
        4,
        6,
        7,
    ]


def test_parses_timestamp_string_as_wall_clock_and_instant(spark):
    cases = {
        "2024-01-01T05:00:00+05:00": ("2024-01-01 05:00", "2024-01-01 00:00"),
        "2024-01-01 05:00-03:30": ("2024-01-01 05:00", "2024-01-01 08:30"),
        "2024-03-10T02:30": ("2024-03-10 02:30", "2024-03-10 02:30"),
        "2024-02-29T23:59:59Z": ("2024-02-29 23:59:59", "2024-02-29 23:59:59"),
        "1900-01-01T00:00+18:00": ("1900-01-01 00:00", "1899-12-31 06:00"),
    }
    parsed_col = F.struct(
        wall_clock("text").alias("clock"), instant("text").alias("moment")
    )
    assert evaluate(spark, "text string", cases, parsed_col) == [
        {
            "clock": datetime.fromisoformat(local_time),
            "moment": datetime.fromisoformat(f"{utc_time}Z"),
        }
        for local_time, utc_time in cases.values()
    ]


def test_invalid_timestamp_strings_parse_to_null(spark):
    # Synthetic inputs, each invalid in one way.
    invalid_strings = [
        None,
        "",
        "2024-01-01",
        "2024-1-1T05:00",
        " 2024-01-01T05:00",
        "2024-01-01T05:00\n",
        "2024-01-01t05:00",
        "2023-02-29T05:00",
        "2024-01-01T24:00",
        "2024-01-01T05:00:60",
        "2024-01-01T05:00:00.5",
        "2024-01-01T05:00+0500",
        "2024-01-01T05:00+18:01",
        "1899-12-31T05:00",
        "3000-01-01T05:00",
        "２０２４-01-01T05:00",
    ]
    for parse in (wall_clock, instant):
        assert evaluate(spark, "text string", invalid_strings, parse("text")) == [
            None
        ] * len(invalid_strings)


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    before_dst_gap = datetime(2024, 3, 10, 1, 30)
    shifted_times = evaluate(
        spark, "clock timestamp_ntz", [before_dst_gap] * 3, add_hours("clock", "n")
    )
    assert [ts.hour for ts in shifted_times] == [1, 2, 3]

    utc_times = [
        datetime(2024, 3, 10, 2, 45, 0, 7, UTC),
        datetime(1969, 12, 31, 23, 10, tzinfo=UTC),
    ]
    naive_times = evaluate(
        spark, "moment timestamp", utc_times, to_utc_wall_clock("moment")
    )
    assert naive_times == [ts.replace(tzinfo=None) for ts in utc_times]
    hours = evaluate(spark, "moment timestamp", utc_times, utc_hour("moment"))
    assert hours == [ts.replace(minute=0, microsecond=0) for ts in utc_times]


def test_week_starts_on_monday(spark):
    days = [datetime(2024, 1, day, 23) for day in (5, 6, 7, 8)]
    parts = evaluate(
        spark, "clock timestamp_ntz", days, F.array(*calendar_parts("clock").values())
    )
    assert parts[0] == [23, 5, 1, 2024, 4, 0]
    assert [part[-2:] for part in parts[1:]] == [[5, 1], [6, 1], [0, 0]]


def test_great_circle_distances(spark):
    pairs = [(0, 1.5, 2.5, 1.5, 2.5), (1, 0, 179.5, 0, -179.5), (2, 90, 0, -90, 0)]
    df = make_df(spark, "n int, a double, b double, c double, d double", pairs)
    distances = [
        distance_m
        for _, distance_m in collect_sorted(df.select("n", great_circle_m(*"abcd")))
    ]
    assert distances == [0, pytest.approx(111_194.93), pytest.approx(20_015_086.8)]
