"""Tests for audit and report queries on small datasets with hand-computed results."""

from datetime import UTC, date, datetime

import pytest
from hazecast.queries.catalog import discover_queries
from tests.support import local_at, make_hour_row, collect_sorted, utc_at, write_tables

# PM2.5 concentrations keyed by AQI.
PM25_BY_AQI = {
    10: 2.4,
    20: 4.8,
    30: 7.2,
    40: 9.6,
    50: 12,
    100: 35.4,
    150: 55.4,
    151: 55.5,
    200: 150.4,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted(
            discover_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def make_hour_rows(
    aqi_by_hour: dict[float, int | None], sensor_id: int = 1
) -> list[dict]:
    return [
        make_hour_row(0, sensor_id, hour, PM25_BY_AQI.get(aqi))
        for hour, aqi in aqi_by_hour.items()
    ]


def make_reading_row(sensor_id: int, utc_hour: float, local_hour: float) -> tuple:
    return (
        sensor_id,
        "2023_12",
        f"{local_at(utc_hour)}Z",
        str(local_at(local_hour)),
        1.0,
        utc_at(0),
    )


def test_backfill_skips_stored_or_fully_downloaded_windows(run):
    window_starts = [datetime(2019, month, 23, tzinfo=UTC) for month in (6, 7)]
    plan = run(
        "backfill_plan",
        sensors=[(1, 5, "pm25"), (2, 5, "o3")],
        pm25_readings=[(1, "2019_05")],
        weather_hours=[(5, "2019_05"), (5, "2019_07")],
        measurement_pages=[
            (1, 1, window_starts[0], utc_at(0), utc_at(0), 1, 200, '{"results": []}'),
            (2, 1, window_starts[1], utc_at(0), utc_at(0), 1, 500, None),
        ],
    )
    assert len(plan) == 69
    assert [*plan[:2], plan[-1]] == [
        (1, "2019_06", 5, date(2019, 6, 23), date(2019, 7, 23), False, True),
        (1, "2019_07", 5, date(2019, 7, 23), date(2019, 8, 23), True, False),
        (1, "2025_02", 5, date(2025, 2, 23), date(2025, 3, 4), True, True),
    ]


def test_time_coverage_is_overlap_of_readings_and_weather(run):
    assert run(
        "time_coverage",
        sensors=[(1, 5, "pm25"), (2, 5, "pm25"), (3, 6, "pm25")],
        pm25_readings=[
            make_reading_row(1, 0, 2),
            make_reading_row(1, 7, 9),
            make_reading_row(2, 20, 20),
        ],
        weather_hours=[(5, "2023_12", str(local_at(hour))) for hour in (0, 5)],
    ) == [
        (1, 5, local_at(2), local_at(9), local_at(0), local_at(5), 3 * 3600),
        (2, 5, local_at(20), local_at(20), local_at(0), local_at(5), 0),
        (3, 6, None, None, None, None, 0),
    ]


def test_gap_affects_rows_in_preceding_72_hours(run):
    series = make_hour_rows({0: 10, 1: 10, 2: None, 3: 10, 72: 10, 73.5: 10})
    assert run("series_gaps", sensor_hours=series) == [
        (1, local_at(1), local_at(3), 1, 2),
        (1, local_at(3), local_at(72), 68, 3),
        (1, local_at(72), local_at(73.5), 1, 3),
    ]


def test_recurring_utc_offset_starts_new_period(run):
    readings = [
        make_reading_row(1, *times) for times in ((0, 2), (1, 3), (2, 3), (500, 502))
    ]
    assert run("utc_offset_periods", pm25_readings=readings) == [
        (1, 1, 7200, utc_at(0), utc_at(1), 2),
        (1, 2, 3600, utc_at(2), utc_at(2), 1),
        (1, 3, 7200, utc_at(500), utc_at(500), 1),
    ]


def test_pollution_episode_ends_below_aqi_threshold_or_at_gap(run):
    series = make_hour_rows({0: 151, 1: 200, 2: 200, 3: 151, 4: 150, 5: 200, 7: 151})
    assert run("pollution_episodes", sensor_hours=series) == [
        (1, local_at(0), local_at(3), 4, 200, 175.5, local_at(1)),
        (1, local_at(5), local_at(5), 1, 200, 200, local_at(5)),
        (1, local_at(7), local_at(7), 1, 151, 151, local_at(7)),
    ]


def test_six_equal_values_flag_stuck_sensor_even_across_gap(run):
    stuck_aqi_by_hour = dict.fromkeys([5, 6, 7, 20, 21, 22], 50)
    series = make_hour_rows(dict.fromkeys(range(5), 10) | stuck_aqi_by_hour | {23: 10})
    assert run("stuck_sensor_runs", sensor_hours=series) == [
        (1, 12.0, local_at(5), local_at(22), 6)
    ]


def test_outlook_uses_latest_complete_forecast(run):
    complete_values = (
        [10.0] * 22 + [34.0, 34.0] + [5.0] * 24 + [0.0] * 23 + [48.0, 999.0]
    )
    forecasts = [
        (1, 1, 1, local_at(0), [1.0] * 72),
        (2, 1, 1, local_at(10), complete_values),
        (3, 1, 1, local_at(20), [1.0] * 71),
    ]
    assert run("three_day_outlook", issued_forecasts=forecasts) == [
        (1, 1, 2, local_at(10), 12, 34, local_at(33)),
        (1, 2, 2, local_at(10), 5, 5, local_at(35)),
        (1, 3, 2, local_at(10), 2, 48, local_at(82)),
    ]


def test_recursive_forecast_extrapolates_doubling_and_caps_at_max_aqi(run):
    series = make_hour_rows({0: 10, 1: 20, 2: 40, 9: 30}) + make_hour_rows(
        {0: 50, 1: 50, 2: 10}, sensor_id=2
    )
    expected = enumerate([60, 120, 240, 480] + [500] * 68, start=1)
    assert run("recursive_forecast", sensor_hours=series) == [
        (1, local_at(9), horizon, 0, 2, value) for horizon, value in expected
    ]


def test_predictions_round_half_to_even_before_band_assignment(run):
    predictions = [50.5, 51.5, -3.0, 401.0] + [None] * 20 + [100.0]
    assert run(
        "forecast_band_confusion",
        issued_forecasts=[(1, 1, 7, local_at(0), predictions)],
        sensor_hours=make_hour_rows({1: 50, 2: 50, 3: 10, 4: 151, 5: 10, 25: 100}),
    ) == [
        (7, 1, 1, 1, 2, 2 / 3),
        (7, 1, 1, 2, 1, 1 / 3),
        (7, 1, 4, 7, 1, 1),
        (7, 2, 2, 2, 1, 1),
    ]
