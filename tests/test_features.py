"""Tests for training feature generation and monthly collection windows."""

import random
from datetime import date

import pytest
from hazecast.plans import collection, features, hourly
from hazecast.plans.features import DEFAULT_FEATURE_SPEC, FeatureSpec
from tests.support import local_at, make_df, make_hour_row, collect_sorted

# PM2.5 concentrations keyed by AQI / 10.
PM25_BY_AQI = {1: 2.4, 2: 4.8, 3: 7.2, 5: 12.0}


def make_aqi_series(spark, readings):
    rows = [make_hour_row(row_id, *reading) for row_id, reading in enumerate(readings)]
    return hourly.aqi_series(make_df(spark, "sensor_hours", rows))


def test_drops_first_24_and_last_72_rows_of_contiguous_series(spark):
    series_df = make_aqi_series(
        spark, [(n, hour, 20.0) for n in (96, 97, 200) for hour in range(n)]
    )
    for build_features in (features.forecast_features, features.single_target_features):
        counts_df = build_features(series_df).groupBy("sensor_id", "aqi_std_24").count()
        assert collect_sorted(counts_df) == [(97, 0, 1), (200, 0, 104)]
    unpacked_df = features.unpack_targets(features.forecast_features(series_df))
    assert len(unpacked_df.columns) == 101
    assert (
        tuple(features.target_horizons(sorted(unpacked_df.columns)))
        == DEFAULT_FEATURE_SPEC.target_names
    )


def test_lags_are_row_based_and_hourly_targets_are_time_based(spark):
    levels = {0: 1, 1: 2, 2: 3, 4: 5, 5: 1, 6: 2, 7: 3}
    series_df = make_aqi_series(
        spark, [(1, hour, PM25_BY_AQI[level]) for hour, level in levels.items()]
    )
    spec = FeatureSpec(lags=(1,), rolling_sizes=(2,), horizons=(1, 3))
    columns = "hour", "aqi_lag_1", "aqi_mean_2"
    assert collect_sorted(
        features.forecast_features(series_df, spec), *columns, "targets"
    ) == [
        (1, 10, 15, [30, 50]),
        (4, 30, 40, [10, 30]),
    ]
    single_target_df = features.single_target_features(
        series_df, spec, target_rows=1
    ).where("hour = 2")
    assert collect_sorted(single_target_df, *columns, "target_aqi") == [(2, 20, 25, 50)]


@pytest.mark.parametrize(
    "part", [{"lags": (0,)}, {"rolling_sizes": ()}, {"horizons": (2, 1)}]
)
def test_rejects_invalid_feature_spec(part):
    with pytest.raises(ValueError, match="rising numbers"):
        FeatureSpec(**part)


def test_monthly_windows_stay_anchored_to_start_day(spark):
    sensors_df = make_df(spark, "sensors", [(1, 1, "pm25"), (2, 1, "pm10")])
    windows_df = collection.build_monthly_windows(
        sensors_df, date(2024, 1, 31), date(2024, 4, 2)
    )
    assert collect_sorted(windows_df, "chunk", "datetime_from", "end_date") == [
        ("2024_01", "2024-01-31T00:00:00Z", date(2024, 2, 29)),
        ("2024_02", "2024-02-29T00:00:00Z", date(2024, 3, 31)),
        ("2024_03", "2024-03-31T00:00:00Z", date(2024, 4, 2)),
    ]
    assert (
        collection.build_monthly_windows(
            sensors_df, date(2024, 1, 5), date(2024, 2, 5)
        ).count()
        == 1
    )
    assert (
        collection.build_monthly_windows(
            sensors_df, date(2024, 3, 5), date(2024, 1, 5)
        ).count()
        == 0
    )
