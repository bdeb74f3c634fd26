"""Streaming results match batch results regardless of arrival order or interruptions."""

import random

import pyarrow.parquet as pq
import pytest
from hazecast.plans.features import pack_targets
from hazecast.plans.hourly import materialize_aqi_series
from hazecast.streaming.alignment import AlignedHours
from hazecast.streaming.landing import CurrentWeather, PageReadings
from hazecast.streaming.readings import CurrentAqi, HourlyReadings
from tests.support import make_df, collect_sorted, utc_at


def test_late_readings_are_quarantined_by_arrival_time(spark, tmp_path):
    job = HourlyReadings(spark, str(tmp_path), lateness=utc_at(2) - utc_at(0))
    rows = [
        (1, "", "2024-01-01T00:00Z", None, *reading)
        for reading in ((3.0, utc_at(2)), (9.0, utc_at(2.01)))
    ]
    job.apply(make_df(spark, "pm25_readings", rows), 0)
    assert collect_sorted(job.result()) == [(1, utc_at(0), 1, 3.0, 12)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine/late_readings"), "pm25"
    ) == [(9.0,)]
