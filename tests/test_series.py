"""Block-partitioned series operators match a plain Python reference at any block size."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest

from hazecast.operators.nearest import nearest_join
from hazecast.operators.series import (
    RowMargin,
    Series,
    drop_margins,
    add_row_numbers,
    add_run_numbers,
    with_margins,
)
from hazecast.operators.windows import (
    add_future_hours,
    add_history_features,
    add_contiguous_future_hours,
)
from tests.support import local_at, make_df, collect_sorted

SERIES_SCHEMA = "key int, clock timestamp_ntz, value int"


def make_series_spec(block_hours):
    return Series.by_wall_clock(["key"], "clock", timedelta(hours=block_hours))


@pytest.fixture(params=[1, 7, 10_000], ids="blocks of {} hours".format)
def series(request):
    return make_series_spec(request.param)


@pytest.fixture(scope="module")
def histories():
    """Return (hour, value) pairs per key, with half-hour steps, long gaps and a one-row series."""
    rng = random.Random(3)

    def generate_history(length):
        steps = rng.choices([0.5, 1, 2, 90], weights=[2, 12, 2, 1], k=length)
        return [
            (hour, rng.choice([5, 5, 5, 9, 400]))
            for hour in itertools.accumulate(steps)
        ]

    return {1: generate_history(150), 2: generate_history(6), 3: generate_history(1)}


@pytest.fixture(scope="module")
def rows(spark, histories):
    records = [
        (key, local_at(hour), value)
        for key, history in histories.items()
        for hour, value in history
    ]
    return make_df(spark, SERIES_SCHEMA, records[::-1])


def test_lags_and_rolling_statistics_use_row_offsets(rows, histories, series):
    blocked = with_margins(rows, series, RowMargin(4), RowMargin(3), carry=["value"])
    blocked = add_history_features(blocked, series, "value", lags=[4], sizes=[3])
    actual = drop_margins(blocked.selectExpr("*", f"lead(value, 3) {series.over()}"))

    expected = []
    for key, history in histories.items():
        values = dict(enumerate(value for _, value in history))
        for i, (hour, value) in enumerate(history):
            window = [values.get(i - lag) for lag in range(3)]
            rolling = (
                (None, None)
                if i < 2
                else (statistics.mean(window), statistics.stdev(window))
            )
            features = (
                values.get(i - 4),
                *map(pytest.approx, rolling),
                values.get(i + 3),
            )
            expected.append((key, local_at(hour), value, *features))
    assert collect_sorted(actual) == expected


def test_future_values_use_hour_offsets(rows, histories, series):
    blocked = with_margins(rows, series, after=timedelta(hours=3))
    expected = [
        (
            key,
            local_at(hour),
            value,
            [dict(history).get(hour + horizon) for horizon in (1, 2, 3)],
        )
        for key, history in histories.items()
        for hour, value in history
    ]
    assert (
        collect_sorted(
            drop_margins(add_future_hours(blocked, series, "value", 3, "next"))
        )
        == expected
    )
    contiguous = drop_margins(
        add_contiguous_future_hours(blocked, series, "value", 3, "next")
    )
    assert collect_sorted(contiguous) == [
        (*row, None, False) if None in future else (*row, future, True)
        for *row, future in expected
    ]


def test_row_and_run_numbers_continue_across_blocks(rows, histories, series):
    expected_rows, expected_runs = [], []
    for key, history in histories.items():
        expected_rows += [
            (key, local_at(hour), i, len(history))
            for i, (hour, _) in enumerate(history)
        ]
        for run_no, (_, run) in enumerate(
            itertools.groupby(history, lambda row: row[1]), start=1
        ):
            expected_runs += [(key, local_at(hour), run_no) for hour, _ in run]
    assert collect_sorted(add_row_numbers(rows, series).drop("value")) == expected_rows
    assert (
        collect_sorted(add_run_numbers(rows, series, "value", "value").drop("value"))
        == expected_runs
    )


def test_nearest_join_at_tolerance_boundaries(spark):
    second = 1 / 3600
    right_values = {
        0.5: 10,
        1.5: 20,
        3: 30,
        4.5 + second: 40,
        5 + 50 / 60: 50,
        6 + 5 / 60: None,
    }
    left = make_df(
        spark,
        "key int, clock timestamp_ntz",
        [(1, local_at(hour)) for hour in range(7)],
    )
    right = make_df(
        spark,
        SERIES_SCHEMA,
        [(1, local_at(hour), value) for hour, value in right_values.items()],
    )
    joined = nearest_join(left, right, ["key"], "clock", timedelta(minutes=30))
    assert [
        row[1:]
        for row in collect_sorted(
            joined, "clock", "value", "distance_micros div 1000000"
        )
    ] == [
        (10, 1800),
        (10, 1800),
        (20, 1800),
        (30, 0),
        (None, None),
        (40, 1799),
        (None, 300),
    ]


@pytest.mark.parametrize(
    ("tolerance", "crowd"), [(0, 999), (0.5, 999), (3, 999), (0.5, 1)]
)
def test_nearest_join_matches_brute_force_search(spark, monkeypatch, tolerance, crowd):
    monkeypatch.setattr("hazecast.operators.series.MOST_BLOCK_ROWS", crowd)
    rng = random.Random(5)
    hours = [None, *(quarter / 4 for quarter in range(-100, 200))]
    left_rows = [
        (rng.randint(1, 3), rng.choice(hours), row_id) for row_id in range(300)
    ]
    right_rows = [
        (rng.randint(1, 2), rng.choice(hours), rng.choice([None, 1, 2]))
        for _ in range(250)
    ]

    def find_nearest(key, hour):
        candidates = [
            (h, v) for k, h, v in right_rows if k == key and None not in (h, hour)
        ]
        within_tolerance = [
            (abs(h - hour), h) for h, _ in candidates if abs(h - hour) <= tolerance
        ]
        if not within_tolerance:
            return None, None
        distance, nearest_hour = min(within_tolerance)
        values = sorted(
            (v for h, v in candidates if h == nearest_hour),
            key=lambda v: (v is None, v),
        )
        return values[-1 if nearest_hour <= hour else 0], distance * 3600e6

    left, right = (
        make_df(
            spark,
            schema,
            [(k, None if h is None else local_at(h), v) for k, h, v in rows],
        )
        for schema, rows in (
            ("key int, clock timestamp_ntz, n int", left_rows),
            (SERIES_SCHEMA, right_rows),
        )
    )
    joined = nearest_join(left, right, ["key"], "clock", timedelta(hours=tolerance))
    expected = [(row_id, *find_nearest(key, hour)) for key, hour, row_id in left_rows]
    assert collect_sorted(joined, "n", "value", "distance_micros") == expected
