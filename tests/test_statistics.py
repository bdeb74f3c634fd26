"""Test exact statistics against NumPy and approximate statistics against their error bounds."""

import numpy as np
import pytest

from hazecast.operators.correlation import correlate_arrays
from hazecast.plans.features import DEFAULT_FEATURE_SPEC, unpack_targets
from hazecast.queries import reports
from hazecast.queries.fragments import instant_sql
from hazecast.queries.inputs import load_training_rows
from tests.support import INF, make_df, run_sql, collect_sorted

PAIRS_SCHEMA = "horizon int, actual int, predicted double"
DATA_SETS = pytest.mark.parametrize(
    "data", ["sample_data", "awkward_data", "empty_data"]
)


def test_correlation_skips_infinities_and_is_stable_with_large_offsets(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 500, 300)
    x = np.stack(
        [y + rng.normal(0, 99, 300), 1e9 + y % 2, np.full(300, 0.1), np.full(300, INF)],
        1,
    )
    x[:40, 0] = INF
    rows = [(left.tolist(), [int(right), 7]) for left, right in zip(x, y)]
    df = make_df(spark, "x array<double>, y array<int>", rows).repartition(5)
    assert collect_sorted(correlate_arrays(df, "x", "y")) == [
        (0, 0, 260, pytest.approx(np.corrcoef(x[40:, 0], y[40:])[0, 1])),
        (0, 1, 260, None),
        (1, 0, 300, pytest.approx(np.corrcoef(y % 2, y)[0, 1], abs=1e-7)),
        (1, 1, 300, None),
        (2, 0, 300, None),
        (2, 1, 300, None),
    ]


def assert_ranks_are_close(values, estimates):
    values = np.asarray(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@DATA_SETS
def test_approx_feature_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    table = unpack_targets(load_training_rows(spark, data_dir)).toArrow()
    estimates = reports.approx_feature_quantiles(spark, data_dir)
    stats_by_column = {name: stats for name, *stats in collect_sorted(estimates)}
    assert len(stats_by_column) == 98
    for name in (
        *DEFAULT_FEATURE_SPEC.feature_names,
        *DEFAULT_FEATURE_SPEC.target_names,
    ):
        values = table[name].to_pylist()
        n_values, min_value, *quartiles, max_value = stats_by_column[name]
        assert n_values == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        if n_values:
            assert_ranks_are_close(values, dict(zip((0.25, 0.5, 0.75), quartiles)))


@DATA_SETS
def test_approx_reading_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = run_sql(
        """SELECT if(chunk IS NULL, 'all', 'chunk') AS scope, coalesce(chunk, 'all') AS name,
            list(pm25) AS pm25s
        FROM pm25_readings WHERE isfinite(pm25) AND pm25 >= 0
        GROUP BY ROLLUP (chunk) HAVING count(*) > 0 ORDER BY 1, 2""",
        data_dir,
    ).to_pylist()
    estimates = collect_sorted(reports.approx_reading_quantiles(spark, data_dir))
    for (scope, chunk, n_values, *quantiles, max_value), group in zip(
        estimates, groups, strict=True
    ):
        assert (scope, chunk) == (group["scope"], group["name"])
        assert (n_values, max_value) == (len(group["pm25s"]), max(group["pm25s"]))
        assert_ranks_are_close(group["pm25s"], dict(zip((0.5, 0.9, 0.99), quantiles)))


@DATA_SETS
def test_approx_reporting_coverage_is_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(
        f"""SELECT period, count(*), count(DISTINCT sensor_id), count(DISTINCT (sensor_id, hour))
        FROM (
            SELECT *, unnest([hour[:7], hour[:4], 'all']) AS period
            FROM (
                SELECT sensor_id, strftime(
                    make_timestamp(epoch_us({instant_sql("datetime_utc")})), '%Y-%m-%d %H') AS hour
                FROM pm25_readings WHERE isfinite(pm25)))
        WHERE hour IS NOT NULL GROUP BY period ORDER BY period""",
        data_dir,
    ).to_pylist()
    estimates = collect_sorted(reports.approx_reporting_coverage(spark, data_dir))
    for estimate, row in zip(estimates, exact, strict=True):
        expected = tuple(row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
