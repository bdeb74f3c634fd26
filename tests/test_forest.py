"""Tests for tree ensemble accuracy, determinism and feature contributions on synthetic data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from hazecast.models.forest import Forest, ForestSettings
from hazecast.session import concurrently
from hazecast.sources.tables import stage
from tests.support import INF, local_at, make_df, get_physical_plan, collect_sorted

EXAMPLES_SCHEMA = "sensor_id bigint, datetime_local timestamp_ntz, features array<double>, labels array<int>"
FEATURE_NAMES = ("aqi", "hour", "noise", "constant")
HORIZONS = (1, 24)
SETTINGS = ForestSettings(n_trees=20, max_depth=9)


def make_synthetic_data(seed, n_rows):
    """Generate features and two labels: the first depends on `aqi`, the second on `hour`."""
    rng = np.random.default_rng(seed)
    aqi = rng.integers(0, 300, n_rows)
    hour = rng.integers(0, 24, n_rows)
    x = np.stack([aqi, hour, rng.normal(size=n_rows), np.ones(n_rows)], axis=1)
    y = np.stack([aqi, 100 + 80 * np.sin(hour / 4)], axis=1) + rng.normal(
        0, 3, (n_rows, 2)
    )
    return x, y.round()


def make_examples_df(spark, x, y):
    rows = [
        (n % 3, local_at(n), *row)
        for n, row in enumerate(zip(x.tolist(), y.astype(int).tolist()))
    ]
    return stage(make_df(spark, EXAMPLES_SCHEMA, rows), "examples")


def rmse(predictions_df):
    errors_df = predictions_df.groupBy("horizon").agg(
        F.expr("sqrt(avg(pow(predicted - actual, 2)))")
    )
    return dict(collect_sorted(errors_df))


@pytest.fixture(scope="module")
def train(spark):
    x, y = make_synthetic_data(1, 1500)
    x[0, 2] = -INF
    return make_examples_df(spark, x, y)


@pytest.fixture(scope="module")
def held_out(spark):
    x, y = make_synthetic_data(2, 300)
    x[0, 2] = INF
    return make_examples_df(spark, x, y)


@pytest.fixture(scope="module")
def model(train):
    return Forest.fit(train, FEATURE_NAMES, HORIZONS, SETTINGS)


def test_held_out_error_is_small_and_scoring_needs_no_shuffle(held_out, model):
    predictions_df = model.predict(held_out)
    stddevs = dict(
        collect_sorted(predictions_df.groupBy("horizon").agg(F.stddev("actual")))
    )
    assert all(
        error < stddevs[horizon] / 5 for horizon, error in rmse(predictions_df).items()
    )
    assert not any(
        node in get_physical_plan(predictions_df)
        for node in ("Exchange", "Python", "Arrow")
    )


def test_horizon_model_depends_only_on_its_rows_and_seed(train, held_out, model):
    def select_second_label(df):
        return df.withColumn("labels", F.slice("labels", 2, 1))

    shuffled_df = stage(select_second_label(train).repartition(7), "examples")
    single_horizon_model = Forest.fit(shuffled_df, FEATURE_NAMES, [24], SETTINGS)
    expected = collect_sorted(model.predict(held_out).where("horizon = 24"))
    assert (
        collect_sorted(
            single_horizon_model.predict(select_second_label(held_out).repartition(3))
        )
        == expected
    )


def test_single_horizon_batches_do_not_change_predictions(
    train, held_out, model, monkeypatch
):
    expected = collect_sorted(model.predict(held_out))
    monkeypatch.setattr("hazecast.models.forest.NODES_AT_ONCE", 1)
    assert (
        collect_sorted(
            Forest.fit(train, FEATURE_NAMES, HORIZONS, SETTINGS).predict(held_out)
        )
        == expected
    )


def test_large_fits_run_sequentially_with_identical_predictions(
    spark, train, held_out, model, monkeypatch
):
    expected = collect_sorted(model.predict(held_out))
    ran_concurrently = []

    def concurrently_spy(spark, *fits, at_once):
        ran_concurrently.append(at_once > 1)
        return concurrently(spark, *fits, at_once=at_once)

    monkeypatch.setattr("hazecast.models.forest.concurrently", concurrently_spy)
    Forest.fit(train, FEATURE_NAMES, HORIZONS, ForestSettings(1, 0))
    rows_per_core_limit = (model.n_train - 1) // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "hazecast.models.forest._OVERLAP_ROWS_PER_CORE", rows_per_core_limit
    )
    sequential_model = Forest.fit(train, FEATURE_NAMES, HORIZONS, SETTINGS)
    assert ran_concurrently == [True, False]
    assert collect_sorted(sequential_model.predict(held_out)) == expected


def test_contributions_sum_to_prediction_and_identify_informative_feature(
    train, held_out, model
):
    contributions_df = stage(model.explain(held_out), "explained")
    additivity_df = contributions_df.groupBy(
        "datetime_local", "horizon", "predicted"
    ).agg(F.expr("abs(max(base_value) + sum(contribution) - predicted) < 1e-9"))
    expected = collect_sorted(
        model.predict(held_out), "datetime_local", "horizon", "predicted", "true"
    )
    assert collect_sorted(additivity_df) == expected
    next_hour_df = contributions_df.where("horizon = 1")
    (label_mean,) = collect_sorted(train, "avg(labels[0])")
    assert collect_sorted(next_hour_df, "max(base_value)") == [
        pytest.approx(label_mean, rel=0.02)
    ]

    importance_df = contributions_df.groupBy("horizon", "feature_name").agg(
        F.expr("avg(abs(contribution)) w")
    )
    top_features_df = importance_df.groupBy("horizon").agg(
        F.max_by("feature_name", "w")
    )
    assert collect_sorted(top_features_df) == [(1, "aqi"), (24, "hour")]
    assert collect_sorted(
        importance_df.where("feature_name = 'constant'"), "max(w)"
    ) == [(0,)]


def test_contributions_are_summed_without_grouping_by_features_array(held_out, model):
    contributions_df = model.explain(held_out.union(held_out).select("features"))
    plan = get_physical_plan(contributions_df)
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\], functions=\[(?:partial_)?sum", plan
    )
    assert grouping_keys and not any("features" in keys for keys in grouping_keys)
    assert contributions_df.count() == 300 * len(HORIZONS) * len(FEATURE_NAMES)


def test_each_model_is_called_once_outside_whole_stage_codegen(held_out, model):
    plan_lines = get_physical_plan(model.predict(held_out)).splitlines()
    (udf_line,) = [line for line in plan_lines if "UDF(_vec" in line]
    assert udf_line.count("UDF(_vec") == len(HORIZONS)
    assert "*(" not in udf_line


def test_deep_trees_use_fewer_histogram_tasks():
    shallow = ForestSettings(16, 8)
    deep = ForestSettings(16, 12)
    assert [shallow.n_tasks(n_rows) for n_rows in (0, 750_000, 7_500_000)] == [1, 8, 76]
    assert [deep.n_tasks(n_rows) for n_rows in (0, 750_000, 7_500_000, 45_000_000)] == [
        1,
        8,
        12,
        65,
    ]


def test_clamps_only_extreme_features_and_rejects_nulls(spark, model):
    def predict_values(*values):
        df = make_df(
            spark, "features array<double>", [([v, 1.0, 0.0, 1.0],) for v in values]
        )
        return model.predict(stage(df, "rows"))

    assert "array_max" in get_physical_plan(predict_values(1.0))
    assert collect_sorted(
        predict_values(INF, float("nan"), 1e301, -INF)
    ) == collect_sorted(predict_values(1e9, 1e9, 1e9, -1e9))
    with pytest.raises(Exception, match="none missing"):
        predict_values(None).collect()
