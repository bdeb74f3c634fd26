"""Physical plan properties that determine whether queries scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hazecast.jobs.output import JobOutput
from hazecast.operators.rows import MAX_BROADCAST_ROWS, broadcast_if_small
from hazecast.plans import audits, features, histories, network
from hazecast.queries.catalog import discover_queries, get_reference_sql
from hazecast.queries.inputs import load_training_rows, load_aqi_series
from hazecast.session import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    run_sql,
    collect_sorted,
)

ORDERED_QUERIES = [
    "alignment_quality",
    "backfill_plan",
    "chronological_split",
    "describe_readings",
    "feature_table_profile",
    "first_readings",
    "forecast_skill_by_sensor",
    "horizon_targets",
    "latest_feature_vectors",
    "pollution_episodes",
    "reading_history_features",
    "recursive_forecast",
    "row_clock_drift",
    "series_gaps",
    "utc_offset_periods",
]


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_plan_avoids_cross_joins_and_full_sensor_sorts(large, awkward_data, name):
    plan = get_physical_plan(discover_queries()[name](large, awkward_data))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython|SinglePartition", plan
    )
    lines = plan.splitlines()
    for line, next_line in zip(lines, lines[1:]):
        if order_match := re.search(r"Window .*, \[sensor_id#\d+L\], \[(\w+)", line):
            assert order_match[1] == "_block" or "WindowGroupLimit" in next_line


def test_hours_are_partially_deduplicated_before_shuffle(large, awkward_data):
    plan = get_physical_plan(load_aqi_series(large, awkward_data))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_prune_columns_and_push_down_date_filters(large, awkward_data):
    assert "temperature" not in get_physical_plan(
        discover_queries()["series_gaps"](large, awkward_data)
    )
    date_range_plan = get_physical_plan(
        discover_queries()["weather_between_dates"](large, awkward_data)
    )
    assert "GreaterThanOrEqual(datetime_local,2019-12-23)" in date_range_plan


@pytest.mark.parametrize(
    "utc", ["timestamp_seconds(id * 600)", "timestamp(NULL)", "timestamp(0)"]
)
def test_single_sensor_row_numbering_is_distributed_across_partitions(large, utc):
    readings = large.range(120_000).selectExpr(
        "1L AS sensor_id",
        f"{utc} AS datetime_utc",
        "TIMESTAMP_NTZ '1970-01-01' + id * INTERVAL 10 MINUTES AS datetime_local",
        "double(id) AS pm25",
    )
    partition_counts = (
        histories.sort_and_number_history(readings, histories.READING_SERIES)
        .groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(row_no = pm25) AS n"))
    )
    assert collect_sorted(partition_counts, "sum(n)", "max(n) < 30000") == [
        (120_000, True)
    ]


def test_history_is_globally_sorted_without_range_partitioning(large):
    large.conf.set("spark.sql.shuffle.partitions", "20")
    readings = large.range(60_000).selectExpr(
        "if(id % 3 = 0, 5, id % 11) AS sensor_id",
        "timestamp_seconds(id * 600) AS datetime_utc",
        "TIMESTAMP_NTZ '1970-01-01' AS datetime_local",
        "double(id) AS pm25",
    )
    numbered = histories.sort_and_number_history(readings, histories.READING_SERIES)
    assert "rangepartitioning" not in get_physical_plan(numbered)
    actual = [
        (row.sensor_id, row.pm25)
        for row in numbered.select("sensor_id", "pm25").collect()
    ]
    assert len(actual) == 60_000 and actual == sorted(actual)
    assert (
        collect_sorted(
            histories.sort_and_number_history(
                readings.limit(0), histories.READING_SERIES
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "alignment_quality",
        "consolidate_weather",
        "reading_history_features",
        "utc_offset_periods",
    ],
)
def test_splitting_oversized_blocks_preserves_results(
    large, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("hazecast.operators.series.MOST_BLOCK_ROWS", 1)
    query = discover_queries()[name]
    assert_same_rows(
        query(large, awkward_data), run_sql(get_reference_sql(query), awkward_data)
    )


def test_single_sensor_features_are_distributed_across_partitions(large):
    series = large.range(100_000).selectExpr(
        "1L AS sensor_id",
        "TIMESTAMP_NTZ '2000-01-01' + id * INTERVAL 1 HOUR AS datetime_local",
        "int(id % 500) AS aqi",
    )
    partition_counts = (
        features.forecast_features(series).groupBy(F.spark_partition_id()).count()
    )
    assert collect_sorted(partition_counts, "sum(count)", "max(count) < 25000") == [
        (100_000 - 96, True)
    ]


def test_feature_plan_does_not_scan_sensor_hours(large, awkward_data):
    assert "sensor_hours" not in get_physical_plan(
        load_training_rows(large, awkward_data)
    )


def test_high_frequency_sensor_is_split_into_daily_blocks(large, monkeypatch):
    series = (
        large.range(300_000)
        .where("id NOT BETWEEN 150000 AND 150999")
        .selectExpr(
            "1L AS sensor_id",
            "TIMESTAMP_NTZ '1970-01-01' + id * INTERVAL 20 SECONDS AS datetime_local",
            "int(id % 499) AS aqi",
        )
    )

    def summarize_features():
        df = features.forecast_features(series)
        df = df.selectExpr("hash(*) AS h", "spark_partition_id() AS task")
        partition_stats = df.groupBy("task").agg(
            F.count("*").alias("n"), F.sum("h").alias("h")
        )
        return collect_sorted(partition_stats, "sum(n)", "sum(h)", "max(n) < 100000")[0]

    assert collect_sorted(
        audits.series_gaps(series), "missing_hours", "rows_affected"
    ) == [(5, 72 * 180)]
    *split_totals, is_distributed = summarize_features()
    monkeypatch.setattr("hazecast.operators.series.MOST_BLOCK_ROWS", 10**9)
    assert is_distributed and summarize_features() == (*split_totals, False)


def test_place_join_splits_skewed_sensor_partition(large):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    series = large.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS sensor_id",
        "TIMESTAMP_NTZ '2000-01-01' + id * INTERVAL 1 HOUR AS datetime_local",
        "int(id % 500) AS aqi",
    )
    sensors = large.range(1000).selectExpr("id AS sensor_id", "id + 1 AS location_id")
    nearby = sensors.selectExpr(
        "sensor_id % 9 AS place_id", "location_id", "1 AS distance_rank"
    )
    hourly_aqi = network.place_hourly_aqi(nearby, sensors, series)
    assert len(hourly_aqi.toArrow()) == 90_000
    assert "skew=true" in get_physical_plan(hourly_aqi)


def test_broadcast_if_small_respects_row_limit(large):
    df = large.range(10)
    for max_rows, expected in (
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ):
        plan = get_physical_plan(
            df.join(broadcast_if_small(large.range(5), max_rows), "id")
        )
        assert ("Broadcast" in plan) == expected


@pytest.mark.parametrize("name", ["consolidate_readings", "station_groups"])
def test_results_survive_executor_loss(large, awkward_data, monkeypatch, name):
    original_finish = JobOutput.finish

    def finish_after_executor_loss(*args):
        simulate_executor_loss(large)
        return original_finish(*args)

    monkeypatch.setattr(JobOutput, "finish", finish_after_executor_loss)
    query = discover_queries()[name]
    result = query(large, awkward_data)
    simulate_executor_loss(large)
    assert_same_rows(result, run_sql(get_reference_sql(query), awkward_data))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
