"""Scalability tests: broadcasts, shuffles and partitions stay small as tables grow."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hazecast.operators.changes import compute_row_changes
from hazecast.plans import histories, verification
from hazecast.sources.keyed_table import KeyedTable
from hazecast.sources.tables import stage
from tests.support import local_at, make_df, get_physical_plan, collect_sorted


def test_forecasts_and_actuals_are_not_broadcast(spark):
    forecasts_df = stage(
        make_df(spark, "issued_forecasts", [(1, 7, 1, local_at(0), [5.0, 6.0])]),
        "issued",
    )
    schema = "sensor_id bigint, datetime_local timestamp_ntz, aqi int"
    series_df = stage(make_df(spark, schema, [(7, local_at(2), 9)]), "series")
    pairs_df = verification.forecast_actual_pairs(forecasts_df, series_df)
    assert not re.search("Broadcast", get_physical_plan(pairs_df))
    assert collect_sorted(pairs_df, "horizon", "predicted", "actual") == [(2, 6.0, 9)]


def test_upsert_keys_are_not_broadcast(spark, tmp_path):
    table = KeyedTable.open_or_create(
        spark, str(tmp_path), "id bigint, value int", ["id"]
    )
    for value, n_rows in enumerate((3, 2)):
        table.write(spark.range(n_rows).withColumn("value", F.lit(value)))
    assert "Broadcast" not in get_physical_plan(table.read())
    assert collect_sorted(table.read()) == [(0, 1), (1, 1), (2, 0)]


def test_wide_table_drops_superseded_rows_without_sort_merge_anti_join(spark, tmp_path):
    def make_wide_df(step):
        value_exprs = (f"{step} AS value_{i}" for i in range(10))
        return spark.range(0, 5000, step, 2).selectExpr(
            "nullif(id, 0) AS id", *value_exprs
        )

    table = KeyedTable.open_or_create(
        spark, str(tmp_path), make_wide_df(1).schema, ["id"]
    )
    table.write(make_wide_df(1))
    table.write(make_wide_df(3))
    table.write(make_wide_df(7), cleared=make_wide_df(5))
    expected = [
        (n, 7 if n % 7 == 0 else 3 if n % 3 == 0 else 1) for n in range(1, 5000)
    ]
    expected = [(n, step) for n, step in expected if step == 7 or n % 5]
    assert collect_sorted(table.read(), "id", "value_9") == [*expected, (None, 7)]
    assert not re.search("SortMergeJoin.*LeftAnti", get_physical_plan(table.read()))


def test_grouping_by_day_detects_same_row_changes(spark):
    schema = "sensor int, time timestamp_ntz, value int"
    key_columns = ["sensor", "time"]
    old_df = make_df(
        spark, schema, [(n % 2, local_at(n / 4), n % 5) for n in range(250) if n % 7]
    )
    new_df = make_df(
        spark, schema, [(n % 2, local_at(n / 4), n % 3) for n in range(250) if n % 11]
    )
    assert collect_sorted(
        compute_row_changes(old_df, new_df, key_columns, clock="time")
    ) == collect_sorted(compute_row_changes(old_df, new_df, key_columns))


def test_keyed_tables_use_zstd_compression(spark, tmp_path):
    table = KeyedTable.open_or_create(spark, str(tmp_path), "id bigint", ["id"])
    table.write(spark.range(0, 9, 1, 1))
    (file,) = tmp_path.glob("data/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def rows_per_task(df):
    return [
        count for _, count in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    ]


def test_reading_deduplication_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("hazecast.operators.rows.TASK_ROWS", 1000)
    readings_df = spark.range(20_000).selectExpr(
        "1L AS sensor_id",
        "string(TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 HOUR) AS datetime_local",
        "datetime_local AS datetime_utc",
        "1D AS pm25",
    )
    partition_sizes = rows_per_task(
        histories.parse_readings(readings_df.union(readings_df))
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1000
    skewed_df = readings_df.withColumns(
        dict.fromkeys(["datetime_local", "datetime_utc"], F.lit("never"))
    )
    assert histories.parse_readings(skewed_df).count() == 1
    assert "REPARTITION" not in get_physical_plan(histories.parse_readings(skewed_df))


def test_deduplicate_hours_does_not_aggregate_before_shuffle(spark):
    schema = "sensor_id bigint, datetime_local timestamp_ntz, aqi int"
    hours_df = make_df(
        spark,
        schema,
        [
            (1, local_at(0), 5),
            (1, local_at(0), 5),
            (1, local_at(1), 5),
            (1, local_at(1), 6),
        ],
    )
    deduplicated_df = histories.deduplicate_hours(hours_df)
    assert "Aggregate" not in get_physical_plan(deduplicated_df).split("Exchange", 1)[1]
    assert collect_sorted(deduplicated_df) == [
        (1, local_at(0), 5, False),
        (1, local_at(1), 5, True),
    ]


@pytest.fixture
def nothing_looks_small(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_upsert_keys_are_shuffled_once(spark, tmp_path):
    schema = "a int, b string, value int"
    keys = [(1, None), (None, "x"), (None, None), (0, "")]
    table = KeyedTable.open_or_create(spark, str(tmp_path), schema, ["a", "b"])
    table.write(make_df(spark, schema, [(*key, 0) for key in keys]))
    table.write(make_df(spark, schema, [(1, None, 1), (None, None, 1)]))
    assert get_physical_plan(table.read()).count("Exchange") == 2
    assert collect_sorted(table.read()) == [
        (0, "", 0),
        (1, None, 1),
        (None, "x", 0),
        (None, None, 1),
    ]
