"""Helpers for building test tables and comparing Spark results with DuckDB or other Spark results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.schemas import TABLE_SCHEMAS, WEATHER_VALUE_COLUMNS

START = datetime(2024, 1, 1)
NAN = float("nan")
INF = float("inf")


def local_at(hours: float) -> datetime:
    """Return the naive local datetime `hours` hours after `START`."""
    return START + timedelta(hours=hours)


def utc_at(hours: float) -> datetime:
    """Return the timezone-aware UTC datetime `hours` hours after `START`."""
    return local_at(hours).replace(tzinfo=UTC)


def make_arrow_table(schema_or_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls.

    `schema_or_name` is a DDL schema string or the name of an input table in `TABLE_SCHEMAS`.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema_or_name, schema_or_name))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema_or_name: str, rows: list) -> DataFrame:
    """Build a DataFrame from the schema and row formats accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema_or_name, rows),
        TABLE_SCHEMAS.get(schema_or_name, schema_or_name),
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` as Parquet. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_hour_row(
    record_id: int, sensor_id: int, hour: float, pm25: float | None, **overrides
) -> dict:
    """Build a `sensor_hours` row with `load_no` and all weather values set to 1 unless overridden."""
    return {
        "record_id": record_id,
        "sensor_id": sensor_id,
        "load_no": 1,
        "datetime_local": local_at(hour),
        **dict.fromkeys(WEATHER_VALUE_COLUMNS, 1.0),
        "datetime_utc": utc_at(hour),
        "pm25": pm25,
        **overrides,
    }


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting the SQL expressions `exprs` if given."""
    table = (df.selectExpr(*exprs) if exprs else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping cached blocks and shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return pa.timestamp("us", "UTC")
    return data_type


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert list(actual.schema) == list(expected.schema)
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
