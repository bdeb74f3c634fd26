"""Profile the distributions of the raw readings and the training table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import instant, to_utc_wall_clock, utc_hour
from hazecast.functions.literals import array_sql
from hazecast.functions.numbers import is_finite
from hazecast.operators.correlation import correlate_arrays
from hazecast.operators.split import TEST, TRAIN, VALIDATION
from hazecast.operators.statistics import (
    QUARTILES,
    column_kind,
    compare_distributions,
    describe,
    estimate_quantiles,
)
from hazecast.plans.features import DEFAULT_FEATURE_SPEC, TARGET_PREFIX, FeatureSpec
from hazecast.sources.feature_store import to_examples

UPPER_TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

LIVE_SPLIT = "live"

# Rolling statistics are rounded to this many decimal places before comparison.
ROLLING_DECIMALS = 6

# A HyperLogLog sketch with 2**14 buckets estimates distinct counts with a 0.8% standard error.
DISTINCT_SKETCH_BITS = 14


def describe_readings(raw_readings: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles of each sensor's finite PM2.5 values."""
    return describe(raw_readings, ["sensor_id"], "pm25").drop("n_present", "n_missing")


def _unpivot_columns(df: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and unpivoted values, both keyed by column position (`place`).

    Non-null timestamps map to infinity, so they count as present but are excluded from statistics.
    """
    types = {name: column_kind(dtype) for name, dtype in df.drop("targets").dtypes}
    numeric_exprs = (
        (
            f"nvl2({name}, double('Infinity'), NULL)"
            if dtype == "timestamp"
            else f"double({name})"
        )
        for name, dtype in types.items()
    )
    values_sql = f"array({', '.join(numeric_exprs)})"
    if "targets" in df.columns:
        types |= dict.fromkeys(spec.target_names, "int")
        values_sql = f"concat({values_sql}, targets)"
    metadata = (
        df.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"posexplode({array_sql(types)}) AS (place, column_name)")
        .selectExpr("*", f"{array_sql(types.values())}[place] AS kind")
    )
    return metadata, df.selectExpr(f"posexplode({values_sql}) AS (place, value)")


def table_profile(df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> DataFrame:
    """Compute exact column statistics for an hourly or training table, excluding `sensor_id`."""
    metadata, unpivoted = _unpivot_columns(df.drop("sensor_id"), spec)
    return (
        metadata.withColumn("is_target", F.col("column_name").startswith(TARGET_PREFIX))
        .join(describe(unpivoted, ["place"], "value"), "place", "left")
        .drop("place", "n_values")
        .fillna(0, ["n_present", "n_missing"])
    )


def estimate_training_quartiles(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Estimate quartiles for every feature and target of `forecast_features` in one pass."""
    metadata, unpivoted = _unpivot_columns(
        df.selectExpr(*spec.feature_names, "targets"), spec
    )
    estimates = estimate_quantiles(unpivoted, ["place"], "value", QUARTILES)
    return (
        metadata.join(estimates, "place", "left")
        .drop("place", "kind")
        .fillna(0, "n_values")
    )


def estimate_reading_quantiles(raw_readings: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of non-negative PM2.5, per chunk and overall."""
    scoped = raw_readings.where("pm25 >= 0").selectExpr(
        "stack(2, 'chunk', chunk, 'all', 'all') AS (scope, chunk)", "pm25"
    )
    estimates = estimate_quantiles(
        scoped, ["scope", "chunk"], "pm25", UPPER_TAIL_QUANTILES
    )
    return estimates.drop("min_value").withColumnRenamed("max_value", "max_pm25")


def estimate_reporting_coverage(raw_readings: DataFrame) -> DataFrame:
    """Estimate distinct sensors and sensor hours per UTC month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    monthly_sketches = (
        raw_readings.where(is_finite("pm25"))
        .select("sensor_id", instant("datetime_utc").alias("moment"))
        .groupBy(
            F.trunc(to_utc_wall_clock("moment").cast("date"), "month").alias("month")
        )
        .agg(
            F.count("moment").alias("n_rows"),
            F.hll_sketch_agg("sensor_id", DISTINCT_SKETCH_BITS).alias("sensors"),
            F.hll_sketch_agg(
                F.xxhash64("sensor_id", utc_hour("moment")), DISTINCT_SKETCH_BITS
            ).alias("sensor_hours"),
        )
        .where("n_rows > 0")
    )
    period_sql = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", period_sql)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("approx_sensors"),
            F.hll_sketch_estimate(F.hll_union_agg("sensor_hours")).alias(
                "approx_sensor_hours"
            ),
        )
    )


def feature_target_correlation(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Correlate each feature of `forecast_features` with the target at each horizon."""
    examples = to_examples(df, ["targets"], spec.feature_names)
    return (
        df.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            f"posexplode({array_sql(spec.feature_names)}) AS (left_no, feature_name)"
        )
        .selectExpr(
            "*", f"posexplode({array_sql(spec.horizons)}) AS (right_no, horizon)"
        )
        .join(
            correlate_arrays(examples, "features", "targets"),
            ["left_no", "right_no"],
            "left",
        )
        .selectExpr(
            "feature_name", "horizon", "coalesce(n_rows, 0) AS n_rows", "correlation"
        )
    )


def feature_drift(
    examples: DataFrame,
    live_vectors: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Measure feature drift in the validation, test and live data relative to the train split.

    `examples` must have a `split` column. `live_vectors` is the output of `latest_feature_vectors`.
    """
    live_examples = to_examples(
        live_vectors, [f"'{LIVE_SPLIT}' AS split"], spec.feature_names
    )
    is_rolling = F.col("place").isin(
        [spec.feature_names.index(name) for name in spec.rolling_names]
    )
    unpivoted = (
        examples.select("split", "features")
        .union(live_examples)
        .selectExpr("split", "posexplode(features) AS (place, value)")
        .withColumn("rounded", F.round("value", ROLLING_DECIMALS))
        .withColumn(
            "value", F.when(is_rolling, F.col("rounded")).otherwise(F.col("value"))
        )
    )
    eval_splits = [VALIDATION, TEST, LIVE_SPLIT]
    drift = compare_distributions(
        unpivoted, ["place"], "value", "split", TRAIN, eval_splits
    )
    return drift.selectExpr(
        "split AS row_set",
        f"{array_sql(spec.feature_names)}[place] AS feature_name",
        "n_base AS n_train",
        "n_values",
        "base_mean AS train_mean",
        "mean_value",
        "max_share_gap",
        "n_outside",
    )
