"""Queries for features, targets, training tables and the feature store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs import end_to_end, training_tables
from hazecast.plans import features, hourly
from hazecast.plans.features import DEFAULT_FEATURE_SPEC
from hazecast.queries.collection import (
    INGEST_MEASUREMENT_PAGES_SQL,
    INGEST_WEATHER_DOCUMENTS_SQL,
)
from hazecast.queries.fragments import AQI_SQL
from hazecast.queries.histories import (
    AQI_SERIES_SQL,
    CONSOLIDATE_READINGS_SQL,
    HOURLY_AQI_TABLE_SQL,
)
from hazecast.queries.inputs import (
    load_training_rows,
    load_monthly_inputs,
    sensor_hours,
    load_materialized_aqi,
    load_materialized_readings,
    load_materialized_series,
)
from hazecast.session import new_scratch_path
from hazecast.sources.feature_store import FeatureStore
from hazecast.sources.tables import Tables

# Lags and rolling statistics over a window named `w`.
HISTORY_SQL = ", ".join(
    [
        *(f"lag(aqi, {lag}) OVER w AS aqi_lag_{lag}" for lag in (1, 3, 6, 12, 24)),
        *(
            f"CASE WHEN row_number() OVER w >= {window_size} THEN {agg_func}(aqi)"
            f" OVER (w ROWS {window_size - 1} PRECEDING) END AS aqi_{stat_name}_{window_size}"
            for window_size in (6, 12, 24)
            for stat_name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
        ),
    ]
)

# The next two statements expect an AQI relation named `series`.
_ALL_FEATURES_SQL = f"""
SELECT *, hour(datetime_local)::INT AS hour, day(datetime_local)::INT AS day,
    month(datetime_local)::INT AS month, year(datetime_local)::INT AS year,
    isodow(datetime_local)::INT - 1 AS day_of_week, (isodow(datetime_local) > 5)::INT AS is_weekend,
    {HISTORY_SQL}
FROM series WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime_local)
"""

_TARGETS_SQL = """
SELECT now.sensor_id, now.datetime_local, list(later.aqi ORDER BY h) AS targets,
    count(later.aqi)::INT AS n_targets
FROM (SELECT sensor_id, datetime_local, unnest(range(1, 73)) AS h FROM series) now
LEFT JOIN series later
    ON later.sensor_id = now.sensor_id AND later.datetime_local = now.datetime_local + to_hours(h)
GROUP BY ALL
"""

_TRAINING_ROWS_SQL = f"""
SELECT * EXCLUDE (n_targets)
FROM (SELECT * FROM ({_ALL_FEATURES_SQL}) WHERE COLUMNS(*) IS NOT NULL)
JOIN ({_TARGETS_SQL}) USING (sensor_id, datetime_local)
WHERE n_targets = 72
"""


def single_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table with a single target: the AQI 72 rows ahead."""
    hourly_df = sensor_hours(spark, data_dir)
    return training_tables.single_target_features(
        hourly_df, new_scratch_path(spark, "features")
    ).table


SINGLE_TARGET_FEATURES_SQL = f"""
WITH series AS ({AQI_SERIES_SQL})
SELECT * FROM (
    SELECT *, lead(aqi, 72) OVER (PARTITION BY sensor_id ORDER BY datetime_local) AS target_aqi
    FROM ({_ALL_FEATURES_SQL}))
WHERE COLUMNS(*) IS NOT NULL
"""


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table with 26 features and an AQI target for each of the next 72 hours."""
    hourly_df = sensor_hours(spark, data_dir)
    training_df = training_tables.forecast_features(
        hourly_df, new_scratch_path(spark, "features")
    ).table
    return features.pack_targets(training_df)


FORECAST_FEATURES_SQL = f"WITH series AS ({AQI_SERIES_SQL}) {_TRAINING_ROWS_SQL}"


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 72-target training table from the monthly PM2.5 and weather data."""
    output_path = new_scratch_path(spark, "training")
    training_df = training_tables.build_training_table(
        *load_monthly_inputs(spark, data_dir), output_path
    ).table
    return features.pack_targets(training_df)


BUILD_TRAINING_TABLE_SQL = f"""
WITH series AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({HOURLY_AQI_TABLE_SQL}))
    QUALIFY count(*) OVER (PARTITION BY sensor_id, datetime_local) = 1)
{_TRAINING_ROWS_SQL}
"""


def payloads_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw API responses and return the feature table."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "end-to-end")
    result = end_to_end.payloads_to_feature_table(
        tables["measurement_pages"],
        tables["weather_documents"],
        tables["sensors"],
        FeatureStore(spark, f"{scratch_dir}/store"),
        f"{scratch_dir}/stages",
    )
    return features.pack_targets(result.table)


PAYLOADS_TO_FEATURE_TABLE_SQL = f"""
WITH pm25_readings AS ({INGEST_MEASUREMENT_PAGES_SQL}),
    weather_hours AS ({INGEST_WEATHER_DOCUMENTS_SQL})
SELECT * FROM ({BUILD_TRAINING_TABLE_SQL})
"""


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features computed before and after the latest load, and return the final table."""
    hourly_df = sensor_hours(spark, data_dir)
    prior_loads_df = hourly_df.where(
        F.col("load_no") < hourly.get_latest_load_no(hourly_df)
    )
    store = FeatureStore(spark, new_scratch_path(spark, "store"))
    for batch_no, snapshot_df in enumerate((prior_loads_df, hourly_df), start=1):
        batch_df = training_tables.training_rows(snapshot_df).withColumn(
            "batch_no", F.lit(batch_no)
        )
        table = training_tables.publish(store, batch_df)
    return features.pack_columns(
        features.pack_targets(table.read()), DEFAULT_FEATURE_SPEC.lag_names, "aqi_lags"
    )


_PACKED_ROWS_SQL = f"""
SELECT COLUMNS(lambda name: name NOT LIKE 'aqi_%' AND name <> 'targets'),
    [aqi_lag_1, aqi_lag_3, aqi_lag_6, aqi_lag_12, aqi_lag_24] AS aqi_lags,
    COLUMNS('aqi_(?:mean|std)_'), targets
FROM ({_TRAINING_ROWS_SQL})
"""

_BEFORE_AND_AFTER_SQL = f"""
WITH earlier AS (FROM sensor_hours WHERE load_no < (SELECT max(load_no) FROM sensor_hours)),
    before_load AS (
        WITH sensor_hours AS (FROM earlier), series AS ({AQI_SERIES_SQL}) {_PACKED_ROWS_SQL}),
    after_load AS (WITH series AS ({AQI_SERIES_SQL}) {_PACKED_ROWS_SQL})
"""

FEATURE_TABLE_UPSERT_SQL = f"""
{_BEFORE_AND_AFTER_SQL}
SELECT *, 2 AS batch_no FROM after_load
UNION ALL
SELECT *, 1 FROM before_load ANTI JOIN after_load USING (sensor_id, datetime_local)
"""


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load to a stored training table; return the inserts, updates and deletes."""
    hourly_df = sensor_hours(spark, data_dir)
    is_latest_load = F.col("load_no") == hourly.get_latest_load_no(hourly_df)
    store = FeatureStore(spark, new_scratch_path(spark, "store"))
    table = training_tables.publish_hours(store, hourly_df.where(~is_latest_load))
    changes_df = training_tables.refresh_training_table(
        table, hourly_df, hourly_df.where(is_latest_load)
    ).table
    return features.pack_columns(changes_df, DEFAULT_FEATURE_SPEC.lag_names, "aqi_lags")


_ROLLING_MOVED_SQL = " OR ".join(
    f"abs(n.{c} - o.{c}) > 0.000001" for c in DEFAULT_FEATURE_SPEC.rolling_names
)
_EXACT_COLUMNS_SQL = f"* EXCLUDE ({', '.join(DEFAULT_FEATURE_SPEC.rolling_names)})"

INCREMENTAL_FEATURE_REFRESH_SQL = f"""
{_BEFORE_AND_AFTER_SQL}, differing AS (
    SELECT {_EXACT_COLUMNS_SQL} FROM after_load EXCEPT SELECT {_EXACT_COLUMNS_SQL} FROM before_load)
SELECT n.*, if(o.aqi IS NULL, 'insert', 'update') AS change_kind
FROM after_load n
LEFT JOIN before_load o USING (sensor_id, datetime_local)
LEFT JOIN differing d USING (sensor_id, datetime_local)
WHERE d.aqi IS NOT NULL OR {_ROLLING_MOVED_SQL}
UNION ALL BY NAME
SELECT sensor_id, datetime_local, 'delete' AS change_kind
FROM before_load ANTI JOIN after_load USING (sensor_id, datetime_local)
"""


def feature_view_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish training rows and read them through a feature view as feature and label arrays."""
    store = FeatureStore(spark, new_scratch_path(spark, "store"))
    training_df = training_tables.training_rows(sensor_hours(spark, data_dir))
    training_tables.publish(store, training_df)
    return training_tables.define_training_view(store).table


FEATURE_VIEW_TRAINING_DATA_SQL = f"""
SELECT sensor_id, datetime_local,
    [temperature, humidity, pressure, wind_speed, wind_direction, precipitation, cloud_cover,
     pm25, aqi, hour, day, month, year, day_of_week, is_weekend,
     aqi_lag_1, aqi_lag_3, aqi_lag_6, aqi_lag_12, aqi_lag_24,
     aqi_mean_6, aqi_std_6, aqi_mean_12, aqi_std_12, aqi_mean_24, aqi_std_24] AS features,
    targets AS labels
FROM ({FORECAST_FEATURES_SQL})
"""


def reading_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI lags and rolling statistics at each sensor's native sampling rate."""
    return features.reading_history_features(
        load_materialized_readings(spark, data_dir)
    )


READING_HISTORY_FEATURES_SQL = f"""
SELECT sensor_id, row_no, datetime_utc, aqi, {HISTORY_SQL}
FROM (SELECT *, {AQI_SQL} AS aqi FROM ({CONSOLIDATE_READINGS_SQL}))
WHERE aqi IS NOT NULL AND datetime_utc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY row_no)
"""


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's next 72 hourly AQI values by timestamp, with nulls for missing hours."""
    return features.horizon_targets(load_materialized_aqi(spark, data_dir))


HORIZON_TARGETS_SQL = f"""
WITH series AS ({AQI_SERIES_SQL})
SELECT sensor_id, datetime_local, aqi, targets, n_targets
FROM series JOIN ({_TARGETS_SQL}) USING (sensor_id, datetime_local)
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a split and flag rows whose labels overlap a later split."""
    return features.chronological_split(load_training_rows(spark, data_dir))


SPLIT_ROWS_SQL = f"""
SELECT * EXCLUDE (n), CASE WHEN row_no < trunc(n * 0.70e0) THEN 'train'
    WHEN row_no < trunc(n * 0.85e0) THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local) - 1 AS row_no,
        count(*) OVER (PARTITION BY sensor_id) AS n
    FROM ({FORECAST_FEATURES_SQL}))
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH splits AS (SELECT sensor_id, datetime_local, row_no, split FROM ({SPLIT_ROWS_SQL}))
SELECT *, EXISTS (
    FROM splits later
    WHERE later.sensor_id = s.sensor_id AND later.row_no > s.row_no AND later.split <> s.split
        AND later.datetime_local <= s.datetime_local + INTERVAL 72 HOUR) AS labels_cross
FROM splits s
"""


def latest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest feature vector with all 26 features present."""
    return features.latest_feature_vectors(load_materialized_series(spark, data_dir))


LATEST_FEATURE_VECTORS_SQL = f"""
WITH series AS ({AQI_SERIES_SQL})
SELECT * FROM (SELECT * EXCLUDE (datetime_utc) FROM ({_ALL_FEATURES_SQL}))
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local DESC) = 1
"""
