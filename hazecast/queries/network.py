"""Spatial queries: radius searches around places and clusters of neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import network
from hazecast.queries.histories import AQI_SERIES_SQL
from hazecast.queries.inputs import load_aqi_series
from hazecast.sources.tables import Tables

_LOCATED_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

_DISTANCE_SQL = """2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest stations within 25 km of each place."""
    tables = Tables(spark, data_dir)
    return network.stations_within_radius(tables["places"], tables["stations"])


STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT place_id, location_id, {_DISTANCE_SQL} AS distance_m,
    row_number() OVER (PARTITION BY place_id ORDER BY distance_m, location_id)::INT AS distance_rank
FROM (FROM places WHERE {_LOCATED_SQL}) a
JOIN (FROM stations WHERE {_LOCATED_SQL}) b ON {_DISTANCE_SQL} <= 25000
QUALIFY distance_rank <= 20
"""


def station_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors at stations matched to at least one place by the radius search."""
    tables = Tables(spark, data_dir)
    nearby_stations_df = stations_within_radius(spark, data_dir)
    return network.station_sensors(
        nearby_stations_df, tables["stations"], tables["sensors"]
    )


STATION_SENSORS_SQL = f"""
SELECT sensor_id, location_id, parameter_name, station_name, count(*) AS n_places
FROM sensors JOIN stations USING (location_id)
JOIN ({STATIONS_WITHIN_RADIUS_SQL}) USING (location_id)
GROUP BY ALL
"""


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, linking stations at most 25 km apart."""
    return network.station_groups(Tables(spark, data_dir)["stations"])


STATION_GROUPS_SQL = f"""
WITH RECURSIVE located AS (FROM stations WHERE {_LOCATED_SQL}),
    links AS (
        SELECT a.location_id, b.location_id AS other
        FROM located a JOIN located b ON {_DISTANCE_SQL} <= 25000),
    reached AS (
        FROM links
        UNION
        SELECT r.location_id, l.other FROM reached r JOIN links l ON l.location_id = r.other)
SELECT location_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""


def place_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly AQI for each place from the sensors at nearby stations."""
    return network.place_hourly_aqi(
        stations_within_radius(spark, data_dir),
        Tables(spark, data_dir)["sensors"],
        load_aqi_series(spark, data_dir),
    )


PLACE_HOURLY_AQI_SQL = f"""
SELECT place_id, datetime_local, count(*) AS n_sensors, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    first(aqi ORDER BY distance_rank, sensor_id) AS nearest_aqi
FROM ({STATIONS_WITHIN_RADIUS_SQL}) JOIN sensors USING (location_id)
JOIN ({AQI_SERIES_SQL}) USING (sensor_id)
GROUP BY ALL
"""
