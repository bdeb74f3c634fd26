"""Spatial lookups and aggregations over places, stations and their sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.sphere import has_valid_coordinates
from hazecast.operators.proximity import cluster_by_distance, nearest_points

RADIUS_M = 25_000.0
STATIONS_PER_PLACE = 20


def _to_points(df: DataFrame, id_column: str) -> DataFrame:
    valid = df.where(has_valid_coordinates())
    return valid.selectExpr(f"{id_column} AS id", "latitude", "longitude")


def stations_within_radius(
    places: DataFrame,
    stations: DataFrame,
    radius_m: float = RADIUS_M,
    limit: int = STATIONS_PER_PLACE,
) -> DataFrame:
    """Return up to `limit` nearest stations per place within the radius, with distance and rank."""
    nearest = nearest_points(
        _to_points(places, "place_id"),
        _to_points(stations, "location_id"),
        radius_m,
        limit,
    )
    return nearest.withColumnsRenamed({"origin_id": "place_id", "id": "location_id"})


def station_sensors(
    nearby: DataFrame, stations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return the sensors at `stations_within_radius` stations, with a count of matched places."""
    place_counts = nearby.groupBy("location_id").agg(F.count("*").alias("n_places"))
    return (
        place_counts.join(stations, "location_id")
        .join(sensors, "location_id")
        .select(
            "sensor_id", "location_id", "parameter_name", "station_name", "n_places"
        )
    )


def station_groups(stations: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Cluster neighbouring stations into connected components, labelled by lowest station ID."""
    clusters = cluster_by_distance(_to_points(stations, "location_id"), radius_m)
    return clusters.withColumnRenamed("id", "location_id")


def place_hourly_aqi(
    nearby: DataFrame, sensors: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute the mean, maximum and nearest-station AQI for each place and hour."""
    place_sensors = nearby.join(sensors, "location_id").select(
        "place_id", "sensor_id", "distance_rank"
    )
    # The aggregation uses different keys, so Spark can split skewed partitions in the join.
    return (
        series.join(place_sensors, "sensor_id")
        .groupBy("place_id", "datetime_local")
        .agg(
            F.count("*").alias("n_sensors"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.min_by("aqi", F.struct("distance_rank", "sensor_id")).alias(
                "nearest_aqi"
            ),
        )
    )
