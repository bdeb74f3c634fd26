"""Tests for geospatial searches against brute-force pairwise distances."""

import random

import numpy as np
import pytest

from hazecast.functions.sphere import EARTH_RADIUS_M
from hazecast.operators.components import connected_components
from hazecast.operators.proximity import cluster_by_distance, nearest_points
from tests.support import make_df, collect_sorted

POINTS_SCHEMA = "id bigint, latitude double, longitude double"


def great_circle_distances(origins, targets):
    def to_unit_vectors(points):
        _, lat, lon = np.radians(np.array(points)).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    chords = np.linalg.norm(
        to_unit_vectors(origins)[:, None] - to_unit_vectors(targets), axis=2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(chords / 2)


def make_clustered_points(seed, clusters):
    """Generate points with shuffled IDs for each (latitude, longitude, stddev, count) cluster."""
    rng = random.Random(seed)
    coordinates = [
        (
            min(rng.gauss(lat, stddev), 89.999),
            (rng.gauss(lon, stddev) + 180) % 360 - 180,
        )
        for lat, lon, stddev, count in clusters
        for _ in range(count)
    ]
    rng.shuffle(coordinates)
    return [(point_id, *lat_lon) for point_id, lat_lon in enumerate(coordinates)]


@pytest.mark.parametrize("cell_points", [8, 1000], ids=["divided cells", "whole cells"])
def test_nearest_points_match_brute_force(spark, cell_points):
    points = make_clustered_points(
        1, [(48, 11, 0.01, 300), (48, 11, 0.3, 80), (0, 180, 0.2, 60), (5, 5, 0, 40)]
    )
    points += [(1000 + step, 89.9, 36.0 * step - 179) for step in range(10)]
    origins = make_clustered_points(
        2, [(48, 11, 0.15, 40), (0, 180, 0.2, 10), (5, 5, 0, 2), (89.95, 3, 0, 1)]
    )

    expected = []
    for (origin_id, *_), distances in zip(
        origins, great_circle_distances(origins, points)
    ):
        neighbours = sorted(
            (dist, point[0]) for dist, point in zip(distances, points) if dist <= 20_000
        )[:5]
        expected += [
            (origin_id, rank, id_, pytest.approx(dist))
            for rank, (dist, id_) in enumerate(neighbours, 1)
        ]

    nearest_df = nearest_points(
        make_df(spark, POINTS_SCHEMA, origins),
        make_df(spark, POINTS_SCHEMA, points),
        20_000,
        5,
        cell_points,
    )
    assert (
        collect_sorted(nearest_df, "origin_id", "distance_rank", "id", "distance_m")
        == expected
    )


@pytest.mark.parametrize(
    "cell_points", [12, 1000], ids=["divided cells", "whole cells"]
)
def test_clusters_match_brute_force_near_distance_threshold(spark, cell_points):
    dense_clusters = [(0, longitude, 0.004, 60) for longitude in (0, 0.235, 0.49, 0.73)]
    points = make_clustered_points(
        3, [*dense_clusters, (30, 180, 0.6, 80), (5, 5, 0, 30), (89.9, 0, 0.1, 10)]
    )

    adjacency = great_circle_distances(points, points) <= 25_000
    labels = np.arange(len(points))
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    assert (
        1
        < len({labels[id_] for id_, lat, _ in points if abs(lat) < 1})
        < len(dense_clusters)
    )

    clusters_df = cluster_by_distance(
        make_df(spark, POINTS_SCHEMA, points), 25_000, cell_points
    )
    assert collect_sorted(clusters_df) == [
        (id_, label, (labels == label).sum()) for id_, label in enumerate(labels)
    ]


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert (
        collect_sorted(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )
