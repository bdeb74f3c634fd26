import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm import queries
from hazecast.llm.dimension_scan import DimensionScan
from hazecast.llm.neighbours import SearchSettings, VectorIndex
from tests.llm.support import with_clashing_columns
from tests.support import INF, NAN, make_df, collect_sorted


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, k: int
) -> float:
    """Validate neighbour ranks, order and scores for every 20th vector, and return recall@k."""
    vectors, hits = vectors.astype(np.float64), []
    for query_id in range(0, len(vectors), 20):
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-dot_products, kind="stable")
            if vec_id != query_id
        ]
        assert ranks == tuple(range(1, k + 1))
        assert list(ids) == [vec_id for vec_id in exact_ranking if vec_id in ids]
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        hits += [vec_id in ids for vec_id in exact_ranking[:k]]
    return np.mean(hits)


def test_scan_prunes_distant_vectors_with_high_recall():
    values = np.random.default_rng(0).normal(size=(3000, 96))
    scan = DimensionScan(96, 16, 0.002, seed=0)
    vectors = scan.prepare(np.arange(3000), values)
    dot_products = values[:100] @ values[100:].T
    thresholds = np.sort(dot_products)[:, -20]
    rows, columns = scan.survivors(vectors[:100], vectors[100:], thresholds)
    assert (dot_products[rows, columns] >= thresholds[rows] - 1e-6).all()
    assert len(rows) > 0.99 * 20 * 100


def test_recall_stays_high_with_varying_norms_skew_and_many_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))[rng.integers(12, size=2400)]
    vectors = (centres + rng.normal(size=(2400, 24))) * rng.lognormal(0, 0.5, (2400, 1))
    vectors = vectors.astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, [*enumerate(vectors.tolist())])
    index = VectorIndex(
        vectors_df, SearchSettings(block_width=8, task_numbers=24 * 100)
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours_df = index.nearest(queries_df, k=10)
    recall = validate_and_compute_recall(collect_sorted(neighbours_df), vectors, 10)
    assert recall > 0.95
    assert index.recall(queries_df, neighbours_df, k=10) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (4, [2, 5]),
        (3, [2, -5]),
        (2, [-1, 0]),
        (2, [-1, 0]),
        (2, [-2, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [-INF, 1], [1, 1, 1]]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    )
    neighbours_df = VectorIndex(vectors_df).nearest(
        vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted(neighbours_df) == [(0, 1, 3, 2), (0, 2, 4, 2), (0, 3, 2, -1)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    assert (
        collect_sorted(
            VectorIndex(table(spark, rows)).nearest(table(spark, [(0, [1.0])]))
        )
        == []
    )


def test_query_finds_nearest_neighbours_with_high_recall(spark, sample_data):
    embeddings = pq.read_table(f"{sample_data}/embeddings.parquet").sort_by("vec_id")
    results = collect_sorted(queries.nearest_embeddings(spark, sample_data))
    assert (
        validate_and_compute_recall(
            results, np.array(embeddings["embedding"].to_pylist()), 20
        )
        > 0.95
    )
