"""Approximate nearest neighbour search by inner product, using an adaptively scanned IVF index.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into shards of bounded size, so a large list spans several shards. A query first searches its
home shard (a shard of its nearest list), then uses the k-th best score found there as the pruning
threshold for the remaining probes.

Vector tables have `vec_id` and `embedding` columns. A row is dropped if its id is null, or if its
vector is null, all zeros, has a null or non-finite component, or does not have the most common
dimension. Rows are deduplicated by id, keeping the greatest vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import lengths_to_offsets, concat_ranges, find_runs, mix64
from hazecast.llm.dimension_scan import TopKLists, DimensionScan, normalize_vectors
from hazecast.llm.documents import sample_by_hash, deduplicate_by_key
from hazecast.llm.staging import Workspace, keep
from hazecast.llm.tasks import (
    Columns,
    arrow_schema,
    map_groups,
    map_slices,
    to_record_batch,
)
from hazecast.operators.rows import top_rows

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_BATCH_ROWS = 256
_K_MEANS_ITERATIONS = 10
_MIN_SHARDS = 8


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching an index.

    Up to `most_lists` centroids are fitted on at most `sample_rows` vectors. The probe count is the
    smallest number of lists that covers `list_recall` of the true neighbours, computed by brute
    force for at most `trial_queries` queries. Each task holds about `task_numbers` components of
    indexed vectors, and the same number of query components.
    """

    most_lists: int = 4096
    sample_rows: int = 20_000
    list_recall: float = 0.97
    trial_queries: int = 256
    block_width: int = 16
    significance: float = 0.002
    task_numbers: int = 1 << 19
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = df.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )
    return deduplicate_by_key(df, "vec_id", "embedding")


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.RecordBatch:
    return to_record_batch(sample_by_hash(vectors, "vec_id", max_rows).toArrow())


def _embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _candidate_columns(query_ids: np.ndarray, top_k: TopKLists) -> Columns:
    is_filled = top_k.scores > -np.inf
    query_idx, _ = np.nonzero(is_filled)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": top_k.ids[is_filled],
        "score": top_k.scores[is_filled],
    }


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_rows(candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _fit_centroids(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first `n_lists` rows."""
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(unit_vectors, 1 + len(unit_vectors) // _BATCH_ROWS):
            np.add.at(sums, np.argmax(batch @ centroids.T, axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids


def _brute_force_search(
    vectors: DataFrame, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded batch of queries in one pass over the vectors."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _embedding_matrix(queries)
    schema = arrow_schema(_CANDIDATES_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKLists(len(query_ids), k)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS):
                ids = chunk["vec_id"].to_numpy()
                scores = query_matrix @ _embedding_matrix(chunk).T
                not_self = query_ids[:, None] != ids
                query_idx, row_idx = np.nonzero(
                    not_self & (scores >= top_k.floors[:, None])
                )
                top_k.offer(query_idx, ids[row_idx], scores[query_idx, row_idx])
        yield pa.record_batch(_candidate_columns(query_ids, top_k), schema=schema)

    return _rank_top_k(vectors.mapInArrow(search_partition, _CANDIDATES_SCHEMA), k)


@dataclass(frozen=True)
class _InvertedLists:
    """The centroids and the offsets of their inverted lists in the concatenated index."""

    centroids: np.ndarray
    offsets: np.ndarray
    shard_rows: int

    def nearest_first(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return the non-empty lists for each query, ordered by descending centroid similarity."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        return non_empty[
            np.argsort(
                -normalize_vectors(_embedding_matrix(queries))[0]
                @ self.centroids[non_empty].T
            )
        ]

    def shard_of(self, list_ids: np.ndarray, vec_ids: np.ndarray) -> np.ndarray:
        """Hash each vector id to one of the shards that its list spans."""
        positions = (mix64(vec_ids) >> 1).view(np.int64) % np.diff(self.offsets)[
            list_ids
        ]
        return (self.offsets[list_ids] + positions) // self.shard_rows

    def place(self, batch: pa.RecordBatch) -> Columns:
        shards = self.shard_of(batch["list"].to_numpy(), batch["vec_id"].to_numpy())
        return {"shard": shards, **dict(zip(batch.column_names, batch.columns))}

    def visits(self, queries: pa.RecordBatch, n_probed: int, at_home: bool) -> Columns:
        """Return the lists to probe per query and shard: home shard if `at_home`, else the rest."""
        probed_lists = self.nearest_first(queries)[:, :n_probed]
        home_shards = self.shard_of(probed_lists[:, 0], queries["vec_id"].to_numpy())
        list_ids = probed_lists.ravel()
        first_shards = self.offsets[list_ids] // self.shard_rows
        n_shards = (
            (self.offsets[list_ids + 1] - 1) // self.shard_rows + 1 - first_shards
        )
        probe_idx = np.repeat(np.arange(len(list_ids)), n_shards)
        shards = concat_ranges(first_shards, n_shards)
        query_idx = probe_idx // probed_lists.shape[1]
        order = np.lexsort((shards, query_idx))
        order = order[(shards == home_shards[query_idx])[order] == at_home]
        starts, counts = find_runs(query_idx[order], shards[order])
        routed_queries = queries.take(query_idx[order[starts]])
        return {
            "shard": shards[order[starts]],
            "probes": pa.ListArray.from_arrays(
                lengths_to_offsets(counts), list_ids[probe_idx[order]]
            ),
            **dict(zip(routed_queries.column_names, routed_queries.columns)),
        }


def _search_tile(tile: pa.RecordBatch, scan: DimensionScan, k: int) -> Columns:
    """Find each query's top `k` vectors in the tile that meet its score threshold (`floor`)."""
    query_rows, index_rows = (
        tile.filter(tile[name].is_valid()) for name in ("probes", "list")
    )
    top_k = TopKLists(len(query_rows), k)
    if not len(query_rows) or not len(index_rows):
        return _candidate_columns(query_rows["vec_id"].to_numpy(), top_k)
    index_rows = index_rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    queries, vectors = (
        scan.prepare(x["vec_id"].to_numpy(), _embedding_matrix(x))
        for x in (query_rows, index_rows)
    )
    probes, probe_query_idx = (
        query_rows["probes"].flatten().to_numpy(),
        query_rows["probes"].value_parent_indices(),
    )
    list_ids, initial_thresholds, probe_query_idx = (
        x.to_numpy() for x in (index_rows["list"], query_rows["floor"], probe_query_idx)
    )

    for first_row, n_rows in zip(
        *find_runs(list_ids, np.arange(len(list_ids)) // _BATCH_ROWS)
    ):
        candidates = vectors[first_row : first_row + n_rows]
        list_query_idx = probe_query_idx[probes == list_ids[first_row]]
        for start in range(0, len(list_query_idx), _BATCH_ROWS):
            query_batch = list_query_idx[start : start + _BATCH_ROWS]
            thresholds = np.maximum(
                initial_thresholds[query_batch], top_k.floors[query_batch]
            )
            query_idx, row_idx = scan.survivors(
                queries[query_batch], candidates, thresholds
            )
            not_self = queries.ids[query_batch[query_idx]] != candidates.ids[row_idx]
            query_idx = query_batch[query_idx[not_self]]
            row_idx = row_idx[not_self]
            scores = (queries.values[query_idx] * candidates.values[row_idx]).sum(
                axis=1
            )
            top_k.offer(query_idx, candidates.ids[row_idx], scores)
    return _candidate_columns(queries.ids, top_k)


class VectorIndex:
    """An inverted file (IVF) index of all valid vectors, stored in the shared directory."""

    def __init__(self, vectors: DataFrame, settings: SearchSettings = SearchSettings()):
        self._search = settings
        self._spark = vectors.sparkSession
        vectors = _filter_valid_vectors(vectors)
        dimension_counts = vectors.groupBy(F.size("embedding").alias("n")).count()
        self._n_dimensions, self.n_rows = dimension_counts.orderBy(
            F.desc("count"), "n"
        ).first() or (0, 0)
        if not self.n_rows:
            return
        vectors = vectors.where(F.size("embedding") == self._n_dimensions)
        self._columns = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}"
        unit_vectors, _ = normalize_vectors(
            _embedding_matrix(_sample_vectors(vectors, settings.sample_rows))
        )
        centroids = _fit_centroids(
            unit_vectors, min(int(self.n_rows**0.5), settings.most_lists)
        )

        def assign_lists(batch: pa.RecordBatch) -> Columns:
            list_ids = np.argmax(
                normalize_vectors(_embedding_matrix(batch))[0] @ centroids.T, axis=1
            )
            return {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "list": list_ids,
            }

        assigned = keep(
            map_slices(vectors, assign_lists, f"{self._columns}, list int"), "lists"
        ).rows
        list_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            list_sizes[list_id] = size
        self._task_rows = max(settings.task_numbers // self._n_dimensions, 1)
        shard_rows = min(self._task_rows, -(-self.n_rows // _MIN_SHARDS))
        self._lists = _InvertedLists(
            centroids, lengths_to_offsets(list_sizes), shard_rows
        )
        entries_schema = f"{self._columns}, list int, shard long"
        self._entries = map_slices(assigned, self._lists.place, entries_schema)
        scan_args = settings.block_width, settings.significance, settings.seed
        self._scan = DimensionScan(self._n_dimensions, *scan_args)

    def nearest(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each valid query.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the inner
        product of the input vectors in double precision, and ties go to the lower id. A query never
        matches the vector with its own id, and matches all others if there are fewer than `k`. The
        result is empty if either the index or `queries` has no valid vectors.
        """
        queries = self._comparable(queries)
        sample = _sample_vectors(queries, self._search.trial_queries)
        if not len(sample):
            return self._spark.createDataFrame([], _RESULT_SCHEMA)
        n_probed = self._lists_to_probe(sample, k)
        with Workspace(self._spark, "neighbours") as workspace:
            unbounded_queries = queries.withColumn("floor", F.lit(-np.inf))
            home_candidates = workspace.store(
                self._probe(unbounded_queries, k, n_probed, True, workspace)
            ).rows
            kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
            thresholds = workspace.store(
                home_candidates.groupBy(F.col("query_id").alias("vec_id")).agg(
                    kth_score
                )
            )
            bounded_queries = queries.join(thresholds.lookup, "vec_id", "left").fillna(
                {"floor": -np.inf}
            )
            other_candidates = self._probe(
                bounded_queries, k, n_probed, False, workspace
            )
            return keep(
                _rank_top_k(home_candidates.union(other_candidates), k),
                "nearest-neighbours",
            ).rows

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int = 20,
        max_queries: int = 2000,
    ) -> float:
        """Estimate recall@k of `results` against a brute-force search on a sample of queries."""
        sample = _sample_vectors(self._comparable(queries), max_queries)
        if not len(sample):
            return 1.0
        ground_truth = _brute_force_search(self._entries, sample, k).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        return joined.selectExpr("nvl(avg(int(score IS NOT NULL)), 1)").first()[0]

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == self._n_dimensions
        )

    def _lists_to_probe(self, sample: pa.RecordBatch, k: int) -> int:
        """Choose a probe count that meets the sample's recall target and always covers `k` vectors."""
        ground_truth = keep(
            _brute_force_search(self._entries, sample, k), "true-neighbours"
        )
        ground_truth = (
            self._entries.join(ground_truth.lookup, "vec_id")
            .select("query_id", "list")
            .collect()
        )
        probe_orders = dict(
            zip(
                sample["vec_id"].to_pylist(), self._lists.nearest_first(sample).tolist()
            )
        )
        depths = [
            1 + probe_orders[query_id].index(list_id)
            for query_id, list_id in ground_truth
        ]
        recall_depth = np.quantile(
            depths or [1], self._search.list_recall, method="higher"
        )
        list_sizes = np.diff(self._lists.offsets)
        return int(
            max(
                recall_depth,
                1
                + np.searchsorted(np.sort(list_sizes[list_sizes > 0]).cumsum(), k + 1),
            )
        )

    def _probe(
        self,
        queries: DataFrame,
        k: int,
        n_probed: int,
        at_home: bool,
        workspace: Workspace,
    ) -> DataFrame:
        """Search each shard with the queries routed to it, in query blocks of bounded size."""
        route_queries = partial(self._lists.visits, n_probed=n_probed, at_home=at_home)
        schema = f"{queries.schema.toDDL()}, shard long, probes array<int>"
        routed_queries = map_slices(
            queries, route_queries, schema.replace(" NOT NULL", "")
        )
        n_blocks = F.ceil(F.count("*") / self._task_rows)
        block_counts = workspace.store(
            routed_queries.groupBy("shard").agg(n_blocks.alias("n_blocks"))
        )
        routed_queries = routed_queries.join(block_counts.lookup, "shard")
        routed_queries = routed_queries.withColumn(
            "block", F.expr("pmod(xxhash64(vec_id), n_blocks)")
        )
        entries = self._entries.join(block_counts.lookup, "shard")
        entries = entries.withColumn(
            "block", F.expr("explode(sequence(0, n_blocks - 1))")
        )
        tiles = routed_queries.unionByName(entries, allowMissingColumns=True).drop(
            "n_blocks"
        )
        search = partial(_search_tile, scan=self._scan, k=k)
        return map_groups(tiles, ["shard", "block"], search, _CANDIDATES_SCHEMA)
