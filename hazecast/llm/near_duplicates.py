"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share enough PartEnum signatures are assigned to *buckets* (the `area`
   column), such that every similar pair shares at least one bucket.
3. Buckets are split into blocks of bounded size. Each task takes one or two blocks (a *tile*) and
   counts the shingles shared by their documents using matrix multiplication.

When computing groups, each tile emits only a spanning forest of its edges. Members of a large group
are connected in an initial linear-cost pass and are not compared with each other afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import Ragged, lengths_to_offsets, find_runs, mix64
from hazecast.llm.documents import deduplicate_by_key, select_texts
from hazecast.llm.partenum import PartEnum
from hazecast.llm.repeated_keys import find_repeated_keys
from hazecast.llm.staging import StagedTable, Workspace, keep
from hazecast.llm.tasks import Columns, map_blocks, map_groups
from hazecast.llm.words import hash_shingles, split_words
from hazecast.operators.components import connected_components

_BLOCK_SHINGLES = 1 << 19
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose shingle sets have a Jaccard index >= `threshold`.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle set holds the
    64-bit hash of each distinct sequence of `width` words. A text with fewer words becomes a single
    shingle, and a text with no words never matches.

    `block_docs` is the number of documents per block. It does not affect the results.
    """

    threshold: float = 0.8
    width: int = 5
    block_docs: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.block_docs) < 1:
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, and positive sizes"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted shingle set of each text."""
        return hash_shingles(split_words(pc.ascii_lower(texts)), self.width).distinct()


def _fingerprint_documents(
    block: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    sets = similarity.sets(block["text"])
    hash_sums = np.stack(
        [sets.sums(sets.values), sets.sums(mix64(sets.values))], axis=1
    )
    fingerprints = Ragged(hash_sums.ravel(), 2 * np.arange(len(sets) + 1)).to_binary()
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sets.lengths,
        "fingerprint": fingerprints,
    }


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in the `left` mask with each other set in `right`."""
    order = np.argsort(sets.values)
    _, doc_freqs = find_runs(sets.values[order])
    postings = Ragged(sets.owners[order], lengths_to_offsets(doc_freqs))
    in_left, in_right = (
        postings.sums(mask[postings.values]) > 0 for mask in (left, right)
    )
    is_shared = (doc_freqs > 1) & in_left & in_right
    rows = postings.values[np.repeat(is_shared, doc_freqs)]
    columns = np.repeat(np.arange(is_shared.sum()), doc_freqs[is_shared])

    overlaps = np.zeros((left.sum(), right.sum()))
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for start, n_cells in zip(*find_runs(columns // chunk_width)):
        cells = slice(start, start + n_cells)
        incidence = np.zeros(
            (len(sets), columns[cells][-1] % chunk_width + 1), np.float32
        )
        incidence[rows[cells], columns[cells] % chunk_width] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps.astype(np.int64)


def _find_tile_pairs(tile: pa.RecordBatch, similarity: SimilaritySettings) -> Columns:
    """Find similar pairs across a tile's two blocks, or within its block if it has only one."""
    ids = tile["doc_id"].to_numpy()
    sets = similarity.sets(tile["text"])
    block = tile["block"].to_numpy()
    left = block == tile["left"].to_numpy()
    right = block == tile["right"].to_numpy()
    overlaps = _intersection_sizes(sets, left, right)
    union = sets.lengths[left, None] + sets.lengths[right] - overlaps
    is_match = (
        overlaps * similarity.fraction.denominator
        >= union * similarity.fraction.numerator
    )
    if (left & right).any():
        is_match = np.triu(is_match, 1)
    row, column = np.nonzero(is_match)
    a, b = ids[left][row], ids[right][column]
    return {
        "a": np.minimum(a, b),
        "b": np.maximum(a, b),
        "jaccard": overlaps[is_match] / union[is_match],
    }


def _find_tile_components(
    tile: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    """Return edges linking each document to the lowest id in its component within the tile."""
    ids = np.sort(tile["doc_id"].to_numpy())
    edges = _find_tile_pairs(tile, similarity)
    a = np.searchsorted(ids, edges["a"])
    b = np.searchsorted(ids, edges["b"])
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    non_root = ids[root] != ids
    return {"a": ids[root[non_root]], "b": ids[non_root]}


class _SimilarityJoin:
    """Join stages shared by `near_duplicate_groups` and `similar_pairs`."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings, workspace: Workspace
    ):
        self._similarity = similarity
        self._work = workspace
        texts = deduplicate_by_key(select_texts(docs))
        self.members = self._equal_sets(texts)
        duplicates = workspace.store(
            self.members.rows.where("doc_id <> representative").select("doc_id")
        )
        distinct = texts.where("doc_id IS NOT NULL").join(
            duplicates.lookup, "doc_id", "anti"
        )
        self.areas = self._areas(distinct)
        self._texts = workspace.store(
            texts.join(self.areas.lookup, "doc_id", "semi")
        ).rows
        self._crowded = self._crowded_areas()
        if self._crowded.size:
            self.areas = self._thinned_areas()
            self._crowded = self._crowded_areas()

    def _equal_sets(self, texts: DataFrame) -> StagedTable:
        """Return each document's `n_shingles` and `representative` (lowest id with the same set)."""
        hash_fn = partial(_fingerprint_documents, similarity=self._similarity)
        fingerprints = map_blocks(
            texts, hash_fn, "doc_id long, n_shingles long, fingerprint binary"
        )
        fingerprints = self._work.store(fingerprints).rows
        sets = fingerprints.where("n_shingles > 0").groupBy("fingerprint")
        sets = sets.agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n_docs"))
        duplicate_sets = self._work.store(sets.where("n_docs > 1"))
        members = fingerprints.join(
            duplicate_sets.lookup, "fingerprint", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(lowest < doc_id, lowest, doc_id) AS representative",
        )
        return self._work.store(
            members, "sum(if(doc_id = representative, n_shingles, 0))"
        )

    def _areas(self, texts: DataFrame) -> StagedTable:
        """Assign documents to buckets, returning `area`, `doc_id` and `load` (fraction of a block)."""
        similarity = self._similarity
        scheme = PartEnum(self._similarity.fraction)

        def extract_signatures(block: pa.RecordBatch) -> list[np.ndarray]:
            signatures = scheme.signatures(similarity.sets(block["text"]))
            return [
                signatures.keys,
                block["doc_id"].to_numpy()[signatures.owners],
                signatures.needed,
            ]

        store = self._work.store
        shared = store(
            find_repeated_keys(
                texts, extract_signatures, ["doc_id", "needed"], self.members.size
            )
        ).rows
        key_stats = shared.groupBy("key").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("first")
        )
        # A similar pair shares `needed` signatures, so the `needed - 1` most frequent can be skipped.
        frequency_window = Window.partitionBy("doc_id", "needed").orderBy(
            F.desc("n"), "key"
        )
        ranked = shared.join(store(key_stats).rows, "key")
        ranked = ranked.withColumn("place", F.row_number().over(frequency_window))
        candidates = store(
            ranked.where("place >= needed").select("doc_id", "first").distinct()
        ).rows

        # The bucket depends only on the signature, and is the same for most of a group's signatures.
        bucket_ids = candidates.groupBy(F.col("doc_id").alias("first")).agg(
            F.min("first").alias("home")
        )
        buckets = candidates.join(store(bucket_ids).lookup, "first", "left")
        buckets = buckets.selectExpr(
            "coalesce(home, first) AS area", "doc_id"
        ).distinct()
        load = F.greatest(
            F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / similarity.block_docs)
        )
        with_sizes = buckets.join(self.members.rows, "doc_id")
        return store(with_sizes.select("area", "doc_id", load.alias("load")))

    def _crowded_areas(self) -> StagedTable:
        """Return the oversized buckets (those spanning multiple blocks) with their `n_blocks`."""
        sizes = self.areas.rows.groupBy("area").agg(
            F.expr("ceil(sum(load)) AS n_blocks")
        )
        return self._work.store(sizes.where("n_blocks > 1"))

    def _thinned_areas(self) -> StagedTable:
        """Return all buckets, pruning documents with too many unique shingles from oversized ones.

        Templated pages can fill a bucket without being similar. Pruning avoids comparing them.
        """
        similarity = self._similarity
        store = self._work.store

        def extract_shingles(block: pa.RecordBatch) -> list[np.ndarray]:
            sets = similarity.sets(block["text"])
            return [sets.values, block["doc_id"].to_numpy()[sets.owners]]

        oversized = self.areas.rows.join(self._crowded.lookup, "area", "semi")
        doc_sizes = store(
            self.members.rows.join(oversized, "doc_id", "semi"), "sum(n_shingles)"
        )
        texts = self._texts.join(doc_sizes.lookup, "doc_id", "semi")
        shared = (
            find_repeated_keys(texts, extract_shingles, ["doc_id"], doc_sizes.size)
            .groupBy("doc_id")
            .count()
        )
        numer, denom = similarity.fraction.as_integer_ratio()
        candidates = doc_sizes.rows.join(shared, "doc_id").where(
            f"{denom} * count >= {numer} * n_shingles"
        )
        small_buckets = self.areas.rows.join(self._crowded.lookup, "area", "anti")
        return store(
            small_buckets.unionByName(oversized.join(candidates, "doc_id", "semi"))
        )

    def _compare(self, tiles: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
        tile_texts = self._texts.join(self._work.store(tiles).lookup, "doc_id")
        compare_fn = partial(tile_fn, similarity=self._similarity)
        return map_groups(tile_texts, ["area", "left", "right"], compare_fn, schema)

    def _all_tiles(self, buckets: DataFrame) -> DataFrame:
        """Build tiles covering every document pair in a bucket, except where both are `settled`."""
        block_counts = buckets.groupBy("area").agg(
            F.expr("ceil(sum(if(settled, 0, load))) AS n_loose"),
            F.expr("ceil(sum(if(settled, load, 0))) AS n_settled"),
            F.count("*").alias("n_docs"),
        )
        block_counts = self._work.store(
            block_counts.where("n_loose > 0 AND n_docs > 1")
        )
        assignments = buckets.join(block_counts.lookup, "area").selectExpr(
            "area",
            "doc_id",
            """if(settled, n_loose + pmod(xxhash64(doc_id), n_settled),
                  pmod(xxhash64(doc_id), n_loose)) AS block""",
            "explode(sequence(0, n_loose + if(settled, 0, n_settled) - 1)) AS other",
        )
        return assignments.selectExpr(
            "area",
            "doc_id",
            "block",
            "least(block, other) left",
            "greatest(block, other) right",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives."""
        tiles = self._all_tiles(self.areas.rows.withColumn("settled", F.lit(False)))
        return self._compare(
            tiles, _find_tile_pairs, "a long, b long, jaccard double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return `node` and `component` for each representative connected to a lower id."""
        store = self._work.store
        buckets = self.areas.rows
        oversized = self._crowded
        if not oversized.size:
            tiles = self._all_tiles(buckets.withColumn("settled", F.lit(False)))
            return connected_components(self._forest(tiles))

        # Partition each bucket in two different ways so overlapping blocks connect a large group.
        members = buckets.join(oversized.lookup, "area")
        blocks = members.selectExpr("*", "explode(array(0, 1)) AS way").selectExpr(
            "area",
            "doc_id",
            "way * n_blocks + pmod(xxhash64(doc_id, way), n_blocks) AS block",
        )
        tiles = blocks.selectExpr("*", "block AS left", "block AS right")
        first_pass = connected_components(self._forest(tiles)).toDF(
            "doc_id", "component"
        )
        sizes = members.join(first_pass, "doc_id").groupBy("area", "component").count()
        largest = sizes.groupBy("area").agg(
            F.expr("max(struct(count, component)).component top")
        )
        labelled = buckets.join(first_pass, "doc_id", "left").join(
            store(largest).lookup, "area", "left"
        )
        in_largest = "coalesce(component, doc_id) <=> top AS settled"
        tiles = self._all_tiles(
            store(labelled.selectExpr("area", "doc_id", "load", in_largest)).rows
        )
        return connected_components(self._forest(tiles).union(first_pass))

    def _forest(self, tiles: DataFrame) -> DataFrame:
        return self._compare(tiles, _find_tile_components, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (lowest id in its group).

    Groups are the connected components of the similarity graph, including singletons. Texts are
    never truncated; a null or empty text has no shingles and forms its own group. Rows with the
    same id are deduplicated, keeping the greatest text. A row with a null id never matches and
    gets a null component. Empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        components = join.components().withColumnRenamed("node", "representative")
        groups = join.members.rows.join(
            components, "representative", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )
        return keep(groups, "near-duplicate-groups").rows


def similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets, and the member documents of each set.

    Pairs contain the representatives `a < b` and their `jaccard` index. Members contain `doc_id`,
    `n_shingles` and `representative`. Edge cases are handled as in `near_duplicate_groups`. Use
    that function instead if a group is too large to enumerate its pairs.
    """
    with Workspace(docs.sparkSession, "similar-pairs") as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        return keep(join.links(), "links").rows, keep(join.members.rows, "members").rows


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id row of each group and all rows with a null id, preserving all columns."""
    groups = near_duplicate_groups(docs, similarity)
    duplicates = keep(
        groups.where("doc_id <> component_id").select("doc_id"), "near-duplicate-ids"
    )
    return deduplicate_by_key(docs).join(duplicates.lookup, "doc_id", "anti")
