"""Finding benchmark items inside documents (after the LSH Ensemble of Zhu and others, 2016).

An item is *contained* in a document to the share of its distinct word shingles that the document
has. MinHash alone cannot see that, as a short item is lost in a long document. So items are
partitioned by size, and for each partition documents are sketched in windows of that size.

Under one hash function, an item's least shingle is in the document with a probability equal to the
containment, and is then also the least of its window with a probability that the two sizes bound
from below. That holds however the item is scattered. It fixes how many hash functions must agree
before a pair is a candidate, and candidates are verified on their actual words.
"""

import math
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import Ragged, run_start_mask, concat_ranges, find_runs, mix64
from hazecast.llm.documents import select_texts
from hazecast.llm.staging import keep
from hazecast.llm.tasks import Columns, map_blocks, to_record_batch
from hazecast.llm.words import ALPHANUMERIC, normalize_text, hash_shingles, split_words
from hazecast.operators.rows import union_by_name

_LEAKS_SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long"
_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_N_HASHES = 128
_MIN_WINDOW = 8
_FILTER_BITS = 20


@dataclass(frozen=True)
class ContainmentSettings:
    """An item has leaked into a document that has `threshold` of its shingles of `width` words.

    Words are runs of letters and digits, in lower case. A text with fewer words has its whole
    sequence as one shingle, so an item that short is found only in a document of just those words.
    A pair at the threshold is overlooked with a probability of about `miss_rate` at most.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width > 0 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"{self} needs a positive width, and rates between 0 and 1"
            )

    def hashed(self, plain: pa.Array) -> Ragged:
        """The shingles of texts from `plain_letters` in their order, as 32-bit hashes."""
        found = hash_shingles(split_words(plain, ALPHANUMERIC), self.width)
        return Ragged(found.values.astype(np.uint32), found.offsets)

    def exact(self, plain: str) -> set[tuple[str, ...]]:
        """The shingles of one such text, as words."""
        words = _WORD_PATTERN.findall(plain)
        return set(
            zip(*(words[first:] for first in range(min(self.width, len(words)))))
        )

    def agreements_needed(self, size: int, window: int) -> int:
        """How many hash functions agree, but for `miss_rate`, if such an item has leaked."""
        chance = self.threshold * size / (size + window - 1)
        below = 0.0
        for n in range(_N_HASHES):
            below += (
                math.comb(_N_HASHES, n) * chance**n * (1 - chance) ** (_N_HASHES - n)
            )
            if below > self.miss_rate:
                break
        return max(n, 1)


def _hash_multipliers() -> np.ndarray:
    return mix64(np.arange(_N_HASHES)).astype(np.uint32) | 1


class _SketchPartition:
    """The sketches of the `items` that have at most `window` shingles, and over half as many."""

    def __init__(self, window: int, items: np.ndarray, sketches: np.ndarray):
        self._window = window
        order = np.argsort(sketches[:, items], axis=1)
        self._items = items.astype(np.int32)[order]
        self._minima = np.take_along_axis(sketches[:, items], order, axis=1)
        self._filter = np.zeros(
            1 << max(_FILTER_BITS, order.size.bit_length() + 2), bool
        )
        self._filter[self._minima % len(self._filter)] = True

    def agreements(self, docs: Ragged) -> list[np.ndarray]:
        """For each hash function, `doc << 32 | item` where a window has the item's minimum."""
        n_windows = -(-docs.lengths // self._window)
        owners = np.repeat(np.arange(len(docs)), n_windows)
        starts = docs.offsets[owners] + self._window * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        places = np.minimum(
            starts + np.arange(self._window)[:, None], docs.offsets[owners + 1] - 1
        )
        windows, found = docs.values[places], []
        for factor, minima, items in zip(
            _hash_multipliers(), self._minima, self._items
        ):
            least = (windows * factor).min(axis=0)
            hits = np.flatnonzero(self._filter.take(least & len(self._filter) - 1))
            first, end = (
                np.searchsorted(minima, least[hits], side) for side in ("left", "right")
            )
            pairs = (
                np.repeat(owners[hits], end - first) << 32
                | items[concat_ranges(first, end - first)]
            )
            pairs.sort()
            found.append(pairs[run_start_mask(pairs)])
        return found


class _BenchmarkIndex:
    """Benchmark items with their sketches, partitioned by size in powers of two."""

    def __init__(self, items: pa.RecordBatch, containment: ContainmentSettings):
        self._containment = containment
        plain = normalize_text(items["text"])
        sets = containment.hashed(plain).distinct()
        filled = np.flatnonzero(sets.lengths)
        self._ids = items["item_id"].take(filled)
        self._texts = plain.take(filled)
        sizes = sets.lengths[filled]
        starts = sets.offsets[filled]
        sketches = np.array(
            [np.minimum.reduceat(sets.values * f, starts) for f in _hash_multipliers()]
        )
        windows = np.maximum(2 ** np.ceil(np.log2(sizes)).astype(np.int64), _MIN_WINDOW)
        needed = cache(containment.agreements_needed)
        self._needed = np.array(
            [*map(needed, sizes.tolist(), windows.tolist())], np.int64
        )
        self._partitions = [
            _SketchPartition(window, np.flatnonzero(windows == window), sketches)
            for window in set(windows.tolist())
        ]

    def leaks(self, block: pa.RecordBatch) -> Columns:
        """The verified pairs of a block of documents."""
        containment = self._containment
        plain = normalize_text(block["text"])
        hashed = containment.hashed(plain)
        votes = [
            pairs
            for partition in self._partitions
            for pairs in partition.agreements(hashed)
        ]
        votes = np.sort(np.concatenate([np.empty(0, np.int64), *votes]))
        firsts, n_agreeing = find_runs(votes)
        docs, items = np.divmod(votes[firsts], 1 << 32)
        docs, items = (
            column[n_agreeing >= self._needed[items]] for column in (docs, items)
        )

        shared, sizes = np.zeros((2, len(docs)), np.int64)
        for first, n_items in zip(*find_runs(docs)):
            present = containment.exact(plain[docs[first]].as_py())
            for pair in range(first, first + n_items):
                wanted = containment.exact(self._texts[items[pair]].as_py())
                shared[pair], sizes[pair] = len(wanted & present), len(wanted)
        leaked = shared / sizes >= containment.threshold
        return {
            "doc_id": block["doc_id"].take(docs[leaked]),
            "item_id": self._ids.take(items[leaked]),
            "n_shared": shared[leaked],
            "n_item_shingles": sizes[leaked],
        }


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    index_bytes: int = 32 << 20,
) -> DataFrame:
    """Per row of `docs` and item in it: `doc_id`, `item_id`, `n_shared` and `n_item_shingles`.

    `items` has `item_id` and `text`; a repeated row counts once. Their index goes to every task.
    If it would exceed about `index_bytes`, the items are divided, and the corpus is read once for
    each share. It is never shuffled. Both kinds of text are taken whole. One that is null or has no
    word matches nothing, null ids are passed on, and an empty table on either side gives no rows.
    """
    items = items.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.where("text <> ''").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 16 * _N_HASHES)).first()[0] or 0
    n_shares, leaks = 1 + n_bytes // index_bytes, []
    for share in range(n_shares):
        own = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shares)) == share
        )
        index = _BenchmarkIndex(to_record_batch(own.toArrow()), containment)
        leaks.append(
            keep(
                map_blocks(select_texts(docs), index.leaks, _LEAKS_SCHEMA, 1 << 20),
                "leaks",
            ).rows
        )
    return union_by_name(leaks)


def _leak_join_key(docs: DataFrame) -> Column:
    """What leads from a leak back to its row: the id, or without one a hash of the text."""
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))


def _leaks_by_join_key(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The lookup side of a join, with `trace`, `n_items` and the top `containment`."""
    leaks = find_leaks(
        docs.select(_leak_join_key(docs).alias("doc_id"), "text"), items, **settings
    )
    found = leaks.groupBy(F.col("doc_id").alias("trace")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("n_shared") / F.col("n_item_shingles")).alias("containment"),
    )
    return keep(found, "contaminated").lookup


def flag_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Per row its `doc_id`, whether it is `contaminated`, `n_items` and the top `containment`.

    Rows that share an id share the verdict, and a row without an id is judged by its own text.
    Items without an id count as one. The `settings` and all other cases are those of `find_leaks`.
    """
    # Kept apart, the rows that have an id are read without their texts.
    named = docs.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "bigint(doc_id) AS trace"
    )
    rows = named.union(
        docs.where("doc_id IS NULL").select("doc_id", _leak_join_key(docs))
    )
    return rows.join(
        _leaks_by_join_key(docs, items, **settings), "trace", "left"
    ).selectExpr(
        "doc_id",
        "containment IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(containment, 0) AS containment",
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of `docs`, with all columns, that `flag_contaminated` calls clean."""
    leaked = _leaks_by_join_key(docs, items, **settings)
    return docs.join(leaked, _leak_join_key(docs) == leaked["trace"], "anti")
