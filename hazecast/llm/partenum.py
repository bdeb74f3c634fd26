"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have similar sizes, so sets are bucketed into size bands. Each set is assigned to its
own band, and also to the next if a matching set could be that large. Within a band, the similarity
threshold bounds the Hamming distance (symmetric difference size) between two sets.

Each band partitions the hash domain into groups, and each group into three parts. A signature is a
hash of a set's elements in two of a group's three parts. One differing element can change two of a
group's signatures, but it takes two to change all three, so sets within a small Hamming distance
must share signatures.

As in prefix filtering, a set emits only the signatures that cover the most elements, just enough
to guarantee an overlap with any matching set. All sets use the same ordering, so there are no false
negatives, and the nearly empty signatures that unrelated sets would share are skipped.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from hazecast.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_N_PARTS = 3
_SUBSETS = tuple(combinations(range(_N_PARTS), _N_PARTS - 1))
_BAND_RATIO = Fraction(3, 2)


@dataclass(frozen=True)
class Signatures:
    """Signature `keys` and their set indices (`owners`). Similar sets share at least `needed` keys."""

    keys: np.ndarray
    owners: np.ndarray
    needed: np.ndarray


class PartEnum:
    """The signature scheme for one similarity threshold."""

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        band_upper_bounds = [1]
        while band_upper_bounds[-1] < 1 << 31:
            band_upper_bounds.append(
                int(band_upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold)) + 1
            )
        self._tops = np.array(band_upper_bounds)
        max_distances = self._most_differences(self._tops, self._tops)
        # Requiring multiple shared signatures filters out sets that only share boilerplate.
        self._needed = 1 + max_distances // 4
        # Use 25% more groups than the largest sets require, so the sparsest can be skipped.
        self._n_groups = 6 + 5 * (max_distances + self._needed) // 8

    def _most_differences(
        self, sizes: np.ndarray, match_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = (1 - self._threshold) / (1 + self._threshold)
        return (sizes + match_sizes) * ratio.numerator // ratio.denominator

    def signatures(self, sets: Ragged) -> Signatures:
        """Compute signatures for sorted sets of uniform 64-bit hashes. Empty sets produce none."""
        sizes = sets.lengths
        max_match_sizes = (
            sizes * self._threshold.denominator // self._threshold.numerator
        )
        base_bands = np.searchsorted(self._tops, sizes)
        non_empty_sets = np.flatnonzero(sizes)
        next_band_sets = np.flatnonzero(max_match_sizes > self._tops[base_bands])
        set_idx = np.concatenate([non_empty_sets, next_band_sets])
        bands = np.concatenate(
            [base_bands[non_empty_sets], base_bands[next_band_sets] + 1]
        )
        sizes = sizes[set_idx]
        n_groups = self._n_groups[bands]
        min_overlap = self._needed[bands]

        elements = Ragged(
            sets.values[concat_ranges(sets.offsets[set_idx], sizes)],
            lengths_to_offsets(sizes),
        )
        keys, element_counts = _hash_subsets(elements, n_groups, bands)
        ranks = (255 - np.minimum(element_counts, 255)).view(
            np.uint64
        ) << 56 | keys >> 8

        # A group's first and last signatures each raise the tolerated Hamming distance by one.
        step_ranks = np.stack([ranks.min(axis=0), ranks.max(axis=0)], axis=1).ravel()
        match_sizes = np.minimum(max_match_sizes[set_idx], self._tops[bands])
        cutoff_idx = self._most_differences(sizes, match_sizes) + min_overlap - 1
        steps_per_set = zip(
            Ragged(step_ranks, 2 * lengths_to_offsets(n_groups)), cutoff_idx.tolist()
        )
        rank_cutoffs = np.array(
            [np.partition(set_ranks, kth)[kth] for set_ranks, kth in steps_per_set],
            np.uint64,
        )

        group_idx, subset_idx = np.nonzero(
            (ranks <= np.repeat(rank_cutoffs, n_groups)).T
        )
        set_band_idx = np.repeat(np.arange(len(set_idx)), n_groups)[group_idx]
        return Signatures(
            keys[subset_idx, group_idx],
            set_idx[set_band_idx],
            min_overlap[set_band_idx],
        )


def _hash_subsets(
    sets: Ragged, n_groups: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and element count of each subset of parts (rows) in each group (columns)."""
    n_parts = _N_PARTS * n_groups
    set_idx = sets.owners
    part_offsets = lengths_to_offsets(n_parts)
    part_idx = part_offsets[set_idx] + (
        (sets.values >> 33).view(np.int64) * n_parts[set_idx] >> 31
    )
    part_counts = np.bincount(part_idx, minlength=part_offsets[-1])
    part_sums = Ragged(sets.values, lengths_to_offsets(part_counts)).sums(sets.values)

    def sum_by_subset(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [sum(values[i::_N_PARTS] for i in subset) for subset in _SUBSETS]
        )

    subset_ids = (
        len(_SUBSETS) * concat_ranges(bands << 40, n_groups)
        + np.arange(len(_SUBSETS))[:, None]
    )
    return mix64(
        sum_by_subset(part_sums) + subset_ids.view(np.uint64) * HASH_MULTIPLIER
    ), sum_by_subset(part_counts)
