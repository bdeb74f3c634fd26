"""Build suffix and LCP arrays for text shards, and merge the sorted results across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.llm.arrays import run_start_mask, sliding_uint64, lookup_sorted, find_runs

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 5
_LANE_LENGTH = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of `data` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same prefix so far form a group, ranked by its first slot. Each pass sorts
    within groups by the rank of the suffix `depth` bytes ahead, which doubles the depth. Singleton
    groups are fully sorted and are skipped in later passes.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {len(data)}")
    unsorted = np.arange(len(data))
    slots, depth = unsorted + 1, _INITIAL_DEPTH
    rank = np.zeros(len(data) + 1, np.int32)
    prefixes = (sliding_uint64(data).byteswap() >> (64 - 8 * depth)).view(np.int64)
    keys = prefixes << 3 | np.minimum(len(data) - unsorted, depth)
    while len(unsorted):
        packed = keys << _POSITION_BITS | unsorted
        packed.view(np.uint64).sort()
        unsorted = packed & MAX_BYTES
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[unsorted] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted, slots = unsorted[tied], slots[tied]
        keys = group_ranks[tied] << _POSITION_BITS | rank[unsorted + depth]
        depth *= 2
    order = np.empty(len(data), np.int64)
    order[rank[:-1] - 1] = np.arange(len(data))
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, capped at `limit`.

    Following Kasai et al. (2001), the text is scanned left to right and each comparison resumes
    from the previous match length minus one. The scan is vectorized over many lanes of the text.
    """
    size = len(data)
    packed_bytes = sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        prev_suffixes = predecessors[suffixes]
        max_lcp = np.minimum(size - np.maximum(suffixes, prev_suffixes), limit)
        lane_lcp = (
            np.clip(lcp[suffixes - 1] - 1, 0, max_lcp)
            if step
            else np.zeros_like(suffixes)
        )
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            n_matched = lane_lcp[active]
            diff_bits = (
                packed_bytes[suffixes[active] + n_matched]
                ^ packed_bytes[prev_suffixes[active] + n_matched]
            )
            n_equal = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lane_lcp[active] = n_matched = np.minimum(
                n_matched + n_equal, max_lcp[active]
            )
            active = active[(n_equal == 8) & (n_matched < max_lcp[active])]
        lcp[suffixes] = lane_lcp
    return lcp[order]


def merge_repeats(
    data: np.ndarray,
    length: int,
    positions: np.ndarray,
    group_ids: np.ndarray,
    shard_ids: np.ndarray,
) -> np.ndarray:
    """Return the `positions` whose `length`-byte substring occurs earlier in the same group.

    Positions must be sorted by group, shard and substring, and substrings must be unique within a
    shard. The per-shard lists are merged pairwise by binary search. When two substrings are equal,
    only the lower position is kept for the next round.
    """
    substrings = sliding_window_view(data, length)

    def build_keys(pair_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        # Prefix each key with its pair id so that one search covers all pairs of lists.
        prefixed = np.hstack(
            [pair_ids.astype(">u4")[:, None].view(np.uint8), substrings[starts]]
        )
        return prefixed.view(f"S{4 + length}").ravel()

    list_ids = np.cumsum(run_start_mask(group_ids, shard_ids))
    list_ids -= np.maximum.accumulate(list_ids * run_start_mask(group_ids))
    entries = np.stack([group_ids, list_ids, positions])
    duplicates = [positions[:0]]
    while True:
        starts, lengths = find_runs(entries[0])
        entries = entries[:, np.repeat(entries[1, starts + lengths - 1] > 0, lengths)]
        if not entries.size:
            return np.concatenate(duplicates)
        is_right = entries[1] % 2 == 1
        entries[1] //= 2
        pair_ids = np.cumsum(run_start_mask(entries[0], entries[1]))
        left = entries[:, ~is_right]
        right = entries[:, is_right]
        matched, indices = lookup_sorted(
            build_keys(pair_ids[~is_right], left[2]),
            build_keys(pair_ids[is_right], right[2]),
        )
        duplicates.append(np.maximum(left[2, indices[matched]], right[2, matched]))
        left[2, indices[matched]] = np.minimum(
            left[2, indices[matched]], right[2, matched]
        )
        entries = np.insert(left, indices[~matched], right[:, ~matched], axis=1)
