"""Vectorised NumPy utilities for batches of short, variable-length sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective mixer in which each output bit depends on all input bits."""
    mixed = values.view(np.uint64) + HASH_MULTIPLIER
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    return np.arange(len(columns[0])) - np.repeat(*find_runs(*columns))


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted `table` for `keys`, returning a match mask and insertion indices."""
    indices = np.searchsorted(table, keys)
    if not len(table):
        return np.zeros(len(keys), bool), indices
    return table[np.minimum(indices, len(table) - 1)] == keys, indices


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the sequence index for each position without materialising `owners`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer `weights`, one per value, within each sequence."""
        return np.diff(np.cumulative_sum(weights, include_initial=True)[self.offsets])

    def distinct(self) -> "Ragged":
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_copy = Ragged(self.values.copy(), self.offsets)
        for sequence in sorted_copy:
            sequence.sort()
        is_first = run_start_mask(sorted_copy.values, self.owners)
        return Ragged(
            sorted_copy.values[is_first], lengths_to_offsets(self.sums(is_first))
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each sequence."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
