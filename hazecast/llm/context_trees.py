"""Compute code lengths using prediction by partial matching (PPM; Cleary and Witten, 1984).

An *n-gram* is a byte and its preceding context, packed into one integer with the oldest byte most
significant. The last byte is encoded in the longest context in which it was observed, plus an
escape cost for each longer context (method C, with exclusions).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from hazecast.llm.arrays import Ragged, sliding_uint64, lookup_sorted, find_runs

# A maximum-order n-gram and its position in a chunk fit together in one signed 64-bit integer.
MAX_ORDER = 4
CHUNK_BITS = 20

NgramCounts = tuple[np.ndarray, np.ndarray]


def iter_ngrams(texts: Ragged, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's n-gram (`order` context bytes) and text index, in bounded chunks.

    Contexts at the start of a text are left-padded with 0xFF, which never occurs in UTF-8.
    """
    for start in range(0, len(texts.values), 1 << CHUNK_BITS):
        end = min(start + (1 << CHUNK_BITS), len(texts.values))
        chunk = np.pad(
            texts.values[max(start - order, 0) : end], (max(order - start, 0), 0)
        )
        ngrams = (
            sliding_uint64(chunk)[: end - start].byteswap() >> (56 - 8 * order)
        ).view(np.int64)
        for offset in range(order):
            positions = texts.offsets[:-1][texts.lengths > offset] + offset
            positions = positions[(start <= positions) & (positions < end)]
            ngrams[positions - start] |= 256 ** (order + 1) - 256 ** (offset + 1)
        yield ngrams, Ragged(ngrams, np.clip(texts.offsets, start, end) - start).owners


def truncate_contexts(ngram_counts: NgramCounts, order: int) -> NgramCounts:
    """Truncate contexts to `order` bytes and return the sorted n-grams with summed counts."""
    ngrams, counts = ngram_counts
    distinct, inverse = np.unique(ngrams % 256 ** (order + 1), return_inverse=True)
    return distinct, np.bincount(inverse, counts, len(distinct))


@dataclass(frozen=True)
class _ContextLevel:
    """The n-grams and contexts of one order, with their symbol and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model: a full tree, or a subset of branches with their paths from the root.

    Built from sorted n-grams and their counts for each context length, starting at 0. For every
    n-gram, the input must also include all n-grams with the same context, and the suffix obtained
    by dropping its oldest byte.
    """

    def __init__(self, counts_by_order: Sequence[NgramCounts]):
        self._levels = []
        prev_ngrams = np.arange(256)
        prev_probs = np.full(256, 1 / 256)
        for order, (ngrams, counts) in enumerate(counts_by_order):
            starts, n_symbols = find_runs(ngrams >> 8)
            context_ids = np.repeat(np.arange(len(starts)), n_symbols)
            totals = np.bincount(context_ids, counts) + n_symbols
            # After an escape, the lower-order context can exclude the bytes observed in this one.
            suffix_idx = np.searchsorted(prev_ngrams, ngrams % 256 ** max(order, 1))
            excluded_mass = np.bincount(context_ids, prev_probs[suffix_idx])
            escape_bits = np.log2(totals / n_symbols * (1 - excluded_mass))
            prev_ngrams = ngrams
            prev_probs = counts / totals[context_ids]
            level = _ContextLevel(
                ngrams, -np.log2(prev_probs), ngrams[starts] >> 8, escape_bits
            )
            self._levels.append(level)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] % 256 ** (order + 1)
            ngram_found, indices = lookup_sorted(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            context_found, indices = lookup_sorted(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits
