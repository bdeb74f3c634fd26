"""Vectorized word tokenization and shingle hashing over UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def byte_set(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the ASCII `characters`."""
    return np.isin(np.arange(256), list(characters.encode()))


WHITESPACE = byte_set(" \t\n\v\f\r")
NOT_ASCII = np.arange(256) >= 128
ALPHANUMERIC = byte_set(string.ascii_letters + string.digits) | NOT_ASCII


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `texts`. The slice `offsets[i]:offsets[i + 1]` selects those of text `i`."""

    texts: Ragged
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, texts: Ragged, mask: np.ndarray) -> "Spans":
        """Find the maximal runs of bytes where `mask` is true, without crossing text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:])
        return cls(
            texts, starts, ends + 1 - starts, np.searchsorted(starts, texts.offsets)
        )

    @property
    def data(self) -> np.ndarray:
        return self.texts.values

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each span's bytes, grouped by text."""
        windows = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (windows[starts] << unused_bits)
                ^ (remaining.view(np.uint64) * HASH_MULTIPLIER)
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_spans = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
        extra_hashes = hash_chunks(
            self.starts[span_idx] + chunk_offsets,
            self.lengths[span_idx] - chunk_offsets,
        )
        hashes[long_spans] += Ragged(extra_hashes, lengths_to_offsets(n_extra)).sums(
            extra_hashes
        )
        return Ragged(hashes, self.offsets)

    def strings(self) -> pa.Array:
        """Return the text of each span as an Arrow string array."""
        boundaries = np.stack([self.starts, self.starts + self.lengths], axis=1).ravel()
        with_gaps = Ragged(self.data, np.append(boundaries, len(self.data))).to_binary()
        return with_gaps.take(np.arange(0, len(boundaries), 2)).cast(pa.string())


def split_words(column: pa.Array, word_bytes: np.ndarray = ~WHITESPACE) -> Spans:
    """Tokenize each text into runs of `word_bytes`, splitting on ASCII whitespace by default."""
    texts = Ragged.of_bytes(column)
    return Spans.where(texts, word_bytes[texts.values])


def normalize_text(column: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII characters other than letters, marks and numbers with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def hash_shingles(words: Spans, width: int) -> Ragged:
    """Return a 64-bit hash of each `width`-word shingle, grouped by text and in text order.

    A text shorter than `width` yields one shingle of all its words; a text with no words has none.
    """
    hashes = words.hashes()
    padded_starts = hashes.offsets[:-1] + width * np.arange(len(hashes))
    padded = np.zeros(len(hashes.values) + width * (len(hashes) + 1), np.uint64)
    padded[concat_ranges(padded_starts, hashes.lengths)] = hashes.values
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset - width]
    counts = np.maximum(hashes.lengths - width + 1, hashes.lengths > 0)
    return Ragged(
        mix64(rolling_hashes[concat_ranges(padded_starts, counts)]),
        lengths_to_offsets(counts),
    )
