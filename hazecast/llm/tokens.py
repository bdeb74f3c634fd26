"""Tokenize texts and find the token offsets of their sentence boundaries."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from hazecast.llm.arrays import Ragged, lengths_to_offsets
from hazecast.llm.words import Spans, byte_set, split_words

_SENTENCE_END_BYTES = byte_set(".!?")
_PUNCTUATION_MARKS = ".,;:!?"
_CAPITAL = byte_set(string.ascii_uppercase)
_SMALL = byte_set(string.ascii_lowercase)
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a `tokenizers` JSON file as text from `directory` (default: `$TOKENIZER_DIR`)."""
    return (Path(directory or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


def _sentence_end_mask(words: Spans) -> np.ndarray:
    """Return a mask of the words that end in `.`, `!` or `?`, or are followed by a newline."""
    ends = words.starts + words.lengths
    next_bytes = words.data[np.minimum(ends, len(words.data) - 1)]
    return _SENTENCE_END_BYTES[words.data[ends - 1]] | (next_bytes == ord("\n"))


def _normalize_words(words: Spans) -> Spans:
    """Lowercase the initials of capitalized words and split trailing punctuation into its own word."""
    data = words.data.copy()
    last_pos = words.starts + words.lengths - 1
    is_multibyte = words.lengths > 1
    initials = words.starts[is_multibyte]
    data[initials[_CAPITAL[data[initials]] & _SMALL[data[initials + 1]]]] += ord(
        "a"
    ) - ord("A")
    has_punctuation = (
        is_multibyte
        & byte_set(_PUNCTUATION_MARKS)[data[last_pos]]
        & _SMALL[data[last_pos - 1]]
    )
    insert_indices = np.flatnonzero(has_punctuation) + 1
    starts = np.insert(words.starts, insert_indices, last_pos[has_punctuation])
    lengths = np.insert(words.lengths - has_punctuation, insert_indices, 1)
    texts = Ragged(data, words.texts.offsets)
    return Spans(texts, starts, lengths, np.searchsorted(starts, texts.offsets))


def _token_starts(encoding: Encoding) -> list[int]:
    return [start for start, _ in encoding.offsets]


class Encoder:
    """A tokenizer loaded from a JSON string that encodes without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids do not depend on
    context. Each distinct word is then encoded once and cached, which is several times faster. If
    it is also case-insensitive and splits off punctuation, `Word,` needs no separate cache entry.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(word_suffix) and not self._encode(" \t\n\v\f\r").ids
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._folds = all(
            token.content[0] + token.content[-1] == "<>" for token in added_tokens
        ) and all(
            self._encode(f"Word{mark}").ids == self._encode(f"word {mark}").ids
            for mark in _PUNCTUATION_MARKS
        )
        self._forget()

    def encode(self, column: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's uint32 token ids and the token offsets at which its sentences end."""
        words = (
            _normalize_words(split_words(column))
            if self._by_word and self._folds
            else split_words(column)
        )
        end_indices = np.flatnonzero(_sentence_end_mask(words))
        sentences = Ragged(end_indices, np.searchsorted(end_indices, words.offsets))
        if not self._by_word:
            return self._encode_whole(column, words, sentences)
        encoded = Ragged.of_bytes(self._ids_of(words.strings()))
        token_offsets = encoded.offsets // 4
        ids = Ragged(encoded.values.view(np.uint32), token_offsets[words.offsets])
        return ids, Ragged(
            token_offsets[end_indices + 1] - ids.offsets[sentences.owners],
            sentences.offsets,
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_whole(
        self, column: pa.Array, words: Spans, sentences: Ragged
    ) -> tuple[Ragged, Ragged]:
        char_offsets = lengths_to_offsets(words.data >> 6 != 0b10)
        ids, ends = [], []
        for text, text_start, end_indices in zip(
            column.to_pylist(), words.texts.offsets, sentences
        ):
            encoding = self._encode(text or "")
            char_ends = char_offsets[
                words.starts[end_indices] + words.lengths[end_indices]
            ]
            ids.append(np.array(encoding.ids, np.uint32))
            ends.append(
                np.searchsorted(
                    _token_starts(encoding), char_ends - char_offsets[text_start]
                )
            )
        all_ids = Ragged(
            np.concatenate(ids),
            lengths_to_offsets([len(token_ids) for token_ids in ids]),
        )
        return all_ids, Ragged(np.concatenate(ends), sentences.offsets)

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only the words not yet cached."""
        if len(self._known_words) > _MAX_CACHED_WORDS:
            self._forget()
        words = words.dictionary_encode()
        cache_indices = np.full(len(words.dictionary) + 1, -1)
        dict_indices = (
            pc.index_in(self._known_words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices] = np.arange(len(dict_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(dict_indices) + np.arange(len(cache_misses))
        if len(cache_misses):
            new_words = words.dictionary.take(cache_misses)
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(new_words)]
            )
        return self._known_ids.take(cache_indices[words.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, positions = [], []
        for batch_start in range(0, len(word_list), _WORDS_PER_CALL):
            encoding = self._encode(
                " ".join(word_list[batch_start : batch_start + _WORDS_PER_CALL])
            )
            ids.append(np.array(encoding.ids, np.uint32))
            positions.append(starts[batch_start] + np.array(_token_starts(encoding)))
        offsets = np.searchsorted(np.concatenate(positions), starts)
        return Ragged(np.concatenate(ids), offsets).to_binary()
