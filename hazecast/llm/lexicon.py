"""Fuzzy matching of words against the terms of a lexicon.

Each word is compiled to a bit-parallel Levenshtein automaton (Wu and Manber, 1992) and run over a
trie of the terms. A branch is pruned as soon as the automaton has no active states. All words
traverse the trie together, one level at a time.

A term ending in `*` is a stem. It matches any longer word with that prefix at edit distance 1.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import lookup_sorted, lengths_to_offsets, concat_ranges

MAX_EDITS = 2
MAX_TERM_LENGTH = 28
STEM_MARKER = "*"

_MAX_WORD_LENGTH = MAX_TERM_LENGTH + MAX_EDITS
_BRANCH_BATCH_SIZE = 1 << 17


def edits_allowed(term: str) -> int:
    """Return the maximum edit distance: 0 below five characters, 1 below nine, otherwise 2."""
    return (len(term) >= 5) + (len(term) >= 9)


class Trie:
    """A trie of distinct terms of 1 to `MAX_TERM_LENGTH` characters, with nodes in level order."""

    def __init__(self, terms: Sequence[str]):
        if len(set(terms)) < len(terms) or not all(
            0 < len(t) <= MAX_TERM_LENGTH for t in terms
        ):
            raise ValueError(
                f"terms must be distinct and have 1 to {MAX_TERM_LENGTH} characters"
            )
        stripped_terms = [term.removesuffix(STEM_MARKER) for term in terms]
        prefixes = {
            term[:end] for term in stripped_terms for end in range(1, len(term) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        self._alphabet, self._letters = np.unique(
            [0, *(ord(prefix[-1]) for prefix in prefixes)], return_inverse=True
        )
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes], np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(node_by_prefix))
        self._first_child = 1 + lengths_to_offsets(self._n_children)
        self._breadth = sum(len(prefix) <= MAX_EDITS for prefix in node_by_prefix)
        self._edits = np.array([edits_allowed(term) for term in terms], np.int64)
        self._terms, self._stems = np.full((2, len(node_by_prefix)), -1)
        # For each node's subtree: the maximum edits allowed, and a bitmask of matchable word lengths.
        self._most_edits = np.zeros(len(node_by_prefix), np.int64)
        self._lengths = np.zeros(len(node_by_prefix), np.uint32)
        for term_idx, (term, edits) in enumerate(
            zip(stripped_terms, self._edits.tolist())
        ):
            path = [node_by_prefix[term[:end]] for end in range(len(term) + 1)]
            if term != terms[term_idx]:
                self._stems[path[-1]] = term_idx
                self._lengths[path] |= (2 << _MAX_WORD_LENGTH) - (2 << len(term))
                continue
            self._terms[path[-1]] = term_idx
            self._most_edits[path] = np.maximum(self._most_edits[path], edits)
            self._lengths[path] |= (2 << len(term) + edits) - (1 << len(term) - edits)

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return all matches as an array of three rows: word index, term index and edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(self._lengths[0] >> np.minimum(lengths, 31) & 1)
        results = [np.empty((3, 0), np.int64)]
        batch_size = max(_BRANCH_BATCH_SIZE // self._breadth, 1)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for word_idx, term_idx, edits in self._walk(
                words.take(batch).to_pylist(), lengths[batch]
            ):
                results.append(np.stack([batch[word_idx], term_idx, edits]))
        return np.concatenate(results, axis=1)

    def _letter_places(self, words: list[str]) -> np.ndarray:
        """Build a bitmask per word and letter, with bit `i` set if it is the `i`-th character."""
        code_points = np.array(words).view(np.uint32).reshape(len(words), -1)
        char_masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        for position, column in enumerate(code_points.T, start=1):
            in_alphabet, letter_idx = lookup_sorted(self._alphabet, column)
            char_masks[in_alphabet, letter_idx[in_alphabet]] |= 1 << position
        return char_masks

    def _walk(
        self, words: list[str], lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        # Bit i of states[e]: the path to the node is within e edits of the word's first i letters.
        char_masks = self._letter_places(words)
        length_masks = (1 << lengths).astype(np.uint32)
        word_idx = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << e) - 1, np.uint32) for e in range(MAX_EDITS + 1)
        ]
        while len(word_idx):
            parent = np.repeat(np.arange(len(word_idx)), self._n_children[node])
            node = concat_ranges(self._first_child[node], self._n_children[node])
            candidates = np.flatnonzero(
                self._lengths[node] & length_masks[word_idx][parent]
            )
            parent, node = parent[candidates], node[candidates]
            word_idx = word_idx[parent]
            prev_states = [state[parent] for state in states]
            match_mask, accept_mask = (
                char_masks[word_idx, self._letters[node]],
                length_masks[word_idx],
            )
            states = [prev_states[0] << 1 & match_mask]
            for prev_lower, prev in zip(prev_states, prev_states[1:]):
                states.append(
                    prev << 1 & match_mask | prev_lower | (prev_lower | states[-1]) << 1
                )

            terminals = np.flatnonzero(self._terms[node] >= 0)
            term_idx = self._terms[node[terminals]]
            edits = sum(
                state[terminals] & accept_mask[terminals] == 0 for state in states
            )
            is_match = edits <= self._edits[term_idx]
            yield word_idx[terminals[is_match]], term_idx[is_match], edits[is_match]
            stem_hits = np.flatnonzero(
                (self._stems[node] >= 0) & (states[0] & accept_mask - 1 != 0)
            )
            yield word_idx[stem_hits], self._stems[node[stem_hits]], np.ones_like(
                stem_hits
            )

            max_edit_state = np.stack(states)[
                self._most_edits[node], np.arange(len(node))
            ]
            active = np.flatnonzero(max_edit_state & 2 * accept_mask - 1)
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )
