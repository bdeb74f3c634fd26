"""Score text toxicity by fuzzy matching against a learned lexicon.

Each match has a base probability of being abusive, determined by the term and the edit distance.
Context cues lower it if the term is quoted, reported or negated, and raise it if the term is
directed at someone or appears near other matches. The discount for sparse matches in long texts
is also learned from labels. A text's score is the probability that at least one of its distinct
matched words is abusive.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import Ragged, run_start_mask, lengths_to_offsets
from hazecast.llm.documents import select_texts
from hazecast.llm.lexicon import MAX_EDITS, Trie
from hazecast.llm.tasks import Columns, map_blocks, iter_text_blocks
from hazecast.llm.words import ALPHANUMERIC, Spans, byte_set, normalize_text

# English, German, French and Spanish context words that indicate how a nearby term is used.
CUE_WORDS = {
    "reported": """called calling calls quote quoted said says term word wrote
        begriff nannte sagte schrieb wort appelé dit mot terme écrit dijo llamó palabra término""",
    "denied": "aren isn never not wasn kein keine nicht nie jamais pas nunca",
    "addressed": "you your yourself bist dein deine dich toi vous êtes eres usted",
}
# Each cue's default contribution to the log-odds of abuse, before fitting on labeled data.
CUE_PRIORS = {
    "quoted": -5.5,
    "reported": -5.0,
    "denied": -2.5,
    "addressed": 1.5,
    "clustered": 0.5,
    "diluted": 0.0,
}

# Each distinct word costs a trie lookup, and larger blocks have fewer distinct words per byte.
SCORING_BLOCK_BYTES = 1 << 22

_WINDOW_WORDS = 3
_QUOTE_WINDOW_BYTES = 200
_DILUTION_THRESHOLD_WORDS = 100
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_DIGITS = byte_set(string.digits)
_MASKS = byte_set("@$!*")
_LETTERS = ALPHANUMERIC & ~_DIGITS

# Default fraction of a term's weight at edit distance 1, before fitting on labeled data.
_MISSPELLING_PRIOR = 0.65


def extract_normalized_words(column: pa.Array) -> Spans:
    """Split texts into lowercase words, decoding leetspeak such as `d0!t`."""
    texts = Ragged.of_bytes(
        normalize_text(pc.replace_substring_regex(column, "[“”„«»]", '"'))
    )
    in_word = ALPHANUMERIC[texts.values]
    candidates = np.flatnonzero((_DIGITS | _MASKS)[texts.values])
    text_indices = texts.owner_at(candidates)

    def get_neighbour(distance: int) -> np.ndarray:
        positions = candidates + distance
        in_bounds = (texts.offsets[text_indices] <= positions) & (
            positions < texts.offsets[text_indices + 1]
        )
        return texts.values.take(positions, mode="clip") * in_bounds

    has_letter = [
        _LETTERS[get_neighbour(step)]
        | _MASKS[get_neighbour(step)] & _LETTERS[get_neighbour(2 * step)]
        for step in (-1, 1)
    ]
    leet_positions = candidates[
        np.where(
            in_word[candidates],
            has_letter[0] | has_letter[1],
            has_letter[0] & has_letter[1],
        )
    ]
    data = texts.values.copy()
    data[leet_positions], in_word[leet_positions] = (
        _LEETSPEAK_TABLE[data[leet_positions]],
        True,
    )
    return Spans.where(Ragged(data, texts.offsets), in_word)


@dataclass(frozen=True)
class _Matches:
    """Parallel arrays of each match's text index, word id, spelling, base log-odds and cues."""

    texts: np.ndarray
    words: np.ndarray
    spellings: pa.Array
    log_odds: np.ndarray
    cues: np.ndarray

    def strongest(self, cue_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and abuse probability of each word's top match per text, highest first."""
        probabilities = 1 / (1 + np.exp(-self.log_odds - self.cues @ cue_weights))
        order = np.lexsort((-probabilities, self.words, self.texts))
        order = np.sort(order[run_start_mask(self.texts[order], self.words[order])])
        order = order[np.lexsort((-probabilities[order], self.texts[order]))]
        return order, probabilities[order]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon model where `weights[term, edits]` is a match's abuse probability without cues.

    `harmless` is an allowlist of words that resemble a term but are not misspellings of it.
    """

    terms: tuple[str, ...]
    trie: Trie
    weights: np.ndarray
    harmless: tuple[str, ...] = ()
    cue_weights: np.ndarray = field(
        default_factory=lambda: np.array([*CUE_PRIORS.values()])
    )

    @classmethod
    def of_terms(
        cls, terms: Mapping[str, float], harmless: tuple[str, ...] = ()
    ) -> "ToxicityModel":
        """Build a model from lowercase terms and their weights, which must be below 1."""
        edit_decay = _MISSPELLING_PRIOR ** np.sqrt(np.arange(MAX_EDITS + 1))
        return cls(
            tuple(terms),
            Trie(tuple(terms)),
            np.outer([*terms.values()], edit_decay),
            harmless,
        )

    def matches(self, column: pa.Array) -> _Matches:
        """Find all exact and fuzzy lexicon matches in the texts."""
        spans = extract_normalized_words(column)
        encoded = spans.strings().dictionary_encode()
        vocabulary = encoded.dictionary
        words = Ragged(encoded.indices.to_numpy(), spans.offsets)

        def is_listed(word_list) -> np.ndarray:
            return np.asarray(pc.is_in(vocabulary, pa.array(word_list, pa.string())))

        weights = np.zeros(len(vocabulary))
        word_ids, term_ids, edits = self.trie.matches(vocabulary)
        np.maximum.at(weights, word_ids, self.weights[term_ids, edits])
        hits = np.flatnonzero(((weights > 0) & ~is_listed(self.harmless))[words.values])

        text_indices = words.owner_at(hits)
        window_starts = np.maximum(hits - _WINDOW_WORDS, words.offsets[text_indices])
        window_ends = np.minimum(
            hits + _WINDOW_WORDS + 1, words.offsets[text_indices + 1]
        )

        def any_between(
            positions: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(positions, low) < np.searchsorted(positions, high)

        cue_positions = {
            name: np.flatnonzero(is_listed(cue_words.split())[words.values])
            for name, cue_words in CUE_WORDS.items()
        }
        words_per_match = (
            words.lengths[text_indices] / np.bincount(text_indices)[text_indices]
        )
        cues = {
            "quoted": _is_quoted(spans, hits, text_indices),
            "reported": any_between(cue_positions["reported"], window_starts, hits),
            "denied": any_between(cue_positions["denied"], window_starts, hits),
            "addressed": any_between(
                cue_positions["addressed"], window_starts, window_ends
            ),
            "clustered": any_between(hits, window_starts, hits)
            | any_between(hits, hits + 1, window_ends),
            "diluted": np.log(words_per_match / _DILUTION_THRESHOLD_WORDS).clip(0, 1),
        }
        for cue_name in ("addressed", "clustered"):
            cues[cue_name] &= ~cues["quoted"]
        matched_ids = words.values[hits]
        log_odds = np.log(weights[matched_ids] / (1 - weights[matched_ids]))
        cues = np.stack([cues[name] for name in CUE_PRIORS], axis=1)
        return _Matches(
            text_indices, matched_ids, vocabulary.take(matched_ids), log_odds, cues
        )


def _is_quoted(words: Spans, hits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return whether each word indexed by `hits` is enclosed in nearby quotation marks."""
    quotes = np.concatenate(
        [[-1 << 40], np.flatnonzero(words.data == ord('"')), [1 << 40]]
    )
    positions = words.starts[hits]
    closing = np.searchsorted(quotes, positions)
    is_open = (
        closing - np.searchsorted(quotes, words.texts.offsets[text_indices])
    ) % 2 == 1
    distance = np.maximum(positions - quotes[closing - 1], quotes[closing] - positions)
    return (
        is_open
        & (quotes[closing] < words.texts.offsets[text_indices + 1])
        & (distance <= _QUOTE_WINDOW_BYTES)
    )


def _score_texts(column: pa.Array, model: ToxicityModel) -> Columns:
    matches = model.matches(column)
    top_indices, probabilities = matches.strongest(model.cue_weights)
    text_indices = matches.texts[top_indices]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(column)))
    return {
        "score": 1
        - np.exp(np.bincount(text_indices, np.log1p(-probabilities), len(column))),
        "matches": pa.ListArray.from_arrays(
            offsets, matches.spellings.take(top_indices)
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and distinct `matches`, most toxic first.

    The score depends only on the full text, so duplicate rows and rows with a null id are scored
    like any other. Null or empty text scores 0. Does not trigger a shuffle.
    """
    return map_blocks(
        select_texts(docs),
        lambda block: {"doc_id": block["doc_id"], **_score_texts(block["text"], model)},
        "doc_id long, score double, matches array<string>",
        SCORING_BLOCK_BYTES,
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows scoring below `threshold`, preserving all columns, without a shuffle."""

    def score_batch(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(
            [pa.record_batch({"text": column})], SCORING_BLOCK_BYTES
        )
        return pa.array(
            np.concatenate(
                [_score_texts(block["text"], model)["score"] for block in blocks]
            )
        )

    return docs.where(
        F.arrow_udf(score_batch, "double")(F.make_valid_utf8("text")) < threshold
    )
