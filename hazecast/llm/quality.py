"""Score text quality with an additive model over language-agnostic text statistics."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from hazecast.llm.arrays import Ragged, run_start_mask
from hazecast.llm.documents import labelled_sample, select_texts
from hazecast.llm.tasks import Columns, map_blocks
from hazecast.llm.words import WHITESPACE, NOT_ASCII, Spans, byte_set

_PUNCTUATION = byte_set(".,;:'\"()-")
_BYTE_CLASSES = {
    "letter_share": byte_set(string.ascii_lowercase) | NOT_ASCII,
    "capital_share": byte_set(string.ascii_uppercase),
    "digit_share": byte_set(string.digits),
    "blank_share": WHITESPACE,
    "punctuation_share": _PUNCTUATION,
    "emphasis_share": byte_set("!?"),
    "symbol_share": byte_set(string.punctuation) & ~_PUNCTUATION & ~byte_set("!?"),
}

# Order matters: a model's lookup tables are keyed by feature index.
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "stutter_share",
    "line_length",
    "distinct_line_share",
)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, over the full text. Empty texts produce zeros."""
    texts = Ragged.of_bytes(column)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in texts]
    ).reshape(-1, 256)
    n_bytes = np.maximum(texts.lengths, 1)
    byte_freqs = byte_counts / n_bytes[:, None]
    word_spans = Spans.where(texts, ~WHITESPACE[texts.values])
    words = word_spans.hashes()
    lines = Spans.where(texts, texts.values != ord("\n")).hashes()
    n_words = np.maximum(words.lengths, 1)
    n_lines = np.maximum(lines.lengths, 1)
    features = {
        name: byte_counts[:, mask].sum(axis=1) / n_bytes
        for name, mask in _BYTE_CLASSES.items()
    }
    features |= {
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))
        ).sum(axis=1),
        "n_words": words.lengths,
        "word_length": words.sums(word_spans.lengths) / n_words,
        "short_word_share": words.sums(word_spans.lengths <= 3) / n_words,
        "long_word_share": words.sums(word_spans.lengths > 20) / n_words,
        "distinct_word_share": words.distinct().lengths / n_words,
        "stutter_share": words.sums(~run_start_mask(words.values, words.owners))
        / n_words,
        "line_length": words.lengths / n_lines,
        "distinct_line_share": lines.distinct().lengths / n_lines,
    }
    return np.stack([features[name] for name in FEATURES], axis=1)


def _extract_training_features(block: pa.RecordBatch) -> Columns:
    features = dict(zip(FEATURES, text_statistics(block["text"]).T))
    return {"doc_id": block["doc_id"], "label": block["label"], **features}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is good) using at most `max_rows` documents.

    Features are extracted on the executors, so the texts are never collected to the driver. If
    there are no labelled documents, the model scores everything 0.5.
    """
    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} double" for name in FEATURES)]
    )
    examples = map_blocks(
        labelled_sample(docs, labels, max_rows), _extract_training_features, schema
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = np.stack([examples[name].to_numpy() for name in FEATURES], axis=1)
    return fit_additive_model(features, examples["label"].to_numpy(), settings)


def _score_block(block: pa.RecordBatch, model: AdditiveModel) -> Columns:
    return {
        "doc_id": block["doc_id"],
        "score": model.probabilities(text_statistics(block["text"])),
    }


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability (0 to 1) that it is high quality.

    The score depends only on the full text, so duplicate rows and rows with null ids are scored
    like any other. Null text is treated as empty. No shuffle is required.
    """
    return map_blocks(
        select_texts(docs),
        partial(_score_block, model=model),
        "doc_id long, score double",
    )
