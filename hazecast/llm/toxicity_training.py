"""Train a toxicity model from labelled documents: term, misspelling and context cue weights."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import HASH_MULTIPLIER, Ragged, positions_in_runs, mix64
from hazecast.llm.documents import labelled_sample
from hazecast.llm.lexicon import MAX_TERM_LENGTH, STEM_MARKER, Trie
from hazecast.llm.staging import Workspace
from hazecast.llm.tasks import Columns, map_blocks
from hazecast.llm.toxicity import (
    CUE_PRIORS,
    SCORING_BLOCK_BYTES,
    ToxicityModel,
    extract_normalized_words,
)
from hazecast.llm.words import hash_shingles, split_words

_HIGHEST_WEIGHT, _LOWEST_WEIGHT = 0.99, 0.15
_MIN_PRECISION = 0.6
_STEM_LENGTHS = (5, 6, 7)
_MIN_FORMS_PER_STEM = 3
_MAX_HARMLESS_WORDS = 100_000
_MATCHES_PER_EXAMPLE = 8
_CUE_ITERATIONS = 100


def _minhash_band_keys(block: pa.RecordBatch, n_keys: int = 8) -> Columns:
    """Compute LSH band keys of two MinHash values each. Near-duplicates very likely share a key."""
    shingles = hash_shingles(split_words(block["text"]), 5)
    non_empty = np.flatnonzero(shingles.lengths)
    multipliers = mix64(np.arange(2 * n_keys)) | 1
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles.values * m, shingles.offsets[non_empty])
            for m in multipliers
        ]
    )
    keys = (minhashes[::2] * HASH_MULTIPLIER + minhashes[1::2]).view(np.int64)
    return {
        "doc_id": block["doc_id"].take(np.tile(non_empty, n_keys)),
        "key": keys.ravel(),
    }


def _deduplicate_sample(sample: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop near-duplicates, since copies of a toxic text would make its rare words look toxic."""
    keys = map_blocks(sample, _minhash_band_keys, "doc_id long, key long")
    with_first_id = keys.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("key"))
    )
    duplicates = workspace.store(
        with_first_id.where("doc_id > first").select("doc_id").distinct()
    )
    return sample.join(duplicates.lookup, "doc_id", "anti")


def _word_counts(block: pa.RecordBatch) -> Columns:
    spans = extract_normalized_words(block["text"])
    encoded = spans.strings().dictionary_encode()
    words = Ragged(encoded.indices.to_numpy(), spans.offsets).distinct()
    toxic_doc_words = words.values[block["label"].to_numpy()[words.owners] == 1]
    n_docs = np.bincount(words.values)
    n_toxic = np.bincount(toxic_doc_words, minlength=len(n_docs))
    return {"text": encoded.dictionary, "n_docs": n_docs, "n_toxic": n_toxic}


def _stem_counts(vocabulary: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix. A stem needs fewer labels than its individual word forms."""
    forms = vocabulary.withColumn("n", F.explode(F.lit(list(_STEM_LENGTHS))))
    stems = forms.where("length(text) > n").groupBy(
        F.expr(f"left(text, n) || '{STEM_MARKER}' AS text")
    )
    stems = stems.agg(*_count_aggregates(), F.count("*").alias("n_forms"))
    return stems.where(f"n_forms >= {_MIN_FORMS_PER_STEM}").drop("n_forms")


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_docs", "n_toxic")]


def _excess_toxic_rate(n_toxic, n_docs, base_rate: float):
    """Return a word's toxic document rate in excess of the base rate, scaled to [0, 1]."""
    return np.maximum(n_toxic / n_docs - base_rate, 0) / (1 - base_rate)


def _fit_term_weights(
    vocabulary: DataFrame, max_terms: int
) -> tuple[dict[str, float], float]:
    """Return the term weights and the base toxic rate over all word-document pairs.

    In a large vocabulary, some words occur only in toxic documents by chance. To correct for this,
    the observed number of words per (`n_docs`, `n_toxic`) is compared with the binomial expectation.
    """
    histogram = vocabulary.groupBy("n_docs", "n_toxic").count().toArrow().to_pandas()
    n_docs, n_toxic, observed = (
        histogram[name].to_numpy() for name in ("n_docs", "n_toxic", "count")
    )
    base_rate = (n_toxic @ observed + 1) / (n_docs @ observed + 2)
    log_factorial = np.vectorize(lambda count: math.lgamma(count + 1), otypes=[float])
    log_pmf = (
        log_factorial(n_docs) - log_factorial(n_toxic) - log_factorial(n_docs - n_toxic)
    )
    log_pmf += n_toxic * np.log(base_rate) + (n_docs - n_toxic) * np.log1p(-base_rate)
    expected = np.bincount(n_docs, observed)[n_docs] * np.exp(log_pmf)
    true_discovery_rate = 1 - (expected + np.sqrt(expected)) / observed
    precision = _excess_toxic_rate(n_toxic, n_docs + 1, base_rate)
    histogram["weight"] = np.minimum(true_discovery_rate * precision, _HIGHEST_WEIGHT)
    histogram = histogram[
        (histogram["weight"] >= _LOWEST_WEIGHT) & (precision >= _MIN_PRECISION)
    ]
    weights_df = vocabulary.sparkSession.createDataFrame(pa.table(dict(histogram)))
    terms = vocabulary.where(f"n_toxic > 1 AND length(text) <= {MAX_TERM_LENGTH}")
    terms = terms.join(weights_df, ["n_docs", "n_toxic"])
    terms = terms.orderBy(F.desc("weight"), F.desc("n_toxic"), "text").limit(max_terms)
    return {row.text: row.weight for row in terms.collect()}, base_rate


def _find_spelling_variants(block: pa.RecordBatch, trie: Trie) -> Columns:
    word_ids, term_ids, edits = trie.matches(block["text"])
    is_variant = ~np.isin(word_ids, word_ids[edits == 0])
    counts = {
        name: block[name].take(word_ids[is_variant]) for name in block.column_names
    }
    return counts | {"term": term_ids[is_variant], "edits": edits[is_variant]}


def _fit_misspelling_weights(
    model: ToxicityModel, vocabulary: DataFrame, base_rate: float, workspace: Workspace
) -> ToxicityModel:
    """Estimate weights for unseen misspellings from rare seen ones, and allowlist harmless words."""
    schema = "text string, n_docs long, n_toxic long, term long, edits long"
    variants = workspace.store(
        map_blocks(
            vocabulary, partial(_find_spelling_variants, trie=model.trie), schema
        )
    ).rows
    rare_counts = (
        variants.where("n_docs <= 2").groupBy("term", "edits").sum("n_docs", "n_toxic")
    )
    weights = model.weights.copy()
    for term, edits, n_docs, n_toxic in rare_counts.collect():
        observed_weight = (
            n_docs * _excess_toxic_rate(n_toxic, n_docs, base_rate) * weights[term, 0]
        )
        weights[term, edits] = (observed_weight + weights[term, edits]) / (n_docs + 1)
    harmless = variants.where("n_docs > greatest(2 * n_toxic, 1)").dropDuplicates(
        ["text"]
    )
    harmless = (
        harmless.orderBy(F.desc("n_docs"), "text").limit(_MAX_HARMLESS_WORDS).collect()
    )
    weights[weights < _LOWEST_WEIGHT] = 0
    return replace(model, weights=weights, harmless=tuple(row.text for row in harmless))


def _extract_match_features(block: pa.RecordBatch, model: ToxicityModel) -> Columns:
    matches = model.matches(block["text"])
    selected, _ = matches.strongest(model.cue_weights)
    selected = selected[
        positions_in_runs(matches.texts[selected]) < _MATCHES_PER_EXAMPLE
    ]
    examples = {
        name: block[name].take(matches.texts[selected]) for name in ("doc_id", "label")
    }
    cues = dict(zip(CUE_PRIORS, matches.cues[selected].T))
    return examples | cues | {"log_odds": matches.log_odds[selected]}


def _fit_cue_weights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) cue weights to the labels, using unit-variance priors."""
    cue_fields = (f"{name} double" for name in CUE_PRIORS)
    schema = ", ".join(["doc_id long, label int, log_odds double", *cue_fields])
    features = map_blocks(
        sample,
        partial(_extract_match_features, model=model),
        schema,
        SCORING_BLOCK_BYTES,
    )
    features = features.toArrow().sort_by("doc_id").to_pandas()
    cues = features[[*CUE_PRIORS]].to_numpy(float)
    doc_idx = features["doc_id"].factorize()[0]
    labels = features["label"].to_numpy()
    log_odds = features["log_odds"].to_numpy()
    weights = model.cue_weights
    hessian_bound = cues.T @ cues / 4 + np.eye(len(CUE_PRIORS))
    for _ in range(_CUE_ITERATIONS):
        match_prob = 1 / (1 + np.exp(-log_odds - cues @ weights))
        doc_prob = -np.expm1(np.bincount(doc_idx, np.log1p(-match_prob)))[doc_idx]
        gradient = cues.T @ (match_prob * (labels / doc_prob - 1)) - (
            weights - model.cue_weights
        )
        weights = weights + np.linalg.solve(hessian_bound, gradient)
    return replace(model, cue_weights=weights)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, max_terms: int = 5_000
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic) using at most `max_rows` documents.

    The lexicon holds up to `max_terms` of the words and stems most predictive of toxicity. Unless
    the labelled documents cover both classes, it is empty and the model scores everything 0.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = _deduplicate_sample(
            workspace.store(labelled_sample(docs, labels, max_rows)).rows, workspace
        )
        schema = "text string, n_docs long, n_toxic long"
        counts = map_blocks(sample, _word_counts, schema, SCORING_BLOCK_BYTES)
        vocabulary = workspace.store(
            counts.groupBy("text").agg(*_count_aggregates())
        ).rows
        terms, base_rate = _fit_term_weights(vocabulary, max_terms)
        terms |= _fit_term_weights(
            workspace.store(_stem_counts(vocabulary)).rows, max_terms - len(terms)
        )[0]
        model = _fit_misspelling_weights(
            ToxicityModel.of_terms(terms), vocabulary, base_rate, workspace
        )
        return _fit_cue_weights(model, sample)
