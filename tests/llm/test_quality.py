import zlib

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.additive_model import BoostingSettings, fit_additive_model
from hazecast.llm.documents import labelled_sample
from hazecast.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.support import make_documents_df
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, label int"


def test_text_statistics_match_hand_computed_values():
    empty_stats, null_stats, text_stats = text_statistics(
        pa.array(["", None, "Go go go!\nab ab\nab ab"])
    )
    assert not empty_stats.any() and not null_stats.any()
    expected = {
        "n_words": 7,
        "capital_share": 1 / 21,
        "emphasis_share": 1 / 21,
        "word_length": 15 / 7,
        "distinct_word_share": 4 / 7,
        "stutter_share": 3 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {
        name: text_stats[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_learning_xor_requires_correct_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingSettings(n_pairs=n))
        for n in (0, 1)
    )
    assert list(interaction_model.tables)[-1] == (1, 3)
    assert (
        held_out_accuracy(main_effects_model)
        < 0.6
        < 0.93
        < held_out_accuracy(interaction_model)
    )


def test_sample_is_bounded_and_has_one_valid_label_per_document(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (5, 1), (None, 1)],
    )
    assert collect_sorted(labelled_sample(docs, labels, 9)) == [
        (1, "b", 1),
        (4, None, 0),
    ]
    assert labelled_sample(docs, labels, 1).count() == 1


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    prose = " ".join(f"Word{n} follows the one before it." for n in range(30))
    training_rows = [(n, prose[n:] if n % 2 else "$$$ " * (n + 5)) for n in range(60)]
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    model = fit_quality_model(make_documents_df(spark, training_rows), labels)
    edge_case_rows = [
        (1, prose),
        (1, prose),
        (2, prose + " $$$" * 400_000),
        (3, ""),
        (4, None),
        (None, prose),
    ]
    ids, scores = zip(
        *collect_sorted(score_quality(make_documents_df(spark, edge_case_rows), model))
    )
    assert ids == (1, 1, 2, 3, 4, None)
    assert scores[0] == scores[1] == scores[5] > 0.8 > 0.3 > scores[2]
    assert 0 <= scores[3] == scores[4] <= 1
    assert collect_sorted(score_quality(make_documents_df(spark, []), model)) == []


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted(
        score_quality(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, 0.5)]


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    labels = queries.read_table(spark, sample_data, "labels")
    rows = queries.quality_scores(spark, sample_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
