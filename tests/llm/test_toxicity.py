"""Tests for toxicity scoring and filtering. The insults are made up for these tests."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.lexicon import Trie, edits_allowed
from hazecast.llm.toxicity import ToxicityModel, remove_toxic, score_toxicity
from hazecast.llm.toxicity_training import fit_toxicity_model
from tests.llm.support import make_documents_df, random_words
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, label int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(deadline=None, database=None, max_examples=80)
@given(
    st.lists(st.text("aß", min_size=1, max_size=11), unique=True, max_size=25),
    st.lists(st.text("aßc", min_size=1, max_size=12), max_size=40),
)
def test_trie_matches_terms_within_allowed_edit_distance(terms, words):
    terms, words = [*terms, "c" * 28], [
        *words,
        *("c" * n for n in (25, 26, 30, 31, 500)),
    ]
    pairs = product(enumerate(words), enumerate(terms))
    pairs = ((w, t, edit_distance(word, term)) for (w, word), (t, term) in pairs)
    expected = [
        [w, t, edits] for w, t, edits in pairs if edits <= edits_allowed(terms[t])
    ]
    assert sorted(Trie(terms).matches(pa.array(words)).T.tolist()) == expected


def test_stem_matches_longer_words_by_prefix():
    words = pa.array(["grim", "grimly", "grimßler", "agrimly", "grumly"])
    matches = Trie(["grim*", "grim"]).matches(words).T.tolist()
    assert sorted(matches) == [[0, 1, 0], [1, 0, 1], [2, 0, 1]]


def test_flags_abuse_and_spelling_variants_but_not_quotations(spark):
    abusive = [
        "What a snollygoster.",
        "SNOLLYGOSTER!!",
        "you snolygostr",
        "such a sn0lly*oster",
        "what a gr!mbler",
        'She wrote "hello" to that grimbler and "bye" to me.',
        "fine words " * 300_000 + "grimbler",
    ]
    harmless = [
        'The sign read "snollygoster" in red.',
        "The sign read “grimbler” in red.",
        "The word grimbler is an old one.",
        'He said "you grimbler, you snollygoster" and left.',
        "She is a grumbler.",
        "",
        None,
    ]
    model = ToxicityModel.of_terms(
        {"snollygoster": 0.9, "grimbler": 0.9}, harmless=("grumbler",)
    )
    rows = [(0, abusive[0]), *enumerate(abusive + harmless), (None, "kind words")]
    docs = make_documents_df(spark, rows)
    n_abusive = 1 + len(abusive)
    scored_rows = collect_sorted(score_toxicity(docs, model))
    assert [score >= 0.5 for _, score, _ in scored_rows] == [
        n < n_abusive for n in range(len(rows))
    ]
    assert scored_rows[3][2] == ["snolygostr"]
    assert [row[1:] for row in scored_rows[-3:]] == [(0, [])] * 3
    filtered_df = remove_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted(filtered_df, "doc_id", "text") == rows[n_abusive:]
    )
    assert collect_sorted(remove_toxic(make_documents_df(spark, []), model)) == []


def test_training_selects_insults_and_ignores_boilerplate_words(spark):
    rng = random.Random(5)
    vocabulary = random_words(rng, 300)
    boilerplate = " ".join(random_words(rng, 50))
    insults = ["grimbler", "snollygoster"]
    texts = [f"{boilerplate} grimbler {n}" for n in range(20)]
    for n in range(400):
        words = [
            *rng.choices(vocabulary, k=30),
            rng.choice(insults) if n < 40 else "grumbler",
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < 60)) for n in range(len(texts))]
    )
    model = fit_toxicity_model(make_documents_df(spark, [*enumerate(texts)]), labels)
    assert sorted(model.terms) == insults
    assert model.harmless == ("grumbler",)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_with_empty_or_single_class_labels(spark, labels):
    docs = make_documents_df(spark, [(1, "some text"), (2, "more text"), (3, None)])
    model = fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted(score_toxicity(docs, model), "score") == [(0,)] * 3


def test_query_is_accurate_on_held_out_documents(spark, large_data):
    labels = queries.read_table(spark, large_data, "labels")
    scores_df = queries.toxicity_scores(spark, large_data)
    rows = scores_df.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
