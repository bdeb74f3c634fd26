import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazecast.llm import queries
from hazecast.llm.language import fit_language_model, identify_languages
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
TRAINING_TEXTS = {
    "de": [
        "der Bär und die Bäume",
        "die Bären und der Baum",
        "die Bären und der Baum",
        "d",
    ],
    "en": ["the bear and the trees", "the bears and the tree"],
}


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(data: bytes):
        padded = b"\xff" * order + data
        for end in range(order, len(padded)):
            yield padded[end], [padded[end - n : end] for n in range(order, -1, -1)]

    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_contexts(sample.encode())
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text.encode()):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (None, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    invalid_rows = [(1, "zzz", None), (2, None, "xx"), (3, "", "xx")]
    return with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + invalid_rows).repartition(2)
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_language_model(lessons)


@pytest.mark.parametrize("order, most_prices", [(4, 10_000), (4, 60), (4, 0), (1, 20)])
def test_code_lengths_match_reference_implementation(
    spark, lessons, order, most_prices
):
    model = fit_language_model(lessons, order, most_prices, task_grams=20)
    texts = ["the Bär", "the Bär", "d", "q", "und die trees and the 木", "bears bears"]
    expected = [
        [
            reference_code_length(samples, text, order)
            for samples in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    code_lengths_df = model.code_lengths(
        make_documents_df(spark, [*enumerate([*texts, "", "12"])])
    )
    *actual, empty_text_bits, digits_only_bits = (
        bits for _, bits in sorted(code_lengths_df.collect())
    )
    np.testing.assert_allclose(actual, expected)
    assert empty_text_bits is None and digits_only_bits is None


def test_next_byte_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"d th", b"die ", b"qqqe", b"qqqq")
    ]
    ngrams = [(context << 8 | byte,) for context in contexts for byte in range(256)]
    bit_costs_df = model.prices(make_df(spark, "gram long", ngrams), len(ngrams))
    probabilities_df = bit_costs_df.selectExpr(
        "lang", "gram DIV 256 AS context", "pow(2, -price) AS share"
    )
    totals = [
        total
        for *_, total in probabilities_df.groupBy("lang", "context")
        .sum("share")
        .collect()
    ]
    assert totals == pytest.approx([1] * 8)


def test_language_ties_are_broken_alphabetically(spark):
    same_text_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "same text", "b"), (2, "same text", "a")]
    )
    predictions_df = identify_languages(same_text_df, fit_language_model(same_text_df))
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_fit_rejects_too_many_languages(lessons, monkeypatch):
    monkeypatch.setattr("hazecast.llm.language.MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_language_model(lessons)


def test_identification_uses_full_text_and_handles_edge_cases(spark, model):
    mostly_german = "the bear " * 20_000 + "die Bäume " * 150_000
    rows = [(1, "the tree")] * 2 + [
        (2, mostly_german),
        (3, "12 + 3?"),
        (4, ""),
        (5, None),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, [*rows, (None, "Bär")]), model
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "round(score)") == [
        *[(1, "en", 1)] * 2,
        (2, "de", 1),
        *((doc_id, "und", 0) for doc_id in (3, 4, 5)),
        (None, "de", 1),
    ]
    assert collect_sorted(identify_languages(make_documents_df(spark, []), model)) == []


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, []))
    predictions_df = identify_languages(make_documents_df(spark, [(1, "text")]), model)
    assert collect_sorted(predictions_df) == [(1, "und", 0, None)]


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    docs = queries.read_table(spark, sample_data, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, sample_data).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
