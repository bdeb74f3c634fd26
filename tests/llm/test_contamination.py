import random

import pytest

from hazecast.llm import queries
from hazecast.llm.contamination import (
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_words,
    run_corpus_sql,
    shingle_set,
)
from tests.support import assert_same_rows, make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("index_bytes", [1 << 20, 10_000])
def test_find_leaks_matches_brute_force(spark, index_bytes):
    rng = random.Random(6)
    items = [random_words(rng, n) for n in (2, 5, 6, 12, 13, 21, 36, 37, 70, 300)] + [
        ["la"] * 99
    ]
    texts = [[], items[0], random_words(rng, 200_000) + items[3]]
    for item in items * 12:
        midpoint = len(item) // 2
        filler = random_words(rng, rng.randint(0, 300))
        texts.append(
            filler + apply_random_edits(rng, item, rng.randint(0, 2)) + filler[:50]
        )
        texts.append(item[midpoint:] + filler + item[: midpoint + 4])
    texts, items = [" ".join(words) for words in texts], [
        " ".join(words) for words in items
    ]

    pairs = (
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(map(shingle_set, items))
    )
    docs = make_documents_df(spark, [*enumerate(texts)])
    benchmark = make_df(spark, ITEMS_SCHEMA, [*enumerate(items)])
    leaks = find_leaks(docs, benchmark, index_bytes=index_bytes)
    assert collect_sorted(leaks) == [
        pair for pair in pairs if 5 * pair[2] >= 4 * pair[3]
    ]


def test_ignores_case_and_punctuation_and_handles_null_or_empty_input(spark):
    question = "Which river flows through the Évian valley?"
    leak = "Q: «WHICH river, flows through the évian valley»"
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, question), (1, question), (2, None), (3, "?!"), (None, "x y")],
    )
    rows = [(1, leak), (1, leak), (2, None), (3, "?!"), (4, "Which river?"), (None, "")]
    docs = make_documents_df(spark, rows)
    clean_flags = [(doc_id, False, 0, 0) for doc_id in (2, 3, 4, None)]
    assert collect_sorted(flag_contaminated(docs, items)) == [
        (1, True, 1, 1),
        (1, True, 1, 1),
        *clean_flags,
    ]
    clean_docs = remove_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted(
        clean_docs, "doc_id"
    ) == [(2,), (3,), (4,), (None,)]
    assert collect_sorted(find_leaks(docs, items.limit(0))) == []
    assert collect_sorted(find_leaks(docs.limit(0), items)) == []


def test_detects_leak_with_null_document_and_item_ids(spark):
    question = "which river flows through the valley"
    items = make_df(spark, ITEMS_SCHEMA, [(None, question)])
    docs = make_documents_df(
        spark, [(None, f"so {question} here"), (None, "clean"), (None, None)]
    )
    flags = collect_sorted(flag_contaminated(docs, items))
    assert flags == [(None, False, 0, 0), (None, False, 0, 0), (None, True, 1, 1)]
    clean_docs = remove_contaminated(docs.selectExpr("*", "0 AS trace"), items)
    assert collect_sorted(clean_docs, "text", "trace") == [("clean", 0), (None, 0)]


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_corpus_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_data), expected)
