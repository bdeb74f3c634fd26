import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.arrays import Ragged, lengths_to_offsets, mix64
from hazecast.llm.near_duplicates import (
    SimilaritySettings,
    _SimilarityJoin,
    near_duplicate_groups,
    similar_pairs,
)
from hazecast.llm.partenum import PartEnum
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_words,
    run_corpus_sql,
    shingle_set,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a  b\nc d",
        "a b c d e",
    ]
    for n_words, n_copies in [(8, 6), (13, 8), (40, 10), (150, 90), (30_000, 3)]:
        original = random_words(rng, n_words)
        max_edits = 1 + n_words // 30
        copies = (
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        )
        texts += map(" ".join, copies)
    chain_words = random_words(rng, 300)
    boilerplate = random_words(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randint(3, 25))) for _ in range(60)
    ]
    texts += [texts[-1]] * 100
    ids = rng.sample(range(-500, 500), len(texts) - 1) + [2**63 - 1]
    return dict(zip(ids, texts))


def exact_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int, float]]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    pairs = (
        (a, b, Fraction(n, len(sets[a]) + len(sets[b]) - n)) for a, b, n in pairs if n
    )
    return [(a, b, float(jaccard)) for a, b, jaccard in pairs if jaccard >= threshold]


def test_shingle_set_sizes_match_reference_implementation(corpus):
    texts = [
        *corpus.values(),
        "x" * 5000,
        "x" * 5001,
        "a\x00 a \x00a a\x1cb a\u00a0b c d",
    ]
    sizes = SimilaritySettings().sets(pa.array(texts)).lengths
    assert sizes.tolist() == [len(shingle_set(text)) for text in texts]


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_sets_at_jaccard_threshold_share_enough_signatures(threshold):
    threshold = Fraction(threshold)
    rng = random.Random(2)
    sets = []
    for union_size in [*range(1, 400), *rng.sample(range(400, 20_000), 40)]:
        elements = mix64(np.arange(union_size) + (union_size << 32))
        n_differing = int(union_size * (1 - threshold))
        for n_left_only in (0, n_differing // 2):
            sets += [
                elements[: union_size - n_differing + n_left_only],
                elements[n_left_only:],
            ]
    signatures = PartEnum(threshold).signatures(
        Ragged(
            np.concatenate(sets), lengths_to_offsets([len(s) for s in sets])
        ).distinct()
    )
    signatures_by_set = defaultdict(set)
    for set_index, *signature in zip(
        signatures.owners.tolist(), signatures.keys.tolist(), signatures.needed.tolist()
    ):
        signatures_by_set[set_index].add(tuple(signature))
    for left in range(0, len(sets), 2):
        match_counts = Counter(
            min_matches
            for _, min_matches in signatures_by_set[left] & signatures_by_set[left + 1]
        )
        assert any(n >= min_matches for min_matches, n in match_counts.items())


def test_disjoint_sets_share_no_signatures():
    sizes = np.tile(np.arange(1, 200), 10)
    sets = Ragged(mix64(np.arange(sizes.sum())), lengths_to_offsets(sizes)).distinct()
    keys = PartEnum(Fraction(4, 5)).signatures(sets).keys
    assert len(set(keys.tolist())) == len(keys)


def test_groups_match_brute_force_when_large_groups_are_split_into_blocks(
    spark, corpus
):
    sets = {doc_id: shingle_set(text) for doc_id, text in corpus.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in exact_similar_pairs(sets, Fraction(4, 5)):
        merged_roots = {component_ids[a], component_ids[b]}
        component_ids = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in component_ids.items()
        }

    *_, (last_id, last_text) = corpus.items()
    edge_case_rows = [(last_id, last_text), (last_id, ""), (None, last_text)]
    docs = make_documents_df(spark, [*corpus.items(), *edge_case_rows])
    groups_df = near_duplicate_groups(docs, SimilaritySettings(block_docs=8))
    expected = sorted(
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    )
    assert collect_sorted(groups_df) == [*expected, (None, len(sets[last_id]), None)]


def test_similar_pairs_match_brute_force(spark, corpus):
    pairs_df, members_df = similar_pairs(
        make_documents_df(spark, [*corpus.items()]), SimilaritySettings(0.7, 3, 16)
    )
    min_id_by_set = {
        shingle_set(text, 3): doc_id for doc_id, text in sorted(corpus.items())[::-1]
    }
    assert collect_sorted(pairs_df) == exact_similar_pairs(
        {i: shingles for shingles, i in min_id_by_set.items()}, Fraction(7, 10)
    )
    for doc_id, n_shingles, representative in collect_sorted(members_df):
        min_id = min_id_by_set[shingle_set(corpus[doc_id], 3)]
        assert representative == (min_id if n_shingles else doc_id)


def test_avoids_all_pairs_comparison_for_templates_and_large_groups(spark, monkeypatch):
    rng = random.Random(8)
    template = random_words(rng, 150)
    original = random_words(rng, 200)
    texts = [template + random_words(rng, 45) for _ in range(600)]
    texts += [[*original, str(n)] for n in range(600)]
    tile_row_counts = []
    original_forest = _SimilarityJoin._forest

    def spy_on_forest(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_forest(join, tiles)

    monkeypatch.setattr(_SimilarityJoin, "_forest", spy_on_forest)
    docs = make_documents_df(spark, [*enumerate(map(" ".join, texts))])
    actual = collect_sorted(
        near_duplicate_groups(docs, SimilaritySettings(block_docs=20)), "component_id"
    )
    assert actual == [(min(n, 600),) for n in range(1200)]
    assert sum(tile_row_counts) < 3 * 600


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted(near_duplicate_groups(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries.DUPLICATE_GROUPS_SQL, small_data)
    assert_same_rows(queries.duplicate_groups(spark, small_data), expected)
