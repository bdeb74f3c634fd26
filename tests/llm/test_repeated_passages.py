import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.repeated_passages import (
    remove_repeated_bytes,
    remove_repeated_passages,
)
from hazecast.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.support import make_documents_df, apply_random_edits, random_words
from tests.support import collect_sorted


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats, limit):
    data = bytes(pattern) * n_repeats
    suffix_starts = suffix_array(np.frombuffer(data, np.uint8))
    suffixes = [data[start:] for start in suffix_starts]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit) for pair in adjacent_pairs
    ]
    assert (
        lcp_array(np.frombuffer(data, np.uint8), suffix_starts, limit).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("length", [100, 13])
def test_removed_spans_match_brute_force_across_many_small_shards(spark, length):
    rng = random.Random(3)

    def make_text(n_words):
        return " ".join(random_words(rng, n_words))

    original = random_words(rng, 200)
    phrase = make_text(12)
    passage = make_text(40)
    texts = [
        None,
        "",
        "z" * (length - 1),
        "y" * length,
        "y" * length,
        "x" * (length + 1),
    ]
    texts += [
        "\x00" * 500,
        "ab" * 6000,
        make_text(25_000) + passage + make_text(50) + passage,
    ]
    texts += [" ".join(apply_random_edits(rng, original, 6)) for _ in range(20)]
    texts += [make_text(20) + phrase + make_text(20) for _ in range(80)]
    texts += [
        make_text(5) + passage[rng.randrange(60) :] + make_text(5) for _ in range(60)
    ]
    texts = dict(zip(rng.sample(range(-900, 900), len(texts)), texts))

    docs = make_documents_df(spark, [*texts.items()])
    deduplicated_df = remove_repeated_bytes(
        docs, length, shard_bytes=3000, merge_windows=500
    )
    assert collect_sorted(deduplicated_df) == brute_force(texts, length)


def test_removal_preserves_utf8_boundaries_other_columns_and_edge_case_rows(spark):
    passage = "0123456789"
    rows = [
        (1, f"é{passage}è"),
        (2, f"©{passage}é"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    docs = make_documents_df(spark, [*rows, rows[0], (1, "a")]).selectExpr(
        "*", "bigint(-1) AS n_chars"
    )
    deduplicated_df = remove_repeated_passages(docs, 10, "n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text", "n_chars", "spans") == [
        (1, f"é{passage}è", -1, "extra"),
        (2, "©é", 2, "extra"),
        (4, None, -1, "extra"),
        (5, "", -1, "extra"),
        (None, passage, -1, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_bytes(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    assert collect_sorted(queries.repeated_byte_report(spark, small_data)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(texts, 100)
    ]
