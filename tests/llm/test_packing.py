import random
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import queries
from hazecast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from hazecast.llm.tokens import Encoder, read_tokenizer
from tests.llm.support import make_documents_df, random_words
from tests.support import collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's 42.\nΟΔΟΣ İstanbul e\u0301 \u0301x \u00a0 a\u2003b\x1c\x00 木😀 end",
    "\u00a0",
    "He'd, It'S. J\u030cab, Ab.. x?! <|endoftext|>. A. . Ze\u0301: <Ab; 3a,",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_and_finds_sentence_boundaries(name):
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    for texts in (EDGE_CASE_TEXTS[:3], EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))[0]] == expected
    _, sentence_ends = encoder.encode(pa.array(["é", "One two. Three! four"]))
    assert [offsets.tolist() for offsets in sentence_ends] == [[], [3, 5]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 14)), min_size=1, max_size=9)
)
def test_optimal_splits_match_brute_force_minimum_cost(gaps_and_penalties):
    positions = [0, *np.cumsum([gap for gap, _ in gaps_and_penalties]).tolist()]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in gaps_and_penalties)])
    )

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = (
        inner_splits
        for n in range(len(gaps_and_penalties))
        for inner_splits in combinations(positions[1:-1], n)
    )
    min_cost = min(
        compute_cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
    )
    assert (
        compute_cost(find_optimal_splits(positions, [*penalties.values()], 10))
        == min_cost
    )


def test_prefers_small_padding_over_mid_sentence_split(spark, definition, ids_of):
    docs = make_documents_df(spark, [(1, "a b c d e"), (2, "f g h. i j k l m n.")])
    chunks_df = pack_documents(docs, definition, PackingSettings(window=10))
    layout = collect_sorted(
        chunks_df, "sequence_id", "offset", "doc_id", "start", "length"
    )
    assert layout == [(0, 0, 1, 0, 6), (0, 6, 2, 0, 4), (1, 0, 2, 4, 8)]
    first, second = collect_sorted(assemble_sequences(chunks_df, window=12, pad_id=7))
    assert first[1:3] == (10, [1, 2])
    padded_ids = [*ids_of("a b c d e"), *ids_of("f g h.")[:-1], 7, 7]
    assert np.frombuffer(first[3], "<u4").tolist() == padded_ids
    assert np.frombuffer(second[3], "<u4").tolist() == ids_of("i j k l m n.")


def test_packing_preserves_all_tokens_in_order_across_shards(spark, definition, ids_of):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 20_000))]
    texts += [". ".join(random_words(rng, rng.randint(1, 90))) for _ in range(300)]
    rows = [(None, "no id"), (-7, "same"), (-7, "same"), (-7, "tie"), *enumerate(texts)]
    rows.append((2**63 - 1, "z"))
    docs = make_documents_df(spark, rows[::-1])
    packing_settings = PackingSettings(256, stretch_windows=20, shard_bytes=20_000)
    columns = "sequence_id", "offset", "length", "ids"
    chunks = collect_sorted(
        pack_documents(docs, definition, packing_settings), *columns
    )

    token_ids = np.frombuffer(b"".join(ids for *_, ids in chunks), "<u4")
    assert token_ids.tolist() == [token for _, text in rows for token in ids_of(text)]
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk[0]):
        _, offsets, lengths, _ = zip(*sequence_chunks)
        assert [*offsets, sum(lengths)] == [0, *np.cumsum(lengths)] and sum(
            lengths
        ) <= 256
    assert len({sequence_id >> 32 for sequence_id, *_ in chunks}) > 2
    assert (
        collect_sorted(
            pack_documents(docs.repartition(7), definition, packing_settings), *columns
        )
        == chunks
    )


def test_empty_input_returns_no_chunks(spark, definition):
    assert (
        collect_sorted(pack_documents(make_documents_df(spark, []), definition)) == []
    )


def test_query_packs_every_token_once_with_little_padding(spark, small_data, ids_of):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    remaining_tokens = {
        doc_id: ids_of(text) for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    chunks = collect_sorted(queries.packed_pieces(spark, small_data))
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert start + len(remaining_tokens[doc_id]) == doc_tokens
        assert checksum == zlib.crc32(
            np.array(remaining_tokens[doc_id][:length], "<u4")
        )
        del remaining_tokens[doc_id][:length]
    assert not any(remaining_tokens.values())
    assert sum(chunk[2] for chunk in chunks) > 0.97 * 4096 * len(
        {chunk[5] for chunk in chunks}
    )
