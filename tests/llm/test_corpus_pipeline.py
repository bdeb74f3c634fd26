import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hazecast.llm import staging
from hazecast.llm.queries import TOKENIZER_FILE, read_table
from hazecast.llm.staging import Workspace
from hazecast.llm.tokens import read_tokenizer
from tests.llm.support import random_words, with_clashing_columns
from tests.support import make_arrow_table, simulate_executor_loss, collect_sorted


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with a case for each stage; return its path and the texts expected at packing."""
    rng = random.Random(7)
    vocabulary = random_words(rng, 400)

    def make_text(n_words=80):
        return " ".join(rng.choices(vocabulary, k=n_words))

    original = make_text(200)
    passage = make_text(55)
    question = make_text(12)
    expected_texts = {n: make_text() for n in range(200)}
    expected_texts |= {
        300: original,
        310: f"{make_text()} <{passage}> {make_text()}",
        330: None,
        331: "",
    }
    # The toxic term is made up for this test.
    toxic_texts = {n: f"{make_text()} grimbler {make_text()}" for n in range(200, 240)}
    dropped_texts = toxic_texts | {
        301: original,
        302: f"{original} more",
        320: f"{make_text()} {question}",
    }
    prefix, suffix = make_text(), make_text()
    texts = expected_texts | dropped_texts | {311: f"{prefix} [{passage}] {suffix}"}
    expected_texts[311] = f"{prefix} [] {suffix}"

    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_arrow_table(
            "doc_id long, text string, lang string, source string, n_chars long",
            [
                (n, text, None, "made up", text and len(text) or 0)
                for n, text in texts.items()
            ],
        ),
        "labels": make_arrow_table(
            "doc_id long, toxic int", [(n, int(n in toxic_texts)) for n in range(230)]
        ),
        "benchmark": make_arrow_table("item_id long, text string", [(1, question)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir), expected_texts


def test_each_filter_drops_expected_documents_and_preserves_schema(spark, planted):
    data_dir, expected_texts = planted
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    docs = docs.union(docs.where("doc_id = 0"))
    dropped_ids_by_stage = []
    with Workspace(spark, "stages") as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            filtered_df = workspace.store(stage(spark, docs, data_dir)).rows
            assert filtered_df.dtypes == docs.dtypes
            dropped_rows = collect_sorted(
                docs.join(filtered_df, "doc_id", "anti"), "doc_id"
            )
            dropped_ids_by_stage.append([doc_id for (doc_id,) in dropped_rows])
            docs = filtered_df
        expected = sorted(
            (n, text, len(text or "")) for n, text in expected_texts.items()
        )
        assert collect_sorted(docs, "doc_id", "text", "n_chars") == expected
        staged_file = Path(docs.inputFiles()[0].removeprefix("file:"))
    assert dropped_ids_by_stage == [list(range(200, 240)), [301, 302], [], [320]]
    assert not staged_file.exists()


def test_pipeline_without_broadcasts_recovers_from_executor_loss_before_each_write(
    spark, planted, monkeypatch
):
    original_write = staging._write

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_write(*args)

    monkeypatch.setattr(staging, "_write", write_after_executor_loss)
    monkeypatch.setattr(staging, "BROADCAST_RECORDS", -1)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir, expected_texts = planted
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    encodings = (
        tokenizer.encode(expected_texts[n] or "", add_special_tokens=False)
        for n in sorted(expected_texts)
    )
    chunks = collect_sorted(
        corpus_pipeline.run(spark, data_dir), "sequence_id", "offset", "ids"
    )
    token_ids = np.frombuffer(b"".join(ids for *_, ids in chunks), "<u4")
    assert token_ids.tolist() == [
        token for encoding in encodings for token in (*encoding.ids, 2)
    ]


def test_every_stage_handles_empty_input(spark, planted):
    data_dir, _ = planted
    empty_df = read_table(spark, data_dir, "documents").where("doc_id < 0")
    assert [
        stage(spark, empty_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
