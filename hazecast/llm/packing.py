"""Packing tokenized documents, in the order of their ids, into sequences of bounded length.

The corpus is cut into shards of consecutive documents. Within a shard, dynamic programming
chooses where each sequence ends, weighing padding against the harm of cutting a document.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from hazecast.llm.documents import uniform_hash, select_texts
from hazecast.llm.tasks import Columns, arrow_schema, iter_text_blocks
from hazecast.llm.tokens import Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_MARKERS_PER_SHARD = 16
_ENCODING_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class PackingSettings:
    """Sequences have at most `window` tokens, and each document is followed by `end_id`.

    Ending a sequence between two sentences of a document costs as much as `sentence_penalty`
    tokens of padding, and ending it within a long sentence as much as `truncation_penalty`.

    Cuts are optimal for each stretch of documents that fills `stretch_windows` sequences. A task
    takes about `shard_bytes` of text, or more if that would make over `most_shards` tasks.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    stretch_windows: int = 1024
    shard_bytes: int = 32 << 20
    most_shards: int = 50_000

    def __post_init__(self):
        if (
            min(self.window, self.stretch_windows, self.shard_bytes, self.most_shards)
            < 1
        ):
            raise ValueError(f"the sizes of {self} must be positive")


@dataclass(frozen=True)
class _Document:
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def find_optimal_splits(
    places: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """The `places` at which to cut, first and last included, for the least padding and penalty.

    Places ascend, at most `window` apart. Every sequence takes up a whole window, so a cut costs
    `window` and its penalty more than the cheapest cut within reach before it. A queue of the cuts
    in reach, ascending in cost, gives that one in constant time.
    """
    costs, previous, in_reach = [0], [0], deque([0])
    for cut in range(1, len(places)):
        while places[in_reach[0]] < places[cut] - window:
            in_reach.popleft()
        previous.append(in_reach[0])
        costs.append(cost := costs[in_reach[0]] + window + penalties[cut])
        while in_reach and costs[in_reach[-1]] >= cost:
            in_reach.pop()
        in_reach.append(cut)
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return [places[cut] for cut in reversed(chosen)]


def _candidate_splits(
    borders: np.ndarray, sentence_ends: np.ndarray, packing: PackingSettings
) -> tuple[list[int], list[int]]:
    """The places where a sequence may end, with their penalties."""
    gentle = np.sort(np.concatenate([borders, sentence_ends]))
    gaps = np.diff(gentle)
    step = max(packing.window // 256, 1)
    n_inner = (
        (gaps - 1) // step * (gaps > min(packing.window, packing.truncation_penalty))
    )
    inner = np.repeat(gentle[:-1], n_inner) + step * concat_ranges(
        np.ones_like(n_inner), n_inner
    )
    kinds = borders, sentence_ends, inner
    penalties = 0, packing.sentence_penalty, packing.truncation_penalty
    places, first = np.unique(np.concatenate(kinds), return_index=True)
    return (
        places.tolist(),
        np.repeat(penalties, [len(kind) for kind in kinds])[first].tolist(),
    )


def _pack_chunk(
    docs: Sequence[_Document], first_sequence: int, packing: PackingSettings
) -> Columns:
    ids = Ragged(
        np.concatenate([doc.ids for doc in docs]),
        lengths_to_offsets([len(d.ids) for d in docs]),
    )
    ends = np.concatenate(
        [doc.sentence_ends + first for doc, first in zip(docs, ids.offsets)]
    )
    cuts = np.array(
        find_optimal_splits(
            *_candidate_splits(ids.offsets, ends, packing), packing.window
        )
    )
    borders = np.sort(np.concatenate([ids.offsets, cuts]))
    pieces = Ragged(
        ids.values.astype("<u4", copy=False), borders[run_start_mask(borders)]
    )
    starts = pieces.offsets[:-1]
    doc = ids.owner_at(starts)
    sequence = Ragged(ids.values, cuts).owner_at(starts)
    return {
        "doc_id": pa.array([each.doc_id for each in docs], pa.int64()).take(doc),
        "start": starts - ids.offsets[doc],
        "length": pieces.lengths,
        "doc_tokens": ids.lengths[doc],
        "sequence_id": first_sequence + sequence,
        "offset": starts - cuts[sequence],
        "ids": pieces.to_binary(),
    }


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, packing: PackingSettings
) -> Iterator[list[_Document]]:
    stretch, n_tokens = [], 0
    for block in iter_text_blocks(batches, _ENCODING_BLOCK_BYTES):
        for doc_id, ids, ends in zip(
            block["doc_id"].to_pylist(), *encoder.encode(block["text"])
        ):
            stretch.append(
                _Document(doc_id, np.append(ids, np.uint32(packing.end_id)), ends)
            )
            n_tokens += len(ids) + 1
            if n_tokens >= packing.stretch_windows * packing.window:
                yield stretch
                stretch, n_tokens = [], 0
    if stretch:
        yield stretch


def _partition_into_shards(texts: DataFrame, packing: PackingSettings) -> DataFrame:
    """The texts in sorted partitions of consecutive ids, numbered in `shard`.

    Documents are marked by a hash of their id, the likelier the longer they are, and a shard ends
    after every few marks. Unlike a range partitioning, this evens out bytes rather than rows, and
    gives the same shards in every run.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rank = (uniform_hash("doc_id") / size).alias("rank")
    marks = texts.where("doc_id IS NOT NULL").select("doc_id", rank)
    marks = marks.where(F.col("rank") < _MARKERS_PER_SHARD / packing.shard_bytes)
    marks = (
        marks.orderBy("rank").limit(_MARKERS_PER_SHARD * packing.most_shards).toArrow()
    )
    firsts = np.sort(marks["doc_id"].to_numpy())[_MARKERS_PER_SHARD::_MARKERS_PER_SHARD]
    splits = [-np.inf, *sorted(set(map(float, firsts))), 2.0**64, np.inf]
    placed = texts.withColumn("place", F.expr("nvl(double(doc_id), -1e19)"))
    shards = Bucketizer(splits=splits, inputCol="place", outputCol="shard").transform(
        placed
    )
    shards = shards.selectExpr("int(shard) AS shard", "doc_id", "text")
    return shards.repartitionById(len(splits) - 2, "shard").sortWithinPartitions(
        "doc_id", "text"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, packing: PackingSettings = PackingSettings()
) -> DataFrame:
    """The pieces into which the sequences cut the documents. Each id lies in exactly one.

    A piece has `doc_id`, its `start` and `length` among that document's `doc_tokens` ids, its
    `sequence_id`, its `offset` there, and the `ids` as little-endian uint32. Sequence ids ascend
    with the documents' ids, with a gap after each shard. `tokenizer` is from `read_tokenizer`.

    A null or empty text is just the end id, and a long one fills as many sequences as it needs.
    Every row is packed: rows that share an id in the order of their texts, and rows without an id
    first of all. An empty table gives no rows. The texts are shuffled once.
    """
    schema = arrow_schema(_PIECES_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, own in groupby(batches, lambda batch: batch["shard"][0].as_py()):
            sequence_id = shard << 32
            for stretch in _iter_document_chunks(own, Encoder(tokenizer), packing):
                pieces = _pack_chunk(stretch, sequence_id, packing)
                sequence_id = pieces["sequence_id"][-1] + 1
                yield pa.record_batch(pieces, schema=schema)

    return _partition_into_shards(select_texts(docs), packing).mapInArrow(
        pack, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Per sequence its `sequence_id`, `n_tokens`, `doc_ids` and the padded `ids` as uint32 bytes.

    A sequence is padded to `window`, unless its length is a power of two.
    """
    ordered = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, string(ids) AS ids)))"
    )
    n_tokens = F.sum("length").alias("n")
    sequences = pieces.groupBy("sequence_id").agg(n_tokens, ordered.alias("parts"))
    padded = F.expr(f"int(4 * if(bit_count(n) = 1, n, {window}))")
    joined = F.array_join(F.col("parts.ids"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        F.col("n").alias("n_tokens"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.rpad(joined, padded, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
