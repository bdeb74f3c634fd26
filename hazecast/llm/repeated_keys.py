"""Find duplicate hash keys at scale.

Deduplication generates a key for every few words, and most keys are unique. With one row per key,
the shuffle would be several times the size of the corpus. Instead, keys are shuffled in compressed
packs at five to eight bytes per key, and only the repeated keys are expanded into rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import concat_ranges, find_runs
from hazecast.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    arrow_schema,
    map_groups,
    iter_text_blocks,
)

_PACKS_SCHEMA = "route long, n_entries int, entries binary"
# Key bits kept beyond those needed to enumerate the entries, for a 1 in 4,096 collision rate.
_SPARE_BITS = 12


def _pack(entries: np.ndarray) -> bytes:
    """Compress int64 columns. XOR delta encoding makes bits shared by adjacent entries nearly free."""
    deltas = entries.copy(order="C")
    deltas[:, 1:] ^= entries[:, :-1]
    byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack(packs: pa.RecordBatch, n_columns: int) -> np.ndarray:
    chunks = []
    for n_entries, pack in zip(
        packs["n_entries"].to_pylist(), packs["entries"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(pack, 8 * n_columns * n_entries, "zstd"), np.uint8
        )
        deltas = (
            byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(n_columns, -1)
        )
        chunks.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.concatenate(chunks, axis=1)


def _partition_entries(entries: np.ndarray, shift: int) -> Columns:
    """Partition entries into packs by key prefix, ignoring the lowest `shift` bits.

    To avoid skew, a locally hot key sends only two entries to its bucket, which is enough to detect
    the duplicate. The rest share a separate overflow route. Which entries overflow depends on input
    order, so a retried task must receive its entries in the same order.
    """
    order = np.argsort(entries[0], kind="stable")
    starts, lengths = find_runs(entries[0, order])
    is_hot_key = lengths >= 4
    routes = entries[0] >> shift
    routes[order[concat_ranges(starts[is_hot_key] + 2, lengths[is_hot_key] - 2)]] = (
        entries.sum() | -(1 << 62)
    )
    order = np.argsort(routes, kind="stable")
    starts, lengths = find_runs(routes[order])
    packs = [
        _pack(entries[:, order[start : start + n]]) for start, n in zip(starts, lengths)
    ]
    return {"route": routes[order[starts]], "n_entries": lengths, "entries": packs}


def _repartition_packs(packs: pa.RecordBatch, n_columns: int, shift: int) -> Columns:
    return _partition_entries(_unpack(packs.sort_by("entries"), n_columns), shift)


def _filter_repeated_entries(packs: pa.RecordBatch, names: Sequence[str]) -> Columns:
    entries = _unpack(packs, len(names))
    order = np.argsort(entries[0])
    _, lengths = find_runs(entries[0, order])
    return dict(zip(names, entries[:, order[np.repeat(lengths > 1, lengths)]]))


def find_repeated_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    payload_cols: Sequence[str],
    n_expected: int,
    bucket_bits: int = 20,
    fan_out_bits: int = 12,
) -> DataFrame:
    """Return `key` and the `payload_cols` for every entry whose key occurs more than once.

    `doc_id` must be unique in `texts`. Given a block of texts, `extract_entries` returns an array
    of uniform 64-bit keys, followed by one int64 array per payload column. The returned keys are
    truncated, so a few distinct keys may collide.

    Each bucket holds about `2 ** bucket_bits` of the `n_expected` entries. With more than
    `2 ** fan_out_bits` buckets, entries are routed in multiple shuffle stages to avoid small packs.
    """
    names = ["key", *payload_cols]
    count_bits = max(n_expected.bit_length(), bucket_bits + 3)
    key_bits = min(count_bits + _SPARE_BITS, 62)
    route_bits = count_bits - bucket_bits
    stage_bits = [*range(fan_out_bits, route_bits, fan_out_bits), route_bits]
    schema = arrow_schema(_PACKS_SCHEMA)

    def iter_entry_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            keys, *payloads = extract_entries(block)
            buffer.append(
                np.stack([(keys >> (64 - key_bits)).view(np.int64), *payloads])
            )
            if sum(part.shape[1] for part in buffer) >> bucket_bits:
                yield np.concatenate(buffer, axis=1)
                buffer = []
        if buffer:
            yield np.concatenate(buffer, axis=1)

    def build_initial_packs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in iter_entry_chunks(batches):
            yield pa.record_batch(
                _partition_entries(entries, key_bits - stage_bits[0]), schema=schema
            )

    packs = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_initial_packs, _PACKS_SCHEMA
    )
    for prev_bits, next_bits in pairwise(stage_bits):
        salt = F.pmod(F.xxhash64("entries"), F.lit(1 << (route_bits - prev_bits)))
        repartition = partial(
            _repartition_packs, n_columns=len(names), shift=key_bits - next_bits
        )
        packs = map_groups(
            packs.withColumn("share", salt),
            ["route", "share"],
            repartition,
            _PACKS_SCHEMA,
        )
    output_schema = ", ".join(f"`{name}` long" for name in names)
    return map_groups(
        packs, ["route"], partial(_filter_repeated_entries, names=names), output_schema
    )
