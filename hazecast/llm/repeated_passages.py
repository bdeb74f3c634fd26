"""Exact substring deduplication that keeps only the first occurrence (after Lee et al., 2022).

A *window* is `length` consecutive bytes of one document. Its *anchor* (minimizer) is the minimum
hash of its substrings of half that length, so identical windows share an anchor, and adjacent
windows usually do too.

1. Skip windows with a unique anchor, since they cannot be duplicates. Group the passages around
   the remaining windows into shards, colocating similar passages.
2. Build a suffix array and an LCP array per shard to find duplicates within the shard.
3. Partition the remaining suffix array entries by anchor and merge them by binary search to find
   duplicates across shards.

Hashes are only used to select candidates. Every removal is verified by a byte comparison.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    sliding_uint64,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    find_runs,
    mix64,
)
from hazecast.llm.documents import deduplicate_by_key
from hazecast.llm.repeated_keys import find_repeated_keys
from hazecast.llm.staging import StagedTable, Workspace, keep
from hazecast.llm.suffix_arrays import MAX_BYTES, lcp_array, merge_repeats, suffix_array
from hazecast.llm.tasks import Columns, map_blocks, map_groups

_CHUNK_BITS = 16
_PASSAGE_WINDOWS = 4096
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]
# A document's windows from `start` to `end`. Those that survive a shard also fill the other columns.
_WINDOWS_SCHEMA = "doc_id long, start long, end long"
_PIECES_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor long, shard struct<doc_id long, start long>, text binary, ranks binary"


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in `data` where the anchor substring changes, and its hashes."""
    ngram_size = max(length // 2, 1)
    chunk_size = 1 << _CHUNK_BITS
    position_bits = (chunk_size + length).bit_length()
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - length + 1, chunk_size):
        chunk = data[chunk_start : chunk_start + chunk_size + length - 1]
        base_hashes = mix64(sliding_uint64(chunk) << max(64 - 8 * ngram_size, 0))
        hashes = base_hashes[: len(chunk) - ngram_size + 1].copy()
        for offset in range(8, ngram_size, 8):
            hashes *= HASH_MULTIPLIER
            hashes += base_hashes[min(offset, ngram_size - 8) :][: len(hashes)]
        minima = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, length - ngram_size + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts, _ = find_runs(minima)
        results.append(
            (chunk_start + starts, mix64(hashes[minima[starts] % (1 << position_bits)]))
        )
    starts, anchors = zip(*results)
    return np.concatenate(starts), np.concatenate(anchors)


def _anchored_windows(block: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Return anchor, `doc_id`, `start` and `end` arrays covering the windows of long enough texts."""
    texts = Ragged.of_bytes(block["text"])
    anchor_starts, anchors = _find_anchors(texts.values, length)
    starts = np.sort(np.concatenate([anchor_starts, texts.offsets[:-1]]))
    starts = starts[find_runs(starts)[0]]
    doc_indices = texts.owner_at(starts)
    anchors = anchors[np.searchsorted(anchor_starts, starts, "right") - 1]
    # Periodic text emits the same anchor many times. Two entries are enough to detect the repeat.
    keep_mask = positions_in_runs(anchors, doc_indices) < 2
    starts, anchors, doc_indices = (
        starts[keep_mask],
        anchors[keep_mask],
        doc_indices[keep_mask],
    )
    next_starts = np.append(starts[1:], len(texts.values))
    ends = np.minimum(next_starts, texts.offsets[doc_indices + 1] - length + 1)
    doc_starts = texts.offsets[doc_indices]
    columns = (
        anchors,
        block["doc_id"].to_numpy()[doc_indices],
        starts - doc_starts,
        ends - doc_starts,
    )
    return [column[starts < ends] for column in columns]


def _to_document_windows(
    batch: pa.RecordBatch, texts: Ragged, starts: np.ndarray, counts: np.ndarray
) -> Columns:
    """Convert runs of windows in `texts`, the bytes of `batch`, to document-relative ranges."""
    row_indices = texts.owner_at(starts)
    starts = (
        batch["start"].to_numpy()[row_indices] + starts - texts.offsets[row_indices]
    )
    return {
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "start": starts,
        "end": starts + counts,
    }


def _search_shard(passages: pa.RecordBatch, length: int) -> Columns:
    """Return a shard's duplicate windows, plus the rest as per-anchor pieces with suffix ranks."""
    passages = passages.sort_by(_CORPUS_ORDER)
    texts = Ragged.of_bytes(passages["text"])
    order = suffix_array(texts.values)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.cumsum(lcp_array(texts.values, order, length) < length)

    windows = concat_ranges(texts.offsets[:-1], texts.lengths - length + 1)
    first_occurrence = np.full(len(order) + 1, len(order))
    np.minimum.at(first_occurrence, rank[windows], windows)
    is_duplicate = first_occurrence[rank[windows]] < windows

    anchor_starts, anchors = _find_anchors(texts.values, length)
    anchors = np.repeat(
        anchors.view(np.int64), np.diff(anchor_starts, append=len(order))
    )[windows]
    run_starts, counts = find_runs(
        texts.owner_at(windows), is_duplicate, anchors * ~is_duplicate
    )
    starts = windows[run_starts]
    keep_mask = ~is_duplicate[run_starts]

    def extract_pieces(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        lengths = lengths * keep_mask
        return Ragged(
            values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).to_binary()

    return _to_document_windows(passages, texts, starts, counts) | {
        "anchor": pa.array(anchors[run_starts], mask=~keep_mask),
        "shard": pa.repeat(
            passages.select(["doc_id", "start"]).to_struct_array()[0], len(starts)
        ),
        "text": extract_pieces(texts.values, counts + length - 1),
        "ranks": extract_pieces(rank, counts),
    }


def _merge_shards(pieces: pa.RecordBatch, length: int) -> Columns:
    """Return the windows in `pieces` that have an earlier occurrence in another shard."""
    pieces = pieces.sort_by(_CORPUS_ORDER)
    texts = Ragged.of_bytes(pieces["text"])
    counts = texts.lengths - length + 1
    list_keys = np.stack(
        [column.to_numpy() for column in (pieces["anchor"], *pieces["shard"].flatten())]
    )
    list_ids = np.repeat(np.unique(list_keys, axis=1, return_inverse=True)[1], counts)
    order = np.argsort(
        list_ids << 32 | Ragged.of_bytes(pieces["ranks"]).values.view(np.int32)
    )
    windows = concat_ranges(texts.offsets[:-1], counts)
    anchors = np.repeat(list_keys[0], counts)
    duplicates = merge_repeats(
        texts.values, length, windows[order], anchors[order], list_ids[order]
    )
    duplicates.sort()
    run_starts, counts = find_runs(
        texts.owner_at(duplicates), duplicates - np.arange(len(duplicates))
    )
    return _to_document_windows(pieces, texts, duplicates[run_starts], counts)


def _merge_intervals(intervals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals into a sorted `spans` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("opens", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    spans = numbered.groupBy("doc_id", "span").agg(
        F.struct(
            F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
        ).alias("joined")
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("joined")).alias("spans")
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return passages whose windows have repeated anchors, with similar passages colocated."""
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    extract_anchors = partial(_anchored_windows, length=length)
    candidates = find_repeated_keys(
        texts, extract_anchors, ["doc_id", "start", "end"], 4 * n_bytes // length
    )
    candidates = workspace.store(
        _merge_intervals(candidates, F.min("key").alias("key")), "sum(size(spans))"
    )
    spans = texts.join(candidates.lookup, "doc_id").select(
        "doc_id", "text", F.inline("spans")
    )
    split_expr = (
        f"posexplode(sequence(start, end - 1, {_PASSAGE_WINDOWS})) AS (part, first)"
    )
    passages = spans.selectExpr("*", split_expr).selectExpr(
        "doc_id",
        "first AS start",
        "xxhash64(key, part) AS likeness",
        f"substring(text, first + 1, least(end - first, {_PASSAGE_WINDOWS}) + {length - 1}) text",
    )
    rebalanced = passages.hint("rebalance", "likeness")
    return rebalanced.sortWithinPartitions("likeness", "doc_id", "start")


def _assign_merge_groups(
    pieces: StagedTable, merge_windows: int, workspace: Workspace
) -> DataFrame:
    """Bucket pieces into groups of about `merge_windows` windows, colocating identical windows.

    Boilerplate phrases cause skew, because all the windows around them share one anchor. Pieces
    with such a hot anchor are split into single windows, each keyed by a hash of its full text.
    """
    remaining = pieces.rows.where("anchor IS NOT NULL")
    sizes = remaining.groupBy("anchor").agg(
        F.expr(f"sum(end - start) > {merge_windows} AS crowded")
    )
    flagged = remaining.join(
        workspace.store(sizes.where("crowded")).lookup, "anchor", "left"
    )
    exploded = flagged.selectExpr(
        "*",
        "int(if(crowded, 1, end - start)) AS n",
        "explode(sequence(0, int(if(crowded, end - start - 1, 0)))) AS skipped",
    ).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "shard",
        "substring(text, skipped + 1, length(text) - int(end - start) + n) AS text",
        "substring(ranks, 4 * skipped + 1, 4 * n) AS ranks",
        "if(crowded, NULL, anchor) AS anchor",
    )
    anchored = exploded.withColumn("anchor", F.coalesce("anchor", F.xxhash64("text")))
    n_groups = max(pieces.size // merge_windows, 1)
    return anchored.withColumn("group", F.pmod("anchor", F.lit(n_groups)))


def find_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 1 << 19,
    merge_windows: int = 100_000,
) -> StagedTable:
    """Return `doc_id` and `spans` for each document with repeated text. Ids must be unique.

    Spans are the maximal ranges `start <= byte < end` of the UTF-8 text covered by windows that
    also occur earlier: in a document with a lower id, or at a lower offset in the same document,
    overlaps included. `shard_bytes` and `merge_windows` control task size and never affect results.
    """
    if length < 1 or not 0 < shard_bytes <= MAX_BYTES - _PASSAGE_WINDOWS - length:
        raise ValueError(
            f"sizes must be positive, and a shard must stay under {MAX_BYTES} bytes"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(string(text)) AS text")
    texts = texts.where(f"doc_id IS NOT NULL AND length(text) >= {length}")
    with Workspace(docs.sparkSession, "repeated-passages") as workspace:
        passages = _find_candidate_passages(texts, length, workspace)
        shard_results = map_blocks(
            passages, partial(_search_shard, length=length), _PIECES_SCHEMA, shard_bytes
        )
        pieces = workspace.store(
            shard_results, "sum(if(anchor IS NULL, 0, end - start))"
        )
        within_shard = pieces.rows.where("anchor IS NULL").select(
            "doc_id", "start", "end"
        )
        merge = partial(_merge_shards, length=length)
        cross_shard = map_groups(
            _assign_merge_groups(pieces, merge_windows, workspace),
            ["group"],
            merge,
            _WINDOWS_SCHEMA,
        )
        byte_ranges = within_shard.union(cross_shard).withColumn(
            "end", F.col("end") + (length - 1)
        )
        return keep(_merge_intervals(byte_ranges), "repeated-spans", "sum(size(spans))")


def _apply_to_text_bytes(func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to `data` and `spans`, using a lambda variable so the bytes are copied once."""
    return F.transform(F.array("data"), lambda data: func(data, F.col("spans")))[0]


def _trim_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink spans to UTF-8 character boundaries, dropping any that become empty."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = F.array(*(position + direction * offset for offset in range(4)))
        continuation_range = (F.lit(b"\x80"), F.lit(b"\xbf"))
        boundaries = F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(*continuation_range),
        )
        return F.coalesce(F.get(boundaries, 0), position)

    def trim_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span.start, 1).alias("start"),
            find_boundary(span.end, -1).alias("end"),
        )

    return F.filter(F.transform(spans, trim_span), lambda span: span.start < span.end)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of `data` that fall outside `spans`."""
    starts = F.array_prepend(spans.getField("end"), 0)
    ends = F.array_append(spans.getField("start"), F.length(data))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    return F.array_join(parts, "").cast("binary")


def _with_spans(docs: DataFrame, length: int, **sizes: int) -> DataFrame:
    """Return each document as a `row` struct, with its text bytes (`data`) and repeated `spans`."""
    docs = deduplicate_by_key(docs)
    repeated_spans = find_repeated_spans(docs, length, **sizes)
    rows = docs.selectExpr(
        "doc_id", "struct(*) AS row", "binary(nvl(string(text), '')) AS data"
    )
    joined = rows.join(repeated_spans.lookup, "doc_id", "left")
    return joined.withColumn("spans", F.expr("nvl(spans, array())"))


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, **sizes: int
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, repeated `spans` and remaining bytes (`kept`).

    Spans come from `find_repeated_spans`. Texts are never truncated, and null text is treated as
    empty. Rows are deduplicated by id, keeping the greatest text. Rows with a null id keep all
    their bytes and never count as an earlier occurrence. Empty input returns no rows.
    """
    return _with_spans(docs, length, **sizes).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        _apply_to_text_bytes(_remove_spans).alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, length_column: str | None = None, **sizes: int
) -> DataFrame:
    """Remove repeated spans from `text`, preserving all columns of `docs`.

    Partially covered characters are kept, so texts remain valid UTF-8. If `length_column` exists
    in `docs`, it is set to the character count of each shortened text. Fully duplicated documents
    are dropped; those that were already null or empty are unchanged. Other edge cases are handled
    as in `remove_repeated_bytes`.
    """
    data = F.col("data")
    spans = F.col("spans")
    row = F.col("row")
    first_span = F.get(spans, 0)
    annotated = _with_spans(docs, length, **sizes)
    annotated = annotated.where(
        ~(first_span.end - first_span.start).eqNullSafe(F.length(data))
    )
    annotated = annotated.withColumn(
        "spans", _apply_to_text_bytes(_trim_to_char_boundaries)
    )
    remaining_text = F.when(
        F.size(spans) > 0, _apply_to_text_bytes(_remove_spans).cast("string")
    )
    annotated = annotated.withColumn("left", remaining_text)
    updated_row = row.withField("text", F.coalesce("left", row["text"]))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, F.coalesce(F.length("left"), row[length_column])
        )
    return annotated.select(updated_row.alias("row")).select("row.*")
