"""Helpers for selecting, deduplicating and sampling the documents of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.operators.rows import broadcast_if_small, latest_rows


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long and `text`, replacing invalid UTF-8 bytes with U+FFFD."""
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_col` for each `key`, and all rows with a null key.

    Only the keys are shuffled unless there are duplicates.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    n_duplicate_keys = (duplicate_keys := counts.where("n > 1").select(key)).count()
    if not n_duplicate_keys:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    duplicates = df.join(duplicate_keys, key, "semi").select(
        key, order_col, F.struct("*").alias("row")
    )
    deduplicated = latest_rows(duplicates, [key], [order_col]).select("row.*")
    return deduplicated.unionByName(df.join(duplicate_keys, key, "anti"))


def uniform_hash(key: str) -> Column:
    """Hash `key` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 53)) / (1 << 53)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`.

    Rows are prefiltered so that no task receives much more than `max_rows` of them.
    """
    fraction = (max_rows + 6 * max_rows**0.5 + 20) / max(df.count(), 1)
    return (
        df.where(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), key)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents, sampled by id hash.

    `labels` must have `doc_id` and `label` columns. Labels other than 0 and 1 are ignored. If a
    document has multiple labels, the highest is used.
    """
    doc_labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = select_texts(docs)
    sampled_labels = sample_by_hash(
        doc_labels.join(texts, "doc_id", "semi"), "doc_id", max_rows
    )
    examples = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    return latest_rows(examples, ["doc_id"], ["text"])
