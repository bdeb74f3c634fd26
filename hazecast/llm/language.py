"""Language identification: predict the language whose context tree gives the shortest code length.

The trees retain every context in the corpus, so they are stored as a table that grows with it. An
n-gram's *cost* (the `price` column) is its code length in one language. It depends only on the
tree's *trunk* (contexts shorter than two bytes) and one *branch* (the contexts ending in the same
two bytes as the n-gram's context). Each task therefore only needs a few branches at a time.

Costs of the most frequent n-grams are precomputed and shipped with the tasks that read the texts.
Only uncached n-grams are shuffled to their branches. Code lengths are exact in both cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import Ragged, lookup_sorted, find_runs
from hazecast.llm.context_trees import (
    MAX_ORDER,
    CHUNK_BITS,
    ContextTree,
    NgramCounts,
    iter_ngrams,
    truncate_contexts,
)
from hazecast.llm.documents import select_texts
from hazecast.llm.staging import StagedTable, Workspace, keep
from hazecast.llm.tasks import (
    Columns,
    arrow_schema,
    map_blocks,
    map_groups,
    iter_text_blocks,
)

UNDETERMINED = "und"
# Every task that computes n-gram costs receives all trunks, each with up to 65,536 counts.
MOST_LANGUAGES = 512

_BRANCH_CONTEXT_BYTES = 2
_COUNT_BLOCK_BYTES = 1 << 26
# Each row holds either the total `bits` of a text's cached n-grams, or one uncached `gram` from it.
_COSTS_SCHEMA = "row long, doc_id long, bits array<double>, gram long, n long"


def _to_ngram_counts(rows: pa.Table | pa.RecordBatch) -> NgramCounts:
    return rows["gram"].to_numpy(), rows["n"].to_numpy()


def _compute_branch_costs(
    rows: pa.RecordBatch, trunks: dict[str, NgramCounts], order: int
) -> Columns:
    """Compute costs for query rows (null `n`) from training rows. All rows share one language."""
    queries = rows.filter(rows["n"].is_null())
    training = rows.filter(rows["n"].is_valid())
    trunk = trunks[rows["lang"][0].as_py()]
    branches = _to_ngram_counts(training)
    levels = [
        truncate_contexts(trunk if n < _BRANCH_CONTEXT_BYTES else branches, n)
        for n in range(order + 1)
    ]
    bits = ContextTree(levels).code_lengths(queries["gram"].to_numpy())
    return {"gram": queries["gram"], "lang": queries["lang"], "price": bits}


@dataclass(frozen=True)
class _NgramCostTable:
    """Cached costs for the sorted `grams`.

    `prices` has one row per language, with a trailing zero for cache misses.
    """

    order: int
    grams: np.ndarray
    prices: np.ndarray

    def bills(self, batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator:
        """Yield `_COSTS_SCHEMA` batches for texts identified by the `row` column."""
        for block in iter_text_blocks(batches, 4 << CHUNK_BITS):
            for columns in self._bill(block):
                nulls = {
                    field.name: pa.nulls(len(columns["row"]), field.type)
                    for field in schema
                }
                yield pa.record_batch(nulls | columns, schema=schema)

    def _bill(self, block: pa.RecordBatch) -> Iterator[Columns]:
        has_letter = pc.match_substring_regex(block["text"], r"\pL").fill_null(False)
        valid_idx = (
            np.flatnonzero(has_letter) if len(self.prices) else np.empty(0, np.int64)
        )
        row_ids = block["row"].to_numpy()
        bits = np.zeros((len(block), len(self.prices)))
        for ngrams, text_idx in iter_ngrams(
            Ragged.of_bytes(block["text"].take(valid_idx)), self.order
        ):
            packed = np.sort(ngrams << CHUNK_BITS | np.arange(len(ngrams)))
            sorted_ngrams = packed >> CHUNK_BITS
            positions = packed & (1 << CHUNK_BITS) - 1
            run_starts, counts = find_runs(sorted_ngrams)
            is_cached, cache_idx = lookup_sorted(self.grams, sorted_ngrams[run_starts])
            cost_idx = np.empty(len(ngrams), np.int64)
            cost_idx[positions] = np.repeat(
                np.where(is_cached, cache_idx, len(self.grams)), counts
            )
            starts, _ = find_runs(text_idx)
            for lang_idx, costs in enumerate(self.prices):
                bits[valid_idx[text_idx[starts]], lang_idx] += np.add.reduceat(
                    costs[cost_idx], starts
                )

            is_miss = np.repeat(~is_cached, counts)
            misses = sorted_ngrams[is_miss]
            miss_text_idx = text_idx[positions[is_miss]]
            run_starts, counts = find_runs(misses, miss_text_idx)
            yield {
                "row": row_ids[valid_idx[miss_text_idx[run_starts]]],
                "gram": misses[run_starts],
                "n": counts,
            }
        null_mask = pa.array(~np.isin(np.arange(len(block)), valid_idx))
        offsets = np.arange(len(block) + 1) * len(self.prices)
        totals = pa.ListArray.from_arrays(offsets, bits.ravel(), mask=null_mask)
        yield {"row": row_ids, "doc_id": block["doc_id"], "bits": totals}


class LanguageModel:
    """One context tree per language, backed by a staged `counts` table of `lang`, `gram` and `n`.

    Up to `max_cached_costs` precomputed costs are shipped with the tasks. Each task computes costs
    for about `task_grams` n-grams, or for one branch, which has at most 256 ** 3 regardless of
    corpus size. Neither setting affects the results.
    """

    def __init__(
        self, counts: StagedTable, order: int, max_cached_costs: int, task_grams: int
    ):
        self._counts = counts
        self._order = order
        self._task_grams = task_grams
        self.sizes = self._bytes_per_language()
        suffix = (F.col("gram") % 256**_BRANCH_CONTEXT_BYTES).alias("gram")
        trunks = (
            counts.rows.groupBy("lang", suffix).agg(F.sum("n").alias("n")).toArrow()
        )
        self._trunks = {
            lang: _to_ngram_counts(trunks.filter(pc.equal(trunks["lang"], lang)))
            for lang in self.sizes
        }
        self._price_list = self._list_prices(
            max_cached_costs // max(len(self.sizes), 1)
        )

    def _bytes_per_language(self) -> dict[str, int]:
        sizes = (
            self._counts.rows.groupBy("lang")
            .sum("n")
            .orderBy("lang")
            .take(MOST_LANGUAGES + 1)
        )
        if len(sizes) > MOST_LANGUAGES:
            raise ValueError(f"`lang` has more than {MOST_LANGUAGES} different values")
        return dict(sizes)

    def _list_prices(self, max_ngrams: int) -> _NgramCostTable:
        """Precompute costs using the lowest frequency cutoff that keeps at most `max_ngrams`."""
        ngrams = self._counts.rows.groupBy("gram").agg(
            F.expr("int(8 * log2(sum(n))) AS grade")
        )
        if self._counts.size > max_ngrams:
            histogram = sorted(ngrams.groupBy("grade").count().collect(), reverse=True)
            cutoff_idx = np.searchsorted(
                np.cumsum([n for _, n in histogram]), max_ngrams, "right"
            )
            if cutoff_idx < len(histogram):
                ngrams = ngrams.where(F.col("grade") > histogram[cutoff_idx].grade)
        cached = self.prices(ngrams, max_ngrams).toArrow()
        cached = cached.sort_by([("lang", "ascending"), ("gram", "ascending")])
        shape = len(self.sizes), len(cached) // max(len(self.sizes), 1)
        costs = np.pad(cached["price"].to_numpy().reshape(shape), ((0, 0), (0, 1)))
        return _NgramCostTable(
            self._order, cached["gram"][: shape[1]].to_numpy(), costs
        )

    def prices(self, ngrams: DataFrame, max_ngrams: int) -> DataFrame:
        """Return the cost (`price`) of each distinct `gram` in each `lang`.

        `max_ngrams` is an upper bound on the number of distinct n-grams in the input.
        """
        languages = F.explode(F.lit(list(self.sizes)).cast("array<string>")).alias(
            "lang"
        )
        queries = ngrams.select("gram").distinct().select("gram", languages)
        n_shards = 1 + (self._counts.size + max_ngrams) // self._task_grams
        branch = F.shiftright("gram", 8) % 256**_BRANCH_CONTEXT_BYTES
        rows = self._counts.rows.unionByName(queries, allowMissingColumns=True)
        rows = rows.withColumn("shard", F.pmod(F.xxhash64(branch), F.lit(n_shards)))
        cost_fn = partial(_compute_branch_costs, trunks=self._trunks, order=self._order)
        return map_groups(
            rows, ["lang", "shard"], cost_fn, "gram long, lang string, price double"
        )

    def code_lengths(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and full-text code lengths (`bits`), ordered as in `sizes`.

        `bits` is null if the text contains no letters or the model has no languages.
        """
        cost_fn = partial(self._price_list.bills, schema=arrow_schema(_COSTS_SCHEMA))
        # Assign each text's row id in the task that writes all its rows, so retries cannot mix them.
        texts = select_texts(docs, F.monotonically_increasing_id().alias("row"))
        with Workspace(docs.sparkSession, "bills") as workspace:
            partial_costs = workspace.store(
                texts.mapInArrow(cost_fn, _COSTS_SCHEMA), "count(gram)"
            )
            totals = partial_costs.rows.where("gram IS NULL")
            if partial_costs.size:
                uncached_bits = self._unlisted_bits(partial_costs, workspace)
                total_bits = F.expr("nvl(zip_with(bits, rest, (a, b) -> a + b), bits)")
                totals = totals.join(uncached_bits, "row", "left").withColumn(
                    "bits", total_bits
                )
            return keep(totals.select("doc_id", "bits"), "code-lengths").rows

    def _unlisted_bits(
        self, partial_costs: StagedTable, workspace: Workspace
    ) -> DataFrame:
        uncached = partial_costs.rows.where("gram IS NOT NULL")
        costs = workspace.store(self.prices(uncached, partial_costs.size))
        totals = uncached.join(costs.lookup, "gram").groupBy("row", "lang")
        totals = totals.agg(F.expr("sum(n * price) AS bits"))
        bits_by_language = "sort_array(collect_list(struct(lang, bits))).bits AS rest"
        return totals.groupBy("row").agg(F.expr(bits_by_language))


def _count_ngrams(block: pa.RecordBatch, order: int) -> Columns:
    tables = []
    for language in block["lang"].unique():
        texts = Ragged.of_bytes(block["text"].filter(pc.equal(block["lang"], language)))
        chunks = (
            np.unique(ngrams, return_counts=True)
            for ngrams, _ in iter_ngrams(texts, order)
        )
        counts = pa.concat_tables(
            pa.table(list(chunk), ["gram", "n"]) for chunk in chunks
        )
        counts = counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
        tables.append(counts.append_column("lang", pa.repeat(language, len(counts))))
    counts = pa.concat_tables(tables).rename_columns({"n_sum": "n"})
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    max_cached_costs: int = 2_000_000,
    task_grams: int = 500_000,
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes in each full `text`, per `lang`.

    Contexts are never pruned. Duplicate rows are counted each time, and rows with a null language
    or no text are ignored. Raises `ValueError` for more than `MOST_LANGUAGES` languages. See
    `LanguageModel` for `max_cached_costs` and `task_grams`.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
    texts = select_texts(
        docs, F.make_valid_utf8(F.col("lang").cast("string")).alias("lang")
    )
    texts = texts.where("lang IS NOT NULL AND text <> ''")
    count_fn = partial(_count_ngrams, order=order)
    counts = map_blocks(
        texts, count_fn, "lang string, gram long, n long", _COUNT_BLOCK_BYTES
    )
    counts = keep(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "contexts")
    return LanguageModel(counts, order, max_cached_costs, task_grams)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, and that language's probability (`score`) and `bits`.

    A language's prior is its fraction of the training text, and ties go to the name that sorts
    first. If a text is null or has no letters, or the model has no languages, the result is `und`
    with score 0 and null bits. Each row is classified independently on its full text, including
    duplicates and rows with a null id. Empty input returns no rows. Texts are never shuffled.
    """
    languages = F.lit(list(model.sizes)).cast("array<string>")
    log_priors = F.lit(np.log2([*model.sizes.values()]).tolist()).cast("array<double>")
    costs = F.zip_with("bits", log_priors, lambda bits, log_prior: bits - log_prior)
    scored = model.code_lengths(docs).withColumns({"names": languages, "costs": costs})
    scored = scored.withColumn("least", F.array_min("costs"))
    return scored.withColumn(
        "best", F.expr("int(array_position(costs, least)) - 1")
    ).selectExpr(
        "doc_id",
        f"nvl(names[best], '{UNDETERMINED}') AS lang_pred",
        "nvl(1 / aggregate(costs, 0D, (odds, cost) -> odds + pow(2, least - cost)), 0) AS score",
        "bits[best] AS bits",
    )
