"""Window operations on long series that avoid putting a whole series into one task.

A window partitioned by sensor alone is as slow as the sensor with the most rows. Here every series
is split into blocks, usually time ranges, and windows are partitioned by series and block. State
crosses block boundaries in one of two ways:

* as **margins**, copies of the rows just outside a block, for lags, leads and sliding frames;
* as an **offset**, a prefix sum over one summary row per block, for cumulative values.

Either way the result equals that of a single window over the whole series.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import clock_micros_sql, to_micros
from hazecast.operators.rows import (
    TASK_ROWS,
    broadcast_if_small,
    top_rows,
    union_by_name,
)
from hazecast.session import truncate_lineage
from hazecast.sources.tables import stage

# A block with more rows than this is skewed. One reading per second gives 86,400 rows a day.
MOST_BLOCK_ROWS = 100_000

BLOCK_COL = "_block"
POSITION_COL = "_position"
_IS_ORIGINAL_COL = "_own"
_IS_SKEWED_COL = "_crowded"
_TASK_COL = "_task"
# When blocks are assigned to tasks, each gets one extra unit of weight per this many rows.
_ROWS_PER_MARK = 1000


@dataclass(frozen=True)
class RowMargin:
    """A margin of a fixed number of rows, regardless of their distance from the block."""

    count: int


# A margin is a row count, a duration or a distance in positions.
Margin = RowMargin | timedelta | int


@dataclass(frozen=True)
class Series:
    """Defines how a table's rows form ordered series and how these are split into blocks.

    `keys` identify a series and are never null. `order` sorts its rows, ascending with nulls last.
    `position` is a SQL expression for a non-null number that is non-decreasing in that order, in
    microseconds for timestamps. A block spans `block_size` positions; given as a SQL expression,
    the size can vary by series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: str
    block_size: int | str

    @classmethod
    def by_wall_clock(
        cls,
        keys: Sequence[str],
        time_col: str,
        block_size: timedelta,
        tiebreakers: Sequence[str] = (),
    ) -> "Series":
        """Create a `Series` ordered by a `timestamp_ntz` column, then by `tiebreakers`."""
        return cls(
            tuple(keys),
            (time_col, *tiebreakers),
            clock_micros_sql(time_col),
            to_micros(block_size),
        )

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify one block of one series."""
        return [*self.keys, BLOCK_COL]

    def block_of(self, position: str) -> str:
        """Return SQL for the index of the block containing `position`."""
        # A nullable join key makes Spark add a null filter, which prevents shuffle reuse
        # between the two sides of the join.
        return f"coalesce(floor(({position}) / {self.block_size}), 0)"

    def over(self, frame: str = "") -> str:
        """Return an OVER clause for the ordered rows of one block."""
        order = ", ".join(f"{name} NULLS LAST" for name in self.order)
        return (
            f"OVER (PARTITION BY {', '.join(self.block_keys)} ORDER BY {order} {frame})"
        )

    def over_positions(self, frame: str = "", within: Sequence[str] = ()) -> str:
        """Return an OVER clause partitioned by block and `within`, ordered by position."""
        partition = ", ".join([*self.block_keys, *within])
        return f"OVER (PARTITION BY {partition} ORDER BY {POSITION_COL} {frame})"

    def over_blocks(self, frame: str = "", direction: str = "ASC") -> str:
        """Return an OVER clause for a summary with one row per block."""
        partition = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition} ORDER BY {BLOCK_COL} {direction} {frame})"


_ROW_COUNT_WEIGHTS = {"n": "1"}
RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _assign_blocks(df: DataFrame, series: Series) -> DataFrame:
    return df.selectExpr("*", f"{series.block_of(series.position)} AS {BLOCK_COL}")


def block_sums(df: DataFrame, series: Series, weights: Mapping[str, str]) -> DataFrame:
    """Return one row per block, with the sum of each SQL expression in `weights` as `_<name>`."""
    sums = (F.expr(f"sum({weight}) AS _{name}") for name, weight in weights.items())
    return _assign_blocks(df, series).groupBy(*series.block_keys).agg(*sums)


def _crowded(block_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the skewed blocks and their count, given the `block_sums` of `_ROW_COUNT_WEIGHTS`."""
    skewed_blocks = block_counts.where(f"_n > {MOST_BLOCK_ROWS}")
    return skewed_blocks, skewed_blocks.count()


def has_skewed_block(df: DataFrame, series: Series) -> bool:
    """Count the rows per block and return whether any block exceeds `MOST_BLOCK_ROWS`."""
    return _crowded(block_sums(df, series, _ROW_COUNT_WEIGHTS))[1] > 0


def split_skewed_blocks(
    df: DataFrame, series: Series, small_block_size: timedelta
) -> tuple[DataFrame, Series]:
    """Switch each series with a skewed block to `small_block_size`, leaving the rest unchanged.

    Unlike `rebalance_skewed_blocks`, this keeps blocks as time ranges, so margins can be distances.
    """
    skewed_blocks, n_skewed = _crowded(block_sums(df, series, _ROW_COUNT_WEIGHTS))
    if not n_skewed:
        return df, series
    skewed_keys = truncate_lineage(
        skewed_blocks.select(*series.keys, F.lit(True).alias(_IS_SKEWED_COL)).distinct()
    )
    flagged = df.join(
        broadcast_if_small(skewed_keys, n_skewed), list(series.keys), "left"
    )
    size_sql = (
        f"if({_IS_SKEWED_COL}, {to_micros(small_block_size)}, {series.block_size})"
    )
    return flagged.select(*df.columns, _IS_SKEWED_COL), replace(
        series, block_size=size_sql
    )


def rebalance_skewed_blocks(df: DataFrame, series: Series) -> tuple[DataFrame, Series]:
    """Range-partition into new blocks if any block is skewed, e.g. by a stuck sensor clock.

    The ranges use the full sort order, and their ids are added as `_range`. The result is
    materialized because Spark samples the range boundaries, so they could change on recomputation.
    Without skew, the inputs are returned unchanged.
    """
    return (
        _partition_by_range(df, series)
        if has_skewed_block(df, series)
        else (df, series)
    )


def _partition_by_range(df: DataFrame, series: Series) -> tuple[DataFrame, Series]:
    # Use several blocks per task to balance the next shuffle.
    n_ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(
        n_ranges, *series.keys, *map(F.asc_nulls_last, series.order)
    )
    materialized = truncate_lineage(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    return materialized, replace(series, position="_range", block_size=1)


def _margin_distance(margin: Margin) -> int:
    if isinstance(margin, RowMargin):
        return 0
    return to_micros(margin) if isinstance(margin, timedelta) else margin


def with_margins(
    df: DataFrame,
    series: Series,
    before: Margin = 0,
    after: Margin = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Split `df` into blocks, each padded with copies of the rows `before` and `after` it.

    Rows copied for a `RowMargin` keep only their keys, order columns and `carry` columns. Windows
    from `series.over` that stay within the margins are exact for a block's original rows, which
    `drop_margins` returns.
    """
    lookback = _margin_distance(before)
    lookahead = _margin_distance(after)
    original_block = series.block_of(POSITION_COL)
    first_block = series.block_of(f"{POSITION_COL} - {lookahead}")
    last_block = series.block_of(f"{POSITION_COL} + {lookback}")
    blocks_sql = (
        f"explode(sequence({first_block}, {last_block}))"
        if lookback or lookahead
        else original_block
    )
    dfs = [
        df.selectExpr("*", f"{series.position} AS {POSITION_COL}")
        .selectExpr("*", f"{blocks_sql} AS {BLOCK_COL}")
        .selectExpr("*", f"{BLOCK_COL} = {original_block} AS {_IS_ORIGINAL_COL}")
    ]
    for margin, direction in ((before, "DESC"), (after, "ASC")):
        if isinstance(margin, RowMargin):
            dfs.append(_neighbouring_rows(df, series, margin.count, direction, carry))
    return union_by_name(dfs)


def _neighbouring_rows(
    df: DataFrame, series: Series, n_rows: int, direction: str, carry: Sequence[str]
) -> DataFrame:
    """Return the `n_rows` rows that follow each block when sorted in `direction`."""
    columns = list(dict.fromkeys([*series.order, *carry]))
    sort_fn = F.asc_nulls_last if direction == "ASC" else F.desc_nulls_first
    order = [sort_fn(name) for name in series.order]
    boundary_rows = (
        top_rows(_assign_blocks(df, series), series.block_keys, order, n_rows, "_rank")
        .groupBy(*series.block_keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_rank, {', '.join(columns)}))) AS _edge"
            )
        )
    )
    # Every block has at least one row, so `n_rows` blocks are always enough.
    next_blocks_window = series.over_blocks(
        f"ROWS BETWEEN 1 FOLLOWING AND {n_rows} FOLLOWING", direction
    )
    return (
        boundary_rows.selectExpr(
            "*",
            f"slice(flatten(collect_list(_edge) {next_blocks_window}), 1, {n_rows}) AS _met",
        )
        .selectExpr(*series.block_keys, "inline(_met)")
        .selectExpr(
            *series.block_keys,
            *columns,
            f"{series.position} AS {POSITION_COL}",
            f"false AS {_IS_ORIGINAL_COL}",
        )
    )


def drop_margins(blocked_df: DataFrame) -> DataFrame:
    """Drop the margin rows and helper columns of `with_margins`, keeping columns added since."""
    return blocked_df.where(_IS_ORIGINAL_COL).drop(
        BLOCK_COL, POSITION_COL, _IS_ORIGINAL_COL, _IS_SKEWED_COL
    )


def running_totals(
    df: DataFrame, series: Series, weights: Mapping[str, str]
) -> DataFrame:
    """Sum the SQL `weights` over prior rows (`<name>_before`) and the series (`<name>_total`)."""
    return _compute_running_totals(df, series, weights, block_sums(df, series, weights))


def _compute_running_totals(
    df: DataFrame,
    series: Series,
    weights: Mapping[str, str],
    block_totals: DataFrame,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute running totals. If `n_tasks` is set, partition by the `_task` in `block_totals`."""
    running_window = series.over_blocks(RUNNING_FRAME)
    unbounded_window = series.over_blocks(UNBOUNDED_FRAME)
    offsets = block_totals.selectExpr(
        *series.block_keys,
        *([_TASK_COL] if n_tasks else []),
        *(
            f"sum(_{name}) {running_window} - _{name} AS _{name}_offset"
            for name in weights
        ),
        *(f"sum(_{name}) {unbounded_window} AS {name}_total" for name in weights),
    )
    if n_tasks:
        # Rows are sorted within partitions afterwards, so avoid a sort-merge join.
        offsets = offsets.hint("shuffle_hash")
    joined = _assign_blocks(df, series).join(offsets, series.block_keys)
    if n_tasks:
        joined = joined.repartitionById(n_tasks, _TASK_COL)
        series = replace(series, keys=(_TASK_COL, *series.keys))
    return joined.selectExpr(
        *df.columns,
        *(
            f"_{name}_offset + sum({weight}) {series.over(RUNNING_FRAME)} - ({weight}) AS {name}_before"
            for name, weight in weights.items()
        ),
        *(f"{name}_total" for name in weights),
    )


def _as_row_numbers(running_counts: DataFrame) -> DataFrame:
    renames = {"n_before": "row_no", "n_total": "series_rows"}
    return running_counts.withColumnsRenamed(renames).drop(_IS_SKEWED_COL)


def add_row_numbers(df: DataFrame, series: Series) -> DataFrame:
    """Add `row_no`, the zero-based index within the series, and its row count `series_rows`."""
    return _as_row_numbers(running_totals(df, series, _ROW_COUNT_WEIGHTS))


def _assign_blocks_to_tasks(df: DataFrame, series: Series, n_tasks: int) -> DataFrame:
    """Stage per-block row counts, giving each `_task` a contiguous range of roughly equal load."""
    weight_sql = f"explode(sequence(0, least(_n, {MOST_BLOCK_ROWS}) DIV {_ROWS_PER_MARK})) AS _mark"
    weighted = block_sums(df, series, _ROW_COUNT_WEIGHTS).selectExpr("*", weight_sql)
    partitioned = weighted.repartitionByRange(n_tasks, *series.block_keys)
    return stage(
        partitioned.withColumn(_TASK_COL, F.spark_partition_id()).where("_mark = 0"),
        "blocks",
    )


def sort_with_row_numbers(df: DataFrame, series: Series) -> DataFrame:
    """Number rows like `add_row_numbers`, rebalancing skewed blocks and sorting the result.

    The same per-block row counts are used to detect skew, compute offsets and assign block ranges
    to tasks. This sorts the result without an extra shuffle and without sampling the rows.
    """
    spark = df.sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_counts = _assign_blocks_to_tasks(df, series, max_tasks)
    n_rows, largest_block_rows = block_counts.selectExpr(
        "nvl(sum(_n), 0)", "nvl(max(_n), 0)"
    ).first()
    if largest_block_rows > MOST_BLOCK_ROWS:
        df, series = _partition_by_range(df, series)
    if largest_block_rows > MOST_BLOCK_ROWS or n_rows > max_tasks * TASK_ROWS:
        max_tasks = max(max_tasks, 1 + n_rows // TASK_ROWS)
        block_counts = _assign_blocks_to_tasks(df, series, max_tasks)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, 1 + n_rows // _ROWS_PER_MARK
    )
    n_tasks = min(max_tasks, max(n_rows // MOST_BLOCK_ROWS, usable_cores))
    block_counts = block_counts.withColumn(
        _TASK_COL, F.expr(f"int({_TASK_COL} * {n_tasks}L DIV {max_tasks})")
    )
    numbered = _as_row_numbers(
        _compute_running_totals(df, series, _ROW_COUNT_WEIGHTS, block_counts, n_tasks)
    )
    return numbered.sortWithinPartitions(*series.keys, "row_no")


def add_run_numbers(
    df: DataFrame, series: Series, offers: str, needs: str
) -> DataFrame:
    """Add `run_no`, numbering each series' runs of consecutive rows from 1 (gaps and islands).

    A row continues the run if `needs` on that row equals `offers` on the previous row. Both are
    SQL expressions, and a null never matches.
    """
    block_runs = (
        _assign_blocks(df, series)
        .selectExpr(
            "*",
            f"row_number() {series.over()} AS _row",
            f"if(lag({offers}) {series.over()} = {needs}, 0, 1) AS _starts",
        )
        .selectExpr("*", f"sum(_starts) {series.over(RUNNING_FRAME)} AS _run")
    )
    offsets = (
        block_runs.groupBy(*series.block_keys)
        .agg(
            F.expr("max(_run) AS _runs"),
            F.expr(f"min_by({needs}, _row) AS _needs"),
            F.expr(f"max_by({offers}, _row) AS _offers"),
        )
        .selectExpr(
            "*", f"if(lag(_offers) {series.over_blocks()} = _needs, 1, 0) AS _continued"
        )
        .selectExpr(
            *series.block_keys,
            f"sum(_runs - _continued) {series.over_blocks(RUNNING_FRAME)} - _runs AS _offset",
        )
    )
    joined = block_runs.join(offsets, series.block_keys)
    return joined.select(*df.columns, F.expr("_offset + _run AS run_no"))
