"""A left join on the nearest wall-clock time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import to_micros
from hazecast.operators.rows import top_rows, union_by_name
from hazecast.operators.series import (
    POSITION_COL,
    Series,
    has_skewed_block,
    with_margins,
)
from hazecast.session import concurrently

DISTANCE_COLUMN = "distance_micros"

# Block size as a multiple of the tolerance. About 1 in 24 right rows is copied to another block.
_TOLERANCES_PER_BLOCK = 48


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, adding `DISTANCE_COLUMN`.

    The tolerance is inclusive, and ties in distance go to the earlier row. Right rows with the
    same timestamp are ordered by their other columns, nulls last: a backward match takes the last
    and a forward match the first. Left rows with no match or no timestamp are kept, with nulls.

    Both sides are unioned and sorted per key and block, and each left row is compared only with
    the previous and next right rows, avoiding a range join. A side with a skewed block is first
    reduced to the rows needed per timestamp. Skew detection scans both inputs once, so they should
    be materialized or cached.
    """
    if tolerance < timedelta(0):
        raise ValueError("the tolerance cannot be negative")
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    block_size = max(_TOLERANCES_PER_BLOCK * tolerance, timedelta(hours=1))
    tiebreakers = ["_is_left", *(f"_values.`{name}`" for name in value_cols)]
    series = Series.by_wall_clock(keys, time_col, block_size, tiebreakers)

    join_keys = [*keys, time_col]
    right = right.where(F.col(time_col).isNotNull())
    left_skewed, right_skewed = concurrently(
        left.sparkSession,
        lambda: has_skewed_block(left, series),
        lambda: has_skewed_block(right, series),
    )
    if right_skewed:
        orders = (
            list(map(sort_fn, value_cols))
            for sort_fn in (F.asc_nulls_last, F.desc_nulls_first)
        )
        right = union_by_name(
            [top_rows(right, join_keys, order, 1, "_rank") for order in orders]
        )
    if left_skewed:
        matched = _match_nearest(
            left.select(*join_keys).distinct(), right, series, value_cols, tolerance
        )
        return left.join(matched, join_keys, "left").select(
            *left.columns, *value_cols, DISTANCE_COLUMN
        )
    return _match_nearest(left, right, series, value_cols, tolerance)


def _match_nearest(
    left: DataFrame,
    right: DataFrame,
    series: Series,
    value_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    keys, time_col = series.keys, series.order[0]
    right_tagged = right.select(
        *keys,
        time_col,
        F.struct(*value_cols).alias("_values"),
        F.lit(False).alias("_is_left"),
    )
    left_blocked = with_margins(left.withColumn("_is_left", F.lit(True)), series)
    combined = union_by_name(
        [left_blocked, with_margins(right_tagged, series, tolerance, tolerance)]
    )

    candidate_sql = f"if(_is_left, NULL, struct({POSITION_COL}, _values))"
    prev_distance = f"{POSITION_COL} - _back.{POSITION_COL}"
    next_distance = f"_ahead.{POSITION_COL} - {POSITION_COL}"
    tolerance_micros = to_micros(tolerance)
    return (
        combined.selectExpr(
            "*",
            f"lag({candidate_sql}) IGNORE NULLS {series.over()} AS _back",
            f"lead({candidate_sql}) IGNORE NULLS {series.over()} AS _ahead",
        )
        .where("_is_left")
        .selectExpr(
            "*",
            f"""CASE WHEN {prev_distance} <= least({next_distance}, {tolerance_micros}) THEN _back
                     WHEN {next_distance} <= {tolerance_micros} THEN _ahead END AS _match""",
        )
        .select(
            *left.columns,
            "_match._values.*",
            F.expr(f"abs(_match.{POSITION_COL} - {POSITION_COL}) AS {DISTANCE_COLUMN}"),
        )
    )
