"""Lags, rolling statistics and future values, on blocks prepared by `series.with_margins`.

All windows are partitioned by block, so any number of them costs one shuffle. The value column
must hold non-null integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.clock import HOUR_MICROS
from hazecast.operators.series import POSITION_COL, RUNNING_FRAME, Series

# Rows a whole number of hours apart share this key, so each group has at most one row per hour.
_HOUR_OFFSET_KEYS = (f"pmod({POSITION_COL}, {HOUR_MICROS})",)


def history_feature_names(
    value_col: str, lags: Sequence[int], sizes: Sequence[int]
) -> tuple[str, ...]:
    """Return the names of the columns that `add_history_features` adds, in order."""
    return (
        *(f"{value_col}_lag_{lag}" for lag in lags),
        *(
            f"{value_col}_{statistic}_{size}"
            for size in sizes
            for statistic in ("mean", "std")
        ),
    )


def add_history_features(
    blocked_df: DataFrame,
    series: Series,
    value_col: str,
    lags: Sequence[int],
    sizes: Sequence[int],
) -> DataFrame:
    """Add lags, rolling means and sample standard deviations, null where history is too short.

    The statistics come from differences of cumulative integer sums. The cost is independent of
    window size and the result is exact: constant values have a standard deviation of 0, and block
    boundaries have no effect.
    """
    terms = {
        "_rows": "1",
        "_sum": value_col,
        "_squares": f"bigint({value_col}) * {value_col}",
    }
    running_window = series.over(RUNNING_FRAME)
    cumulative = blocked_df.selectExpr(
        "*", *(f"sum({sql}) {running_window} AS {name}" for name, sql in terms.items())
    )

    feature_exprs = [f"lag({value_col}, {lag}) {series.over()}" for lag in lags]
    for size in sizes:
        total, sum_squares = (
            f"({name} - lag({name}, {size}, 0) {series.over()})"
            for name in ("_sum", "_squares")
        )
        variance = f"({size} * {sum_squares} - pow({total}, 2)) / {size * (size - 1)}"
        feature_exprs.append(f"if(_rows < {size}, NULL, {total} / {size})")
        feature_exprs.append(f"if(_rows < {size}, NULL, sqrt({variance}))")
    named_exprs = zip(
        feature_exprs, history_feature_names(value_col, lags, sizes), strict=True
    )
    return cumulative.selectExpr(
        *blocked_df.columns, *(f"{sql} AS {name}" for sql, name in named_exprs)
    )


def add_future_hours(
    blocked_df: DataFrame, series: Series, value_col: str, hours: int, output_col: str
) -> DataFrame:
    """Add an array of the values exactly 1 to `hours` hours ahead, with null for missing hours.

    A series must have at most one row per timestamp. Each value is left-padded with nulls for the
    gap before it, so concatenating the following rows aligns values by hour without a lookup.
    """
    hourly_window = series.over_positions(within=_HOUR_OFFSET_KEYS)
    future_window = series.over_positions(
        f"RANGE BETWEEN 1 FOLLOWING AND {hours * HOUR_MICROS} FOLLOWING",
        _HOUR_OFFSET_KEYS,
    )
    hours_since_prev = (
        f"({POSITION_COL} - lag({POSITION_COL}) {hourly_window}) div {HOUR_MICROS}"
    )
    future_values = f"concat(flatten(collect_list(_stretch) {future_window}), array_repeat(NULL, {hours}))"
    return (
        blocked_df.selectExpr(
            "*", f"int(least({hours_since_prev} - 1, {hours})) AS _hole"
        )
        .selectExpr(
            "*", f"concat(array_repeat(NULL, _hole), array({value_col})) AS _stretch"
        )
        .selectExpr("*", f"slice({future_values}, 1, {hours}) AS {output_col}")
        .drop("_hole", "_stretch")
    )


def add_contiguous_future_hours(
    blocked_df: DataFrame, series: Series, value_col: str, hours: int, output_col: str
) -> DataFrame:
    """Add the `add_future_hours` array only where it has no gaps, flagging such rows as `unbroken`.

    There are no gaps exactly when the row `hours` rows ahead is also `hours` hours ahead, so a
    query that only reads `unbroken` never builds the array.
    """
    hourly_window = series.over_positions(within=_HOUR_OFFSET_KEYS)
    future_window = series.over_positions(
        f"ROWS BETWEEN 1 FOLLOWING AND {hours} FOLLOWING", _HOUR_OFFSET_KEYS
    )
    return blocked_df.selectExpr(
        "*",
        f"collect_list({value_col}) {future_window} AS _following",
        f"lead({POSITION_COL}, {hours}) {hourly_window} - {POSITION_COL} <=> {hours * HOUR_MICROS} AS unbroken",
    ).selectExpr(
        *blocked_df.columns,
        f"if(unbroken, _following, NULL) AS {output_col}",
        "unbroken",
    )
