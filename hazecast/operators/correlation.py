"""Pairwise Pearson correlation between the elements of two array columns.

Exploding the arrays would multiply the row count by the number of pairs. Instead, each task
computes partial aggregates using matrix products, and Spark merges one small row per task and pair.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "left_no bigint, right_no bigint, n double, mean_x double, mean_y double, "
    "xx double, yy double, xy double"
)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return np.asarray(list_array.flatten(), dtype=np.float64).reshape(
        len(list_array), -1
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each pair's count, means and centred sums of squares and products for one partition.

    Each left element is offset by one of its observed values, so a constant gives sums of exactly 0.
    """
    x_offset, sums = np.nan, None
    for batch in batches:
        x = _to_matrix(batch.column(0))
        y = _to_matrix(batch.column(1))
        is_finite = np.isfinite(x)
        batch_min = np.fmin.reduce(np.where(is_finite, x, np.nan))
        x_offset = np.where(np.isnan(x_offset), batch_min, x_offset)
        x = np.where(is_finite, x - x_offset, 0).T
        ones = np.ones_like(y)
        mask = is_finite.T.astype(np.float64)
        batch_sums = np.stack(
            [mask @ ones, x @ ones, mask @ y, x**2 @ ones, mask @ y**2, x @ y]
        )
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        left_idx, right_idx = np.nonzero(sums[0])
        n, x, y, xx, yy, xy = sums[:, left_idx, right_idx]
        yield pa.record_batch(
            {
                "left_no": left_idx,
                "right_no": right_idx,
                "n": n,
                "mean_x": x_offset[left_idx] + x / n,
                "mean_y": y / n,
                "xx": xx - x * (x / n),
                "yy": yy - y * (y / n),
                "xy": xy - x * (y / n),
            }
        )


def correlate_arrays(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return `n_rows` and `correlation` for each pair of zero-based indices `left_no`, `right_no`.

    Each array column must have a fixed length, and `right_col` must hold integer values. Each pair
    uses the rows whose left element is finite; its correlation is null if either side is constant
    over those rows.
    """
    pair_window = "OVER (PARTITION BY left_no, right_no)"
    partial_moments = df.select(left_col, right_col).mapInArrow(
        _task_moments, _MOMENTS_SCHEMA
    )
    shifted = partial_moments.selectExpr(
        "*",
        f"mean_x - min(mean_x) {pair_window} AS x",
        f"mean_y - min(mean_y) {pair_window} AS y",
    )

    def build_comoment_sql(a: str, b: str) -> str:
        return f"sum({a}{b} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {a}{b}"

    return (
        shifted.groupBy("left_no", "right_no")
        .agg(
            F.expr("bigint(sum(n)) AS n_rows"),
            *(F.expr(build_comoment_sql(a, b)) for a, b in ("xx", "yy", "xy")),
        )
        .selectExpr(
            "left_no",
            "right_no",
            "n_rows",
            "if(xx > 0 AND yy > 0, greatest(-1, least(1, xy / sqrt(xx) / sqrt(yy))), NULL)"
            " AS correlation",
        )
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
