"""Compute row-level changes between two snapshots of a keyed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_KIND = "change_kind"
INSERT, UPDATE, DELETE = CHANGE_KINDS = ("insert", "update", "delete")


def _split_clock_hour(df: DataFrame, prefix: str, clock: str) -> DataFrame:
    """Add columns for the hour of the key's `clock` timestamp and the timestamp minus those hours."""
    timestamp = f"{prefix}_key.`{clock}`"
    remainder = f"{timestamp} - make_dt_interval(0, hour({timestamp}))"
    return df.selectExpr(
        "*", f"hour({timestamp}) AS {prefix}_hour", f"{remainder} AS {prefix}_rest"
    )


def compute_row_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
    clock: str | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_df` into `new_df`.

    Inserts and updates carry the new values; deletes carry only the key. A column in `tolerances`
    counts as changed only if the difference exceeds its tolerance.

    `clock` names a wall-clock timestamp column in the key. If set, the hours of a day are
    co-located in the shuffle, where their overlapping lags and targets compress well.
    """
    tolerances = tolerances or {}
    value_cols = [name for name in new_df.columns if name not in key_cols]

    def build_equality_sql(name: str) -> str:
        null_safe_eq = f"_old.`{name}` <=> _new.`{name}`"
        if name not in tolerances:
            return null_safe_eq
        return f"coalesce(abs(_old.`{name}` - _new.`{name}`) <= {tolerances[name]}D, {null_safe_eq})"

    change_kind_sql = f"""CASE
        WHEN _old IS NULL THEN '{INSERT}'
        WHEN _new IS NULL THEN '{DELETE}'
        WHEN NOT ({" AND ".join(map(build_equality_sql, value_cols))}) THEN '{UPDATE}' END"""
    before = old_df.select(
        F.struct(*key_cols).alias("_old_key"), F.struct(*value_cols).alias("_old")
    )
    after = new_df.select(
        F.struct(*key_cols).alias("_new_key"), F.struct(*value_cols).alias("_new")
    )
    join_conditions = [
        f"_old_key.`{name}` = _new_key.`{name}`" for name in key_cols if name != clock
    ]
    if clock:
        before = _split_clock_hour(before, "_old", clock)
        after = _split_clock_hour(after, "_new", clock)
        # Compare hours by subtraction to keep them out of the shuffle key. At most 24 rows share a key.
        join_conditions += ["_old_rest = _new_rest", "_old_hour - _new_hour = 0"]
    key_exprs = (
        f"nvl(_new_key.`{name}`, _old_key.`{name}`) AS `{name}`" for name in key_cols
    )
    return (
        before.join(after, F.expr(" AND ".join(join_conditions)), "full")
        .selectExpr(*key_exprs, "_new.*", f"{change_kind_sql} AS {CHANGE_KIND}")
        .where(f"{CHANGE_KIND} IS NOT NULL")
    )
