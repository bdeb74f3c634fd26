"""DataFrame helpers for ranking, deduplication, unions, partitioning and key validation."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# Row limit for broadcasting a narrow table, equivalent to some tens of megabytes.
MAX_BROADCAST_ROWS = 200_000
# Target row count for a task that has to buffer all of its rows.
TASK_ROWS = 500_000

GROUP_COLUMN = "_group"


class KeyViolation(ValueError):
    """Raised when a key that should be unique is duplicated or contains a null."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow join side if its row count bound allows. Otherwise the join shuffles."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def repartition_by_group(df: DataFrame, *group_exprs: str) -> DataFrame:
    """Hash the SQL `group_exprs` into `GROUP_COLUMN` and repartition by it, bounding task size.

    An aggregation whose keys include `GROUP_COLUMN` then needs no further shuffle, and adjacent
    rows stay together, so they compress well. If any group exceeds `TASK_ROWS`, repartitioning is
    skipped so that partial aggregation can merge duplicates before the aggregation's own shuffle.
    Checking the group sizes takes one pass over `group_exprs`.
    """
    hashed = df.selectExpr("*", f"xxhash64({', '.join(group_exprs)}) AS {GROUP_COLUMN}")
    group_sizes = hashed.groupBy(GROUP_COLUMN).count()
    n_rows, max_group_rows = group_sizes.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if max_group_rows > TASK_ROWS:
        return hashed
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return hashed.repartition(max(1 + n_rows // TASK_ROWS, n_cores), GROUP_COLUMN)


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every map task before it shuffles (a partial window group limit),
    so even a skewed key shuffles only `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`, compared in order."""
    return top_rows(df, keys, [F.desc(name) for name in version_cols], 1, "_rank").drop(
        "_rank"
    )


def observe_counts(df: DataFrame, **counts: str) -> tuple[DataFrame, Observation]:
    """Collect the named SQL aggregates while `df` is being written, without an extra pass.

    No shuffle may follow: a retried task is counted exactly once only in the final stage.
    """
    observation = Observation()
    metrics = (F.expr(sql).alias(name) for name, sql in counts.items())
    return df.observe(observation, *metrics), observation


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolation`, with an example, if any key is duplicated or contains a null."""
    violation_sql = " OR ".join(["count > 1", *(f"`{name}` IS NULL" for name in keys)])
    violations = df.groupBy(*keys).count().where(violation_sql)
    n_violations, example = violations.selectExpr(
        "count(*)", "min(to_json(struct(*)))"
    ).first()
    if n_violations:
        raise KeyViolation(
            f"{n_violations} keys are null or repeated, such as {example}"
        )


def assert_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy check that fails at execution time on a duplicate key.

    After `latest_rows` or a grouping by the key, the check needs no extra pass or shuffle.
    """
    keys_sql = ", ".join(keys)
    error_sql = f"raise_error('a key comes twice: ' || to_json(struct({keys_sql})))"
    counted = df.selectExpr("*", f"count(*) OVER (PARTITION BY {keys_sql}) AS _copies")
    return counted.where(f"if(_copies = 1, true, {error_sql})").drop("_copies")
