"""A merge-on-read Parquet table that supports upserts by key.

Each write adds one folder and then commits it to the journal, so its cost scales with the rows
written and a failure never corrupts existing data. Reads use an anti-join to drop rows whose key
appears in a later folder. Writes are idempotent, so a stream can safely replay a batch.

If `dated_by` names a key column, each folder is partitioned by that column's month, so reads that
filter by date can prune the other months.

A table supports one writer at a time; a write fails if another writer commits first. Compacted
folders are not deleted, since a reader may still be using them.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.operators.changes import CHANGE_KIND, DELETE
from hazecast.operators.rows import broadcast_if_small, observe_counts, union_by_name
from hazecast.sources.dates import Dates, to_year_month
from hazecast.sources.journal import Journal

# Compaction threshold: this many folders with equal write counts are merged into one.
MERGE_FOLDERS = 8

_FOLDER_COL = "folder"
_MONTH_COL = "event_month"
_TOMBSTONE_COL = "_removed"
_WRITE_NO = f"bigint(substring_index({_FOLDER_COL}, '-', 1))"

# Tables with at least this many non-key columns are read without shuffling those columns.
_WIDE_COLUMNS = 8
# Superseded rows are tracked in bitmaps of this many 64-bit words, one per block of rows in a file.
_WORDS_PER_BITMAP = 16
_ROWS_PER_BITMAP = 64 * _WORDS_PER_BITMAP

Validator = Callable[[DataFrame], None]
RowSelector = Callable[[DataFrame], DataFrame]


class SchemaMismatch(ValueError):
    """Raised when columns or keys do not match the definition of a stored table, view or model."""


def _exclude_deleted_rows(
    df: DataFrame, deleted_df: DataFrame, max_rows: int
) -> DataFrame:
    """Drop rows whose (`_file`, `_row`) position is in `deleted_df`, using deletion bitmaps.

    `max_rows` is an upper bound on the row count of `df`.
    """
    block_index = f"_row DIV {_ROWS_PER_BITMAP}"
    word_index = f"int(_row DIV 64 % {_WORDS_PER_BITMAP})"
    bit_mask = "shiftleft(1L, int(_row % 64))"
    word_aggs = ", ".join(
        f"bit_or(if(_word = {i}, _bit, 0L))" for i in range(_WORDS_PER_BITMAP)
    )
    bitmaps_df = (
        deleted_df.selectExpr(
            "_file _in_file",
            f"{block_index} _stretch",
            f"{word_index} _word",
            f"{bit_mask} _bit",
        )
        .groupBy("_in_file", "_stretch")
        .agg(F.expr(f"array({word_aggs}) AS _words"))
    )
    bitmaps_df = broadcast_if_small(bitmaps_df, max_rows // _ROWS_PER_BITMAP)
    is_deleted = f"_file = _in_file AND {block_index} = _stretch AND (_words[{word_index}] & {bit_mask}) <> 0"
    return df.join(bitmaps_df, F.expr(is_deleted), "left_anti")


class KeyedTable:
    """A keyed table stored at `location`. Key comparisons are null-safe."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._journal = Journal(spark, location)
        snapshot = self._journal.latest()
        if snapshot is None:
            raise FileNotFoundError(f"there is no table at {location}")
        self.types: dict[str, str] = snapshot["types"]
        self.key: list[str] = snapshot["key"]
        self.divided_by: list[str] = snapshot["divided_by"]
        self.dated_by: str | None = snapshot.get("dated_by")
        self.properties: dict[str, Any] = snapshot["properties"]

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key_cols: Sequence[str],
        partition_cols: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        dated_by: str | None = None,
    ) -> Self:
        """Open the table or create an empty one. An existing table must match in schema and key."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        types = {field.name: field.dataType.simpleString() for field in struct_type}
        if not key_cols or not {*key_cols, *partition_cols} <= types.keys():
            raise SchemaMismatch(
                f"the key {list(key_cols)} must name columns of the table"
            )
        if dated_by not in (None, *key_cols):
            raise SchemaMismatch(
                f"only a column of the key can date a table, not {dated_by}"
            )
        journal = Journal(spark, location)
        if journal.latest() is None:
            journal.append(
                {
                    "types": types,
                    "key": list(key_cols),
                    "divided_by": list(partition_cols),
                    "dated_by": dated_by,
                    "properties": dict(properties or {}),
                    "folders": [],
                }
            )
        table = cls(spark, location)
        if table.key != list(key_cols):
            raise SchemaMismatch(
                f"{location} is keyed by {table.key}, not {list(key_cols)}"
            )
        table.require_types(types)
        return table

    def require_types(self, types: Mapping[str, str]) -> None:
        """Raise `SchemaMismatch` unless `types` matches the table schema, ignoring column order."""
        if mismatched_cols := sorted(
            {name for name, _ in types.items() ^ self.types.items()}
        ):
            raise SchemaMismatch(
                f"columns differ from {self.location}: {', '.join(mismatched_cols)}"
            )

    def folders_in_use(self) -> list[str]:
        """Return the current snapshot's data folders. Any others under `data/` can be vacuumed."""
        return [self._path(folder) for folder in self._journal.latest()["folders"]]

    def read(
        self, dates: Dates | None = None, key_filter: RowSelector | None = None
    ) -> DataFrame:
        """Read the current rows, limited to the months and overall range of `dates` if given.

        `key_filter` is applied before writes are merged, so it must filter on key columns only.
        """
        folders = self._journal.latest()["folders"]
        return (
            self._standing(folders, dates, key_filter)
            .where(f"NOT {_TOMBSTONE_COL}")
            .drop(_TOMBSTONE_COL)
        )

    def write(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        check: Validator | None = None,
    ) -> None:
        """Replace all rows whose key is in `df` or `cleared` with the rows of `df`.

        `check` validates the written rows before they are committed and may raise to abort.
        """
        self.require_types(dict(df.dtypes))
        dfs = [df.withColumn(_TOMBSTONE_COL, F.lit(False))]
        if cleared is not None:
            dfs.append(cleared.select(*self.key, F.lit(True).alias(_TOMBSTONE_COL)))
        self._add(union_by_name(dfs), check)

    def apply_changes(self, changes_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes from `compute_row_changes` in a single write."""
        batch_df = changes_df.withColumn(
            _TOMBSTONE_COL, F.col(CHANGE_KIND) == DELETE
        ).drop(CHANGE_KIND)
        self.require_types(dict(batch_df.drop(_TOMBSTONE_COL).dtypes))
        self._add(batch_df)

    def compact(self) -> None:
        """Compact all folders into one so that reads need no join."""
        snapshot = self._journal.latest()
        if len(snapshot["folders"]) > 1:
            self._merge(snapshot, len(snapshot["folders"]))

    def _path(self, folder: Mapping[str, Any]) -> str:
        return f"{self.location}/data/{_FOLDER_COL}={folder['name']}"

    def _scan(self, folders: list[dict], dates: Dates | None) -> DataFrame:
        column_types = {**self.types, _TOMBSTONE_COL: "boolean", _FOLDER_COL: "string"}
        if not folders:
            null_exprs = (
                f"cast(NULL AS {dtype}) AS `{name}`"
                for name, dtype in column_types.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        if self.dated_by:
            column_types[_MONTH_COL] = "int"
        df = (
            self.spark.read.schema(
                ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
            )
            .option("basePath", f"{self.location}/data")
            .parquet(*map(self._path, folders))
            .selectExpr(
                "*",
                f"{_WRITE_NO} AS _write_no",
                "xxhash64(_metadata.file_path) AS _file",
                "_metadata.row_index AS _row",
            )
        )
        if dates is None or self.dated_by is None:
            return df
        in_date_range = dates.in_span(self.dated_by, self.types[self.dated_by])
        return df.where(dates.in_months(F.col(_MONTH_COL))).where(in_date_range)

    def _standing(
        self,
        folders: list[dict],
        dates: Dates | None = None,
        key_filter: RowSelector | None = None,
    ) -> DataFrame:
        def scan(selected_folders: list[dict]) -> DataFrame:
            df = self._scan(selected_folders, dates)
            return key_filter(df) if key_filter else df

        columns = [*(f"`{name}`" for name in self.types), _TOMBSTONE_COL]
        latest_df = scan(folders[-1:]).selectExpr(*columns)
        if len(folders) < 2:
            return latest_df
        # Struct equality is null-safe and, unlike `<=>`, lets the join reuse the groupBy shuffle.
        join_key = f"struct({', '.join(f'`{name}`' for name in self.key)})"
        older_df = scan(folders[:-1])
        newer_keys = (
            scan(folders[1:])
            .selectExpr(f"{join_key} AS _key", "_write_no")
            .groupBy("_key")
        )
        # Force a sort-merge join: keys compress so well that Spark would broadcast many millions.
        newer_keys = newer_keys.agg(F.expr("max(_write_no) AS _newest")).hint("merge")
        is_superseded = F.expr(f"{join_key} = _key AND _write_no < _newest")
        row_counts = [folder.get("rows") for folder in folders[:-1]]
        if len(self.types) - len(self.key) < _WIDE_COLUMNS or None in row_counts:
            retained_df = older_df.join(newer_keys, is_superseded, "left_anti")
        else:
            retained_df = _exclude_deleted_rows(
                older_df,
                older_df.join(newer_keys, is_superseded, "left_semi"),
                sum(row_counts),
            )
        return retained_df.selectExpr(*columns).union(latest_df)

    def _add(self, batch_df: DataFrame, check: Validator | None = None) -> None:
        snapshot = self._journal.latest()
        folder = self._store(batch_df, snapshot["folders"], writes=1)
        if check:
            check(self._standing([folder]).where(f"NOT {_TOMBSTONE_COL}"))
        snapshot = self._record(snapshot, [*snapshot["folders"], folder])
        while len(candidates := snapshot["folders"][-MERGE_FOLDERS:]) == MERGE_FOLDERS:
            if candidates[0]["writes"] > candidates[-1]["writes"]:
                break
            snapshot = self._merge(snapshot, MERGE_FOLDERS)

    def _merge(self, snapshot: dict, n_folders: int) -> dict:
        older_folders = snapshot["folders"][:-n_folders]
        folders_to_merge = snapshot["folders"][-n_folders:]
        merged_df = self._standing(folders_to_merge)
        # Tombstones are only needed while older folders may still contain the deleted keys.
        merged_df = (
            merged_df if older_folders else merged_df.where(f"NOT {_TOMBSTONE_COL}")
        )
        folder = self._store(
            merged_df,
            older_folders,
            writes=sum(entry["writes"] for entry in folders_to_merge),
        )
        return self._record(snapshot, [*older_folders, folder])

    def _store(
        self, batch_df: DataFrame, older_folders: list[dict], writes: int
    ) -> dict:
        write_no = writes + sum(folder["writes"] for folder in older_folders)
        folder = {"name": f"{write_no}-{uuid.uuid4().hex}", "writes": writes}
        partition_cols = self.divided_by
        if self.dated_by:
            batch_df = batch_df.withColumn(
                _MONTH_COL, to_year_month(self.dated_by, self.types[self.dated_by])
            )
            partition_cols = [*partition_cols, _MONTH_COL]
        if partition_cols:
            batch_df = batch_df.hint("rebalance", *partition_cols)
        batch_df, observation = observe_counts(batch_df, rows="count(*)")
        batch_df.write.partitionBy(*partition_cols).parquet(
            self._path(folder), compression="zstd"
        )
        return folder | observation.get

    def _record(self, snapshot: dict, folders: list[dict]) -> dict:
        new_snapshot = {**snapshot, "folders": folders}
        self._journal.append(new_snapshot, after=snapshot)
        return new_snapshot
