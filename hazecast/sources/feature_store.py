"""Named, versioned feature tables, and views that select their feature and label columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.rows import require_unique_key
from hazecast.sources.journal import Journal
from hazecast.sources.keyed_table import KeyedTable, SchemaMismatch


@dataclass(frozen=True)
class Versioned:
    """The name and version of a table or view."""

    name: str
    version: int

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII) or self.version < 1:
            raise ValueError(
                "a name has letters, digits and underscores, and versions start at 1"
            )


class FeatureTable(KeyedTable):
    """A keyed table with exactly one row per key."""

    def insert(self, batch_df: DataFrame) -> None:
        """Upsert a batch, rejecting all of it on a schema mismatch or a null or duplicate key."""
        self.require_types(dict(batch_df.dtypes))
        self.write(
            batch_df, check=lambda staged_df: require_unique_key(staged_df, self.key)
        )


@dataclass(frozen=True)
class FeatureView:
    """A selection of feature and label columns from one feature table."""

    table: FeatureTable
    features: tuple[str, ...]
    labels: tuple[str, ...]
    description: str

    def training_data(self) -> DataFrame:
        """Return the key columns with `features` and `labels` arrays in the view's column order."""
        return to_examples(
            self.table.read(), self.table.key, self.features, self.labels
        )


def to_examples(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[str],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_cols` plus arrays of unscaled `features` (doubles) and any `labels`."""
    if missing_cols := [
        name for name in (*features, *labels) if name not in df.columns
    ]:
        raise SchemaMismatch(f"the input lacks the columns {', '.join(missing_cols)}")
    array_exprs = [
        f"array({', '.join(f'double({name})' for name in features)}) AS features"
    ]
    if labels:
        array_exprs.append(f"array({', '.join(labels)}) AS labels")
    return df.selectExpr(*passthrough_cols, *array_exprs)


class FeatureStore:
    """Feature tables and views under one root directory, with a subdirectory per version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _folder(self, kind: str, identifier: Versioned) -> str:
        return f"{self.location}/{kind}/{identifier.name}/{identifier.version}"

    def table(self, table_id: Versioned) -> FeatureTable:
        """Open an existing feature table."""
        return FeatureTable(self.spark, self._folder("tables", table_id))

    def get_or_create_table(
        self,
        table_id: Versioned,
        template_df: DataFrame,
        primary_key: Sequence[str],
        event_time_col: str,
        description: str = "",
    ) -> FeatureTable:
        """Open the table, or create an empty one with the schema of `template_df`."""
        if not dict(template_df.dtypes).get(event_time_col, "").startswith("timestamp"):
            raise SchemaMismatch(
                f"the event time {event_time_col} must be a time column of the table"
            )
        return FeatureTable.open_or_create(
            self.spark,
            self._folder("tables", table_id),
            template_df.schema,
            primary_key,
            properties={"description": description, "event_time": event_time_col},
            dated_by=event_time_col if event_time_col in primary_key else None,
        )

    def view(self, view_id: Versioned) -> FeatureView:
        """Open an existing feature view."""
        record = Journal(self.spark, self._folder("views", view_id)).latest()
        if record is None:
            raise FileNotFoundError(
                f"there is no view {view_id.name}, version {view_id.version}"
            )
        return FeatureView(
            self.table(Versioned(*record["table"])),
            tuple(record["features"]),
            tuple(record["labels"]),
            record["description"],
        )

    def get_or_create_view(
        self,
        view_id: Versioned,
        table_id: Versioned,
        features: Sequence[str],
        labels: Sequence[str],
        description: str = "",
    ) -> FeatureView:
        """Open or create the view. Changing its table or columns requires a new version."""
        columns = self.table(table_id).types
        if missing_cols := [
            name for name in (*features, *labels) if name not in columns
        ]:
            raise SchemaMismatch(
                f"the table {table_id.name} lacks the columns {', '.join(missing_cols)}"
            )
        if overlapping_cols := sorted({*features} & {*labels}):
            raise SchemaMismatch(
                f"a label cannot be a feature too: {', '.join(overlapping_cols)}"
            )
        definition = {
            "table": [table_id.name, table_id.version],
            "features": list(features),
            "labels": list(labels),
        }
        journal = Journal(self.spark, self._folder("views", view_id))
        existing = journal.latest()
        if existing is None:
            journal.append({**definition, "description": description})
        elif any(existing[field] != value for field, value in definition.items()):
            raise SchemaMismatch(
                f"version {view_id.version} of {view_id.name} is defined differently"
            )
        return self.view(view_id)
