"""Common job outputs: a persisted table, quarantined rows and a metrics report."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from hazecast.operators.rows import observe_counts
from hazecast.sources.csv_files import store_csv
from hazecast.sources.tables import store_parquet


@dataclass(frozen=True)
class JobResult:
    """A job's output table, read back from storage, and its JSON-serialisable report."""

    table: DataFrame
    report: dict[str, Any]

    def after(self, upstream_metrics: dict[str, Any]) -> "JobResult":
        """Return a copy with the metrics from upstream steps prepended to the report."""
        return JobResult(self.table, upstream_metrics | self.report)


@dataclass
class JobOutput:
    """A job's output directory: the table in `data` and rejected rows in `quarantine/<category>`."""

    folder: str
    report: dict[str, Any] = field(default_factory=dict)

    @property
    def data(self) -> str:
        return f"{self.folder}/data"

    def quarantine(self, category: str, rows: DataFrame) -> None:
        """Write rejected rows as Parquet, overwriting those from any previous run."""
        rows, observation = observe_counts(rows, **{category: "count(*)"})
        store_parquet(rows, f"{self.folder}/quarantine/{category}")
        self.report.update(observation.get)

    def finish(
        self, rows: DataFrame, as_csv: bool = True, **count_exprs: str
    ) -> JobResult:
        """Overwrite the output table, reporting `rows_written` and any extra `count_exprs`."""
        rows, observation = observe_counts(rows, rows_written="count(*)", **count_exprs)
        stored_df = (store_csv if as_csv else store_parquet)(rows, self.data)
        self.report.update(observation.get)
        return JobResult(stored_df, self.report)
