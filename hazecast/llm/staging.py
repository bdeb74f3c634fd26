"""Stage intermediate tables in shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.rows import observe_counts
from hazecast.session import new_scratch_path

# Broadcast threshold: about 100 MB as a hash table, for records with a few numeric fields.
BROADCAST_RECORDS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and the size metric observed while writing it."""

    rows: DataFrame
    size: int

    @property
    def lookup(self) -> DataFrame:
        """The rows hinted as the build side of a hash join. Assumes `size` counts narrow records.

        Small tables are broadcast. Large ones use a shuffle hash join, which still avoids sorting
        the other side (usually the document texts).
        """
        can_broadcast = self.size <= BROADCAST_RECORDS
        return (
            F.broadcast(self.rows) if can_broadcast else self.rows.hint("shuffle_hash")
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write(frame: DataFrame, location: str, size: str) -> StagedTable:
    spark = frame.sparkSession
    frame, observation = observe_counts(frame, size=size)
    with _eager_shuffle_cleanup(spark):
        frame.write.parquet(location, compression="zstd")
    return StagedTable(
        spark.read.schema(frame.schema).parquet(location), observation.get["size"] or 0
    )


def keep(frame: DataFrame, label: str, size: str = "count(*)") -> StagedTable:
    """Materialize a result for the caller to read. `size` is the SQL aggregate that measures it."""
    return _write(frame, new_scratch_path(frame.sparkSession, label), size)


class Workspace:
    """A scratch directory for an operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._n_tables = 0

    def store(self, frame: DataFrame, size: str = "count(*)") -> StagedTable:
        """Materialize an intermediate table. `size` is the SQL aggregate that measures it."""
        self._n_tables += 1
        return _write(frame, f"{self._folder}/{self._n_tables}", size)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
