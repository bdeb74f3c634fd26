"""Input table readers, and Parquet storage for data passed between jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hazecast.schemas import TABLE_SCHEMAS
from hazecast.session import new_scratch_path
from hazecast.sources.csv_files import read_csv

# Each row in these tables holds an entire response or file, so CSV records may be multiline.
_DOCUMENT_TABLES = (
    "measurement_pages",
    "weather_documents",
    "reading_files",
    "weather_files",
)


class Tables:
    """Read input tables by name from `<folder>/<name>.parquet`, unless overridden in `locations`.

    Paths ending in `.csv` or `.jsonl` are read in that format, with the same declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        defaults = (
            {name: f"{folder}/{name}.parquet" for name in TABLE_SCHEMAS}
            if folder
            else {}
        )
        self._locations = {**defaults, **(locations or {})}
        if unknown_tables := sorted(self._locations.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(
                f"there is no input table named {', '.join(unknown_tables)}"
            )

    def location(self, name: str) -> str:
        """Return the table's path."""
        if name not in self._locations:
            raise ValueError(f"no location was given for the table {name}")
        return self._locations[name]

    def __getitem__(self, name: str) -> DataFrame:
        location = self.location(name)
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        if location.endswith(".csv"):
            return read_csv(
                self.spark,
                location,
                TABLE_SCHEMAS[name],
                line_breaks=name in _DOCUMENT_TABLES,
            )
        if location.endswith(".jsonl"):
            return reader.options(mode="FAILFAST", timeZone="UTC").json(location)
        return reader.parquet(location)


def store_parquet(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet dataset at `location` with `frame` and read it back."""
    frame.write.parquet(location, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` in shared scratch storage for consumers that each read a subset."""
    return store_parquet(frame, new_scratch_path(frame.sparkSession, label))
