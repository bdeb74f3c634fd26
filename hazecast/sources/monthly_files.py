"""Read monthly CSV files whose columns vary between files.

Spark's CSV reader maps columns by position across files, which would silently swap reordered
columns. This module maps each file to the declared columns using its own header. Lines end in
LF or CRLF, every comma is a delimiter, and fields are neither unquoted nor trimmed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numbers import DECIMAL_PATTERN, inferred_kind_sql
from hazecast.schemas import WEATHER_VALUE_COLUMNS


@dataclass(frozen=True)
class FileSpec:
    """A file's ID column (`owner`), expected columns, and regex for valid numbers (`number`)."""

    owner: str
    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    number: str = DECIMAL_PATTERN

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.texts, *self.numbers)


READING_FILES = FileSpec("sensor_id", ("datetime_utc", "datetime_local"), ("pm25",))
WEATHER_FILES = FileSpec("location_id", ("datetime_local",), WEATHER_VALUE_COLUMNS)
# Tables generated by other programs may use scientific notation.
HOURLY_FILES = FileSpec(
    "sensor_id",
    READING_FILES.texts,
    (*WEATHER_VALUE_COLUMNS, "pm25"),
    r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z",
)


def read_folder(
    spark: SparkSession, folder: str, spec: FileSpec, owner: int | None = None
) -> DataFrame:
    """Read the files under `folder` as rows of the `reading_files` or `weather_files` table.

    The ID is `owner` if given. Otherwise it is parsed from each path, e.g. `sensor_id=<id>/`.
    """
    path_col = "_metadata.file_path"
    path_id_sql = f"""coalesce(
        try_cast(regexp_extract({path_col}, '/{spec.owner}=(-?[0-9]+)/') AS bigint),
        raise_error(concat('no {spec.owner} in the path ', {path_col})))"""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).selectExpr(
        f"xxhash64({path_col}) AS file_id",
        f"bigint({path_id_sql if owner is None else owner}) AS {spec.owner}",
        "_metadata.file_name",
        "value AS csv_text",
    )


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep only `.csv` files, excluding backups and other unrelated files."""
    return files.where(F.col("file_name").endswith(".csv"))


def _with_header(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with its non-empty `lines` and a `header` parsed from the first line."""
    # Splitting on a single literal character avoids regex matching.
    split_sql = r"split(replace(csv_text, '\r\n', '\n'), '\n')"
    lines = files.withColumn("lines", F.expr(f"array_remove({split_sql}, '')"))
    return lines.drop("csv_text").withColumn(
        "header", F.expr("split(get(lines, 0), ',')")
    )


def parse_file_lines(files: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse each data line into a row with its source file, values, and a `reason` if invalid."""
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in spec.columns
    )
    field_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(spec.columns)
    )
    non_numeric_sql = " OR ".join(
        f"{name} NOT RLIKE r'{spec.number}'" for name in spec.numbers
    )
    reason_sql = f"""CASE
        WHEN size(fields) <> width THEN 'wrong_field_count'
        WHEN {non_numeric_sql} THEN 'not_a_number' END"""
    metadata_cols = ["file_id", "file_name", spec.owner]
    # With a non-outer explode, Spark adds an empty-file filter that splits each text again.
    return (
        _with_header(files)
        .selectExpr(
            *metadata_cols,
            "lines",
            "size(header) AS width",
            f"array({positions_sql}) AS places",
        )
        .selectExpr(
            *metadata_cols,
            "width",
            "places",
            "posexplode_outer(lines) AS (line_no, line)",
        )
        .where("line_no > 0")
        .selectExpr("*", "split(line, ',') AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr(
            *metadata_cols,
            "line",
            *spec.texts,
            *(f"try_cast({name} AS double) AS {name}" for name in spec.numbers),
            f"{reason_sql} AS reason",
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Profile each file's columns: inferred type (`kind`), row and null counts, min and max.

    Lines whose field count differs from the header's are skipped.
    """
    cells = (
        _with_header(files)
        .selectExpr(
            "file_id", "size(header) AS width", "posexplode(lines) AS (line_no, line)"
        )
        .where("size(split(line, ',')) = width")
        .selectExpr(
            "file_id", "line_no", "posexplode(split(line, ',')) AS (place, field)"
        )
        .selectExpr("*", "if(line_no > 0, nullif(field, ''), NULL) AS value")
    )
    column_stats = cells.groupBy("file_id", F.expr("place + 1 AS column_no")).agg(
        F.expr("min_by(field, line_no) AS column_name"),
        F.expr(f"{inferred_kind_sql('value')} AS kind"),
        F.expr("count(*) - 1 AS n_rows"),
        F.expr("count(*) - 1 - count(value) AS n_missing"),
        *(
            F.expr(f"{agg}(try_cast(value AS double)) AS {agg}_value")
            for agg in ("min", "max")
        ),
    )
    return column_stats.withColumns(
        {
            name: F.expr(f"if(kind = 'string', NULL, {name})")
            for name in ("min_value", "max_value")
        }
    )
