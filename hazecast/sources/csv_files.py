"""Readers and writers for round-tripping data through CSV files with headers.

Null is written as an empty field and the empty string as `""`. Strings preserve whitespace, quotes
and line breaks, and timestamps keep microsecond precision. Instants are written in UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hazecast.functions.numbers import inferred_kind_sql
from hazecast.operators.rows import nan_to_null
from hazecast.sources.journal import exists

_DIALECT = {"header": True, "escape": '"', "timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **_DIALECT,
    "pathGlobFilter": "*.csv",
    "mode": "FAILFAST",
    "enforceSchema": False,
}
# A sentinel nullValue stops `""` from being read as null. Empty fields are still read as null.
_STRING_READ_OPTIONS = {"nullValue": "\0null\0"}
_MULTILINE_READ_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    line_breaks: bool = False,
) -> DataFrame:
    """Read all `.csv` files under `location`, failing on a header mismatch or malformed line.

    By default, lines may end in LF or CRLF and large files are split across tasks. Set
    `line_breaks` for files written by this module, which may contain multiline strings; each
    such file is read by a single task.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = _READ_OPTIONS
    if any(isinstance(field.dataType, StringType) for field in struct_type):
        options = (
            _READ_OPTIONS
            | _STRING_READ_OPTIONS
            | (_MULTILINE_READ_OPTIONS if line_breaks else {})
        )
    return (
        spark.read.schema(struct_type)
        .options(**options)
        .csv(location)
        .selectExpr(*struct_type.names)
    )


def read_csv_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files that share a header, inferring each column's type from all its values.

    Empty columns default to string.
    """
    raw_df = spark.read.options(**_READ_OPTIONS).csv(location)
    aliases = [f"field_{i}" for i in range(len(raw_df.columns))]
    dtypes = raw_df.toDF(*aliases).selectExpr(*map(inferred_kind_sql, aliases)).first()
    typed_cols = (
        F.col(name).cast(dtype.replace("empty", "string"))
        for name, dtype in zip(aliases, dtypes)
    )
    return raw_df.toDF(*aliases).select(*typed_cols).toDF(*raw_df.columns)


def store_csv(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV dataset at `location` with `frame` and read it back."""
    nan_to_null(frame).write.options(**_WRITE_OPTIONS).csv(location, mode="overwrite")
    return read_csv(frame.sparkSession, location, frame.schema, line_breaks=True)


def replace_csv_partitions(
    df: DataFrame, partitions_to_clear: DataFrame, location: str
) -> None:
    """Truncate `partitions_to_clear`, then overwrite only the partitions present in `df`.

    The columns of `partitions_to_clear` are the partition columns. A truncated partition is
    overwritten with a header-only file, so it reads as empty and no stale rows remain.
    """
    partition_cols = partitions_to_clear.columns

    def overwrite_partitions(output_df: DataFrame, **options: bool) -> None:
        writer = output_df.write.options(
            **_WRITE_OPTIONS | options, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy(*partition_cols).csv(location, mode="overwrite")

    if exists(df.sparkSession, location):
        header_cols = [
            F.lit(name).alias(name) for name in df.columns if name not in partition_cols
        ]
        overwrite_partitions(
            partitions_to_clear.select(*partition_cols, *header_cols), header=False
        )
    overwrite_partitions(nan_to_null(df))
