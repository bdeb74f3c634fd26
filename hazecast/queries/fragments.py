"""DuckDB SQL fragments shared by the reference queries."""

from hazecast.schemas import WEATHER_VALUE_COLUMNS


def _nan_to_null_sql(name: str) -> str:
    """Build SQL that replaces NaN with null.

    Match on the string value because DuckDB evaluates `isnan` against Parquet statistics,
    which exclude NaN.
    """
    return f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"


WEATHER_SQL = ", ".join(WEATHER_VALUE_COLUMNS)
WEATHER_WITHOUT_NAN_SQL = ", ".join(map(_nan_to_null_sql, WEATHER_VALUE_COLUMNS))
PM25_WITHOUT_NAN_SQL = _nan_to_null_sql("pm25")

DECIMAL_SQL = r"'-?[0-9]+(\.[0-9]+)?'"

# Compute the AQI from `pm25` by linear interpolation within each breakpoint range.
AQI_SQL = """round_even(CASE
    WHEN pm25 BETWEEN 0 AND 12.0 THEN 50 / 12.0e0 * pm25
    WHEN pm25 BETWEEN 12.1 AND 35.4 THEN 49 / (35.4e0 - 12.1e0) * (pm25 - 12.1) + 51
    WHEN pm25 BETWEEN 35.5 AND 55.4 THEN 49 / (55.4e0 - 35.5e0) * (pm25 - 35.5) + 101
    WHEN pm25 BETWEEN 55.5 AND 150.4 THEN 49 / (150.4e0 - 55.5e0) * (pm25 - 55.5) + 151
    WHEN pm25 BETWEEN 150.5 AND 250.4 THEN 99 / (250.4e0 - 150.5e0) * (pm25 - 150.5) + 201
    WHEN pm25 BETWEEN 250.5 AND 350.4 THEN 99 / (350.4e0 - 250.5e0) * (pm25 - 250.5) + 301
    WHEN pm25 BETWEEN 350.5 AND 500.4 THEN 99 / (500.4e0 - 350.5e0) * (pm25 - 350.5) + 401
    END, 0)::INT"""

_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d)?)(?:Z|([+-])(\d\d):([0-5]\d))?"
)


def file_fields_sql(table: str) -> str:
    """Build SQL that splits each line of a table's `.csv` files into `fields`.

    Line 1 is the `header`; lines with a different field count are dropped.
    """
    return rf"""
    SELECT * FROM (
        SELECT * EXCLUDE (lines), split(lines[1], ',') AS header,
            generate_subscripts(lines, 1) AS line_no, split(unnest(lines), ',') AS fields
        FROM (
            SELECT * EXCLUDE (csv_text),
                list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l <> '') AS lines
            FROM {table} WHERE ends_with(file_name, '.csv')))
    WHERE len(fields) = len(header)"""


def named_fields_sql(*names: str) -> str:
    """Build SQL that selects `file_fields_sql` fields by name, or null if empty or absent."""
    return ", ".join(
        f"nullif(fields[list_position(header, '{n}')], '') AS {n}" for n in names
    )


def _timestamp_part_sql(column: str, group: int) -> str:
    return f"regexp_extract({column}, '{_TIMESTAMP_PATTERN}', {group})"


def _offset_minutes_sql(column: str) -> str:
    hours, minutes = (
        f"try_cast({_timestamp_part_sql(column, group)} AS BIGINT)" for group in (3, 4)
    )
    return f"coalesce(if({_timestamp_part_sql(column, 2)} = '-', -1, 1) * (60 * {hours} + {minutes}), 0)"


def wall_clock_sql(column: str) -> str:
    """Build SQL that parses a string as a timezone-naive timestamp, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '{_TIMESTAMP_PATTERN}')
        AND {column}[:4] BETWEEN '1900' AND '2999' AND {column}[12:13] < '24'
        AND abs({_offset_minutes_sql(column)}) <= 18 * 60
        THEN try_cast({_timestamp_part_sql(column, 1)} AS TIMESTAMP) END"""


def instant_sql(column: str) -> str:
    """Build SQL that parses a timestamp string and converts it to UTC, or null if invalid."""
    utc_sql = f"{wall_clock_sql(column)} - to_minutes({_offset_minutes_sql(column)})"
    return f"to_timestamp(epoch({utc_sql}))"
