"""Timestamp parsing and conversion helpers, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Matches a date (1900 to 2999), `T` or a space, HH:mm, optional seconds and an optional UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?:19|2\d)\d\d-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def clock_micros_sql(ntz_col: str) -> str:
    """Return SQL converting a TIMESTAMP_NTZ to epoch microseconds, for exact time differences."""
    return f"(({ntz_col} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def _parse_wall_clock_sql(text: str) -> str:
    without_offset = f"left({text}, if(substring({text}, 17, 1) = ':', 19, 16))"
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({without_offset} AS timestamp_ntz), NULL)"


def wall_clock(text: str) -> Column:
    """Parse a string as TIMESTAMP_NTZ, ignoring any UTC offset. Invalid input yields null."""
    return F.expr(_parse_wall_clock_sql(text))


def instant(text: str) -> Column:
    """Parse a string as TIMESTAMP, assuming UTC if it has no offset. Invalid input yields null."""
    offset_seconds = f"3600 * try_cast(substring({text}, -5, 2) AS int) + 60 * try_cast(right({text}, 2) AS int)"
    return F.expr(
        f"""timestamp_seconds(
            cast({_parse_wall_clock_sql(text)} - {_EPOCH} AS bigint)
            - CASE substring({text}, -6, 1)
                WHEN '+' THEN {offset_seconds} WHEN '-' THEN -({offset_seconds}) ELSE 0 END)"""
    )


def to_utc_wall_clock(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"{_EPOCH} + unix_micros({timestamp_col}) * INTERVAL '0.000001' SECOND"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a TIMESTAMP to the start of its UTC hour."""
    epoch_micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {HOUR_MICROS}))"
    )


def add_hours(ntz_col: str, hours_col: str) -> Column:
    """Add the integer number of hours in `hours_col` to a TIMESTAMP_NTZ."""
    return F.expr(f"{ntz_col} + {hours_col} * INTERVAL '1' HOUR")


def chunk_label(start_date: Column) -> Column:
    """Return a monthly window's label: its start month formatted as `yyyy_MM`."""
    return F.format_string("%04d_%02d", F.year(start_date), F.month(start_date))


CALENDAR_PARTS = ("hour", "day", "month", "year", "day_of_week", "is_weekend")


def calendar_parts(ntz_col: str) -> dict[str, Column]:
    """Return the calendar features of a TIMESTAMP_NTZ by name. `day_of_week` is 0 for Monday."""
    exprs = (
        f"hour({ntz_col})",
        f"day({ntz_col})",
        f"month({ntz_col})",
        f"year({ntz_col})",
        f"weekday({ntz_col})",
        f"cast(weekday({ntz_col}) >= 5 AS int)",
    )
    return {
        name: F.expr(expr) for name, expr in zip(CALENDAR_PARTS, exprs, strict=True)
    }
