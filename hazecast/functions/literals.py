"""Helpers for building SQL literals."""

from collections.abc import Iterable


def array_sql(values: Iterable[str | int]) -> str:
    """Return a SQL array literal of column name strings or integers."""
    return f"array({', '.join(map(repr, values))})"
