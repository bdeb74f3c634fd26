"""Checks for null and non-finite doubles, and type inference for numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def is_finite_sql(value_col: str) -> str:
    """Return a SQL predicate: true for finite numbers, false for null, NaN and +/-infinity."""
    return f"coalesce(abs({value_col}) < double('Infinity'), false)"


def is_finite(value_col: str) -> Column:
    """Return true for finite numbers and false for null, NaN and +/-infinity."""
    return F.expr(is_finite_sql(value_col))


def inferred_kind_sql(text: str) -> str:
    """Return a SQL aggregate inferring a column's narrowest type: `bigint`, `double` or `string`.

    Nulls are ignored. The result is `empty` if there are no non-null values.
    """
    type_rank = f"""CASE WHEN {text} IS NULL THEN 0 WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN 1
        WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN 2 ELSE 3 END"""
    return f"array('empty', 'bigint', 'double', 'string')[nvl(max({type_rank}), 0)]"
