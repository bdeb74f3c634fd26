"""Collect a DataFrame's dates and build filters from them to prune scans of other tables.

Instants are converted to dates in UTC, so results do not depend on the session time zone.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import to_utc_wall_clock
from hazecast.operators.rows import observe_counts
from hazecast.sources.tables import store_parquet


def _to_date(time_col: str, dtype: str) -> Column:
    return (
        to_utc_wall_clock(time_col) if dtype == "timestamp" else F.col(time_col)
    ).cast("date")


def to_year_month(time_col: str, dtype: str) -> Column:
    """Convert a date or timestamp column of type `dtype` to a `yyyyMM` integer."""
    return 100 * F.year(_to_date(time_col, dtype)) + F.month(_to_date(time_col, dtype))


@dataclass(frozen=True)
class Dates:
    """A set of dates, as `days` since the Unix epoch. If `undated`, null dates also match."""

    days: frozenset[int]
    undated: bool = False

    def widened(self, days_before: int = 0, days_after: int = 0) -> "Dates":
        """Return a copy padded by the given number of days before and after each date."""
        days = (
            day + offset
            for day in self.days
            for offset in range(-days_before, days_after + 1)
        )
        return Dates(frozenset(days), self.undated)

    def in_months(self, year_month: Column) -> Column:
        """Return a predicate matching a `to_year_month` column to the months of these dates."""
        months = np.unique(
            np.array([*self.days], "datetime64[D]").astype("datetime64[M]")
        )
        year_offsets, month_offsets = np.divmod(months.astype(int), 12)
        matches_month = year_month.isin(
            (100 * (year_offsets + 1970) + month_offsets + 1).tolist()
        )
        return matches_month | year_month.isNull() & self.undated

    def in_span(self, time_col: str, dtype: str) -> Column:
        """Return a range predicate on `time_col` from the first date to the last, inclusive."""
        bounds = np.array(
            [min(self.days, default=0), max(self.days, default=-1) + 1], "M8[D]"
        )
        start, end = (F.lit(f"{day} 00:00:00Z").cast(dtype) for day in bounds)
        return (F.col(time_col) >= start) & (F.col(time_col) < end) | F.col(
            time_col
        ).isNull() & self.undated


def store_parquet_with_dates(
    df: DataFrame, location: str, time_col: str
) -> tuple[DataFrame, Dates]:
    """Call `store_parquet` and also collect the distinct dates in `time_col` (at most 366 a year).

    Materialized data has a known size, which Spark checks before choosing a broadcast join.
    """
    epoch_day = F.unix_date(_to_date(time_col, dict(df.dtypes)[time_col]))
    observed_df, observation = observe_counts(
        df.withColumn("_day", epoch_day),
        days="collect_set(_day)",
        undated="count(_day) < count(*)",
    )
    stored_df = store_parquet(observed_df.drop("_day"), location)
    return stored_df, Dates(
        frozenset(observation.get["days"]), observation.get["undated"]
    )
