"""Column expressions for computing the air quality index (AQI) from PM2.5 concentrations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    """A PM2.5 range in µg/m³ and the AQI range it maps to. All bounds are inclusive."""

    pm25_low: float
    pm25_high: float
    index_low: int
    index_high: int


# The US EPA's 2012 PM2.5 breakpoints.
PM25_BANDS = (
    Band(0.0, 12.0, 0, 50),
    Band(12.1, 35.4, 51, 100),
    Band(35.5, 55.4, 101, 150),
    Band(55.5, 150.4, 151, 200),
    Band(150.5, 250.4, 201, 300),
    Band(250.5, 350.4, 301, 400),
    Band(350.5, 500.4, 401, 500),
)


def _in_band_sql(pm25_col: str, band: Band) -> str:
    return f"{pm25_col} >= {band.pm25_low}D AND {pm25_col} <= {band.pm25_high}D"


def _interpolate_sql(pm25_col: str, band: Band) -> str:
    slope = (band.index_high - band.index_low) / (band.pm25_high - band.pm25_low)
    return f"{slope}D * ({pm25_col} - {band.pm25_low}D) + {band.index_low}"


def pm25_to_aqi(pm25_col: str = "pm25", bands: Sequence[Band] = PM25_BANDS) -> Column:
    """Linearly interpolate the AQI within a band, rounding half to even. Null if none matches."""
    if not bands or any(band.pm25_high <= band.pm25_low for band in bands):
        raise ValueError(
            "give at least one band, each with a PM2.5 range of positive width"
        )
    when_clauses = " ".join(
        f"WHEN {_in_band_sql(pm25_col, b)} THEN {_interpolate_sql(pm25_col, b)}"
        for b in bands
    )
    return F.expr(f"cast(rint(CASE {when_clauses} END) AS int)")


def missing_aqi_reason(
    pm25_col: str = "pm25", bands: Sequence[Band] = PM25_BANDS
) -> Column:
    """Return the reason a concentration has no AQI, or null if it has one."""
    return F.expr(f"""CASE
            WHEN {pm25_col} IS NULL OR isnan({pm25_col}) THEN 'missing'
            WHEN {" OR ".join(_in_band_sql(pm25_col, band) for band in bands)} THEN NULL
            WHEN {pm25_col} < 0 THEN 'negative'
            WHEN {pm25_col} > {max(band.pm25_high for band in bands)}D THEN 'above_scale'
            ELSE 'between_bands' END""")


def aqi_band(aqi_col: str, bands: Sequence[Band] = PM25_BANDS) -> Column:
    """Return the 1-based band of an AQI rounded half to even. The outer bands are open-ended."""
    exceeded_flags = (
        f"cast(rint({aqi_col}) > {band.index_high} AS int)" for band in bands[:-1]
    )
    return F.expr(" + ".join(["1", *exceeded_flags]))
