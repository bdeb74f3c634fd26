"""Build features and targets from an AQI time series.

Lags and rolling statistics count *rows*, so after a gap they look further back than their names
suggest. Hourly targets count *wall-clock hours*, so targets that fall in a gap are null.

These plans scan some input columns more than once, so the series should be stored or cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from hazecast.functions.clock import CALENDAR_PARTS, calendar_parts
from hazecast.operators.rows import latest_rows
from hazecast.operators.series import (
    Margin,
    RowMargin,
    Series,
    drop_margins,
    running_totals,
    rebalance_skewed_blocks,
    with_margins,
)
from hazecast.operators.split import SPLIT_POINTS, mark_crossing_labels, split_by_time
from hazecast.operators.windows import (
    add_future_hours,
    add_history_features,
    add_contiguous_future_hours,
    history_feature_names,
)
from hazecast.plans.histories import READING_SERIES
from hazecast.plans.hourly import choose_hourly_blocks, with_aqi
from hazecast.schemas import HOUR_KEY, WEATHER_VALUE_COLUMNS
from hazecast.sources.tables import stage

TARGET_PREFIX = "target_aqi_"
SINGLE_TARGET = "target_aqi"
SINGLE_TARGET_ROWS = 72

_READINGS_PER_BLOCK = 4000


@dataclass(frozen=True)
class FeatureSpec:
    """Lags and rolling window sizes in rows, and horizons in hours, each strictly increasing."""

    lags: tuple[int, ...] = (1, 3, 6, 12, 24)
    rolling_sizes: tuple[int, ...] = (6, 12, 24)
    horizons: tuple[int, ...] = tuple(range(1, 73))

    def __post_init__(self) -> None:
        for name, minimum in (("lags", 1), ("rolling_sizes", 2), ("horizons", 1)):
            values = list(getattr(self, name))
            if not values or values != sorted(set(values)) or values[0] < minimum:
                raise ValueError(
                    f"{name} must be rising numbers from {minimum} up, not {values}"
                )

    @property
    def history_rows(self) -> int:
        """Number of preceding rows needed to compute a row's features."""
        return max(self.lags[-1], self.rolling_sizes[-1] - 1)

    @property
    def reach(self) -> timedelta:
        """Maximum forecast horizon."""
        return timedelta(hours=self.horizons[-1])

    @property
    def lag_names(self) -> tuple[str, ...]:
        return history_feature_names("aqi", self.lags, ())

    @property
    def rolling_names(self) -> tuple[str, ...]:
        return history_feature_names("aqi", (), self.rolling_sizes)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Model input column names, in order."""
        base_features = (*WEATHER_VALUE_COLUMNS, "pm25", "aqi", *CALENDAR_PARTS)
        return (*base_features, *self.lag_names, *self.rolling_names)

    @property
    def target_names(self) -> tuple[str, ...]:
        return tuple(f"{TARGET_PREFIX}{horizon}" for horizon in self.horizons)


DEFAULT_FEATURE_SPEC = FeatureSpec()


def target_horizons(columns: Sequence[str]) -> dict[str, int]:
    """Map each hourly target column in `columns` to its horizon, sorted by ascending horizon."""
    horizons = {
        name: int(name.removeprefix(TARGET_PREFIX))
        for name in columns
        if name.startswith(TARGET_PREFIX)
    }
    return dict(sorted(horizons.items(), key=lambda item: item[1]))


def pack_columns(df: DataFrame, names: Sequence[str], output_column: str) -> DataFrame:
    """Replace the columns in `names` with the array column `output_column`.

    Assumes that in each row the columns are either all null or all non-null.
    """
    array_expr = (
        f"if({names[0]} IS NULL, NULL, array({', '.join(names)})) AS {output_column}"
    )
    columns = (name for name in df.columns if name not in names[1:])
    return df.selectExpr(
        *(array_expr if name == names[0] else name for name in columns)
    )


def pack_targets(df: DataFrame) -> DataFrame:
    """Pack the target columns of a stored training table into a `targets` array."""
    return pack_columns(df, list(target_horizons(df.columns)), "targets")


def unpack_targets(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Expand `targets` into one trailing column per target, matching the stored schema."""
    target_exprs = (
        f"targets[{index}] AS {name}" for index, name in enumerate(spec.target_names)
    )
    return df.selectExpr("*", *target_exprs).drop("targets")


def _blocks_with_history(
    series: DataFrame, spec: FeatureSpec, after: Margin = 0
) -> tuple[DataFrame, Series]:
    df, blocks = choose_hourly_blocks(series)
    padded = with_margins(
        df, blocks, RowMargin(spec.history_rows), after, carry=["aqi"]
    )
    return (
        add_history_features(padded, blocks, "aqi", spec.lags, spec.rolling_sizes),
        blocks,
    )


def _build_candidates(
    padded: DataFrame,
    base_columns: Sequence[str],
    spec: FeatureSpec,
    targets: Sequence[str] = (),
    has_targets: str = "true",
) -> DataFrame:
    # If the longest lag and rolling statistic are non-null, the shorter ones are too.
    required = [*base_columns, spec.lag_names[-1], spec.rolling_names[-1]]
    is_complete = " AND ".join(
        [has_targets, *(f"{name} IS NOT NULL" for name in required)]
    )
    columns = [
        *base_columns,
        *CALENDAR_PARTS,
        *spec.lag_names,
        *spec.rolling_names,
        *targets,
    ]
    with_calendar = drop_margins(padded).withColumns(calendar_parts("datetime_local"))
    return with_calendar.selectExpr(*columns, f"{is_complete} AS is_complete")


def drop_incomplete(candidates: DataFrame) -> DataFrame:
    """Drop candidate training rows that have a null in any column."""
    return candidates.where("is_complete").drop("is_complete")


def history_features(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Compute lags and rolling statistics for each hour, null where history is insufficient."""
    return drop_margins(_blocks_with_history(series.select(*HOUR_KEY, "aqi"), spec)[0])


def reading_history_features(
    history: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Compute lags and rolling statistics at each sensor's native sampling rate.

    Only readings with a UTC timestamp and an AQI are kept, but `row_no` counts all readings. The
    same pass numbers the retained readings so they form equal-sized blocks at any sampling rate.
    """
    has_aqi = "aqi IS NOT NULL"
    readings, time_blocks = rebalance_skewed_blocks(
        history.where("datetime_utc IS NOT NULL"), READING_SERIES
    )
    numbered = (
        running_totals(
            with_aqi(readings), time_blocks, {"n": "1", "kept": f"int({has_aqi})"}
        )
        .where(has_aqi)
        .selectExpr(
            "sensor_id", "n_before AS row_no", "datetime_utc", "aqi", "kept_before"
        )
    )
    row_blocks = Series(
        ("sensor_id",), ("kept_before",), "kept_before", _READINGS_PER_BLOCK
    )
    padded = with_margins(numbered, row_blocks, before=spec.history_rows)
    padded = add_history_features(
        padded, row_blocks, "aqi", spec.lags, spec.rolling_sizes
    )
    return drop_margins(padded).drop("kept_before")


def horizon_targets(
    series: DataFrame, hours: int = DEFAULT_FEATURE_SPEC.horizons[-1]
) -> DataFrame:
    """Build each hour's `targets` (the AQI 1 to `hours` hours ahead) and their non-null count."""
    df, blocks = choose_hourly_blocks(series.select(*HOUR_KEY, "aqi"))
    padded = with_margins(df, blocks, after=timedelta(hours=hours))
    df = drop_margins(add_future_hours(padded, blocks, "aqi", hours, "targets"))
    return df.selectExpr("*", "size(array_compact(targets)) AS n_targets")


def single_target_candidates(
    series: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    target_rows: int = SINGLE_TARGET_ROWS,
) -> DataFrame:
    """Add features, the AQI `target_rows` rows ahead and an `is_complete` flag to each hour."""
    if target_rows < 1:
        raise ValueError("the target must lie at least one row ahead")
    padded, blocks = _blocks_with_history(series, spec, after=RowMargin(target_rows))
    padded = padded.selectExpr(
        "*", f"lead(aqi, {target_rows}) {blocks.over()} {SINGLE_TARGET}"
    )
    has_target = f"{SINGLE_TARGET} IS NOT NULL"
    return _build_candidates(padded, series.columns, spec, [SINGLE_TARGET], has_target)


def single_target_features(
    series: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    target_rows: int = SINGLE_TARGET_ROWS,
) -> DataFrame:
    """Return complete training rows with a single target."""
    return drop_incomplete(single_target_candidates(series, spec, target_rows))


def forecast_candidates(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Add features, `targets` at the spec's horizons and an `is_complete` flag to each hour."""
    padded, blocks = _blocks_with_history(series, spec, after=spec.reach)
    max_horizon = spec.horizons[-1]
    if len(spec.horizons) == max_horizon:
        padded = add_contiguous_future_hours(
            padded, blocks, "aqi", max_horizon, "targets"
        )
        return _build_candidates(padded, series.columns, spec, ["targets"], "unbroken")
    targets_sql = ", ".join(f"future[{horizon - 1}]" for horizon in spec.horizons)
    padded = add_future_hours(padded, blocks, "aqi", max_horizon, "future").selectExpr(
        "*", f"array({targets_sql}) AS targets"
    )
    has_targets = "forall(targets, target -> target IS NOT NULL)"
    return _build_candidates(padded, series.columns, spec, ["targets"], has_targets)


def forecast_features(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Return complete training rows with one target per horizon."""
    return drop_incomplete(forecast_candidates(series, spec))


def chronological_split(
    df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    split_points: tuple[float, float] = SPLIT_POINTS,
) -> DataFrame:
    """Assign `row_no` and `split` to training rows and flag labels that overlap a later split."""
    keys, blocks = choose_hourly_blocks(stage(df.select(*HOUR_KEY), "keys"))
    return mark_crossing_labels(
        split_by_time(keys, blocks, split_points), blocks, spec.reach
    )


def latest_feature_vectors(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Return each sensor's latest hour with complete features, for use in live forecasts."""
    df = series.drop("datetime_utc")
    padded, _ = _blocks_with_history(df, spec)
    complete = drop_incomplete(_build_candidates(padded, df.columns, spec))
    return latest_rows(complete, ["sensor_id"], ["datetime_local"])
