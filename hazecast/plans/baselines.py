"""Simple baseline forecasts that a trained model should outperform."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import PM25_BANDS
from hazecast.functions.literals import array_sql
from hazecast.operators.errors import error_table
from hazecast.operators.series import drop_margins, with_margins
from hazecast.operators.split import TRAIN, split_by_time
from hazecast.operators.windows import add_future_hours
from hazecast.plans.features import DEFAULT_FEATURE_SPEC, FeatureSpec
from hazecast.plans.hourly import choose_hourly_blocks
from hazecast.schemas import HOUR_KEY
from hazecast.sources.tables import stage


def persistence_errors(
    features_df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Evaluate the persistence (constant AQI) baseline on the held-out `forecast_features` rows."""
    predictions = (
        split_by_time(
            *choose_hourly_blocks(
                stage(features_df.select(*HOUR_KEY, "aqi", "targets"), "targets")
            )
        )
        .where(F.col("split") != TRAIN)
        .selectExpr(
            "split",
            "double(aqi) AS predicted",
            "posexplode(targets) AS (place, actual)",
        )
        .selectExpr("*", f"{array_sql(spec.horizons)}[place] AS horizon")
    )
    return error_table(predictions, ["split"])


def recursive_forecast(
    aqi_df: DataFrame, hours: int = DEFAULT_FEATURE_SPEC.horizons[-1]
) -> DataFrame:
    """Fit an AR(1) model to each sensor's hourly AQI and forecast `hours` steps recursively.

    The least-squares fit uses exact integer sums. Each prediction is clipped to the AQI range.
    """
    df, series = choose_hourly_blocks(aqi_df.select(*HOUR_KEY, "aqi"))
    blocked_df = with_margins(df, series, after=timedelta(hours=1))
    training_pairs = drop_margins(
        add_future_hours(blocked_df, series, "aqi", 1, "next")
    ).selectExpr("*", "next[0] AS y", "if(next[0] IS NULL, NULL, aqi) AS x")
    sums = {
        "n": "count(x)",
        "x": "sum(x)",
        "y": "sum(y)",
        "xx": "sum(x * x)",
        "xy": "sum(x * y)",
    }
    min_aqi = PM25_BANDS[0].index_low
    max_aqi = PM25_BANDS[-1].index_high
    step_sql = f"greatest({min_aqi}, least({max_aqi}, intercept + slope * element_at(path, -1)))"
    forecast_sql = f"aggregate(sequence(1, {hours}), array(start), (path, _) -> array_append(path, {step_sql}))"
    return (
        training_pairs.groupBy("sensor_id")
        .agg(
            F.expr("max(datetime_local) AS datetime_local"),
            F.expr("double(max_by(aqi, datetime_local)) AS start"),
            *(
                F.expr(f"cast({sql} AS decimal(18)) AS {name}")
                for name, sql in sums.items()
            ),
        )
        .where("n * xx > x * x")
        .selectExpr(
            "*", "try_divide(double(n * xy - x * y), double(n * xx - x * x)) AS slope"
        )
        .selectExpr("*", "try_divide(y - slope * x, n) AS intercept")
        .selectExpr("*", f"posexplode({forecast_sql}) AS (horizon, predicted)")
        .where("horizon > 0")
        .select(*HOUR_KEY, "horizon", "intercept", "slope", "predicted")
    )
