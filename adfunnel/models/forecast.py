"""Forecast daily clicks per (campaign, channel) pair using multiplicative weekly seasonality and a damped trend.

Both components are closed-form aggregates, so all pairs are fitted at once inside the JVM. Days without a
row are treated as missing, not zero.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY, PAIR_DAY_KEY
from adfunnel.scratch import checkpoint_reliably

MIN_TRAINING_DAYS = 7
# Half-life of the exponential decay weights used to fit level and trend.
HALF_LIFE_DAYS = 14
# Ridge penalty that shrinks the slope towards zero, added to the variance of the observed days.
TREND_PENALTY = 25.0
# Fraction of the previous day's trend carried into each forecast day.
TREND_DAMPING = 0.97
# Strength, in expected clicks, of the shrinkage of a pair's weekday factors towards its channel's.
SEASONALITY_PRIOR_CLICKS = 200.0


def forecast_clicks(daily: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` using only earlier rows, and join actual clicks where available."""
    forecast_day = explode(
        sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    )
    damped_days = (1 - F.pow(TREND_DAMPING, date_diff("day", "last_day"))) * (
        TREND_DAMPING / (1 - TREND_DAMPING)
    )
    prediction = (col("level") + col("slope") * damped_days) * _lookup_weekday_factor(
        F.weekday("day"), "rhythm", "channel_rhythm"
    )
    weekday_stats = checkpoint_reliably(
        _aggregate_by_weekday(
            daily.filter((col("day") < first_day) & isnotnull("clicks"))
        )
    )
    actuals = daily.filter(col("day") >= first_day).select(
        *PAIR_DAY_KEY, col("clicks").alias("actual_clicks")
    )
    return (
        _fit_trends(_with_seasonal_factors(weekday_stats))
        .withColumn("day", forecast_day)
        .select(*PAIR_DAY_KEY, greatest(prediction, lit(0.0)).alias("forecast_clicks"))
        .join(actuals, list(PAIR_DAY_KEY), "left")
    )


def _aggregate_by_weekday(history: DataFrame) -> DataFrame:
    """Compute sufficient statistics per pair and weekday. ``x`` is the offset in days from the pair's last day."""
    pair_window = Window.partitionBy(*PAIR_KEY)
    x = date_diff("day", "last_day").cast("double")
    y = greatest("clicks", lit(0))
    weight = F.pow(2.0, x / HALF_LIFE_DAYS)
    moments = {"weight": lit(1), "x": x, "xx": x * x, "y": y, "xy": x * y}
    return (
        history.withColumns(
            {
                "last_day": F.max("day").over(pair_window),
                "mean_clicks": avg(y).over(pair_window),
            }
        )
        .withColumn("known_days", count("*").over(pair_window))
        .filter(col("known_days") >= MIN_TRAINING_DAYS)
        .groupBy(*PAIR_KEY, "last_day", F.weekday("day").alias("weekday"))
        .agg(
            F.sum(y).alias("clicks"),
            F.sum("mean_clicks").alias("usual_clicks"),
            *(F.sum(weight * value).alias(name) for name, value in moments.items()),
        )
    )


def _lookup_weekday_factor(weekday: Column, *seasonality_cols: str) -> Column:
    """Return the weekday's factor from the first seasonality map that contains it, defaulting to 1."""
    return coalesce(
        *(try_element_at(col_name, weekday) for col_name in seasonality_cols), lit(1.0)
    )


def _collect_seasonality_map() -> Column:
    return map_from_entries(collect_list(struct("weekday", "factor")))


def _with_seasonal_factors(weekday_stats: DataFrame) -> DataFrame:
    """Add ``factor``, the smoothed ratio of weekday clicks to the daily mean, and the channel's seasonality map."""

    def smooth_factor(clicks: Column, baseline_clicks: Column, prior: Column) -> Column:
        return (
            (clicks + prior * SEASONALITY_PRIOR_CLICKS)
            / (baseline_clicks + SEASONALITY_PRIOR_CLICKS)
        ).alias("factor")

    channel_factors = weekday_stats.groupBy("channel", "weekday").agg(
        smooth_factor(F.sum("clicks"), F.sum("usual_clicks"), lit(1.0))
    )
    channel_seasonality = channel_factors.groupBy("channel").agg(
        _collect_seasonality_map().alias("channel_rhythm")
    )
    pair_factor = smooth_factor(
        col("clicks"),
        col("usual_clicks"),
        _lookup_weekday_factor(col("weekday"), "channel_rhythm"),
    )
    return weekday_stats.join(
        prepare_skew_join_lookup(channel_seasonality), "channel"
    ).select("*", pair_factor)


def _fit_trends(weekday_stats: DataFrame) -> DataFrame:
    """Fit ``slope`` and last-day ``level`` to deseasonalised clicks by weighted least squares."""
    x, xx = (F.sum(name) / F.sum("weight") for name in ("x", "xx"))
    y, xy = (F.sum(col(name) / col("factor")) / F.sum("weight") for name in ("y", "xy"))
    slope = (xy - x * y) / (xx - x * x + TREND_PENALTY)
    return weekday_stats.groupBy(*PAIR_KEY, "last_day").agg(
        _collect_seasonality_map().alias("rhythm"),
        any_value("channel_rhythm").alias("channel_rhythm"),
        slope.alias("slope"),
        (y - slope * x).alias("level"),
    )
