"""Detect anomalies in hourly metrics relative to each pair's daily and weekly seasonality.

Each metric is modelled as a baseline plus hour-of-day and weekday effects. All three terms and the
residual scale are estimated with medians, so anomalies do not distort the fit. The input has at most
one row per pair and hour, and is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    isnotnull,
    lit,
    log1p,
    median,
    pi,
    signum,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from adfunnel.functions.funnel import RATE_DEFINITIONS
from adfunnel.schemas import PAIR_KEY, PAIR_HOUR_KEY

METRICS = ("impressions", "cost", *RATE_DEFINITIONS)
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826
# Shrink an effect with n observations by n / (n + EFFECT_PRIOR_ROWS), so a single outlier is not fully absorbed by it.
EFFECT_PRIOR_ROWS = 1
# Minimum relative hour-to-hour variation assumed for volume metrics, even for high-traffic pairs.
VOLUME_JITTER = 0.1
ANOMALY_THRESHOLD = 5.0


def score_anomalies(
    hourly_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each hourly row with a signed z-score per metric, and the largest absolute z-score as ``anomaly_score``.

    The z-score is null if the metric is null, or is a rate without a positive denominator.
    """
    df = hourly_df.repartition(*PAIR_KEY).withColumns(
        {f"{name}_left": _stabilize_variance(name) for name in METRICS}
    )
    df = df.withColumns({"hour_of_day": hour("hour"), "weekday": weekday("hour")})
    df = _subtract_median(df, [], prior_rows=0)
    for seasonal_col in ("hour_of_day", "weekday"):
        df = _subtract_median(df, [seasonal_col], EFFECT_PRIOR_ROWS)
    expected = greatest(
        expm1(_stabilize_variance("impressions") - col("impressions_left")), lit(0.0)
    )
    df = df.withColumn("expected_impressions", when(isnotnull("impressions"), expected))
    df = df.withColumns(
        {f"{name}_z": col(f"{name}_left") / _sampling_error(name) for name in METRICS}
    )
    df = df.withColumns(
        {f"{name}_z": _adjust_for_overdispersion(col(f"{name}_z")) for name in METRICS}
    )
    abs_z_scores = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("measure"))
        for name in METRICS
    ]
    score = coalesce("largest.size", lit(0.0))
    return df.withColumn("largest", greatest(*abs_z_scores)).select(
        *PAIR_HOUR_KEY,
        "impressions",
        "expected_impressions",
        *(f"{name}_z" for name in METRICS),
        score.alias("anomaly_score"),
        when(score > 0, col("largest.measure")).alias("main_measure"),
        (score >= threshold).alias("is_anomaly"),
    )


def _stabilize_variance(metric: str) -> Column:
    """Transform a metric to a scale where effects are additive: log for volumes, arcsine square root for rates.

    Funnel stages are counted independently, so a rate can exceed 1. Above 1 it is square-root transformed like a count.
    """
    value = col(metric)
    if metric in RATE_DEFINITIONS:
        transformed = when(value <= 1, asin(sqrt(value))).otherwise(
            pi() / 2 + sqrt(value) - 1
        )
        return when(col(RATE_DEFINITIONS[metric][1]) > 0, 2 * transformed)
    return signum(value) * log1p(F.abs(value))


def _sampling_error(metric: str) -> Column:
    """Return the standard error of the variance-stabilised metric, which is larger for smaller event counts."""
    if metric in RATE_DEFINITIONS:
        return F.pow(greatest(RATE_DEFINITIONS[metric][1], lit(1)), -0.5)
    n_events = greatest(
        "clicks" if metric == "cost" else "expected_impressions", lit(1)
    )
    return sqrt(1 / n_events + VOLUME_JITTER**2)


def _subtract_median(
    df: DataFrame, group_cols: list[str], prior_rows: int
) -> DataFrame:
    window = Window.partitionBy(*PAIR_KEY, *group_cols)

    def subtract_effect(residual: Column) -> Column:
        n_obs = count(residual).over(window)
        return residual - median(residual).over(window) * try_divide(
            n_obs, n_obs + prior_rows
        )

    return df.withColumns(
        {f"{name}_left": subtract_effect(col(f"{name}_left")) for name in METRICS}
    )


def _adjust_for_overdispersion(z_score: Column) -> Column:
    """Scale down the z-scores of pairs that vary more than sampling error alone would explain."""
    robust_sigma = (
        median(F.abs(z_score)).over(Window.partitionBy(*PAIR_KEY)) * MAD_TO_SIGMA
    )
    return z_score / greatest(robust_sigma, lit(1.0))
