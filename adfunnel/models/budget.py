"""Reallocate a fixed daily budget based on how activations respond to spend.

Activations for each (campaign, channel) pair are modelled as proportional to spend ** elasticity. The optimal
allocation equalises marginal returns across pairs, subject to bounds on each pair's budget change. Historical spend
is confounded by traffic, which overstates its effect, so prefer estimating elasticities from randomised trials.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    when,
)

from adfunnel.functions.funnel import sum_count, sum_money
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably

# Bounding elasticity within (0, 1) keeps marginal returns positive and diminishing.
MIN_ELASTICITY = 0.1
DEFAULT_ELASTICITY = 0.5
MAX_ELASTICITY = 0.9
# Strength of the shrinkage towards the channel's elasticity, as a sum of squared deviations of log spend.
PRIOR_VARIATION = 2.0
# Prior standard deviation of pair elasticities within a channel.
ELASTICITY_PRIOR_STD = 0.15
SEARCH_POINTS = 64
SEARCH_PASSES = 3


def reallocate_budget(
    daily: DataFrame,
    first_day: date,
    recent_days: int = 28,
    max_change: float = 0.5,
    trials: DataFrame | None = None,
) -> DataFrame:
    """Propose a daily spend, effective from ``first_day``, for each pair with recent spend.

    Current values are daily means over the preceding ``recent_days``. Total spend is preserved, and
    each pair's spend changes by at most the fraction ``max_change``. Elasticities are estimated from
    ``trials`` if provided, and from ``daily`` otherwise.
    """
    if not 0 < max_change < 1:
        raise ValueError(f"max_change must be between 0 and 1, not {max_change}")
    is_past = col("day") < first_day
    elasticity_stats = (
        _elasticity_stats_from_history(daily.filter(is_past))
        if trials is None
        else _elasticity_stats_from_trials(trials.filter(is_past))
    )
    recent = daily.filter(
        is_past & (col("day") >= first_day - timedelta(days=recent_days))
    )
    curves = checkpoint_reliably(
        _fit_response_curves(recent, recent_days, elasticity_stats)
    )
    multiplier = col("scale")
    return curves.withColumn(
        "scale", _solve_spend_multiplier(curves, max_change)
    ).select(
        *PAIR_KEY,
        "elasticity",
        "current_spend",
        (col("current_spend") * multiplier).alias("proposed_spend"),
        "current_activations",
        (col("current_activations") * F.pow(multiplier, "elasticity")).alias(
            "expected_activations"
        ),
    )


def _spend() -> Column:
    return coalesce("total_cost", "cost")


def _elasticity_stats_from_history(daily: DataFrame) -> DataFrame:
    """Compute Sxy and Sxx per pair. Their ratio is the OLS slope of log activations on log spend."""
    x = log(_spend())
    y = log(col("activations") + 0.5)
    return daily.groupBy(*PAIR_KEY).agg(
        regr_sxy(y, x).alias("covariation"), regr_sxx(y, x).alias("variation")
    )


def _elasticity_stats_from_trials(trials: DataFrame) -> DataFrame:
    """Compute per-pair elasticity statistics from trials that ran, using the random budget as an instrument for spend.

    Test audiences are small, so counts are not log-transformed. The statistics are the score and Fisher
    information of a Poisson regression, rescaled to the units of ``PRIOR_VARIATION``.
    """
    valid_trials = trials.filter(
        (col("budget") > 0) & (col("spend") > 0) & (col("activations") >= 0)
    )
    log_budget = log("budget")
    unit_scale = PRIOR_VARIATION * ELASTICITY_PRIOR_STD**2
    information = avg("activations") * greatest(
        regr_sxy(log("spend"), log_budget), lit(0.0)
    )
    score = regr_sxy("activations", log_budget)
    return valid_trials.groupBy(*PAIR_KEY).agg(
        (score * unit_scale).alias("covariation"),
        (information * unit_scale).alias("variation"),
    )


def _fit_response_curves(
    recent: DataFrame, recent_days: int, elasticity_stats: DataFrame
) -> DataFrame:
    pairs = recent.groupBy(*PAIR_KEY).agg(
        (sum_money(_spend()).cast("double") / recent_days).alias("current_spend"),
        (sum_count("activations") / recent_days).alias("current_activations"),
    )
    pairs = pairs.join(elasticity_stats, list(PAIR_KEY), "full").fillna(0.0)

    def estimate_elasticity(
        covariation: Column, variation: Column, prior: Column
    ) -> Column:
        shrunk_slope = (covariation + prior * PRIOR_VARIATION) / (
            variation + PRIOR_VARIATION
        )
        return least(greatest(shrunk_slope, lit(MIN_ELASTICITY)), lit(MAX_ELASTICITY))

    channel_elasticity = estimate_elasticity(
        F.sum("covariation"), F.sum("variation"), lit(DEFAULT_ELASTICITY)
    )
    marginal_return = (
        col("elasticity") * col("current_activations") / col("current_spend")
    )
    return (
        pairs.filter(col("current_spend") > 0)
        .join(
            prepare_skew_join_lookup(
                pairs.groupBy("channel").agg(channel_elasticity.alias("pooled"))
            ),
            "channel",
        )
        .withColumn(
            "elasticity",
            estimate_elasticity(col("covariation"), col("variation"), col("pooled")),
        )
        .withColumn("log_return", log(marginal_return))
    )


def _spend_multiplier_at(log_price: Column, max_change: float) -> Column:
    """Return the clamped spend multiplier at which a pair's marginal return equals the shadow price.

    Pairs with no marginal return get the lower bound.
    """
    unclamped = exp((col("log_return") - log_price) / (1 - col("elasticity")))
    return least(greatest(unclamped, lit(1 - max_change)), lit(1 + max_change))


def _solve_spend_multiplier(curves: DataFrame, max_change: float) -> Column:
    """Return the spend multiplier at the shadow price that preserves total spend.

    The price is found by grid search, evaluating many candidates in each aggregation.
    """
    low, high = curves.agg(F.min("log_return"), F.max("log_return")).first()
    if low is None:
        return lit(1.0)
    low = low - np.log(1 + max_change)
    high = high - np.log(1 - max_change)
    overspend = F.sum(
        col("current_spend") * (_spend_multiplier_at(col("log_price"), max_change) - 1)
    )
    for _ in range(SEARCH_PASSES):
        log_prices = explode(lit(np.linspace(low, high, SEARCH_POINTS)))
        candidates = sorted(
            curves.withColumn("log_price", log_prices)
            .groupBy("log_price")
            .agg(overspend)
            .collect()
        )
        crossing_index = next(
            (i for i, (_, excess) in enumerate(candidates) if excess < 0),
            len(candidates) - 1,
        )
        if crossing_index == 0:
            return _allocate_surplus(
                curves, -candidates[0][1], _spend_multiplier_at(lit(low), max_change)
            )
        (low, excess_at_low), (high, excess_at_high) = candidates[
            crossing_index - 1 : crossing_index + 1
        ]
    weight = excess_at_low / (excess_at_low - excess_at_high)
    return (
        _spend_multiplier_at(lit(low), max_change) * (1 - weight)
        + _spend_multiplier_at(lit(high), max_change) * weight
    )


def _allocate_surplus(curves: DataFrame, surplus: float, multiplier: Column) -> Column:
    """Distribute the surplus pro rata across pairs with no activations, once all others are at their upper bound."""
    is_unproductive = isnull("log_return")
    unproductive_spend = (
        curves.filter(is_unproductive).agg(F.sum("current_spend")).scalar()
    )
    return when(is_unproductive, multiplier + surplus / unproductive_spend).otherwise(
        multiplier
    )
