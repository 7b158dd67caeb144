"""Decompose click-through rates into campaign and channel effects.

Clicks are modelled as impressions * campaign_factor * channel_rate. The model uses iterative proportional
fitting: channel rates and campaign factors are updated alternately to match their observed click totals.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from adfunnel.functions.funnel import (
    CLICK,
    IMPRESSION,
    is_event_type,
    rate,
    stage_counts,
)
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import IterationMaterializer, checkpoint_reliably

ITERATIONS = 20
# Up to this many channels, rates are inlined in the query plan as literals to avoid joins in each iteration.
MAX_INLINE_CHANNELS = 1000


def fit_campaign_channel_effects(
    events: DataFrame,
    iterations: int = ITERATIONS,
    max_inline_channels: int = MAX_INLINE_CHANNELS,
) -> DataFrame:
    """Return the campaign factor, channel rate and expected clicks for each pair with impressions."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    pair_counts = (
        events.filter(is_event_type(IMPRESSION, CLICK))
        .groupBy(*PAIR_KEY)
        .agg(*stage_counts())
    )
    pairs = checkpoint_reliably(
        pair_counts.filter(col("impressions") > 0).select(
            *PAIR_KEY, "impressions", "clicks"
        )
    )
    channels = [
        row.channel
        for row in pairs.select("channel").distinct().take(max_inline_channels + 1)
    ]
    if 0 < len(channels) <= max_inline_channels:
        fitted = _fit_inline(pairs, channels, iterations)
    else:
        fitted = _fit_with_joins(pairs, iterations)
    expected_clicks = col("impressions") * col("campaign_factor") * col("channel_rate")
    return fitted.select(
        *pairs.columns,
        "campaign_factor",
        "channel_rate",
        expected_clicks.alias("expected_clicks")
    )


def _update_factor(fixed_factor_col: str) -> Column:
    """Return an aggregate for the factor that matches a group's observed clicks, holding the other factor fixed."""
    return rate(F.sum("clicks"), F.sum(col("impressions") * col(fixed_factor_col)))


def _fit_inline(pairs: DataFrame, channels: list[str], iterations: int) -> DataFrame:
    """Fit with each campaign's pairs nested in one row, so each iteration shuffles only per-channel sums."""
    channel_index = array_position(lit(channels), col("channel")).cast("int") - 1
    campaign_pairs = collect_list(
        struct("channel", "impressions", "clicks", channel_index.alias("slot"))
    ).alias("pairs")
    campaigns = checkpoint_reliably(
        pairs.groupBy("campaign_id").agg(
            campaign_pairs, F.sum("clicks").alias("all_clicks")
        )
    )

    def explode_with_factor(campaign_factor: Column) -> DataFrame:
        campaigns_with_factor = campaigns.withColumn("campaign_factor", campaign_factor)
        return campaigns_with_factor.select(
            "campaign_id", "campaign_factor", inline("pairs")
        )

    def compute_campaign_factor(rates: Column) -> Column:
        def add_exposure(acc: Column, pair: Column) -> Column:
            return acc + pair["impressions"] * rates[pair["slot"]]

        return rate("all_clicks", aggregate("pairs", lit(0.0), add_exposure))

    fitted = explode_with_factor(lit(1.0))
    for _ in range(iterations):
        rate_rows = sorted(
            fitted.groupBy("slot").agg(_update_factor("campaign_factor")).collect()
        )
        channel_rates = lit(np.array([channel_rate for _, channel_rate in rate_rows]))
        fitted = explode_with_factor(compute_campaign_factor(channel_rates))
    return fitted.withColumn("channel_rate", channel_rates[col("slot")])


def _fit_with_joins(pairs: DataFrame, iterations: int) -> DataFrame:
    fitted = pairs.withColumn("campaign_factor", lit(1.0))
    materialize = IterationMaterializer()
    for _ in range(iterations):
        channel_rates = fitted.groupBy("channel").agg(
            _update_factor("campaign_factor").alias("channel_rate")
        )
        pairs_with_rates = pairs.join(
            prepare_skew_join_lookup(channel_rates), "channel"
        )
        campaign_factors = pairs_with_rates.groupBy("campaign_id").agg(
            _update_factor("channel_rate").alias("campaign_factor")
        )
        fitted = materialize(
            pairs_with_rates.join(
                prepare_skew_join_lookup(campaign_factors), "campaign_id"
            )
        )
    return fitted
