"""Empirical Bayes smoothing of click-through rates for low-volume campaigns, using a beta prior per channel.

The beta-binomial likelihood depends only on the histograms of clicks, non-clicks and impressions per
(campaign, channel) pair, which are computed in Spark. N impressions yield at most about sqrt(2N) distinct
values, so the task that fits a channel stays small regardless of its number of campaigns.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, least, posexplode

from adfunnel.functions.funnel import CLICK, IMPRESSION, is_event_type, stage_counts
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably

PRIOR_SCHEMA = "channel string, prior_alpha double, prior_beta double"
MIN_PRIOR, MAX_PRIOR = 1e-3, 1e6
GRID_POINTS = 41
GRID_PASSES = 3
SEARCH_STEPS = 40

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_smoothed_ctr(events: DataFrame) -> DataFrame:
    """Return the channel prior and the CTR shrunk towards the prior mean for each pair with impressions."""
    clicks = col("clicks")
    impressions = col("impressions")
    pair_counts = (
        events.filter(is_event_type(IMPRESSION, CLICK))
        .groupBy(*PAIR_KEY)
        .agg(*stage_counts())
    )
    capped_clicks = least(clicks, impressions).alias("clicks")
    pairs = checkpoint_reliably(
        pair_counts.filter(impressions > 0).select(
            *PAIR_KEY, impressions, capped_clicks
        )
    )
    outcomes = posexplode(array(clicks, impressions - clicks, impressions)).alias(
        "kind", "value"
    )
    histograms = (
        pairs.select("channel", outcomes).groupBy("channel", "kind", "value").count()
    )
    priors = histograms.groupBy("channel").applyInArrow(
        _fit_channel_prior, PRIOR_SCHEMA
    )
    alpha = col("prior_alpha")
    beta = col("prior_beta")
    smoothed_ctr = ((clicks + alpha) / (impressions + alpha + beta)).alias(
        "smoothed_ctr"
    )
    return pairs.join(prepare_skew_join_lookup(priors), "channel").select(
        *pairs.columns, alpha, beta, smoothed_ctr
    )


def _fit_channel_prior(histograms: pa.Table) -> pa.Table:
    """Fit the prior by coarse-to-fine grid search over its concentration (alpha + beta), optimising the mean for each."""
    sorted_histograms = histograms.sort_by(
        [("kind", "ascending"), ("value", "ascending")]
    )
    kind, value, count = (
        sorted_histograms[name].to_numpy() for name in ("kind", "value", "count")
    )
    weight = np.where(kind == 2, -count, count)

    def log_likelihood(concentration: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        prior_params = np.stack(
            [*_to_alpha_beta(concentration, log_odds), concentration], axis=1
        )
        return (
            (
                _log_gamma(prior_params[:, kind] + value)
                - _log_gamma(prior_params)[:, kind]
            )
            * weight
        ).sum(axis=1)

    low, high = 2 * MIN_PRIOR, 2 * MAX_PRIOR
    for _ in range(GRID_PASSES):
        concentration = np.geomspace(low, high, GRID_POINTS)
        min_param = np.maximum(MIN_PRIOR, concentration - MAX_PRIOR)
        log_odds, radius = np.zeros(GRID_POINTS), np.log(concentration / min_param - 1)
        # For a fixed concentration the log-likelihood is concave in the mean, so ternary search finds the maximum.
        for _ in range(SEARCH_STEPS):
            step = radius / 3
            is_increasing = log_likelihood(
                concentration, log_odds + step
            ) > log_likelihood(concentration, log_odds - step)
            log_odds, radius = (
                log_odds + np.where(is_increasing, step, -step),
                radius - step,
            )
        best_index = int(np.argmax(log_likelihood(concentration, log_odds)))
        low = concentration[max(best_index - 1, 0)]
        high = concentration[min(best_index + 1, GRID_POINTS - 1)]
    alpha, beta = np.clip(
        _to_alpha_beta(concentration[best_index], log_odds[best_index]),
        MIN_PRIOR,
        MAX_PRIOR,
    )
    return pa.table(
        {
            "channel": histograms["channel"][:1],
            "prior_alpha": [alpha],
            "prior_beta": [beta],
        }
    )


def _to_alpha_beta(
    concentration: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return concentration / (1 + np.exp(-log_odds)), concentration / (
        1 + np.exp(log_odds)
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at x + 6 and the gamma recurrence.

    The constant term is omitted because it cancels in the likelihood.
    """
    z = x + 6
    series = (
        (z - 0.5) * np.log(z)
        - z
        + (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
