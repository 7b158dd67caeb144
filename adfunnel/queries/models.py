"""Models fitted on the snapshot."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from adfunnel.models import (
    anomalies,
    budget,
    effects,
    forecast,
    markov,
    propensity,
    segments,
    smoothing,
)
from adfunnel.queries.snapshot import LAST_JOB_RUN_TIME, Snapshot

# Time-based train/test splits: each model is trained on data before its cutoff and evaluated on data after it.
CLICK_CUTOFF = datetime(2025, 3, 16, tzinfo=timezone.utc)
ACTIVATION_CUTOFF = datetime(2025, 3, 15, tzinfo=timezone.utc)
FORECAST_FROM = date(2025, 3, 3)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the share of signups that would be lost without it."""
    return markov.compute_removal_effects(Snapshot(spark, data_dir).events())


def campaign_channel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each campaign/channel's click-through rate into a campaign effect and a channel effect."""
    return effects.fit_campaign_channel_effects(Snapshot(spark, data_dir).events())


def ctr_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each campaign/channel's click-through rate with a prior estimated from its channel."""
    return smoothing.compute_smoothed_ctr(Snapshot(spark, data_dir).events())


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted click probability and actual outcome for each holdout impression."""
    return propensity.predict_click_probabilities(
        Snapshot(spark, data_dir).events(), CLICK_CUTOFF
    )


def activation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of activation within a day and the actual outcome for each holdout signup."""
    return propensity.predict_activation_probabilities(
        Snapshot(spark, data_dir).events(), ACTIVATION_CUTOFF
    )


def daily_clicks_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual daily clicks per campaign/channel."""
    return forecast.forecast_clicks(Snapshot(spark, data_dir).daily(), FORECAST_FROM)


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaign/channel pairs into five segments with similar funnel metrics."""
    return segments.cluster_funnel_segments(Snapshot(spark, data_dir).daily())


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hourly row for anomalies within its campaign/channel and identify the most anomalous metric."""
    return anomalies.score_anomalies(Snapshot(spark, data_dir).hourly())


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a reallocation of the same daily budget to increase expected activations, as of the last job run."""
    return budget.reallocate_budget(
        Snapshot(spark, data_dir).daily(), LAST_JOB_RUN_TIME.date()
    )


def budget_from_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a budget reallocation, estimating each campaign/channel's spend response from randomised trials."""
    snapshot = Snapshot(spark, data_dir)
    return budget.reallocate_budget(
        snapshot.daily(), LAST_JOB_RUN_TIME.date(), trials=snapshot.trials()
    )
