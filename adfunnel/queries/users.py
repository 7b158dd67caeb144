"""User-level queries: journeys, attribution and audiences."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import attribution, audiences, journeys, sessions
from adfunnel.queries.snapshot import Snapshot


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each of the four funnel stages in order, per campaign and channel."""
    return journeys.user_funnel(Snapshot(spark, data_dir).events())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, split at gaps over 30 minutes, with their entry campaign, channel and funnel counts."""
    return sessions.user_sessions(Snapshot(spark, data_dir).events())


def stage_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between consecutive funnel stages for each channel."""
    return journeys.stage_lags(Snapshot(spark, data_dir).events())


def orphan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks, signups and activations whose preceding funnel stage is missing from the event log."""
    return journeys.orphan_conversions(Snapshot(spark, data_dir).events())


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate by the number of times the user has seen the campaign."""
    return journeys.ctr_by_exposure(Snapshot(spark, data_dir).events())


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signup cohorts per channel and their activations over the following week."""
    return journeys.signup_cohorts(Snapshot(spark, data_dir).events())


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of five or more clicks, at most 30 seconds apart, with the same user, campaign and channel."""
    return journeys.click_bursts(Snapshot(spark, data_dir).events())


def click_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess clicks and spend from bursts per campaign and channel, and the CTR without those clicks."""
    events = Snapshot(spark, data_dir).events()
    return journeys.compute_burst_impact(events, journeys.click_bursts(events))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signup to the user's last click within a seven-day lookback window."""
    return attribution.attribute_last_click(Snapshot(spark, data_dir).events())


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credit per campaign and channel, splitting each signup equally across the prior seven days' touchpoints."""
    return attribution.attribute_linear(Snapshot(spark, data_dir).events())


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users by channel sequence and compute the signup conversion rate of each path."""
    return attribution.conversion_paths(Snapshot(spark, data_dir).events())


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's exact reach and impression frequency distribution."""
    return audiences.compute_reach_frequency(Snapshot(spark, data_dir).events())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign, return the top five other campaigns by number of shared users."""
    return audiences.compute_audience_overlap(Snapshot(spark, data_dir).events())


def audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns whose click audiences overlap."""
    return audiences.group_campaigns_by_audience(Snapshot(spark, data_dir).events())
