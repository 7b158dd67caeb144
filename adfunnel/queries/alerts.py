"""Queries for drop detection and alert management."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import alerts, clean_baseline, detection
from adfunnel.plans import alerting, serving
from adfunnel.queries.snapshot import LAST_JOB_RUN_TIME, Snapshot


def ctr_drop_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CTR alert job for the last full hour and return the alerts it appends to the log."""
    snapshot = Snapshot(spark, data_dir)
    return alerting.raise_ctr_alerts(
        spark,
        snapshot.path("hourly"),
        snapshot.working_copy("alerts"),
        LAST_JOB_RUN_TIME,
    )


def ctr_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last full hour's CTR drops, including those already logged, as a dry run of the alert job."""
    return detection.detect_last_hour_drops(
        Snapshot(spark, data_dir).hourly(), LAST_JOB_RUN_TIME
    )


def ctr_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign-channel pair's CTR in the last full hour with its baseline, even if it would not alert."""
    return detection.ctr_baseline(Snapshot(spark, data_dir).hourly(), LAST_JOB_RUN_TIME)


def ctr_drop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new alert log with all historical CTR drops and return the drops."""
    snapshot = Snapshot(spark, data_dir)
    return alerting.backfill_ctr_alerts(
        spark, snapshot.path("hourly"), snapshot.output("alerts")
    )


def conversion_drop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical drops in signup rate or activation rate."""
    return detection.detect_all_drops(
        Snapshot(spark, data_dir).hourly(), ["click_to_signup", "signup_to_activation"]
    )


def ctr_drop_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection result for every stored hour, excluding alerted hours from later baselines."""
    return clean_baseline.detect_clean_baseline_drops(
        Snapshot(spark, data_dir).hourly()
    )


def ctr_drop_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical CTR drops that are statistically significant for their traffic volume."""
    return detection.detect_significant_drops(Snapshot(spark, data_dir).hourly())


def silent_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign-channel pairs that have stopped reporting, which drop detection does not catch."""
    return detection.find_inactive_pairs(
        Snapshot(spark, data_dir).hourly(), LAST_JOB_RUN_TIME
    )


def detector_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of twelve detector configurations would have raised."""
    return detection.backtest_thresholds(Snapshot(spark, data_dir).hourly())


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts, including resolved ones."""
    return serving.recent_alerts(spark, Snapshot(spark, data_dir).path("alerts"))


def unresolved_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent unresolved alerts."""
    return serving.recent_alerts(
        spark, Snapshot(spark, data_dir).path("alerts"), unresolved_only=True
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent alerts with their observed and expected values."""
    return alerts.alert_feed(Snapshot(spark, data_dir).alerts())


def alerts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert log to one row per metric, campaign, channel and hour, each with a deterministic ID."""
    snapshot = Snapshot(spark, data_dir)
    return alerting.collapse_alerts(
        spark, snapshot.path("alerts"), snapshot.output("exports")
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerted hours into incidents, with the affected traffic and spend."""
    snapshot = Snapshot(spark, data_dir)
    return alerts.group_into_incidents(snapshot.alerts(), snapshot.hourly())


def alert_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve CTR alerts for recovered campaign-channel pairs and return the updated alert log."""
    snapshot = Snapshot(spark, data_dir)
    return alerting.resolve_alerts(
        spark,
        snapshot.path("hourly"),
        snapshot.working_copy("alerts"),
        LAST_JOB_RUN_TIME,
    )
