"""Rollup queries: building, backfilling and reconciling the hourly and daily tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.clock import DAY
from adfunnel.operators import deliveries, ranges, rollups
from adfunnel.plans import maintenance
from adfunnel.plans import rollups as jobs
from adfunnel.queries.snapshot import LOG_START_TIME, SNAPSHOT_TIME, Snapshot

KEEP_EVENTS_FROM = date(2025, 3, 14)


def hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last full hour's metrics and return the updated hourly table."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.hourly_rollup(
        spark, snapshot.path("events"), snapshot.working_copy("hourly"), SNAPSHOT_TIME
    )


def daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last full day's metrics and return the updated daily table."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.daily_rollup(
        spark,
        snapshot.path("events"),
        snapshot.working_copy("daily"),
        SNAPSHOT_TIME.date() - DAY,
    )


def hourly_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last full hour's metrics from the event log, as a dry run of the hourly job."""
    return rollups.compute_hourly_metrics(
        ranges.filter_last_full_hour(
            Snapshot(spark, data_dir).events(), "ts", SNAPSHOT_TIME
        )
    )


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly table from the full event log."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.rebuild_hourly(
        spark, snapshot.path("events"), snapshot.output("hourly")
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table from the full event log."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.rebuild_daily(spark, snapshot.path("events"), snapshot.output("daily"))


def daily_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly table to daily metrics, for periods no longer retained in the event log."""
    return rollups.daily_from_hourly(Snapshot(spark, data_dir).hourly())


def hourly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missing full hours and return the updated hourly table."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.catch_up_hourly(
        spark, snapshot.path("events"), snapshot.working_copy("hourly"), SNAPSHOT_TIME
    )


def late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the hourly rows affected by late-arriving events in the feed."""
    snapshot = Snapshot(spark, data_dir)
    log_path = snapshot.working_copy("events")
    hourly_path = snapshot.working_copy("hourly")
    return jobs.restate_late_events(
        spark, snapshot.path("feed"), log_path, hourly_path, only_new=True
    )


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic and spend that arrive too late for the hourly job, per campaign/channel and day."""
    return deliveries.late_event_loss(Snapshot(spark, data_dir).feed())


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the hourly table and the event log, over the full hours the log covers."""
    snapshot = Snapshot(spark, data_dir)
    return rollups.reconcile_hourly(
        snapshot.events(), snapshot.hourly(), LOG_START_TIME, SNAPSHOT_TIME
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the daily and hourly tables, plus daily rows outside the hourly date range."""
    snapshot = Snapshot(spark, data_dir)
    return rollups.reconcile_daily(snapshot.hourly(), snapshot.daily())


def event_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and archive expired events, then return per-day control totals for each table."""
    snapshot = Snapshot(spark, data_dir)
    log_path, hourly_path, daily_path = map(
        snapshot.working_copy, ["events", "hourly", "daily"]
    )
    cutoffs = LOG_START_TIME.date(), KEEP_EVENTS_FROM
    return maintenance.archive_events(
        spark, log_path, snapshot.output("archive"), hourly_path, daily_path, *cutoffs
    )
