"""End-to-end pipelines. Every stage is idempotent, so an interrupted run can be restarted from the beginning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adfunnel.functions.clock import to_utc
from adfunnel.functions.drops import BASELINE_HOURS, DEFAULT_DROP_THRESHOLD
from adfunnel.operators import detection, ranges, requests
from adfunnel.plans.alerting import raise_ctr_alerts
from adfunnel.plans.ingest import ingest_feed, store_requests
from adfunnel.plans.rollups import rebuild_daily, refresh_hourly
from adfunnel.schemas import PAIR_KEY, PAIR_HOUR_KEY
from adfunnel.sources import inputs, tables


def feed_to_alerts(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    rejected_path: str,
    hourly_path: str,
    alerts_path: str,
    as_of: datetime | None = None,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Ingest the feed, roll up changed dates and raise alerts. Return detection results for the last full hour."""
    as_of = to_utc(as_of)
    ingest_feed(spark, feed_path, log_path, rejected_path)
    refresh_hourly(spark, log_path, hourly_path)
    raise_ctr_alerts(spark, hourly_path, alerts_path, as_of, threshold, baseline_hours)
    hourly = inputs.read_hourly(spark, hourly_path)
    is_alerted = (col("relative_drop") >= threshold).eqNullSafe(True).alias("alerted")
    return (
        ranges.filter_last_full_hour(hourly, "hour", as_of)
        .join(detection.ctr_baseline(hourly, as_of, baseline_hours), list(PAIR_KEY))
        .select(
            *PAIR_HOUR_KEY, "impressions", "clicks", "ctr", "baseline_ctr", is_alerted
        )
    )


def posts_to_daily(
    spark: SparkSession,
    single_posts_path: str,
    batch_posts_path: str,
    log_path: str,
    rejected_path: str,
    daily_path: str,
) -> DataFrame:
    """Replay single-event and batch requests into the event log, then rebuild and return the daily table."""
    single_requests = requests.check_single_posts(
        inputs.read_posts(spark, single_posts_path)
    )
    batch_requests = requests.check_batch_posts(
        inputs.read_posts(spark, batch_posts_path)
    )
    event_log = tables.event_log(spark, log_path)
    rejected_table = tables.rejected_requests_table(spark, rejected_path)
    store_requests(
        single_requests.unionByName(batch_requests), event_log, rejected_table
    )
    return rebuild_daily(spark, log_path, daily_path)
