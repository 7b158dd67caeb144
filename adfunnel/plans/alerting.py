"""Jobs that write the alert log. New alerts are deduplicated on ``ALERT_DEDUP_KEY``, regardless of ``alert_id``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adfunnel.functions.clock import HOUR, last_full_hour, to_utc
from adfunnel.functions.drops import BASELINE_HOURS, DEFAULT_DROP_THRESHOLD
from adfunnel.operators import alerts, detection
from adfunnel.schemas import ALERT_DEDUP_KEY
from adfunnel.scratch import checkpoint_reliably
from adfunnel.sources import inputs, tables
from adfunnel.sources.exports import export_parquet


def raise_ctr_alerts(
    spark: SparkSession,
    hourly_path: str,
    alerts_path: str,
    as_of: datetime | None = None,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Detect CTR drops in the last full hour and append alerts for the new ones. Return the appended alerts."""
    as_of = to_utc(as_of)
    alert_log = tables.alert_log(spark, alerts_path)
    drops = detection.detect_last_hour_drops(
        inputs.read_hourly(spark, hourly_path), as_of, threshold, baseline_hours
    )
    with alert_log.writing():
        new_alerts = checkpoint_reliably(
            alert_log.unknown(
                detection.build_alerts(drops, threshold, lit(as_of)), ALERT_DEDUP_KEY
            )
        )
        alert_log.append(new_alerts)
    return alert_log.read([last_full_hour(as_of).date()]).join(
        new_alerts, "alert_id", "left_semi"
    )


def backfill_ctr_alerts(
    spark: SparkSession,
    hourly_path: str,
    alerts_path: str,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Detect CTR drops in every stored hour, as of that hour's end, and append missing alerts. Return all drops."""
    hour_end = col("hour") + lit(HOUR)
    hourly = inputs.read_hourly(spark, hourly_path)
    drops = checkpoint_reliably(
        detection.detect_all_drops(hourly, ["ctr"], threshold, baseline_hours)
    )
    tables.alert_log(spark, alerts_path).append_new(
        detection.build_alerts(drops, threshold, hour_end), ALERT_DEDUP_KEY
    )
    return drops.withColumns(
        {"threshold_value": lit(float(threshold)), "triggered_at": hour_end}
    )


def resolve_alerts(
    spark: SparkSession,
    hourly_path: str,
    alerts_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Resolve open CTR alerts whose campaign has recovered. Return the alert log."""
    alert_log = tables.alert_log(spark, alerts_path)
    with alert_log.writing():
        alert_log.upsert(
            alerts.find_recovered_alerts(
                alert_log.read(), inputs.read_hourly(spark, hourly_path), as_of
            )
        )
    return alert_log.read()


def collapse_alerts(
    spark: SparkSession, alerts_path: str, output_dir: str
) -> DataFrame:
    """Export the deduplicated alert log. Return the exported rows."""
    return export_parquet(
        alerts.deduplicate_alerts(inputs.read_alerts(spark, alerts_path)),
        output_dir,
        "findings",
    )
