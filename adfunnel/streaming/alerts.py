"""Streaming click-through rate (CTR) alerts, raised as each hour closes."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.clock import LATENESS_MINUTES, expand_dates, hour_close_time
from adfunnel.functions.drops import BASELINE_HOURS, DEFAULT_DROP_THRESHOLD
from adfunnel.operators import detection, rollups
from adfunnel.operators.ranges import collect_distinct_dates, filter_hours
from adfunnel.schemas import ALERT_DEDUP_KEY, PAIR_KEY, PAIR_HOUR_KEY
from adfunnel.scratch import workspace
from adfunnel.sources import tables
from adfunnel.streaming import runtime
from adfunnel.streaming.intake import KEPT, stream_outcomes


def aggregate_closed_hours(
    outcomes_df: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Aggregate hourly metrics per pair, emitted in append mode once the intake ``clock`` reaches the hour's close.

    Tick (heartbeat) rows must advance the watermark without being counted, so they get a null ``closes_at`` and
    are filtered out only after the watermark is applied.
    """
    deadline = hour_close_time("ts", lateness_minutes)
    is_counted = (col("outcome") == KEPT) & (
        greatest("received_at", "clock") <= deadline
    )
    closes_at = when(is_counted, deadline)
    watermarked_df = runtime.with_arrival_watermark(
        outcomes_df, timedelta(0), "closes_at", closes_at
    )
    return rollups.compute_hourly_metrics(
        watermarked_df.filter(isnotnull("closes_at")), "closes_at"
    )


def start_alerts(
    spark: SparkSession,
    intake_dir: str,
    hourly_path: str,
    alerts_path: str,
    checkpoint_dir: str,
    threshold: float = DEFAULT_DROP_THRESHOLD,
    baseline_hours: int = BASELINE_HOURS,
    lateness_minutes: int = LATENESS_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each hour into the hourly table as it closes, and alert on CTR drops against that table's history."""
    hourly_table = tables.hourly_table(spark, hourly_path)
    alert_log = tables.alert_log(spark, alerts_path)
    lookback_hours = detection.history_hours(baseline_hours)
    closed_at = hour_close_time("hour", lateness_minutes)

    def upsert_and_detect_drops(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            closed_df = materialize(batch_df)
            dates = collect_distinct_dates(closed_df, "hour")
            if not dates:
                return
            with hourly_table.writing():
                hourly_table.upsert(closed_df)
                recent_df = filter_hours(
                    hourly_table.read(
                        expand_dates(dates, math.ceil(lookback_hours / 24), 0)
                    ),
                    "hour",
                    closed_df,
                    lookback_hours,
                )
                history_df = recent_df.join(
                    closed_df.select(*PAIR_KEY), list(PAIR_KEY), "left_semi"
                )
                drops_df = detection.detect_all_drops(
                    history_df, ["ctr"], threshold, baseline_hours
                )
                new_drops_df = materialize(
                    drops_df.join(closed_df, list(PAIR_HOUR_KEY), "left_semi")
                )
            alert_log.append_new(
                detection.build_alerts(new_drops_df, threshold, closed_at),
                ALERT_DEDUP_KEY,
            )

    writer = aggregate_closed_hours(
        stream_outcomes(spark, intake_dir), lateness_minutes
    ).writeStream.foreachBatch(upsert_and_detect_drops)
    return runtime.start(
        spark, writer, checkpoint_dir, interval, emits_on_watermark=True
    )
