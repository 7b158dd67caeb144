"""Streams that maintain the hourly, daily and sliding-window funnel tables.

They use the same aggregations as the batch jobs. Each micro-batch emits the full totals for every row it changed,
so the upserts are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.clock import (
    LATENESS_MINUTES,
    hour_close_time,
    truncate_to_hour,
    is_late,
)
from adfunnel.functions.funnel import health_status, stage_counts
from adfunnel.operators import ranges, rollups
from adfunnel.operators.dashboard import DEFAULT_WINDOW_MINUTES, SLIDER_STEP
from adfunnel.schemas import EVENT, PAIR_KEY, PAIR_HOUR_KEY
from adfunnel.scratch import staged
from adfunnel.sources import tables
from adfunnel.sources.tables import Table
from adfunnel.streaming import runtime
from adfunnel.streaming.intake import stream_clean_feed


def _start_upsert_stream(
    table: Table, df: DataFrame, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return runtime.start(df.sparkSession, writer, checkpoint_dir, interval)


def _is_too_late_for_hour(lateness_minutes: int) -> Column:
    """Return whether an event is late, or so far out of order that its hour's state may have been evicted."""
    is_state_expired = hour_close_time("ts", lateness_minutes) <= col("clock") - lit(
        runtime.GRACE
    )
    return is_late(lateness_minutes) | is_state_expired


def start_hourly(
    spark: SparkSession,
    intake_dir: str,
    hourly_path: str,
    checkpoint_dir: str,
    lateness_minutes: int = LATENESS_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the hourly table up to date, counting events until their hour closes."""
    on_time_df = stream_clean_feed(spark, intake_dir).filter(
        ~_is_too_late_for_hour(lateness_minutes)
    )
    watermarked_df = runtime.with_arrival_watermark(
        on_time_df, runtime.GRACE, "closes_at", hour_close_time("ts", lateness_minutes)
    )
    hourly_df = rollups.compute_hourly_metrics(watermarked_df, "closes_at")
    return _start_upsert_stream(
        tables.hourly_table(spark, hourly_path), hourly_df, checkpoint_dir, interval
    )


def start_late_events(
    spark: SparkSession,
    intake_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    lateness_minutes: int = LATENESS_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write events that arrive after their hour has closed to ``late_dir``, as input for the restatement job."""
    late_df = stream_clean_feed(spark, intake_dir).filter(
        _is_too_late_for_hour(lateness_minutes)
    )
    return runtime.start(
        spark,
        late_df.writeStream.format("parquet").option("path", late_dir),
        checkpoint_dir,
        interval,
    )


def start_hourly_from_log(
    spark: SparkSession,
    log_path: str,
    hourly_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the hourly table in sync with the event log's rollup, regardless of the writer or event lateness.

    New log files only determine which rows to recompute, so the query is stateless and cannot double-count.
    The files of one append become visible one at a time and affect the same hours. Each micro-batch therefore waits for
    the log's write lease and processes all files added since the previous one, even those the source has not yet reported.
    """
    event_log, hourly_table = tables.event_log(spark, log_path), tables.hourly_table(
        spark, hourly_path
    )
    backlog_keys, processed_keys = set(_list_files_by_key(event_log)), set()

    def restate_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal processed_keys
        backlog_keys.difference_update(row.log_file for row in batch_df.collect())
        with event_log.writing():
            files_by_key = _list_files_by_key(event_log)
            new_files = [
                files_by_key[key]
                for key in files_by_key.keys() - backlog_keys - processed_keys
            ]
            new_events_df = (
                spark.read.schema(EVENT)
                .option("ignoreMissingFiles", True)
                .parquet(*new_files)
            )
        if new_files:
            _restate_hourly_metrics(
                event_log,
                hourly_table,
                None if len(new_files) == len(files_by_key) else new_events_df,
            )
        processed_keys = files_by_key.keys() - backlog_keys

    writer = runtime.select_file_keys(
        runtime.read_table_stream(spark, log_path, EVENT)
    ).writeStream.foreachBatch(restate_batch)
    return runtime.start(spark, writer, checkpoint_dir, interval)


def _list_files_by_key(table: Table) -> dict[str, str]:
    return {runtime.file_key(path): path for path in table.scan().inputFiles()}


def _restate_hourly_metrics(
    event_log: Table, hourly_table: Table, new_events_df: DataFrame | None
) -> None:
    """Recompute the hourly rows affected by ``new_events_df``, or all rows if it is ``None``."""
    with hourly_table.writing():
        if new_events_df is None:
            hourly_table.upsert(rollups.compute_hourly_metrics(event_log.read()))
            return
        with staged(
            new_events_df.select(
                *PAIR_KEY, truncate_to_hour("ts").alias("hour")
            ).distinct()
        ) as affected_keys_df:
            events_df = ranges.filter_hours(
                event_log.read(ranges.collect_distinct_dates(affected_keys_df, "hour")),
                "ts",
                affected_keys_df,
            )
            hourly_table.upsert(
                rollups.compute_hourly_metrics(events_df).join(
                    affected_keys_df, list(PAIR_HOUR_KEY), "left_semi"
                )
            )


def start_daily(
    spark: SparkSession,
    intake_dir: str,
    daily_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the daily table up to date, counting events no matter how late they arrive.

    There is no watermark, so the state holds one small row per row of the table.
    """
    daily_df = rollups.compute_daily_metrics(stream_clean_feed(spark, intake_dir))
    return _start_upsert_stream(
        tables.daily_table(spark, daily_path), daily_df, checkpoint_dir, interval
    )


def start_funnel(
    spark: SparkSession,
    intake_dir: str,
    windows_path: str,
    checkpoint_dir: str,
    minutes: int = DEFAULT_WINDOW_MINUTES,
    slide_minutes: int = SLIDER_STEP,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the sliding-window funnel table up to date, counting only events received by the end of each window."""
    windowed_df = (
        stream_clean_feed(spark, intake_dir)
        .withColumn(
            "window", window("ts", f"{minutes} minutes", f"{slide_minutes} minutes")
        )
        .filter(col("window.end") >= col("received_at"))
    )
    funnels_df = (
        runtime.with_arrival_watermark(
            windowed_df, runtime.GRACE, "window_end", col("window.end")
        )
        .groupBy(col("window.start").alias("window_start"), "window_end", *PAIR_KEY)
        .agg(*stage_counts())
        .withColumn("status", health_status())
    )
    return _start_upsert_stream(
        tables.funnel_windows_table(spark, windows_path),
        funnels_df,
        checkpoint_dir,
        interval,
    )
