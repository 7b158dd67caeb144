"""Jobs that import, compact and archive tables. ``kind`` is one of events, hourly, daily or alerts."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adfunnel.functions.clock import DAY
from adfunnel.functions.funnel import (
    COUNT_COLUMNS,
    sum_count,
    sum_stage_counts,
    sum_money,
)
from adfunnel.operators import rollups
from adfunnel.plans.parallel import run_concurrently
from adfunnel.sources import tables
from adfunnel.sources.tables import Table


def import_table(
    spark: SparkSession, kind: str, source_path: str, table_path: str
) -> DataFrame:
    """Load exported events, hourly, daily or alerts rows into a writable table. Return the table."""
    table = tables.open_main_table(spark, kind, table_path)
    table.load(source_path)
    return table.read()


def compact_table(
    spark: SparkSession, kind: str, table_path: str, day: date
) -> DataFrame:
    """Compact small files in one date partition of the events, hourly, daily or alerts table. Return its rows."""
    table = tables.open_main_table(spark, kind, table_path)
    table.compact(day)
    return table.read([day])


def archive_events(
    spark: SparkSession,
    log_path: str,
    archive_path: str,
    hourly_path: str,
    daily_path: str,
    previous_cutoff: date,
    cutoff: date,
) -> DataFrame:
    """Move date partitions before ``cutoff`` from the event log to an archive. Return control totals per day.

    Days in ``[previous_cutoff, cutoff)`` first get a final rollup, which reads both the log and the archive so that
    an interrupted run can be retried. Late-arriving events for earlier days are also moved but do not update the
    metrics, because the other events for those days are no longer in the log. The archive uses the same layout as
    the log and must be on the same file system.
    """
    event_log = tables.event_log(spark, log_path)
    archive = tables.event_log(spark, archive_path)
    hourly_table = tables.hourly_table(spark, hourly_path)
    daily_table = tables.daily_table(spark, daily_path)
    rollup_dates = [
        previous_cutoff + offset * DAY
        for offset in range((cutoff - previous_cutoff).days)
    ]
    with event_log.writing():
        events = event_log.read(rollup_dates).unionByName(archive.read(rollup_dates))
        run_concurrently(
            spark,
            lambda: hourly_table.upsert(rollups.compute_hourly_metrics(events)),
            lambda: daily_table.upsert(rollups.compute_daily_metrics(events)),
        )
        event_log.move_dates(cutoff, archive)
    return _compute_control_totals(event_log, archive, hourly_table, daily_table)


def _compute_control_totals(
    event_log: Table, archive: Table, hourly_table: Table, daily_table: Table
) -> DataFrame:
    sources = {
        "log_events": event_log.scan().select(col(event_log.date_column).alias("day")),
        "archived_events": archive.scan().select(col(archive.date_column).alias("day")),
        "hourly_rows": hourly_table.scan().select(
            "day", col("clicks").alias("hourly_clicks")
        ),
        "daily_rows": daily_table.scan().select("day", *COUNT_COLUMNS, "total_cost"),
    }
    tagged_sources = (df.withColumn(name, lit(1)) for name, df in sources.items())
    agg_exprs = [sum_count(name).alias(name) for name in (*sources, "hourly_clicks")]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources
    )
    return combined.groupBy("day").agg(
        *agg_exprs, *sum_stage_counts(), sum_money("total_cost").alias("total_cost")
    )
