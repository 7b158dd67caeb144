"""Jobs that keep the hourly and daily tables in sync with the event log.

Each job recomputes complete rows from the log and upserts them, so reruns are idempotent.
"""

from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, zeroifnull

from adfunnel import schemas
from adfunnel.files import Location
from adfunnel.functions.clock import LATENESS_MINUTES, last_full_hour, to_utc
from adfunnel.functions.funnel import COUNT_COLUMNS
from adfunnel.operators import deliveries, ranges, rollups
from adfunnel.schemas import PAIR_HOUR_KEY
from adfunnel.scratch import checkpoint_reliably, staged
from adfunnel.sources import inputs, tables

# Marker file in the hourly table. Each line is the digest of one log partition's file listing at the last refresh.
ROLLUP_MARKER = "_ROLLED_UP"


def hourly_rollup(
    spark: SparkSession, log_path: str, hourly_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Roll up the last full hour into the hourly table. Return the table."""
    as_of = to_utc(as_of)
    hourly_table = tables.hourly_table(spark, hourly_path)
    events = inputs.read_events(spark, log_path, last_full_hour(as_of).date())
    hourly_table.upsert(
        rollups.compute_hourly_metrics(
            ranges.filter_last_full_hour(events, "ts", as_of)
        )
    )
    return hourly_table.read()


def daily_rollup(
    spark: SparkSession, log_path: str, daily_path: str, day: date
) -> DataFrame:
    """Roll up one day into the daily table. Return the table."""
    daily_table = tables.daily_table(spark, daily_path)
    daily_table.upsert(
        rollups.compute_daily_metrics(
            ranges.filter_day(inputs.read_events(spark, log_path, day), "ts", day)
        )
    )
    return daily_table.read()


def rebuild_hourly(spark: SparkSession, log_path: str, hourly_path: str) -> DataFrame:
    """Roll up every hour in the log, preserving existing rows that have no events in it. Return the table."""
    hourly_table = tables.hourly_table(spark, hourly_path)
    hourly_table.upsert(
        rollups.compute_hourly_metrics(inputs.read_events(spark, log_path))
    )
    return hourly_table.read()


def refresh_hourly(spark: SparkSession, log_path: str, hourly_path: str) -> DataFrame:
    """Incrementally roll up the log partitions whose files changed since the last refresh. Return the table.

    Files are listed before they are read, and the marker is updated after the upsert. An interrupted run or a
    concurrent append can therefore cause the next refresh to reprocess a partition, but never to skip one.
    """
    event_log = tables.event_log(spark, log_path)
    hourly_table = tables.hourly_table(spark, hourly_path)
    marker_file = hourly_table.location / ROLLUP_MARKER
    with hourly_table.writing():
        processed_digests = (
            set(marker_file.read_bytes().split()) if marker_file.exists() else set()
        )
        digests = {
            day: _hash_directory_listing(partition_dir)
            for day, partition_dir in inputs.list_date_partitions(
                event_log.location
            ).items()
        }
        if changed_dates := [
            day for day, digest in digests.items() if digest not in processed_digests
        ]:
            hourly_table.upsert(
                rollups.compute_hourly_metrics(event_log.read(changed_dates))
            )
            marker_file.write_bytes(b"\n".join(digests.values()))
    return hourly_table.read()


def _hash_directory_listing(directory: Location) -> bytes:
    return (
        sha256("/".join([directory.name, *directory.names()]).encode())
        .hexdigest()
        .encode()
    )


def rebuild_daily(spark: SparkSession, log_path: str, daily_path: str) -> DataFrame:
    """Roll up every day in the log, preserving existing rows that have no events in it. Return the table."""
    daily_table = tables.daily_table(spark, daily_path)
    daily_table.upsert(
        rollups.compute_daily_metrics(inputs.read_events(spark, log_path))
    )
    return daily_table.read()


def catch_up_hourly(
    spark: SparkSession, log_path: str, hourly_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Backfill completed hours that are missing from the hourly table after an outage. Return the table.

    The write is atomic because a partially written hour would no longer be detected as missing.
    """
    hourly_table = tables.hourly_table(spark, hourly_path)
    with hourly_table.writing():
        hourly_table.upsert_whole(
            rollups.compute_missing_hours(
                inputs.read_events(spark, log_path), hourly_table.scan(), as_of
            )
        )
    return hourly_table.read()


def restate_late_events(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    hourly_path: str,
    lateness_minutes: int = LATENESS_MINUTES,
    only_new: bool = False,
) -> DataFrame:
    """Append a feed's new events and recompute the hours with late-arriving events. Return the restated rows.

    By default, a late event triggers a restatement even if another job has already logged it. An existing row that
    counts more events than the log contains is left unchanged, since the log is either behind for that hour or
    has expired its events.

    With ``only_new``, the log is assumed to be complete, and only events appended by this run can count as late. The
    hourly table is written before the log, as a failure between the two writes would otherwise leave those hours stale.
    """
    event_log = tables.event_log(spark, log_path)
    hourly_table = tables.hourly_table(spark, hourly_path)
    feed_events = deliveries.get_first_deliveries(inputs.read_feed(spark, feed_path))
    event_count = sum(map(zeroifnull, COUNT_COLUMNS))
    with staged(
        feed_events
    ) as staged_events, event_log.writing(), hourly_table.writing(), staged(
        event_log.unknown(staged_events)
    ) as new_events:
        late_hours = rollups.find_late_hours(
            new_events if only_new else staged_events, lateness_minutes
        )
        affected_dates = ranges.collect_distinct_dates(late_hours, "hour")
        restated = checkpoint_reliably(
            rollups.compute_hourly_metrics(
                event_log.read(affected_dates).unionByName(
                    new_events.select(*schemas.EVENT.names)
                )
            )
            .join(late_hours, list(PAIR_HOUR_KEY))
            .join(
                hourly_table.read(affected_dates).select(
                    *PAIR_HOUR_KEY, event_count.alias("stored_events")
                ),
                list(PAIR_HOUR_KEY),
                "left",
            )
            .filter(lit(only_new) | (event_count >= zeroifnull("stored_events")))
            .select(
                *schemas.HOURLY.names,
                "late_events",
                isnotnull("stored_events").alias("replaced"),
            )
        )
        hourly_table.upsert(restated)
        event_log.append(new_events)
    return restated
