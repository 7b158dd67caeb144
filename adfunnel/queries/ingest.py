"""Ingestion queries: parsing, validation, deduplication and feed health."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import deliveries, requests
from adfunnel.plans import end_to_end, ingest
from adfunnel.plans.parallel import run_concurrently
from adfunnel.queries.snapshot import SNAPSHOT_TIME, Snapshot
from adfunnel.sources import tables


def ingest_single_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new events from valid single-event requests and return the updated event log."""
    snapshot = Snapshot(spark, data_dir)
    log_path = snapshot.working_copy("events")
    return ingest.ingest_single_events(
        spark, snapshot.path("single_posts"), log_path, snapshot.output("rejected")
    )


def ingest_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new events from fully valid batch requests and return the updated event log."""
    snapshot = Snapshot(spark, data_dir)
    log_path = snapshot.working_copy("events")
    rejected_path = snapshot.output("rejected")
    receipts_path = snapshot.output("receipts")
    return ingest.ingest_event_batches(
        spark, snapshot.path("batch_posts"), log_path, rejected_path, receipts_path
    )


def concurrent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the single-event and batch ingestion jobs concurrently and return the updated event log."""
    snapshot = Snapshot(spark, data_dir)
    log_path = snapshot.working_copy("events")
    rejected_path = snapshot.output("rejected")
    receipts_path = snapshot.output("receipts")
    run_concurrently(
        spark,
        lambda: ingest.ingest_single_events(
            spark, snapshot.path("single_posts"), log_path, rejected_path
        ),
        lambda: ingest.ingest_event_batches(
            spark, snapshot.path("batch_posts"), log_path, rejected_path, receipts_path
        ),
    )
    return tables.event_log(spark, log_path).read()


def events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new events from the feed's fully valid batches and return the updated event log."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_feed(
        spark,
        snapshot.path("feed"),
        snapshot.working_copy("events"),
        snapshot.output("rejected"),
    )


def ingest_to_alerts_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, rebuild the hourly table and return each campaign/channel's alert status for the last full hour."""
    snapshot = Snapshot(spark, data_dir)
    output_paths = [snapshot.output(name) for name in ("rejected", "hourly", "alerts")]
    return end_to_end.feed_to_alerts(
        spark,
        snapshot.path("feed"),
        snapshot.working_copy("events"),
        *output_paths,
        SNAPSHOT_TIME
    )


def posts_to_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw requests into an empty event log and build the daily table from it."""
    snapshot = Snapshot(spark, data_dir)
    output_paths = [snapshot.output(name) for name in ("events", "rejected", "daily")]
    return end_to_end.posts_to_daily(
        spark,
        snapshot.path("single_posts"),
        snapshot.path("batch_posts"),
        *output_paths
    )


def events_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid single-event request into a typed event."""
    validated_df = requests.check_single_posts(Snapshot(spark, data_dir).single_posts())
    return requests.extract_accepted_events(validated_df).drop("kind", "pos")


def events_parse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batch element, typed if valid, plus one per empty or malformed request."""
    return requests.classify_batch_elements(
        requests.check_batch_posts(Snapshot(spark, data_dir).batch_posts())
    )


def events_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid single-event requests and read back their field-level validation errors."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.quarantine_invalid(
        spark, snapshot.path("single_posts"), snapshot.output("rejected")
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance status and event counts of each batch request."""
    validated_df = requests.check_batch_posts(Snapshot(spark, data_dir).batch_posts())
    return requests.receipts(validated_df).drop("received_at")


def events_batch_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct deliveries from accepted batches; one invalid row rejects its whole batch."""
    return deliveries.filter_accepted_batches(
        Snapshot(spark, data_dir).feed()
    ).distinct()


def rejected_batch_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid events that were dropped only because another row in their batch was invalid."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.salvage_rejected(
        spark,
        snapshot.path("feed"),
        snapshot.path("events"),
        snapshot.output("exports"),
    )


def events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each event's earliest delivery and its delivery count."""
    return deliveries.dedup_events(Snapshot(spark, data_dir).feed())


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivered events that differ from the stored record, with the changed fields."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.redelivery_conflicts(snapshot.feed(), snapshot.events())


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid, duplicate, late and future-dated deliveries by arrival hour."""
    return deliveries.compute_feed_health(Snapshot(spark, data_dir).feed())


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log into the store and return control totals per date."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.load_event_log(
        spark, snapshot.path("events"), snapshot.output("events")
    )
