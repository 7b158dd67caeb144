"""Continuous ingestion into the event log, from requests or from the delivery feed.

Any number of these streams and batch jobs can write to the same log concurrently. Late events are always accepted,
and duplicates are always dropped, however late they arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, transform
from pyspark.sql.streaming import StreamingQuery

from adfunnel import schemas
from adfunnel.operators import requests
from adfunnel.operators.deliveries import ARRIVAL_ORDER
from adfunnel.operators.requests import BATCH, SINGLE
from adfunnel.plans.parallel import run_concurrently
from adfunnel.sources import tables
from adfunnel.streaming import arrivals, runtime
from adfunnel.streaming.arrivals import Arrivals, InboxSource
from adfunnel.streaming.inbox import read_inbox
from adfunnel.streaming.intake import build_feed_sources


def start_ingest(
    spark: SparkSession,
    inbox_dir: str,
    log_path: str,
    rejected_path: str,
    receipts_path: str,
    checkpoint_dir: str,
    singles_inbox_dir: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming batch requests, and optionally single-event requests, and write deduplicated events to the log.

    With two inboxes, an event stays pending until both are complete through its arrival time. A receipt is written
    once its events are durable, either in the log or alongside the checkpoint.
    """
    write_batch = _make_request_writer(spark, log_path, rejected_path)
    receipt_log = tables.receipt_log(spark, receipts_path)
    sources = {
        BATCH: _build_request_source(spark, inbox_dir, requests.check_batch_posts)
    }
    if singles_inbox_dir is not None:
        sources[SINGLE] = _build_request_source(
            spark, singles_inbox_dir, requests.check_single_posts
        )

    def write_batch_and_receipts(batch: Arrivals) -> None:
        write_batch(batch)
        receipt_log.append_new(
            requests.receipts(batch.asides.filter(col("kind") == BATCH))
        )

    return arrivals.start(
        sources,
        requests.COPY_ORDER,
        log_path,
        write_batch_and_receipts,
        checkpoint_dir,
        interval,
    )


def start_single_ingest(
    spark: SparkSession,
    inbox_dir: str,
    log_path: str,
    rejected_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate single-event requests and write deduplicated events to the log, without waiting for batch requests."""
    sources = {
        SINGLE: _build_request_source(spark, inbox_dir, requests.check_single_posts)
    }
    write_batch = _make_request_writer(spark, log_path, rejected_path)
    return arrivals.start(
        sources, requests.COPY_ORDER, log_path, write_batch, checkpoint_dir, interval
    )


def start_feed_ingest(
    spark: SparkSession,
    inbox_dir: str,
    log_path: str,
    rejected_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the first valid delivery of each event to the log, and invalid deliveries to the rejected table."""
    write_batch = make_feed_writer(spark, log_path, rejected_path)
    return arrivals.start(
        build_feed_sources(spark, inbox_dir),
        ARRIVAL_ORDER,
        log_path,
        write_batch,
        checkpoint_dir,
        interval,
    )


def make_feed_writer(
    spark: SparkSession, log_path: str, rejected_path: str
) -> Callable[[Arrivals], None]:
    event_log = tables.event_log(spark, log_path)
    rejected_table = tables.rejected_deliveries_table(spark, rejected_path)

    def write_batch(batch: Arrivals) -> None:
        run_concurrently(
            spark,
            lambda: batch.store(event_log),
            lambda: rejected_table.append_new(batch.asides.distinct()),
        )

    return write_batch


def _make_request_writer(
    spark: SparkSession, log_path: str, rejected_path: str
) -> Callable[[Arrivals], None]:
    event_log = tables.event_log(spark, log_path)
    rejected_table = tables.rejected_requests_table(spark, rejected_path)

    def write_batch(batch: Arrivals) -> None:
        rejected_df = requests.get_rejected_requests(batch.asides)
        run_concurrently(
            spark,
            lambda: batch.store(event_log),
            lambda: rejected_table.append_new(rejected_df),
        )

    return write_batch


def _build_request_source(
    spark: SparkSession, inbox_dir: str, validate: Callable[[DataFrame], DataFrame]
) -> InboxSource:
    """Build a source that side-outputs each request for rejections and receipts, with validation errors but no event data.

    Parsing a body costs far more than shuffling it, so requests are repartitioned first and each is parsed once.
    """
    posts_df = read_inbox(spark, inbox_dir, schemas.POST).repartition("request_id")
    validated_df = runtime.repartition_for_reuse(
        requests.clear_accepted_bodies(validate(posts_df)), "request_id"
    )
    event_errors = transform(
        "events", lambda event: struct(event.faults.alias("faults"))
    )
    summaries_df = validated_df.withColumn("events", event_errors)
    copies_df = requests.with_dedup_order(
        requests.extract_accepted_events(validated_df)
    )
    return InboxSource(
        summaries_df, isnull("request_id"), copies_df, struct(*validated_df.columns)
    )
