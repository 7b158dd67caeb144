"""The first stage of the metric streams: validate deliveries and deduplicate them, keeping the first arrival.

Output is written to ``<intake_dir>/micro_batch=<n>/outcome=<outcome>``, with the columns of the feed:

``kept``     the first valid delivery of an event; these rows make up the clean feed
``stored``   the first valid delivery of an event whose ID is already in the event log
``invalid``  a delivery that failed validation, with the ``reason``; excluded from deduplication
``tick``     a heartbeat row, written last, that advances the ``clock``

A row's ``clock`` is a timestamp through which all deliveries were published before that row. Consumers derive their
watermark from it, so they can split the files of a micro-batch in any way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adfunnel import schemas
from adfunnel.files import Location, OwnFolder
from adfunnel.functions.clock import EPOCH
from adfunnel.operators.deliveries import (
    ARRIVAL_ORDER,
    faults,
    is_valid_delivery,
    filter_valid_deliveries,
)
from adfunnel.sources import inputs
from adfunnel.streaming import arrivals, runtime
from adfunnel.streaming.arrivals import Arrivals, InboxSource, instant
from adfunnel.streaming.inbox import read_inbox, write_timestamp_file

KEPT = "kept"
STORED = "stored"
INVALID = "invalid"
TICK = "tick"
INTAKE_SCHEMA = (
    StructType(list(schemas.REJECTED_DELIVERY))
    .add("clock", schemas.TIMESTAMP)
    .add("micro_batch", schemas.LONG)
    .add("outcome", schemas.STRING)
)


def build_feed_sources(spark: SparkSession, inbox_dir: str) -> dict[str, InboxSource]:
    """Build the delivery feed source, routing invalid deliveries and their rejection reasons to the side output."""
    feed_df = read_inbox(spark, inbox_dir, schemas.DELIVERY)
    rejected_record = when(
        ~is_valid_delivery(), struct(*schemas.DELIVERY.names, faults().alias("reason"))
    )
    return {
        "feed": InboxSource(
            feed_df,
            isnull("batch_id"),
            filter_valid_deliveries(feed_df),
            rejected_record,
        )
    }


def start_intake(
    spark: SparkSession,
    inbox_dir: str,
    intake_dir: str,
    log_path: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate and deduplicate deliveries into a clean feed, excluding events already in ``log_path`` if given.

    Each micro-batch is published atomically with a single directory rename. The checkpoint is stored
    inside ``intake_dir`` because the output directories are numbered by its micro-batch IDs.
    """
    intake_root = Location(spark, intake_dir)

    def publish_batch(batch: Arrivals) -> None:
        target_dir = intake_root / f"micro_batch={batch.micro_batch}"
        if target_dir.exists():
            return
        events_df = batch.events.withColumn(
            "outcome", when(col("is_stored"), STORED).otherwise(KEPT)
        )
        invalid_df = batch.asides.withColumn("outcome", lit(INVALID))
        outcomes_df = invalid_df.unionByName(
            events_df.drop("is_stored"), allowMissingColumns=True
        )
        staging_dir = OwnFolder.create(intake_root / "_drafts", "micro-batch")
        prev_watermark = instant(batch.before.settled) or EPOCH
        outcomes_df.withColumn("clock", lit(prev_watermark)).write.mode(
            "append"
        ).partitionBy("outcome").parquet(staging_dir.path)
        write_timestamp_file(
            staging_dir / f"outcome={TICK}",
            "clock",
            instant(batch.after.settled) or prev_watermark,
        )
        staging_dir.move_to(target_dir)

    checkpoint_dir = (intake_root / "_checkpoint").path
    return arrivals.start(
        build_feed_sources(spark, inbox_dir),
        ARRIVAL_ORDER,
        log_path,
        publish_batch,
        checkpoint_dir,
        interval,
    )


def stream_outcomes(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stream all intake output, regardless of outcome."""
    return runtime.build_file_stream_reader(spark, INTAKE_SCHEMA).parquet(intake_dir)


def _select_kept_events(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(col("outcome") == KEPT).select(
        *schemas.DELIVERY.names, "clock"
    )


def stream_clean_feed(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Stream the valid, deduplicated events with the intake's ``clock`` column."""
    return _select_kept_events(stream_outcomes(spark, intake_dir))


def read_clean_feed(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Read the valid, deduplicated events published so far."""
    return _select_kept_events(
        inputs.read_parquet(spark, intake_dir, INTAKE_SCHEMA)
    ).drop("clock")
