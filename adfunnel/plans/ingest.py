"""Jobs that validate incoming events and append them to the event log.

Events are deduplicated on ``event_id``: the first write wins and stored rows are immutable. Every write
inserts only missing rows, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from adfunnel.functions.funnel import total_spend
from adfunnel.operators import deliveries, requests
from adfunnel.plans.parallel import run_concurrently
from adfunnel.scratch import staged
from adfunnel.sources import inputs, tables
from adfunnel.sources.exports import export_parquet
from adfunnel.sources.tables import Table


def store_requests(
    validated: DataFrame,
    event_log: Table,
    rejected_table: Table,
    receipt_log: Table | None = None,
) -> None:
    """Write accepted events, rejected requests and, optionally, receipts.

    The input is staged so that request bodies are parsed only once. Receipts are written after the events they confirm.
    """
    with staged(requests.clear_accepted_bodies(validated)) as parsed:
        run_concurrently(
            parsed.sparkSession,
            lambda: rejected_table.append_new(requests.get_rejected_requests(parsed)),
            lambda: event_log.append_new(
                requests.deduplicate_accepted_events(
                    requests.extract_accepted_events(parsed)
                )
            ),
        )
        if receipt_log is not None:
            receipt_log.append_new(requests.receipts(parsed))


def ingest_single_events(
    spark: SparkSession, posts_path: str, log_path: str, rejected_path: str
) -> DataFrame:
    """Validate single-event requests and append new events to the log. Return the log."""
    event_log = tables.event_log(spark, log_path)
    validated = requests.check_single_posts(inputs.read_posts(spark, posts_path))
    store_requests(
        validated, event_log, tables.rejected_requests_table(spark, rejected_path)
    )
    return event_log.read()


def ingest_event_batches(
    spark: SparkSession,
    posts_path: str,
    log_path: str,
    rejected_path: str,
    receipts_path: str,
) -> DataFrame:
    """Accept or reject each batch request as a whole and append new events to the log. Return the log."""
    event_log = tables.event_log(spark, log_path)
    validated = requests.check_batch_posts(inputs.read_posts(spark, posts_path))
    rejected_table = tables.rejected_requests_table(spark, rejected_path)
    receipt_log = tables.receipt_log(spark, receipts_path)
    store_requests(validated, event_log, rejected_table, receipt_log)
    return event_log.read()


def ingest_feed(
    spark: SparkSession, feed_path: str, log_path: str, rejected_path: str
) -> DataFrame:
    """Append new events from fully valid delivery batches to the log. Return the log."""
    feed = inputs.read_feed(spark, feed_path)
    event_log = tables.event_log(spark, log_path)
    rejected_table = tables.rejected_deliveries_table(spark, rejected_path)
    with staged(
        deliveries.get_first_deliveries(deliveries.filter_accepted_batches(feed))
    ) as accepted_events:
        run_concurrently(
            spark,
            lambda: rejected_table.append_new(deliveries.get_rejected_deliveries(feed)),
            lambda: event_log.append_new(accepted_events),
        )
    return event_log.read()


def quarantine_invalid(
    spark: SparkSession, posts_path: str, rejected_path: str
) -> DataFrame:
    """Quarantine invalid single-event requests without storing any events. Return the field-level validation errors."""
    rejected_table = tables.rejected_requests_table(spark, rejected_path)
    rejected_table.append_new(
        requests.get_rejected_requests(
            requests.check_single_posts(inputs.read_posts(spark, posts_path))
        )
    )
    return requests.explode_validation_errors(
        rejected_table.read().filter(col("kind") == requests.SINGLE)
    ).drop("pos")


def salvage_rejected(
    spark: SparkSession, feed_path: str, log_path: str, output_dir: str
) -> DataFrame:
    """Export valid events from rejected batches for resubmission. Return the exported events."""
    recovered_events = deliveries.recover_rejected_events(
        inputs.read_feed(spark, feed_path), inputs.read_events(spark, log_path)
    )
    return export_parquet(recovered_events, output_dir, "salvaged_events")


def load_event_log(spark: SparkSession, source_path: str, log_path: str) -> DataFrame:
    """Load exported events unchanged into the date-partitioned event log. Return control totals per date."""
    event_log = tables.event_log(spark, log_path)
    event_log.load(source_path)
    return (
        event_log.scan()
        .groupBy(event_log.date_column)
        .agg(
            count("*").alias("events"),
            count_distinct("campaign_id").alias("campaigns"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(isnull("cost")).alias("null_costs"),
            total_spend().alias("total_cost"),
        )
    )
