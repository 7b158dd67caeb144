"""Validation, deduplication and auditing of the decoded delivery feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from adfunnel import schemas
from adfunnel.functions.clock import LATENESS_MINUTES, to_day, truncate_to_hour, is_late
from adfunnel.functions.funnel import (
    CLICK,
    IMPRESSION,
    is_funnel_event,
    is_event_type,
    sum_money,
    rate,
)
from adfunnel.operators.merge import (
    get_first_per_key,
    prefilter_by_keys,
    filter_new_rows,
)
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably

# Rows with the same key are duplicates of a single delivery.
DELIVERY_KEY = ("batch_id", "pos")
ARRIVAL_ORDER = ("received_at", *DELIVERY_KEY)
REQUIRED_FIELDS = tuple(name for name in schemas.EVENT.names if name != "cost")


def is_valid_delivery() -> Column:
    """Return whether a delivery has a funnel event type and all required fields (cost is optional). Never null."""
    is_valid = is_funnel_event()
    for name in REQUIRED_FIELDS:
        is_valid &= isnotnull(name)
    return is_valid


def with_default_cost(df: DataFrame) -> DataFrame:
    return df.withColumn("cost", coalesce("cost", lit(0).cast(schemas.MONEY)))


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that pass row-level validation, regardless of the rest of their batch."""
    return with_default_cost(feed.filter(is_valid_delivery()))


def get_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the first valid delivery of each event, even if later duplicates differ."""
    return get_first_per_key(filter_valid_deliveries(feed), ["event_id"], ARRIVAL_ORDER)


def dedup_events(feed: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first valid delivery of each and adding its delivery count."""
    delivery_counts = (
        filter_valid_deliveries(feed)
        .groupBy("event_id")
        .agg(count_distinct(*DELIVERY_KEY).alias("deliveries"))
    )
    return (
        get_first_deliveries(feed)
        .join(delivery_counts, "event_id")
        .select(*schemas.EVENT.names, "received_at", "deliveries")
    )


def _find_invalid_batches(feed: DataFrame) -> DataFrame:
    """Return the batches that contain an invalid row."""
    return prepare_skew_join_lookup(
        feed.filter(~is_valid_delivery()).select("batch_id").distinct()
    ).withColumn("spoiled", lit(True))


def filter_accepted_batches(feed: DataFrame) -> DataFrame:
    """Return the deliveries from batches in which every row is valid."""
    return filter_valid_deliveries(feed).join(
        _find_invalid_batches(feed), "batch_id", "left_anti"
    )


def faults() -> Column:
    """Return a message listing a delivery's validation errors."""
    null_errors = [when(isnull(name), f"{name} is null") for name in REQUIRED_FIELDS]
    return concat_ws(
        "; ", *null_errors, when(~is_funnel_event(), "event_type is unknown")
    )


def get_rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return every delivery from batches that contain an invalid row, with its rejection reason."""
    reason = when(is_valid_delivery(), "another row of the batch is invalid").otherwise(
        faults()
    )
    return (
        feed.join(_find_invalid_batches(feed), "batch_id", "left_semi")
        .distinct()
        .withColumn("reason", reason)
    )


def recover_rejected_events(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Return the first delivery of each valid event that arrived only in rejected batches and is not in the log."""
    flagged = filter_valid_deliveries(feed).join(
        _find_invalid_batches(feed), "batch_id", "left"
    )
    always_rejected = every(isnotnull("spoiled")).alias("always_refused")
    key = ["event_id"]
    rejected_events = checkpoint_reliably(
        get_first_per_key(flagged, key, ARRIVAL_ORDER, always_rejected).filter(
            "always_refused"
        )
    )
    return filter_new_rows(
        rejected_events, prefilter_by_keys(rejected_events, events, key), key
    ).select(*schemas.EVENT.names, *DELIVERY_KEY)


def redelivery_conflicts(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Return deliveries that differ from the stored version of their event. The log ignores these changes."""
    compared_fields = [name for name in schemas.EVENT.names if name != "event_id"]
    candidate_events = prefilter_by_keys(feed, events, ["event_id"])
    stored_events = with_default_cost(candidate_events).select(
        "event_id", struct(*compared_fields).alias("stored")
    )
    changed_fields = [
        when(col(name) != col(f"stored.{name}"), name) for name in compared_fields
    ]
    return (
        filter_valid_deliveries(feed)
        .join(stored_events, "event_id")
        .select(
            *DELIVERY_KEY,
            "event_id",
            concat_ws(",", *changed_fields).alias("changed_fields"),
            (col("cost") - col("stored.cost"))
            .cast(schemas.MONEY_SUM)
            .alias("cost_change"),
        )
        .filter(col("changed_fields") != "")
        .distinct()
    )


def compute_feed_health(
    feed: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count batches and invalid, first-time (``fresh``), resent, late and future-dated deliveries per arrival hour."""
    received_hour = truncate_to_hour("received_at").alias("received_hour")
    batch_counts = (
        feed.select(received_hour, *DELIVERY_KEY, is_valid_delivery().alias("valid"))
        .distinct()
        .groupBy("received_hour", "batch_id")
        .agg(count("*").alias("deliveries"), count_if(~col("valid")).alias("invalid"))
    )
    hourly_volume = batch_counts.groupBy("received_hour").agg(
        count("*").alias("batches"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("invalid").alias("invalid"),
    )
    delivery_times = filter_valid_deliveries(feed).select(
        "event_id", "ts", *ARRIVAL_ORDER
    )
    first_delivery_counts = (
        get_first_per_key(delivery_times, ["event_id"], ARRIVAL_ORDER)
        .groupBy(received_hour)
        .agg(
            count("*").alias("fresh"),
            count_if(is_late(lateness_minutes)).alias("late"),
            count_if(col("ts") > col("received_at")).alias("future_dated"),
        )
    )
    resent_count = (col("deliveries") - col("invalid") - col("fresh")).alias("resent")
    joined = hourly_volume.join(first_delivery_counts, "received_hour", "left").fillna(
        0
    )
    return joined.select(
        *hourly_volume.columns, "fresh", resent_count, "late", "future_dated"
    )


def late_event_loss(
    feed: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute, per pair and day, the events and spend that arrived after their hour had closed."""
    is_late_event = is_late(lateness_minutes)
    is_click = is_event_type(CLICK)
    is_impression = is_event_type(IMPRESSION)
    return (
        get_first_deliveries(feed)
        .groupBy(*PAIR_KEY, to_day("ts").alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(is_late_event).alias("missed_events"),
            count_if(is_late_event & is_click).alias("missed_clicks"),
            sum_money(when(is_late_event & is_click, col("cost"))).alias("missed_cost"),
            rate(count_if(is_click), count_if(is_impression)).alias("ctr_complete"),
            rate(
                count_if(is_click & ~is_late_event),
                count_if(is_impression & ~is_late_event),
            ).alias("ctr_in_time"),
        )
    )
