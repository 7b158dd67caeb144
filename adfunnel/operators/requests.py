"""Parse and validate raw requests into typed events, rejected requests and receipts.

``check_single_posts`` and ``check_batch_posts`` return *validated requests*, the input to the later steps.
Each validated request, accepted or not, is still one row with its events in an array, so accepting or
rejecting a whole batch needs no shuffle. The array is null if the body is malformed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from adfunnel import schemas
from adfunnel.functions import payload
from adfunnel.operators.merge import get_first_per_key

SINGLE, BATCH = "single", "batch"

# Sort order for deduplicating events. When arrival times tie, single requests sort before batches.
COPY_ORDER = ("received_at", "is_batch", "request_id", "pos")

# Sentinel position that refers to the whole request body rather than one of its events.
WHOLE_BODY = -1


def check_single_posts(posts: DataFrame) -> DataFrame:
    """Validate requests whose body should be a single event."""
    objects = F.filter(array(payload.parse_body(col("body"))), payload.is_object)
    validated = _validate_requests(posts, SINGLE, objects)
    return validated.withColumn("events", when(array_size("events") > 0, col("events")))


def check_batch_posts(posts: DataFrame) -> DataFrame:
    """Validate requests whose body should be an array of events."""
    return _validate_requests(
        posts, BATCH, payload.parse_body(col("body")).try_cast("array<variant>")
    )


def _validate_requests(posts: DataFrame, kind: str, raw_events: Column) -> DataFrame:
    """Validate the events of each request.

    Exploding a one-element array stops Spark from inlining the parsing expression into every downstream filter.
    """
    events = explode_outer(array(payload.validate_events(raw_events)))
    return posts.select(
        lit(kind).alias("kind"), *schemas.POST.names, events.alias("events")
    )


def _invalid_event_count() -> Column:
    return array_size(F.filter("events.faults", lambda errors: array_size(errors) > 0))


def _is_accepted() -> Column:
    return _invalid_event_count().eqNullSafe(0)


def clear_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Set the body of accepted requests to null, since it is not needed once their events are parsed."""
    return validated.withColumn("body", when(~_is_accepted(), col("body")))


def extract_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the events of accepted requests with their request metadata and position. Duplicates are kept."""
    request_columns = ["kind", "request_id", "received_at"]
    events = validated.filter(_is_accepted()).select(
        *request_columns, posexplode("events.event").alias("pos", "event")
    )
    return events.select(*request_columns, "pos", "event.*")


def with_dedup_order(accepted: DataFrame) -> DataFrame:
    """Replace ``kind`` with ``is_batch`` so that accepted events can be sorted by ``COPY_ORDER``."""
    return accepted.withColumn("is_batch", col("kind") == BATCH).drop("kind")


def deduplicate_accepted_events(accepted: DataFrame) -> DataFrame:
    """Return the first accepted event for each ``event_id``."""
    return get_first_per_key(
        with_dedup_order(accepted), ["event_id"], COPY_ORDER
    ).select(*schemas.EVENT.names)


def classify_batch_elements(validated: DataFrame) -> DataFrame:
    """Classify each element independently as valid or invalid. An empty or malformed request yields one row."""
    flagged = validated.withColumn("malformed", isnull("events"))
    elements = flagged.select(
        "request_id", "malformed", posexplode_outer("events").alias("pos", "element")
    )
    is_valid = array_size("element.faults") == 0
    status = (
        when(col("malformed"), "malformed")
        .when(col("pos").isNull(), "empty")
        .when(is_valid, "valid")
        .otherwise("invalid")
    )
    return elements.select(
        "request_id",
        coalesce("pos", lit(WHOLE_BODY)).alias("pos"),
        status.alias("status"),
        when(is_valid, col("element.event")).alias("event"),
    ).select("request_id", "pos", "status", "event.*")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, each with its body and all of its validation errors."""
    malformed_error = array(
        payload.build_validation_error(lit(WHOLE_BODY), "body", lit("malformed"))
    )
    errors = coalesce(flatten("events.faults"), malformed_error)
    return validated.filter(~_is_accepted()).select(
        "kind", *schemas.POST.names, errors.alias("faults")
    )


def explode_validation_errors(rejected: DataFrame) -> DataFrame:
    """Return one row per validation error of each rejected request."""
    return rejected.select("request_id", inline("faults"))


def receipts(validated: DataFrame) -> DataFrame:
    """Build the acknowledgement for each request. ``ingested`` counts accepted events, including duplicates."""
    submitted = array_size("events").cast("long")
    return validated.select(
        "request_id",
        "received_at",
        _is_accepted().alias("accepted"),
        submitted.alias("submitted"),
        _invalid_event_count().cast("long").alias("invalid_events"),
        when(_is_accepted(), submitted).otherwise(0).alias("ingested"),
    )
