"""Strict parsing and validation of JSON events using Spark's variant type.

``from_json`` coerces numbers to strings and cannot distinguish a missing field from an explicit null.
A variant preserves both distinctions. Each ``parse_*`` function returns null for invalid input.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    substring,
    timestamp_micros,
    transform,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from adfunnel.functions.clock import MICROSECOND
from adfunnel.functions.funnel import STAGES
from adfunnel.schemas import MONEY

# An event timestamp is an ISO-8601 string with an optional UTC offset, or a number of epoch seconds or milliseconds.
ISO_TIMESTAMP_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
EPOCH_MILLIS_THRESHOLD = 20_000_000_000
FIRST_MICROS, LAST_MICROS = (
    (bound - datetime(1970, 1, 1)) // MICROSECOND
    for bound in (datetime.min, datetime.max)
)

NUMERIC_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?\s*\z"


def parse_body(body: Column) -> Column:
    """Parse the body as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is wrapped
    in an array with its checksum as a sentinel, and the second parsed element must equal that checksum.
    """
    checksum = xxhash64(body).cast("string")
    wrapped = try_parse_json(concat(lit("["), body, lit(","), checksum, lit("]")))
    verified = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "string") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<event_id: variant>").isNotNull()


def parse_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_event_type(value: Column) -> Column:
    return _parse_as_string(value, lambda text: when(text.isin(*STAGES), text))


def parse_ts(value: Column) -> Column:
    """Parse a timestamp in the years 1 to 9999, truncated to microsecond precision."""
    variant_type = schema_of_variant(value)
    micros = when(
        variant_type == "STRING", _parse_as_string(value, _parse_iso_micros)
    ).when(
        variant_type != "BOOLEAN", _epoch_to_micros(value.try_cast("decimal(38,22)"))
    )
    in_range = F.filter(array(micros), lambda x: x.between(FIRST_MICROS, LAST_MICROS))
    return timestamp_micros(get(in_range, 0))


def parse_cost(value: Column) -> Column:
    """Parse a number or numeric string as ``MONEY``, rounding half up. A missing cost defaults to 0."""
    amount = _parse_as_string(
        value, lambda text: when(text.rlike(NUMERIC_PATTERN), text.try_cast(MONEY))
    )
    return when(value.isNull(), lit(0).cast(MONEY)).otherwise(amount)


FIELD_PARSERS = {
    "event_id": parse_text,
    "ts": parse_ts,
    "event_type": parse_event_type,
    "user_id": parse_text,
    "campaign_id": parse_text,
    "channel": parse_text,
    "cost": parse_cost,
}


def validate_events(values: Column) -> Column:
    """Return the typed ``event`` and its validation errors (``faults``) for each JSON value in an array."""
    raw_schema = f"struct<{', '.join(f'{name}: variant' for name in FIELD_PARSERS)}>"
    raw_events = values.try_cast(f"array<{raw_schema}>")
    return transform(transform(raw_events, _with_typed_fields), _with_validation_errors)


def _with_typed_fields(given: Column) -> Column:
    typed_fields = [
        parse(given[name]).alias(name) for name, parse in FIELD_PARSERS.items()
    ]
    return struct(given.alias("given"), struct(*typed_fields).alias("event"))


def _with_validation_errors(parsed: Column, pos: Column) -> Column:
    raw_event = parsed["given"]
    event = parsed["event"]
    field_errors = [
        when(
            event[name].isNull(),
            build_validation_error(pos, name, _error_reason(raw_event[name])),
        )
        for name in FIELD_PARSERS
    ]
    errors = when(
        raw_event.isNull(),
        array(build_validation_error(pos, "event", lit("malformed"))),
    ).otherwise(array_compact(array(*field_errors)))
    return struct(event.alias("event"), errors.alias("faults"))


def build_validation_error(pos: Column, field: str, reason: Column) -> Column:
    return struct(pos.alias("pos"), lit(field).alias("field"), reason.alias("reason"))


def _error_reason(value: Column) -> Column:
    return (
        when(value.isNull(), "missing")
        .when(is_variant_null(value), "null")
        .otherwise("invalid")
    )


def _parse_as_string(value: Column, parse: Callable[[Column], Column]) -> Column:
    """Cast ``value`` to string and apply ``parse``. ``transform`` runs the expensive cast once, not per reference."""
    return get(transform(array(value.cast("string")), parse), 0)


def _parse_iso_micros(text: Column) -> Column:
    """Parse ISO-8601 text to epoch microseconds. The offset is applied manually as Spark's cast caps it at 18 hours."""
    local_time = concat(
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return unix_micros(local_time) - offset_minutes * 60_000_000


def _epoch_to_micros(epoch_time: Column) -> Column:
    micros_per_unit = (
        when(F.abs(epoch_time) > EPOCH_MILLIS_THRESHOLD, 1_000)
        .otherwise(1_000_000)
        .cast("decimal(7,0)")
    )
    return (epoch_time * micros_per_unit).try_cast("long")
