"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 6)
MONEY_SUM = DecimalType(28, 6)

# A campaign-channel pair is the grouping key for metrics and alerts.
PAIR_KEY = ("campaign_id", "channel")
PAIR_HOUR_KEY = (*PAIR_KEY, "hour")
PAIR_DAY_KEY = (*PAIR_KEY, "day")
# A journey is one user's events for one campaign-channel pair.
JOURNEY_KEY = ("user_id", *PAIR_KEY)
# Alerts with the same key are duplicates, regardless of when they were triggered.
ALERT_DEDUP_KEY = ("metric", *PAIR_HOUR_KEY)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PAIR_FIELDS = dict(campaign_id=STRING, channel=STRING)
_EVENT_FIELDS = dict(
    event_id=STRING,
    ts=TIMESTAMP,
    event_type=STRING,
    user_id=STRING,
    **_PAIR_FIELDS,
    cost=MONEY,
)
_POST_FIELDS = dict(request_id=LONG, received_at=TIMESTAMP, body=STRING)
_DELIVERY_FIELDS = dict(batch_id=LONG, pos=INT, received_at=TIMESTAMP, **_EVENT_FIELDS)
_COUNT_FIELDS = dict(impressions=LONG, clicks=LONG, signups=LONG, activations=LONG)
_RATE_FIELDS = dict(ctr=DOUBLE, click_to_signup=DOUBLE, signup_to_activation=DOUBLE)
_MEASURE_FIELDS = dict(
    **_COUNT_FIELDS, cost=MONEY_SUM, total_cost=MONEY_SUM, **_RATE_FIELDS
)

EVENT = _struct(**_EVENT_FIELDS)
POST = _struct(**_POST_FIELDS)
DELIVERY = _struct(**_DELIVERY_FIELDS)
KPI_REQUEST = _struct(
    request_id=LONG, requested_at=TIMESTAMP, campaign_id=STRING, lookback_hours=INT
)
BUDGET_TRIAL = _struct(
    trial_id=LONG, **_PAIR_FIELDS, day=DATE, budget=MONEY, spend=MONEY, activations=LONG
)

HOURLY = _struct(**_PAIR_FIELDS, hour=TIMESTAMP, **_MEASURE_FIELDS)
DAILY = _struct(**_PAIR_FIELDS, day=DATE, **_MEASURE_FIELDS)
FUNNEL_WINDOW = _struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **_PAIR_FIELDS,
    **_COUNT_FIELDS,
    status=STRING,
)
AUDIENCE_SKETCH = _struct(
    campaign_id=STRING, day=DATE, impressions=LONG, audience=BinaryType()
)
CLICK_SIGNUP = _struct(
    signup_event_id=STRING,
    click_event_id=STRING,
    user_id=STRING,
    **_PAIR_FIELDS,
    lag_seconds=DOUBLE,
    click_cost=MONEY,
)
ALERT = _struct(
    alert_id=STRING,
    triggered_at=TIMESTAMP,
    **_PAIR_FIELDS,
    hour=TIMESTAMP,
    metric=STRING,
    current_value=DOUBLE,
    baseline_value=DOUBLE,
    threshold_value=DOUBLE,
    message=STRING,
    resolved_at=TIMESTAMP,
)

VALIDATION_ERROR = _struct(pos=INT, field=STRING, reason=STRING)
REJECTED_REQUEST = _struct(
    kind=STRING, **_POST_FIELDS, faults=ArrayType(VALIDATION_ERROR)
)
REJECTED_DELIVERY = _struct(**_DELIVERY_FIELDS, reason=STRING)
RECEIPT = _struct(
    request_id=LONG,
    received_at=TIMESTAMP,
    accepted=BooleanType(),
    submitted=LONG,
    invalid_events=LONG,
    ingested=LONG,
)
