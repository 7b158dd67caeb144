"""The four funnel stages and their derived metrics: counts, spend, conversion rates and health status."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    rint,
    try_divide,
    when,
)

from adfunnel.schemas import MONEY_SUM

# Event types in funnel order, and the count column for each.
IMPRESSION, CLICK, SIGNUP, ACTIVATION = STAGES = (
    "ad_impression",
    "ad_click",
    "signup",
    "activation",
)
COUNT_COLUMNS = ("impressions", "clicks", "signups", "activations")

# Maps each rate to (numerator, denominator): a stage's count divided by the previous stage's count.
RATE_DEFINITIONS = {
    "ctr": ("clicks", "impressions"),
    "click_to_signup": ("signups", "clicks"),
    "signup_to_activation": ("activations", "signups"),
}

# A campaign is at risk if either rate is below its threshold.
MIN_CTR = 0.02
MIN_ACTIVATION_RATE = 0.4
AT_RISK, HEALTHY = "At Risk", "Healthy"


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_funnel_event() -> Column:
    return is_event_type(*STAGES)


def stage_number() -> Column:
    """Return the event's position in the funnel (1 to 4), or 0 for any other event type."""
    return array_position(lit(list(STAGES)), col("event_type")).cast("int")


def stage_counts() -> list[Column]:
    """Return a count aggregate per stage. Counts are independent, so a later stage may exceed an earlier one."""
    return [
        count_if(is_event_type(stage)).alias(name)
        for stage, name in zip(STAGES, COUNT_COLUMNS)
    ]


def sum_count(count: Column | str) -> Column:
    """Sum a count column, treating nulls as 0."""
    return coalesce(F.sum(count), lit(0))


def sum_stage_counts() -> list[Column]:
    """Return aggregates that roll up the four stage counts from finer-grained rows."""
    return [sum_count(name).alias(name) for name in COUNT_COLUMNS]


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary amount as an exact decimal, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM)


def click_spend() -> Column:
    return sum_money(when(is_event_type(CLICK), col("cost")))


def total_spend() -> Column:
    return sum_money("cost")


def rate(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole``, or 0 if the denominator is zero."""
    return coalesce(try_divide(part, whole), lit(0.0))


def scorecard_rate(part: str, whole: str) -> Column:
    """Return ``part / whole``, where 0/0 is 0 and a nonzero numerator divided by 0 is infinite."""
    return coalesce(
        try_divide(part, whole),
        when(col(part) != 0, col(part) * float("inf")),
        lit(0.0),
    )


def funnel_rates(divide: Callable[[str, str], Column] = rate) -> dict[str, Column]:
    """Return the three conversion rates keyed by name, computed from each row's count columns."""
    return {
        name: divide(part, whole) for name, (part, whole) in RATE_DEFINITIONS.items()
    }


def round_rate(value: Column) -> Column:
    """Round half to even to three decimal places. Infinite rates are unchanged."""
    return rint(value * 1000) / 1000


def health_status(
    min_ctr: float = MIN_CTR, min_activation: float = MIN_ACTIVATION_RATE
) -> Column:
    """Derive the health status from a row's counts. Rates are unrounded, and a rate at its threshold is healthy."""
    is_low_ctr = scorecard_rate(*RATE_DEFINITIONS["ctr"]) < min_ctr
    is_low_activation = (
        scorecard_rate(*RATE_DEFINITIONS["signup_to_activation"]) < min_activation
    )
    return when(is_low_ctr | is_low_activation, AT_RISK).otherwise(HEALTHY)


def grouping_level() -> Column:
    """Label each row's grouping set in an aggregation over subsets of (campaign_id, channel)."""
    return get(
        lit(["pair", "campaign", "channel", "all"]), grouping_id().cast("int")
    ).alias("level")
