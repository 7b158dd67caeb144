"""The trailing-window funnel and the dashboard panels derived from it.

A *funnel* has one row per campaign and channel with the four stage counts. It counts events, not users.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from adfunnel.functions.clock import micros_between, to_utc
from adfunnel.functions.funnel import (
    AT_RISK,
    COUNT_COLUMNS,
    MIN_ACTIVATION_RATE,
    MIN_CTR,
    RATE_DEFINITIONS,
    sum_stage_counts,
    funnel_rates,
    grouping_level,
    health_status,
    round_rate,
    scorecard_rate,
    stage_counts,
)
from adfunnel.functions.text import format_percent, format_thousands
from adfunnel.operators.ranges import filter_time_range
from adfunnel.schemas import PAIR_KEY

# Default, limits and dashboard slider step for the trailing window, in minutes.
DEFAULT_WINDOW_MINUTES = 60
MIN_MINUTES, MAX_MINUTES = 5, 360
SLIDER_STEP = 10

# Display labels for the four counts and two rates on the dashboard cards.
COUNT_LABELS = ("Impressions", "Clicks", "Signups", "Activations")
RATE_LABELS = {"ctr": "CTR", "signup_to_activation": "Signup → Activation"}


def compute_trailing_funnel(
    events: DataFrame,
    as_of: datetime | None = None,
    minutes: int = DEFAULT_WINDOW_MINUTES,
    until: datetime | None = None,
) -> DataFrame:
    """Compute the funnel over the last ``minutes``, clamped to the allowed range.

    By default the window has no upper bound, so events that are future-dated by clock skew are included.
    To query a past point in time, pass it as both ``as_of`` and ``until``.
    """
    minutes = min(max(minutes, MIN_MINUTES), MAX_MINUTES)
    recent_events = filter_time_range(
        events, "ts", to_utc(as_of) - timedelta(minutes=minutes), until
    )
    return (
        recent_events.groupBy(*PAIR_KEY)
        .agg(*stage_counts())
        .withColumn("window_minutes", lit(minutes))
    )


def compute_slider_funnels(
    events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the trailing funnel for every slider position.

    Each event is counted once, in the narrowest window that contains it. Only the pre-aggregated counts
    are then exploded to the wider windows.
    """
    as_of = to_utc(as_of)
    age_in_steps = ceil(micros_between("ts", lit(as_of)) / (SLIDER_STEP * 60e6))
    narrowest_window = (
        (greatest(age_in_steps, lit(1)) * SLIDER_STEP).cast("int").alias("narrowest")
    )
    return (
        filter_time_range(events, "ts", as_of - timedelta(minutes=MAX_MINUTES))
        .groupBy(*PAIR_KEY, narrowest_window)
        .agg(*stage_counts())
        .withColumn(
            "window_minutes",
            explode(sequence("narrowest", lit(MAX_MINUTES), lit(SLIDER_STEP))),
        )
        .groupBy("window_minutes", *PAIR_KEY)
        .agg(*sum_stage_counts())
    )


def sort_by_clicks(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("clicks"), *PAIR_KEY)


def campaign_scorecard(
    funnel: DataFrame,
    min_ctr: float = MIN_CTR,
    min_activation: float = MIN_ACTIVATION_RATE,
) -> DataFrame:
    """Return each pair's health status, counts and rounded rates, sorted by clicks descending."""
    rates = [
        round_rate(value).alias(name)
        for name, value in funnel_rates(scorecard_rate).items()
    ]
    return sort_by_clicks(funnel).select(
        *PAIR_KEY,
        health_status(min_ctr, min_activation).alias("status"),
        *COUNT_COLUMNS,
        *rates
    )


def compute_funnel_totals(funnel: DataFrame) -> DataFrame:
    """Return one row of totals, pooled rates and the at-risk pair count, or no rows if the funnel is empty."""
    at_risk_count = count_if(health_status() == AT_RISK)
    totals = funnel.agg(
        *sum_stage_counts(),
        count("*").alias("pairs"),
        at_risk_count.alias("pairs_at_risk")
    )
    totals_with_rates = totals.filter(col("pairs") > 0).withColumns(funnel_rates())
    return totals_with_rates.select(
        *COUNT_COLUMNS, *RATE_DEFINITIONS, "pairs", "pairs_at_risk"
    )


def kpi_cards(totals: DataFrame) -> DataFrame:
    """Build the six summary cards, formatted for display."""
    counts = {
        label: format_thousands(name)
        for label, name in zip(COUNT_LABELS, COUNT_COLUMNS)
    }
    rates = {label: format_percent(col(name)) for name, label in RATE_LABELS.items()}
    return _unpivot_totals(totals, counts | rates)


def funnel_stages(totals: DataFrame) -> DataFrame:
    """Build the four bars of the funnel chart, in stage order."""
    counts = {label: col(name) for label, name in zip(COUNT_LABELS, COUNT_COLUMNS)}
    return _unpivot_totals(totals, counts).toDF("stage_order", "stage", "events")


def _unpivot_totals(totals: DataFrame, values_by_label: dict[str, Column]) -> DataFrame:
    row_structs = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("label"),
            value.alias("value"),
        )
        for position, (label, value) in enumerate(values_by_label.items(), start=1)
    ]
    return totals.select(inline(array(*row_structs)))


def clicks_by_campaign_channel(funnel: DataFrame) -> DataFrame:
    """Sum clicks for the comparison chart by pair (segments), campaign (bars) and channel (colours)."""
    grouped = funnel.groupingSets(
        [list(PAIR_KEY), ["campaign_id"], ["channel"]], *PAIR_KEY
    )
    return grouped.agg(grouping_level(), F.sum("clicks").alias("clicks")).select(
        "level", *PAIR_KEY, "clicks"
    )
