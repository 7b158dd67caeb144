"""Approximate aggregations using mergeable, bounded-size sketches, for metrics too expensive to compute exactly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from adfunnel.functions.clock import to_day, micros_between
from adfunnel.functions.funnel import CLICK, IMPRESSION, grouping_level, is_event_type
from adfunnel.operators.deliveries import get_first_deliveries
from adfunnel.schemas import MONEY, PAIR_KEY

# HyperLogLog with 2**14 registers: 16 KB at most, and a standard error of 0.8%.
HLL_PRECISION = 14
# KLL with this k is exact for up to k values, and has a rank error below 0.1% beyond that.
KLL_SIZE = 4096
# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def _build_audience_sketches(
    events: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Build an HLL sketch of reached users per group. Ids are hashed because the sketch ignores empty strings."""
    audience = hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION).alias("audience")
    return (
        events.filter(is_event_type(IMPRESSION))
        .groupBy(*group_columns)
        .agg(count("*").alias("impressions"), audience)
    )


def _reach_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("audience"))


def estimate_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct users per campaign-channel pair, per campaign, per channel and overall.

    Coarser levels are computed by merging the pair-level sketches.
    """
    cube = _build_audience_sketches(events, *PAIR_KEY).cube(*PAIR_KEY)
    reach = cube.agg(
        grouping_level(),
        F.sum("impressions").alias("impressions"),
        _reach_estimate().alias("reach"),
    )
    return reach.select("level", *PAIR_KEY, "impressions", "reach")


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one sketch of reached users per campaign and day, suitable for storage."""
    return _build_audience_sketches(events, "campaign_id", to_day("ts").alias("day"))


def estimate_rolling_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing ``days``-day reach for each campaign's active days, using only the sketches."""
    is_current_day = col("ahead") == 0
    return (
        daily_sketches.withColumn("ahead", explode(lit(list(range(days)))))
        .groupBy("campaign_id", date_add("day", "ahead").alias("day"))
        .agg(
            F.max(when(is_current_day, col("impressions"))).alias("impressions"),
            F.max(when(is_current_day, hll_sketch_estimate("audience"))).alias(
                "reach_1d"
            ),
            _reach_estimate().alias("reach"),
        )
        .filter(isnotnull("impressions"))
        .withColumn(f"reach_{days}d", greatest("reach", "reach_1d"))
        .drop("reach")
    )


def _quantile_aggregates(
    values: Column, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Build quantile aggregates for integer values. They share one KLL sketch, and each returns an observed value."""
    sketch = kll_sketch_agg_bigint(values, KLL_SIZE)
    return {
        name: kll_sketch_get_quantile_bigint(sketch, lit(prob))
        for name, prob in probabilities.items()
    }


def estimate_click_cost_quantiles(events: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 click cost per campaign and channel."""
    quantile_micros = _quantile_aggregates(
        (col("cost") * 1_000_000).cast("long"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    quantiles = [
        (value.cast("decimal(18,0)") / 1_000_000).cast(MONEY).alias(f"{name}_cost")
        for name, value in quantile_micros.items()
    ]
    return (
        events.filter(is_event_type(CLICK) & isnotnull("cost"))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("clicks"),
            F.min("cost").alias("min_cost"),
            *quantiles,
            F.max("cost").alias("max_cost"),
        )
    )


def estimate_arrival_delays(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to first arrival, per channel and arrival day."""
    quantiles = _quantile_aggregates(
        micros_between("ts", "received_at"), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
    return (
        get_first_deliveries(feed)
        .groupBy("channel", to_day("received_at").alias("day"))
        .agg(
            count("*").alias("events"),
            *(value.alias(f"{name}_micros") for name, value in quantiles.items()),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every user with more than ``min_share`` of all events, and none with less than half that share.

    Events are scanned once, and only the per-task frequent-items sketches are shuffled. With
    ``10 / min_share`` counters, a user's share is overestimated by less than ``0.3 * min_share``.
    """
    num_counters = round(10 / min_share)
    sketch = call_function("approx_top_k_accumulate", col("user_id"), lit(num_counters))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(num_counters)
    )
    return (
        events.select(
            "user_id", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        .groupBy(
            lit("all")
        )  # Unlike a global aggregate, this skips the merge on empty input.
        .agg(merged_sketch.alias("sketch"), F.sum("events").alias("total_events"))
        .select(
            inline(frequent_items).alias("user_id", "estimated_events"), "total_events"
        )
        .filter(col("estimated_events") > col("total_events") * (0.9 * min_share))
    )
