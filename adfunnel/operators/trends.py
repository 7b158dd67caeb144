"""Comparisons between campaigns, channels and periods."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    hour,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from adfunnel.functions.clock import to_day
from adfunnel.functions.funnel import (
    CLICK,
    COUNT_COLUMNS,
    RATE_DEFINITIONS,
    click_spend,
    sum_count,
    sum_stage_counts,
    funnel_rates,
    grouping_level,
    health_status,
    is_event_type,
    sum_money,
    rate,
    stage_counts,
    total_spend,
)
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably


def find_health_streaks(daily: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive days on which a campaign-channel pair had the same health status."""
    row_num = row_number().over(Window.partitionBy(*PAIR_KEY, "status").orderBy("day"))
    return (
        daily.withColumn("status", health_status())
        .withColumn("spell", unix_date("day") - row_num)
        .groupBy(*PAIR_KEY, "status", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
            sum_money("total_cost").alias("total_cost"),
        )
        .select(*PAIR_KEY, "first_day", "last_day", "status", "days", "total_cost")
    )


def acquisition_costs(events: DataFrame) -> DataFrame:
    """Compute the cost per click, signup and activation by campaign-channel pair, campaign, channel and overall."""
    pair_totals = events.groupBy(*PAIR_KEY).agg(
        *stage_counts(), click_spend().alias("cost"), total_spend().alias("spend")
    )
    pair_totals = checkpoint_reliably(pair_totals)
    cube_totals = pair_totals.cube(*PAIR_KEY).agg(
        grouping_level(),
        *sum_stage_counts(),
        F.sum("cost").alias("cost"),
        sum_money("spend").alias("total_cost"),
    )
    spend = col("total_cost").cast("double")
    overall_spend = pair_totals.agg(F.sum("spend").cast("double")).scalar()
    return cube_totals.select(
        "level",
        *PAIR_KEY,
        *COUNT_COLUMNS,
        "total_cost",
        try_divide(col("cost").cast("double"), "clicks").alias("cost_per_click"),
        try_divide(spend, "signups").alias("cost_per_signup"),
        try_divide(spend, "activations").alias("cost_per_activation"),
        try_divide(spend, overall_spend).alias("spend_share"),
    )


def rank_top_campaigns(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top campaigns by clicks per day and channel, with their share of the channel's clicks.

    Channel totals are joined after ranking so that the window computes only the row number. This lets Spark
    push down the limit and keep just each task's top rows before the shuffle.
    """
    group_cols = ["day", "channel"]
    clicks = events.filter(is_event_type(CLICK)).withColumn("day", to_day("ts"))
    campaign_clicks = clicks.groupBy(*group_cols, "campaign_id").agg(
        count("*").alias("clicks")
    )
    channel_totals = campaign_clicks.groupBy(*group_cols).agg(
        F.sum("clicks").alias("channel_clicks")
    )
    position = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("clicks"), "campaign_id")
    )
    click_share = (col("clicks") / col("channel_clicks")).alias("click_share")
    ranked = campaign_clicks.withColumn("position", position).filter(
        col("position") <= top_n
    )
    return ranked.join(channel_totals, group_cols).select(
        *group_cols, "position", "campaign_id", "clicks", click_share
    )


def week_over_week(daily: DataFrame) -> DataFrame:
    """Compare each campaign-channel pair's weekly totals (Monday to Sunday) with the previous calendar week."""
    weekly = (
        daily.groupBy(*PAIR_KEY, trunc("day", "week").alias("week_start"))
        .agg(
            count("*").alias("days_present"),
            *sum_stage_counts(),
            sum_money("total_cost").alias("total_cost"),
        )
        .withColumn("ctr", rate("clicks", "impressions"))
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("week_start")
    is_consecutive = lag("week_start").over(pair_window) == date_sub("week_start", 7)
    metric_cols = ("clicks", "total_cost", "ctr")
    previous_cols = {
        f"previous_{name}": when(is_consecutive, lag(name).over(pair_window))
        for name in metric_cols
    }
    clicks_change = try_divide(
        col("clicks") - col("previous_clicks"), "previous_clicks"
    )
    return weekly.withColumns(previous_cols).withColumn("clicks_change", clicks_change)


def rate_change_drivers(daily: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Decompose the change in each overall rate into rate and mix effects per campaign-channel pair.

    Compares the ``days`` days before ``first_day`` with the ``days`` days starting on it. ``rate_effect`` is due to
    the change in the pair's own rate. ``mix_effect`` is due to the pair gaining or losing traffic share while being
    above or below the earlier overall rate. A metric's effects sum to its overall change.
    """
    periods = {"before": col("day") < first_day, "after": col("day") >= first_day}
    agg_exprs = {
        f"{name}_{period}": sum_count(when(in_period, col(name)))
        for name in COUNT_COLUMNS
        for period, in_period in periods.items()
    }
    daily_in_range = daily.filter(
        col("day").between(first_day - timedelta(days), first_day + timedelta(days - 1))
    )
    pair_totals = checkpoint_reliably(
        daily_in_range.groupBy(*PAIR_KEY).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    )
    overall_totals = pair_totals.agg(
        struct(*(F.sum(name).alias(name) for name in agg_exprs))
    ).scalar()
    return pair_totals.withColumn("overall", overall_totals).select(
        inline(array(*map(_rate_drivers_struct, RATE_DEFINITIONS)))
    )


def _rate_drivers_struct(metric: str) -> Column:
    (num_before, num_after), (denom_before, denom_after) = (
        (f"{name}_before", f"{name}_after") for name in RATE_DEFINITIONS[metric]
    )
    rate_before = rate(num_before, denom_before)
    rate_after = rate(num_after, denom_after)
    overall_before = rate(f"overall.{num_before}", f"overall.{denom_before}")
    share_before = rate(denom_before, f"overall.{denom_before}")
    share_after = rate(denom_after, f"overall.{denom_after}")
    mix_effect = (share_after - share_before) * (
        (rate_before + rate_after) / 2 - overall_before
    )
    # A new or stopped pair has a rate in only one period, so its entire effect is attributed to mix.
    in_both_periods = (col(denom_before) > 0) & (col(denom_after) > 0)
    total_effect = (
        rate(num_after, f"overall.{denom_after}")
        - rate(num_before, f"overall.{denom_before}")
        - (share_after - share_before) * overall_before
    )
    return struct(
        lit(metric).alias("metric"),
        *PAIR_KEY,
        rate_before.alias("rate_before"),
        rate_after.alias("rate_after"),
        share_before.alias("share_before"),
        share_after.alias("share_after"),
        when(
            in_both_periods,
            (rate_after - rate_before) * (share_before + share_after) / 2,
        )
        .otherwise(0.0)
        .alias("rate_effect"),
        when(in_both_periods, mix_effect).otherwise(total_effect).alias("mix_effect"),
    )


def hour_of_week_profile(events: DataFrame) -> DataFrame:
    """Compute funnel metrics per channel and hour of the week, with CTR indexed to the channel's overall CTR."""
    hour_of_week_cols = [
        (weekday("ts") + 1).alias("weekday"),
        hour("ts").alias("hour_of_day"),
    ]
    channel_window = Window.partitionBy("channel")
    channel_ctr = try_divide(
        F.sum("clicks").over(channel_window), F.sum("impressions").over(channel_window)
    )
    profile = (
        events.groupBy("channel", *hour_of_week_cols)
        .agg(*stage_counts())
        .withColumns(funnel_rates())
    )
    return profile.withColumn("ctr_index", try_divide("ctr", channel_ctr))
