"""Hourly and daily metrics per campaign and channel.

Rollups are sparse: a period without events has no row. Each rollup is a single aggregation with partial
sums before its only shuffle, so a hot campaign does not cause skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from adfunnel import schemas
from adfunnel.functions.clock import (
    LATENESS_MINUTES,
    current_hour,
    to_day,
    truncate_to_hour,
    is_late,
)
from adfunnel.functions.funnel import (
    COUNT_COLUMNS,
    click_spend,
    sum_stage_counts,
    funnel_rates,
    sum_money,
    stage_counts,
    total_spend,
)
from adfunnel.operators.ranges import (
    collect_distinct_dates,
    filter_time_range,
    is_on_dates,
)
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.schemas import PAIR_KEY, PAIR_DAY_KEY, PAIR_HOUR_KEY


def _aggregate_metrics(
    events: DataFrame, period_columns: list[Column | str], total_cost: Column
) -> DataFrame:
    measures = [
        *stage_counts(),
        click_spend().alias("cost"),
        total_cost.alias("total_cost"),
    ]
    return (
        events.groupBy(*PAIR_KEY, *period_columns)
        .agg(*measures)
        .withColumns(funnel_rates())
    )


def compute_hourly_metrics(events: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Compute counts, spend and rates per campaign, channel and hour. Both cost columns hold click spend.

    ``extra_group_columns`` extends the grouping key, e.g. with the closing time used to expire streaming state.
    """
    return _aggregate_metrics(
        events,
        [truncate_to_hour("ts").alias("hour"), *extra_group_columns],
        click_spend(),
    )


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Compute counts, spend and rates per campaign, channel and day.

    ``cost`` is click spend, and ``total_cost`` is spend across all event types.
    """
    return _aggregate_metrics(events, [to_day("ts").alias("day")], total_spend())


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll up hourly metrics to daily metrics. Rates are recomputed from the summed counts, not averaged."""
    return (
        hourly.groupBy(*PAIR_KEY, to_day("hour").alias("day"))
        .agg(
            *sum_stage_counts(),
            sum_money("cost").alias("cost"),
            sum_money("total_cost").alias("total_cost"),
            count("*").alias("hours_present"),
        )
        .withColumns(funnel_rates())
        .select(*schemas.DAILY.names, "hours_present")
    )


def compute_missing_hours(
    events: DataFrame, hourly: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Compute metrics to backfill the completed hours that have no row in ``hourly`` for any campaign.

    Days with all 24 hours stored are pruned, so the cost scales with the outage rather than the full history.
    """
    stored_hours = hourly.select("hour").distinct()
    full_days = (
        stored_hours.groupBy(to_day("hour").alias("day"))
        .count()
        .filter(col("count") == 24)
    )
    candidates = filter_time_range(events, "ts", until=current_hour(as_of)).filter(
        ~is_on_dates(events, "ts", collect_distinct_dates(full_days, "day"))
    )
    return compute_hourly_metrics(candidates).join(
        prepare_skew_join_lookup(stored_hours), "hour", "left_anti"
    )


def find_late_hours(
    arrivals: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count the events that arrived after their hour had closed, per campaign, channel and hour."""
    late_events = arrivals.filter(is_late(lateness_minutes))
    return late_events.groupBy(*PAIR_KEY, truncate_to_hour("ts").alias("hour")).agg(
        count("*").alias("late_events")
    )


def reconcile_hourly(
    events: DataFrame, hourly: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the hourly rows that are missing, have no source events, or differ from the event log.

    Bounds are truncated to the hour, because a partial hour cannot be compared with its stored row.
    """
    since = current_hour(since)
    until = current_hour(until)
    recomputed = compute_hourly_metrics(filter_time_range(events, "ts", since, until))
    return _find_mismatches(
        recomputed, filter_time_range(hourly, "hour", since, until), PAIR_HOUR_KEY
    )


def reconcile_daily(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the daily rows that are missing, have no hourly rows, or differ from the sum of their hourly rows.

    The two tables are written by separate jobs and retained longer than the event log, so they can only be
    checked against each other. Days outside the hourly table's date range are ``unchecked``, with null differences.
    """
    first_day, last_day = hourly.agg(
        *(unix_date(to_day(agg_func("hour"))) for agg_func in (F.min, F.max))
    ).first()
    is_covered = unix_date("day").between(lit(first_day), lit(last_day))
    mismatches = _find_mismatches(daily_from_hourly(hourly), daily, PAIR_DAY_KEY)
    diffs = {
        name: when(is_covered, col(name))
        for name in mismatches.columns
        if name.endswith("_diff")
    }
    return mismatches.withColumns(
        {"status": when(is_covered, col("status")).otherwise("unchecked"), **diffs}
    )


def _find_mismatches(
    derived: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return mismatched keys with a status and derived-minus-stored differences. Null or absent values count as 0."""
    measures = [*COUNT_COLUMNS, "cost"]
    joined = derived.select(*key, struct(*measures).alias("derived")).join(
        stored.select(*key, struct(*measures).alias("stored")), list(key), "full"
    )
    diffs = {
        f"{name}_diff": zeroifnull(f"derived.{name}") - zeroifnull(f"stored.{name}")
        for name in measures
    }
    diffs["cost_diff"] = diffs["cost_diff"].cast(schemas.MONEY_SUM)
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("derived"), "unsupported")
        .when(greatest(*(diff != 0 for diff in diffs.values())), "differs")
    )
    return (
        joined.withColumns({"status": status, **diffs})
        .filter(isnotnull("status"))
        .drop("derived", "stored")
    )
