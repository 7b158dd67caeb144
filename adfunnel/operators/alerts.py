"""Alert log transformations: feeds, deduplication, incident grouping and recovery detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    every,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    some,
    sort_array,
    struct,
    unix_micros,
    when,
)

from adfunnel import schemas
from adfunnel.functions.clock import HOUR, current_hour, to_day, epoch_hour
from adfunnel.functions.drops import CTR_DROP, alert_dedup_key, relative_drop
from adfunnel.functions.funnel import sum_count, sum_money
from adfunnel.operators.merge import get_first_per_key
from adfunnel.operators.ranges import filter_time_range
from adfunnel.operators.skew import salted_join
from adfunnel.schemas import ALERT_DEDUP_KEY, PAIR_KEY, PAIR_DAY_KEY, PAIR_HOUR_KEY

# Page sizes: the default, the allowed range and the dashboard feed size.
DEFAULT_LIMIT = 50
MIN_LIMIT, MAX_LIMIT = 1, 200
FEED_LIMIT = 10


def clamp_page_size(limit: int) -> int:
    return min(max(limit, MIN_LIMIT), MAX_LIMIT)


def recent_alerts(
    alerts: DataFrame, limit: int = DEFAULT_LIMIT, unresolved_only: bool = False
) -> DataFrame:
    """Return the most recent alerts, numbered from 1. ``limit`` is clamped to the allowed range."""
    if unresolved_only:
        alerts = alerts.filter(isnull("resolved_at"))
    page = alerts.orderBy(desc("triggered_at"), "alert_id").limit(
        clamp_page_size(limit)
    )
    # Number the rows in a single array of at most MAX_LIMIT elements to avoid a window over the whole log.
    sortable_alert = struct(
        (-unix_micros("triggered_at")).alias("age"), *schemas.ALERT.names
    )
    sorted_page = page.agg(sort_array(collect_list(sortable_alert)).alias("page"))
    indexed_alerts = sorted_page.select(posexplode("page").alias("index", "alert"))
    return indexed_alerts.select((col("index") + 1).alias("position"), "alert.*").drop(
        "age"
    )


def alert_feed(alerts: DataFrame, limit: int = FEED_LIMIT) -> DataFrame:
    """Return the most recent alerts in the dashboard feed schema."""
    return recent_alerts(alerts, limit).select(
        "position",
        "campaign_id",
        "metric",
        col("current_value").alias("observed_value"),
        col("baseline_value").alias("expected_value"),
        "triggered_at",
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per deduplication key, marking it resolved only if all alerts with that key are."""
    value_cols = ["triggered_at", "current_value", "baseline_value"]
    deduplicated = get_first_per_key(
        alerts.select(
            *ALERT_DEDUP_KEY,
            "alert_id",
            *value_cols,
            col("resolved_at").alias("resolved")
        ),
        ALERT_DEDUP_KEY,
        ["triggered_at", "alert_id"],
        count("*").alias("copies"),
        when(every(isnotnull("resolved")), F.max("resolved")).alias("resolved_at"),
    )
    id_cols = [
        alert_dedup_key().alias("finding_id"),
        col("alert_id").alias("first_alert_id"),
    ]
    return deduplicated.select(
        *ALERT_DEDUP_KEY, *id_cols, *value_cols, "copies", "resolved_at"
    )


def group_into_incidents(alerts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Group consecutive alerted hours into incidents per metric and pair, with their total traffic and spend."""
    alerted_hours = alerts.groupBy(*ALERT_DEDUP_KEY).agg(
        count("*").alias("alerts"),
        F.min("current_value").alias("lowest_value"),
        some(isnull("resolved_at")).alias("is_open"),
    )
    row_num = row_number().over(Window.partitionBy("metric", *PAIR_KEY).orderBy("hour"))
    return (
        alerted_hours.join(hourly, list(PAIR_HOUR_KEY), "left")
        .withColumn("incident", epoch_hour("hour") - row_num)
        .groupBy("metric", *PAIR_KEY, "incident")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("alerts").alias("alerts"),
            F.min("lowest_value").alias("lowest_value"),
            some("is_open").alias("is_open"),
            sum_count("impressions").alias("impressions"),
            sum_count("clicks").alias("clicks"),
            sum_money("cost").alias("cost"),
        )
        .drop("incident")
    )


def _is_recovered(ctr_col: str) -> Column:
    return relative_drop("baseline_value", ctr_col) < col("threshold_value")


def find_recovered_alerts(
    alerts: DataFrame, hourly: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return open CTR alerts whose pair has recovered, with ``resolved_at`` set to the end of the recovery hour.

    The recovery hour is the first later complete hour whose drop from the alert's baseline is below the alert's
    threshold. A day contains such an hour only if its peak CTR qualifies, so each alert is joined to daily peaks
    first, and then to the hourly rows of at most two days: the alert's day and the first later qualifying day.
    """
    is_open = (
        (col("metric") == CTR_DROP)
        & isnull("resolved_at")
        & (col("baseline_value") > 0)
    )
    alert_cols = [
        "alert_id",
        *PAIR_KEY,
        "alert_hour",
        "baseline_value",
        "threshold_value",
    ]
    open_alerts = (
        alerts.filter(is_open)
        .withColumnRenamed("hour", "alert_hour")
        .select(*alert_cols)
    )
    hourly_ctr = filter_time_range(hourly, "hour", until=current_hour(as_of)).select(
        *PAIR_HOUR_KEY, to_day("hour").alias("day"), "ctr"
    )
    daily_peaks = hourly_ctr.groupBy(*PAIR_DAY_KEY).agg(F.max("ctr").alias("peak_ctr"))
    first_recovery_day = (
        salted_join(open_alerts, daily_peaks, PAIR_KEY, fan_out=30)
        .filter((col("day") > to_day("alert_hour")) & _is_recovered("peak_ctr"))
        .groupBy(*alert_cols)
        .agg(F.min("day").alias("day"))
    )
    recoveries = (
        first_recovery_day.unionByName(
            open_alerts.withColumn("day", to_day("alert_hour"))
        )
        .join(hourly_ctr, list(PAIR_DAY_KEY))
        .filter((col("hour") > col("alert_hour")) & _is_recovered("ctr"))
        .groupBy("alert_id")
        .agg((F.min("hour") + lit(HOUR)).alias("resolved_at"))
    )
    return (
        alerts.filter(is_open)
        .drop("resolved_at")
        .join(recoveries, "alert_id")
        .select(*schemas.ALERT.names)
    )
