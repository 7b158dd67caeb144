"""Sessionization: group each user's events, across campaigns, into sessions using an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from adfunnel.functions.clock import MICROSECOND, micros_between
from adfunnel.functions.funnel import (
    sum_stage_counts,
    sum_money,
    stage_counts,
    total_spend,
)
from adfunnel.operators.timeline import Timeline, running_count, running_max

SESSION_TIMEOUT = timedelta(minutes=30)


def user_sessions(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return each user's sessions, numbered from 1, with entry campaign and channel, funnel counts and spend.

    A bot may never time out, so a single session can be a large share of the event log. Sessions are numbered
    with a ``Timeline`` and partially aggregated, first per campaign, so no task has to process a whole hot session.
    """
    is_session_start = isnull("previous_ts") | (
        micros_between("previous_ts", "ts") > timeout // MICROSECOND
    )
    timeline = (
        Timeline.of(events, ["user_id"], ["ts", "event_id"])
        .look_back(previous_ts=running_max(col("ts")))
        .look_back(opened=running_count(is_session_start))
    )
    session_number = (col("opened") + is_session_start.cast("long")).alias(
        "session_number"
    )
    per_campaign = timeline.rows.groupBy("user_id", session_number, "campaign_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(when(is_session_start, col("channel"))).alias("entry_channel"),
        count("*").alias("events"),
        *stage_counts(),
        total_spend().alias("total_cost"),
    )
    return per_campaign.groupBy("user_id", "session_number").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max(when(isnotnull("entry_channel"), col("campaign_id"))).alias(
            "entry_campaign_id"
        ),
        F.max("entry_channel").alias("entry_channel"),
        F.sum("events").alias("events"),
        count("*").alias("campaigns"),
        *sum_stage_counts(),
        sum_money("total_cost").alias("total_cost"),
    )
