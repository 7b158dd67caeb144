"""User-level journey analysis across the funnel stages.

Anything that needs a user's events in order runs on a ``Timeline``, which handles skew by spreading a bot
with a large share of the log over many tasks. Events with equal timestamps are ordered by stage.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    some,
    when,
)

from adfunnel import schemas
from adfunnel.functions.clock import MICROSECOND, to_day, micros_between
from adfunnel.functions.funnel import (
    ACTIVATION,
    CLICK,
    IMPRESSION,
    SIGNUP,
    STAGES,
    click_spend,
    is_event_type,
    rate,
    stage_counts,
    stage_number,
    total_spend,
)
from adfunnel.operators.timeline import (
    Timeline,
    running_count,
    running_max,
    running_min,
    total,
)
from adfunnel.schemas import JOURNEY_KEY, PAIR_KEY
from adfunnel.scratch import checkpoint_reliably


def build_event_timeline(
    events: DataFrame,
    key: Sequence[str],
    event_types: Sequence[str] = STAGES,
    ties_by_id: bool = False,
) -> Timeline:
    """Build a timeline of the given event types, ordered by timestamp and stage within each ``key``.

    Unless ``ties_by_id`` is set, a hash of the event id breaks ties, which keeps the long ids out of the shuffle.
    """
    df = events.filter(is_event_type(*event_types)).withColumns(
        {"stage": stage_number(), "tie": F.hash("event_id")}
    )
    return Timeline.of(df, key, ["ts", "stage", "event_id" if ties_by_id else "tie"])


def event_time_if_type(event_type: str) -> Column:
    """Return the timestamp for events of ``event_type``, and null otherwise."""
    return when(is_event_type(event_type), col("ts"))


def user_funnel(events: DataFrame) -> DataFrame:
    """Count the distinct users per pair who reach each stage in order, without skipping one."""
    timeline = build_event_timeline(events, JOURNEY_KEY).look_back(
        first_impression=running_min(event_time_if_type(IMPRESSION)),
        last_click=running_max(event_time_if_type(CLICK)),
    )
    reached_at = F.min(event_time_if_type(IMPRESSION))
    signed_up_at = F.min(
        when(col("last_click") >= col("first_impression"), event_time_if_type(SIGNUP))
    )
    user_stages = timeline.rows.groupBy(*JOURNEY_KEY).agg(
        reached_at.isNotNull().alias("reached"),
        (F.max(event_time_if_type(CLICK)) >= reached_at).alias("clicked"),
        signed_up_at.isNotNull().alias("signed_up"),
        (F.max(event_time_if_type(ACTIVATION)) >= signed_up_at).alias("activated"),
    )
    user_counts = [
        count_if(stage).alias(f"users_{stage}")
        for stage in ("reached", "clicked", "signed_up", "activated")
    ]
    funnel = user_stages.filter("reached").groupBy(*PAIR_KEY).agg(*user_counts)
    return funnel.withColumn(
        "completion_rate", col("users_activated") / col("users_reached")
    )


def _with_previous_stage_ts(events: DataFrame) -> DataFrame:
    """Return clicks, signups and activations with ``previous_ts``, the journey's latest previous-stage timestamp."""
    last_ts_by_stage = {
        f"last_{stage}": running_max(event_time_if_type(stage)) for stage in STAGES[:-1]
    }
    df = (
        build_event_timeline(events, JOURNEY_KEY)
        .look_back(**last_ts_by_stage)
        .rows.filter(~is_event_type(IMPRESSION))
    )
    return df.withColumn("previous_ts", get(array(*last_ts_by_stage), col("stage") - 2))


def orphan_conversions(events: DataFrame) -> DataFrame:
    """Return events whose previous stage was never recorded. These tracking gaps explain rates above 1."""
    missing_type = get(lit(list(STAGES)), col("stage") - 2).alias("missing_type")
    return (
        _with_previous_stage_ts(events)
        .filter(isnull("previous_ts"))
        .select(*schemas.EVENT.names, missing_type)
    )


def stage_lags(events: DataFrame) -> DataFrame:
    """Compute the time between consecutive stages per channel, with an exact median and 90th percentile.

    The quantiles come from a cumulative count over the distinct lags, so no task has to hold a whole
    channel as it would for Spark's exact ``percentile``.
    """
    group_key = ["channel", "event_type"]
    lag = col("lag")
    frequency = col("copies")
    matched_events = _with_previous_stage_ts(events).filter(isnotnull("previous_ts"))
    lag_counts = checkpoint_reliably(
        matched_events.groupBy(
            *group_key, micros_between("previous_ts", "ts").alias("lag")
        ).agg(count("*").alias("copies"))
    )
    mean_micros = F.sum(lag.cast("decimal(18,0)") * frequency).cast("double") / F.sum(
        frequency
    )
    totals = lag_counts.groupBy(*group_key).agg(
        F.sum(frequency).alias("matched"), (mean_micros / 1e6).alias("mean_seconds")
    )

    def percentile_seconds(percent: int) -> Column:
        return (
            F.min(
                when(
                    (col("shorter") + frequency) * 100 >= col("matched") * percent, lag
                )
            )
            / 1e6
        )

    cumulative_counts = (
        Timeline.of(lag_counts, group_key, ["lag"])
        .look_back(shorter=total(frequency))
        .join_per_key(totals)
    )
    return cumulative_counts.rows.groupBy(*totals.columns).agg(
        percentile_seconds(50).alias("median_seconds"),
        percentile_seconds(90).alias("p90_seconds"),
    )


def ctr_by_exposure(events: DataFrame, max_exposure: int = 10) -> DataFrame:
    """Measure ad fatigue as the share of impressions clicked, by how often the user had seen the campaign.

    The last bucket covers ``max_exposure`` exposures or more. A click is attributed to the user's latest
    impression of the campaign on the same channel.
    """
    user_campaign_key = ["user_id", "campaign_id"]
    impression_number = when(is_event_type(IMPRESSION), col("seen") + 1)
    timeline = (
        build_event_timeline(
            events, user_campaign_key, [IMPRESSION, CLICK], ties_by_id=True
        )
        .look_back(seen=running_count(is_event_type(IMPRESSION)))
        .look_back(within=["channel"], last_number=running_max(impression_number))
    )
    impressions = (
        timeline.rows.groupBy(
            *user_campaign_key,
            "channel",
            coalesce(impression_number, "last_number").alias("number"),
        )
        .agg(some(is_event_type(CLICK)).alias("was_clicked"))
        .filter(isnotnull("number"))
    )
    return (
        impressions.groupBy(
            "channel", least("number", lit(max_exposure)).cast("int").alias("exposure")
        )
        .agg(count("*").alias("impressions"), count_if("was_clicked").alias("clicked"))
        .withColumn("click_rate", col("clicked") / col("impressions"))
    )


def signup_cohorts(events: DataFrame, days: int = 7) -> DataFrame:
    """Group users into cohorts by first signup day and channel, and count those activated by day 0 to ``days``."""
    timeline = build_event_timeline(
        events, ["user_id"], [SIGNUP, ACTIVATION], ties_by_id=True
    )
    df = timeline.look_back(signups=running_count(is_event_type(SIGNUP))).rows
    users = df.groupBy("user_id").agg(
        to_day(F.min(event_time_if_type(SIGNUP))).alias("cohort_day"),
        F.max(
            when(is_event_type(SIGNUP) & (col("signups") == 0), col("channel"))
        ).alias("channel"),
        to_day(F.min(when(col("signups") > 0, event_time_if_type(ACTIVATION)))).alias(
            "activation_day"
        ),
    )
    cumulative_activations = [
        count_if(date_diff("activation_day", "cohort_day") <= offset)
        for offset in range(days + 1)
    ]
    return (
        users.filter(isnotnull("cohort_day"))
        .groupBy("cohort_day", "channel")
        .agg(
            count("*").alias("cohort_users"),
            array(*cumulative_activations).alias("activated_by"),
        )
        .select("*", posexplode("activated_by").alias("day_offset", "activated_users"))
        .select(
            "cohort_day", "channel", "day_offset", "cohort_users", "activated_users"
        )
        .withColumn("activation_rate", col("activated_users") / col("cohort_users"))
    )


def click_bursts(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=30), min_clicks: int = 5
) -> DataFrame:
    """Sessionise clicks per user and pair, splitting at gaps over ``max_gap``, and keep bursts of ``min_clicks`` or more."""
    is_burst_start = isnull("previous_ts") | (
        micros_between("previous_ts", "ts") > max_gap // MICROSECOND
    )
    burst_start_ts = when(is_burst_start, col("ts"))
    timeline = (
        build_event_timeline(events, JOURNEY_KEY, [CLICK])
        .look_back(previous_ts=running_max(col("ts")))
        .look_back(last_start=running_max(burst_start_ts))
    )
    return (
        timeline.rows.groupBy(
            *JOURNEY_KEY, coalesce(burst_start_ts, "last_start").alias("first_ts")
        )
        .agg(
            F.max("ts").alias("last_ts"),
            count("*").alias("clicks"),
            total_spend().alias("cost"),
        )
        .filter(col("clicks") >= min_clicks)
    )


def compute_burst_impact(events: DataFrame, bursts: DataFrame) -> DataFrame:
    """Compute excess clicks and cost per pair from ``click_bursts``, counting each burst as one real click.

    That click is priced at the burst's mean cost per click. The remainder is the basis for a refund claim.
    """
    excess_clicks = col("clicks") - 1
    excess_totals = bursts.groupBy(*PAIR_KEY).agg(
        count("*").alias("bursts"),
        F.sum(excess_clicks).alias("excess_clicks"),
        F.sum(col("cost").cast("double") * excess_clicks / col("clicks")).alias(
            "excess_cost"
        ),
    )
    pair_totals = (
        events.groupBy(*PAIR_KEY)
        .agg(*stage_counts(), click_spend().alias("cost"))
        .drop("signups", "activations")
    )
    clean_ctr = rate(col("clicks") - col("excess_clicks"), "impressions")
    return pair_totals.join(excess_totals, list(PAIR_KEY)).withColumns(
        {"ctr": rate("clicks", "impressions"), "clean_ctr": clean_ctr}
    )
