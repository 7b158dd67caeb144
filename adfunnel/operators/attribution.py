"""Attribute signups to the impressions and clicks (*touches*) that preceded them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    some,
    sort_array,
    struct,
    try_divide,
    when,
)

from adfunnel.functions.clock import MICROSECOND, micros_between, seconds_between
from adfunnel.functions.funnel import CLICK, IMPRESSION, SIGNUP, is_event_type
from adfunnel.operators.journeys import build_event_timeline
from adfunnel.operators.timeline import Timeline, running_count, running_max, total
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import rewritten

LOOKBACK_WINDOW = timedelta(hours=168)
PATH_SEPARATOR = " > "

# For equal timestamps, window starts sort before touches and window ends after them, so both bounds are inclusive.
OPENS, TOUCH, CLOSES = range(3)
SWEEP_ORDER = ("ts", "phase", "tie")


def attribute_last_click(
    events: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Attribute each signup to the user's latest click on any campaign within ``lookback``.

    The attribution columns are null if there is no such click.
    """
    click = when(is_event_type(CLICK), struct("ts", "event_id", *PAIR_KEY))
    timeline = build_event_timeline(
        events, ["user_id"], [CLICK, SIGNUP], ties_by_id=True
    ).look_back(click=running_max(click))
    is_within_lookback = micros_between("click.ts", "ts") <= lookback // MICROSECOND
    signups = timeline.rows.filter(is_event_type(SIGNUP)).withColumn(
        "click", when(is_within_lookback, col("click"))
    )
    return signups.select(
        "event_id",
        "user_id",
        "ts",
        col("click.event_id").alias("click_event_id"),
        col("click.campaign_id").alias("credited_campaign_id"),
        col("click.channel").alias("credited_channel"),
        seconds_between("click.ts", "ts").alias("lag_seconds"),
    )


def attribute_linear(
    events: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Split each signup's credit equally among its touches within ``lookback``, and sum the credit per pair.

    Joining signups to touches would be quadratic for high-volume users, so this uses two sweep-line passes.
    The first counts the n touches in each signup's window. The second adds 1/n at the window start and
    subtracts it at the window end, so the running sum at each touch is that touch's credit.
    """
    phase = col("phase")
    sweep_rows = rewritten(_sweep_lookback_windows(events, lookback))
    touches_in_window = F.max("touches") - F.min("touches")
    signups = (
        sweep_rows.filter(phase != TOUCH)
        .groupBy("user_id", "signup_id", "tie")
        .agg(
            F.max("ts").alias("ts"),
            try_divide(lit(1), touches_in_window).alias("share"),
        )
    )
    # Use a decimal so that adding and later subtracting a share cancels exactly, without floating-point error.
    credit_delta = (
        when(phase == OPENS, col("share"))
        .otherwise(-col("share"))
        .cast("decimal(36,24)")
    )
    window_boundaries = _explode_sweep_phases(signups, lit([OPENS, CLOSES]), lookback)
    credit_deltas = window_boundaries.select(
        "user_id", *SWEEP_ORDER, credit_delta.alias("change")
    )
    rows = sweep_rows.filter(phase == TOUCH).unionByName(
        credit_deltas, allowMissingColumns=True
    )
    credit_timeline = Timeline.of(rows, ["user_id"], SWEEP_ORDER).look_back(
        credit=total(col("change"))
    )
    return (
        credit_timeline.rows.filter(phase == TOUCH)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("credit").cast("double").alias("credited_signups"),
            F.sum("first_in").alias("touched_signups"),
        )
    )


def _explode_sweep_phases(
    rows: DataFrame, phases: Column, lookback: timedelta
) -> DataFrame:
    """Explode ``phases`` into one row each, shifting ``ts`` back by ``lookback`` for window starts."""
    ts = col("ts")
    sweep_ts = when(col("phase") == OPENS, ts - lit(lookback)).otherwise(ts)
    return rows.withColumn("phase", explode(phases)).withColumn("ts", sweep_ts)


def _sweep_lookback_windows(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return window boundaries with their running count of ``touches``, plus the touches inside any window.

    ``first_in`` counts the windows in which a touch is the first for its pair. All windows have the same
    length and so close in the order they opened, which makes this the number of windows that opened after
    the pair's previous touch and are still open.
    """
    phase = col("phase")
    id_cols = {
        "tie": F.hash("event_id"),
        "signup_id": when(is_event_type(SIGNUP), col("event_id")),
    }
    phases = when(is_event_type(SIGNUP), lit([OPENS, CLOSES])).otherwise(lit([TOUCH]))
    rows = _explode_sweep_phases(
        events.filter(is_event_type(IMPRESSION, CLICK, SIGNUP)).withColumns(id_cols),
        phases,
        lookback,
    )
    timeline = (
        Timeline.of(rows, ["user_id"], SWEEP_ORDER)
        .look_back(
            touches=running_count(phase == TOUCH),
            opened=running_count(phase == OPENS),
            closed=running_count(phase == CLOSES),
        )
        .look_back(
            within=PAIR_KEY,
            opened_at_previous=running_max(when(phase == TOUCH, col("opened"))),
        )
    )
    first_touch_count = (
        col("opened") - greatest("closed", "opened_at_previous")
    ).alias("first_in")
    in_window_rows = timeline.rows.filter(
        (phase != TOUCH) | (col("opened") > col("closed"))
    )
    return in_window_rows.select(
        "user_id", "signup_id", *SWEEP_ORDER, *PAIR_KEY, "touches", first_touch_count
    )


def build_path_steps(events: DataFrame) -> Timeline:
    """Return the steps of each user's path: every channel transition before their first signup, plus that signup.

    ``previous`` is the step's source channel, or null for the first step.
    """
    rows = events.filter(is_event_type(IMPRESSION, CLICK, SIGNUP)).withColumn(
        "is_signup", is_event_type(SIGNUP)
    )
    is_signup = col("is_signup")
    timeline = Timeline.of(
        rows, ["user_id"], ["ts", "is_signup", "event_id"]
    ).look_back(
        signups=running_count(is_signup),
        touch=running_max(when(~is_signup, struct("ts", "event_id", "channel"))),
    )
    previous_channel = col("touch.channel")
    is_transition = when(is_signup, previous_channel.isNotNull()).otherwise(
        ~previous_channel.eqNullSafe(col("channel"))
    )
    is_step = (col("signups") == 0) & is_transition
    return timeline.transform(
        lambda df: df.filter(is_step).withColumn("previous", previous_channel)
    )


def conversion_paths(events: DataFrame) -> DataFrame:
    """Return the user count, converted users and conversion rate for each distinct, untruncated channel path."""
    steps = build_path_steps(events)
    sort_key = struct("ts", "event_id")
    partial_paths = steps.rows.groupBy(*steps.slice_key).agg(
        _concat_ordered(sort_key, when(~col("is_signup"), col("channel"))).alias(
            "piece"
        ),
        F.min(sort_key).alias("place"),
        some("is_signup").alias("converted"),
    )
    user_paths = partial_paths.groupBy("user_id").agg(
        _concat_ordered(col("place"), col("piece")).alias("path"),
        some("converted").alias("converted"),
    )
    path_counts = user_paths.groupBy("path").agg(
        count("*").alias("users"), count_if("converted").alias("converted_users")
    )
    return path_counts.withColumn(
        "conversion_rate", col("converted_users") / col("users")
    )


def _concat_ordered(sort_key: Column, text: Column) -> Column:
    """Return an aggregate that concatenates non-null ``text`` values in ``sort_key`` order, or null if there are none."""
    sorted_entries = sort_array(
        collect_list(struct(sort_key.alias("place"), text.alias("text")))
    )
    return when(count(text) > 0, array_join(sorted_entries["text"], PATH_SEPARATOR))
