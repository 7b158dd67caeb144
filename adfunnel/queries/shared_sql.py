"""DuckDB SQL fragments shared by the reference queries."""

EVENT_COLUMNS = "event_id, ts, event_type, user_id, campaign_id, channel, cost"
FUNNEL_TYPES = "('ad_impression', 'ad_click', 'signup', 'activation')"

STAGE_COUNTS = """
    count(*) FILTER (event_type = 'ad_impression') AS impressions,
    count(*) FILTER (event_type = 'ad_click') AS clicks,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'activation') AS activations"""

COUNT_SUMS = """
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(signups), 0)::BIGINT AS signups,
    coalesce(sum(activations), 0)::BIGINT AS activations"""

RATES = """
    coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
    coalesce(signups / nullif(clicks, 0), 0) AS click_to_signup,
    coalesce(activations / nullif(signups, 0), 0) AS signup_to_activation"""

CLICK_SPEND = "coalesce(sum(cost) FILTER (event_type = 'ad_click'), 0)::DECIMAL(28, 6)"
TOTAL_SPEND = "coalesce(sum(cost), 0)::DECIMAL(28, 6)"
IS_LATE_SQL = "received_at > date_trunc('hour', ts) + INTERVAL 115 MINUTE"
GROUPING_LEVEL = "['pair', 'campaign', 'channel', 'all'][grouping(campaign_id, channel) + 1] AS level"

# Common table expressions over the delivery feed.
FEED_CTES = f"""
deliveries AS (
    SELECT DISTINCT * REPLACE (coalesce(cost, 0)::DECIMAL(18, 6) AS cost),
        coalesce(event_type IN {FUNNEL_TYPES}, false) AND event_id IS NOT NULL AND ts IS NOT NULL
            AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL AS is_valid
    FROM event_feed
),
accepted AS (FROM deliveries QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)),
first_accepted AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, batch_id, pos) = 1
),
first_valid AS (
    FROM deliveries WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, batch_id, pos) = 1
)"""


def scorecard_rate_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN coalesce({numerator}, 0) / {denominator} WHEN {numerator} > 0 THEN 'inf'::DOUBLE ELSE 0 END"


HEALTH_STATUS = f"""
    CASE WHEN {scorecard_rate_sql("clicks", "impressions")} < 0.02 OR {scorecard_rate_sql("activations", "signups")} < 0.4
    THEN 'At Risk' ELSE 'Healthy' END"""


def appended_log_sql(new_events_table: str) -> str:
    """Return SQL for the event log plus the rows of ``new_events_table`` whose event ID is not already in it."""
    return f"""
    SELECT {EVENT_COLUMNS} FROM raw_events
    UNION ALL SELECT {EVENT_COLUMNS} FROM {new_events_table} ANTI JOIN raw_events USING (event_id)"""


def hourly_metrics_sql(events_table: str) -> str:
    return f"""
    SELECT *, {RATES} FROM (
        SELECT campaign_id, channel, date_trunc('hour', ts) AS hour, {STAGE_COUNTS},
            {CLICK_SPEND} AS cost, {CLICK_SPEND} AS total_cost
        FROM {events_table} GROUP BY ALL
    )"""


def daily_metrics_sql(events_table: str) -> str:
    return f"""
    SELECT *, {RATES} FROM (
        SELECT campaign_id, channel, ts::DATE AS day, {STAGE_COUNTS},
            {CLICK_SPEND} AS cost, {TOTAL_SPEND} AS total_cost
        FROM {events_table} GROUP BY ALL
    )"""


def baseline_comparison_sql(
    hourly_table: str, rate_col: str, lookback_hours: int = 71
) -> str:
    """Return SQL for each hourly row's baseline (mean rate over the preceding hours) and its relative drop."""
    return f"""
    SELECT *, round((baseline_value - current_value) / nullif(baseline_value, 0), 9) AS relative_drop FROM (
        SELECT now.campaign_id, now.channel, now.hour, '{rate_col}_drop' AS metric, now.{rate_col} AS current_value,
            avg(past.{rate_col}) AS baseline_value, count(past.hour) AS baseline_rows
        FROM {hourly_table} now LEFT JOIN {hourly_table} past
            ON past.campaign_id = now.campaign_id AND past.channel = now.channel
            AND epoch_us(past.hour) >= epoch_us(now.hour) - {lookback_hours} * 3600000000 AND past.hour < now.hour
        GROUP BY ALL
    )"""
