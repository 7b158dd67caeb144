"""DuckDB SQL reference implementations of the detection and alert queries."""

from adfunnel.queries.shared_sql import baseline_comparison_sql

_HOURLY = "campaign_metrics_hourly"
_TESTED_HOUR = "TIMESTAMPTZ '2025-03-09 23:00:00+00'"
_FINDING_ID = (
    "sha256(to_json([metric, campaign_id, channel, epoch(hour)::BIGINT::TEXT])::TEXT)"
)
_POSITION = (
    "(row_number() OVER (ORDER BY triggered_at DESC, alert_id))::INT AS position"
)
_CTR_DROPS = f"SELECT * EXCLUDE (baseline_rows) FROM ({baseline_comparison_sql(_HOURLY, 'ctr')}) WHERE relative_drop >= 0.3"

CTR_DROP_ALERTS = f"FROM ({_CTR_DROPS}) WHERE hour = {_TESTED_HOUR}"

CTR_DROP_ALERT_JOB = f"""
SELECT {_FINDING_ID} AS alert_id, TIMESTAMPTZ '2025-03-10 00:10:00+00' AS triggered_at,
    campaign_id, channel, hour, metric, current_value, baseline_value, 0.3::DOUBLE AS threshold_value,
    printf(
        'CTR drop detected for campaign %s on channel %s: baseline avg CTR=%.4f, last hour CTR=%.4f, drop=%.2f%%',
        campaign_id, channel, baseline_value, current_value, relative_drop * 100
    ) AS message,
    NULL::TIMESTAMPTZ AS resolved_at
FROM ({CTR_DROP_ALERTS}) ANTI JOIN alerts USING (metric, campaign_id, channel, hour)
"""

CTR_BASELINE = f"""
SELECT campaign_id, channel, current_value AS current_ctr, baseline_value AS baseline_ctr, baseline_rows,
    relative_drop
FROM ({baseline_comparison_sql(_HOURLY, "ctr")}) WHERE hour = {_TESTED_HOUR}
"""

CTR_DROP_BACKFILL = f"""
SELECT *, 0.3::DOUBLE AS threshold_value, hour + INTERVAL 1 HOUR AS triggered_at FROM ({_CTR_DROPS})
"""

CONVERSION_DROP_BACKFILL = f"""
SELECT * EXCLUDE (baseline_rows)
FROM ({baseline_comparison_sql(_HOURLY, "click_to_signup")} UNION ALL {baseline_comparison_sql(_HOURLY, "signup_to_activation")})
WHERE relative_drop >= 0.3
"""

CTR_DROP_SIGNIFICANT = f"""
WITH known AS (FROM {_HOURLY} WHERE impressions > 0 AND clicks IS NOT NULL),
pooled AS (
    SELECT campaign_id, channel, now.hour, now.impressions, now.clicks,
        sum(past.impressions) AS past_impressions, sum(past.clicks) AS past_clicks
    FROM known now JOIN known past USING (campaign_id, channel)
    WHERE epoch(now.hour) - epoch(past.hour) BETWEEN 3600 AND 71 * 3600 GROUP BY ALL HAVING past_clicks > 0
)
SELECT campaign_id, channel, hour, impressions, clicks, clicks / impressions AS current_value,
    past_clicks / past_impressions AS baseline_value, round(1 - current_value / baseline_value, 9) AS relative_drop,
    round((past_clicks * impressions - clicks * past_impressions)
        / sqrt((clicks + past_clicks) * impressions * past_impressions), 9) AS z_score
FROM pooled WHERE relative_drop >= 0.3 AND z_score >= 3
"""

SILENT_CAMPAIGNS = f"""
SELECT campaign_id, channel, max(hour) AS last_seen_hour,
    date_diff('hour', max(hour), {_TESTED_HOUR})::INT AS silent_hours, count(*) AS active_hours,
    avg(coalesce(impressions, 0)) AS mean_impressions
FROM {_HOURLY} ANTI JOIN (FROM {_HOURLY} WHERE hour = {_TESTED_HOUR}) USING (campaign_id, channel)
WHERE hour >= {_TESTED_HOUR} - INTERVAL 71 HOUR AND hour < {_TESTED_HOUR}
GROUP BY ALL
"""

DETECTOR_BACKTEST = f"""
WITH tests AS (
    SELECT 24 AS baseline_hours, * FROM ({baseline_comparison_sql(_HOURLY, "ctr", 23)})
    UNION ALL SELECT 72, * FROM ({baseline_comparison_sql(_HOURLY, "ctr", 71)})
    UNION ALL SELECT 168, * FROM ({baseline_comparison_sql(_HOURLY, "ctr", 167)})
),
settings AS (
    SELECT *, unnest([24, 72, 168]) AS baseline_hours FROM (SELECT unnest([20, 30, 40, 50]) AS threshold_percent)
)
SELECT threshold_percent, baseline_hours, count(relative_drop) AS tested,
    count(*) FILTER (relative_drop >= threshold_percent / 100) AS alerts,
    count(DISTINCT (campaign_id, channel)) FILTER (relative_drop >= threshold_percent / 100) AS pairs_alerted,
    coalesce(alerts / nullif(tested, 0), 0) AS alert_rate
FROM settings LEFT JOIN tests USING (baseline_hours) GROUP BY threshold_percent, baseline_hours
"""

RECENT_ALERTS = f"SELECT {_POSITION}, * FROM alerts QUALIFY position <= 50"

UNRESOLVED_ALERTS = f"SELECT {_POSITION}, * FROM alerts WHERE resolved_at IS NULL QUALIFY position <= 50"

ALERT_FEED = f"""
SELECT {_POSITION}, campaign_id, metric, current_value AS observed_value, baseline_value AS expected_value,
    triggered_at
FROM alerts QUALIFY position <= 10
"""

ALERTS_DEDUP = f"""
SELECT metric, campaign_id, channel, hour, {_FINDING_ID} AS finding_id, alert_id AS first_alert_id, triggered_at,
    current_value, baseline_value, count(*) OVER finding AS copies,
    CASE WHEN bool_and(resolved_at IS NOT NULL) OVER finding THEN max(resolved_at) OVER finding END AS resolved_at
FROM alerts WINDOW finding AS (PARTITION BY metric, campaign_id, channel, hour)
QUALIFY row_number() OVER (finding ORDER BY triggered_at, alert_id) = 1
"""

ALERT_INCIDENTS = f"""
WITH marked AS (
    SELECT *, lag(hour) OVER (PARTITION BY metric, campaign_id, channel ORDER BY hour, alert_id) AS previous_hour
    FROM alerts
),
runs AS (
    SELECT *, previous_hour IS DISTINCT FROM hour AS is_new_hour,
        max(hour) FILTER (previous_hour IS NULL OR previous_hour < hour - INTERVAL 1 HOUR)
            OVER (PARTITION BY metric, campaign_id, channel ORDER BY hour) AS first_hour
    FROM marked
)
SELECT metric, campaign_id, channel, first_hour, max(hour) AS last_hour, count(DISTINCT hour) AS hours,
    count(*) AS alerts, min(current_value) AS lowest_value, bool_or(resolved_at IS NULL) AS is_open,
    coalesce(sum(impressions) FILTER (is_new_hour), 0)::BIGINT AS impressions,
    coalesce(sum(clicks) FILTER (is_new_hour), 0)::BIGINT AS clicks,
    coalesce(sum(cost) FILTER (is_new_hour), 0)::DECIMAL(28, 6) AS cost
FROM runs LEFT JOIN {_HOURLY} USING (campaign_id, channel, hour) GROUP BY ALL
"""

ALERT_RESOLUTION_JOB = f"""
SELECT * REPLACE (coalesce(resolved_at, (
    SELECT min(h.hour) + INTERVAL 1 HOUR FROM {_HOURLY} h
    WHERE a.metric = 'ctr_drop' AND a.baseline_value > 0 AND h.campaign_id = a.campaign_id AND h.channel = a.channel
        AND h.hour > a.hour AND h.hour <= {_TESTED_HOUR}
        AND round((a.baseline_value - h.ctr) / a.baseline_value, 9) < a.threshold_value
)) AS resolved_at)
FROM alerts a
"""
