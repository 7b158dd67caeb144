"""DuckDB reference SQL for the rollup queries."""

from adfunnel.queries.shared_sql import (
    COUNT_SUMS,
    FEED_CTES,
    IS_LATE_SQL,
    RATES,
    TOTAL_SPEND,
    daily_metrics_sql,
    hourly_metrics_sql,
    appended_log_sql,
)

HOURLY_METRICS = hourly_metrics_sql("raw_events")

DAILY_METRICS = daily_metrics_sql("raw_events")

HOURLY_LAST_HOUR = f"FROM ({HOURLY_METRICS}) WHERE hour = '2025-03-17 17:00:00+00'"

HOURLY_ROLLUP_JOB = f"""
WITH fresh AS ({HOURLY_LAST_HOUR})
FROM fresh UNION ALL FROM campaign_metrics_hourly ANTI JOIN fresh USING (campaign_id, channel, hour)
"""

DAILY_ROLLUP_JOB = f"""
WITH fresh AS (FROM ({DAILY_METRICS}) WHERE day = '2025-03-16')
FROM fresh UNION ALL FROM campaign_metrics_daily ANTI JOIN fresh USING (campaign_id, channel, day)
"""

DAILY_FROM_HOURLY = f"""
SELECT * EXCLUDE (hours_present), {RATES}, hours_present FROM (
    SELECT campaign_id, channel, hour::DATE AS day, {COUNT_SUMS}, {TOTAL_SPEND} AS cost,
        coalesce(sum(total_cost), 0)::DECIMAL(28, 6) AS total_cost, count(*) AS hours_present
    FROM campaign_metrics_hourly GROUP BY ALL
)
"""

HOURLY_CATCH_UP = f"""
FROM campaign_metrics_hourly
UNION ALL
FROM ({HOURLY_METRICS})
WHERE hour < '2025-03-17 18:00:00+00' AND hour NOT IN (SELECT hour FROM campaign_metrics_hourly)
"""

LATE_RESTATEMENT = f"""
WITH {FEED_CTES},
log AS ({appended_log_sql("first_valid")}),
late AS (
    SELECT campaign_id, channel, date_trunc('hour', ts) AS hour, count(*) AS late_events
    FROM first_valid ANTI JOIN raw_events USING (event_id) WHERE {IS_LATE_SQL} GROUP BY ALL
)
SELECT restated.*, late_events, stored.hour IS NOT NULL AS replaced
FROM ({hourly_metrics_sql("log")}) restated
JOIN late USING (campaign_id, channel, hour)
LEFT JOIN campaign_metrics_hourly stored USING (campaign_id, channel, hour)
"""

LATE_EVENT_LOSS = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, {IS_LATE_SQL} AS missed, event_type = 'ad_click' AS click, event_type = 'ad_impression' AS impression
    FROM first_valid
)
SELECT campaign_id, channel, ts::DATE AS day, count(*) AS events, count(*) FILTER (missed) AS missed_events,
    count(*) FILTER (missed AND click) AS missed_clicks,
    coalesce(sum(cost) FILTER (missed AND click), 0)::DECIMAL(28, 6) AS missed_cost,
    coalesce(count(*) FILTER (click) / nullif(count(*) FILTER (impression), 0), 0) AS ctr_complete,
    coalesce(count(*) FILTER (click AND NOT missed) / nullif(count(*) FILTER (impression AND NOT missed), 0), 0)
        AS ctr_in_time
FROM marked GROUP BY ALL
"""


def _mismatches_sql(derived_sql: str, stored_table: str, period_col: str) -> str:
    return f"""
    SELECT campaign_id, channel, {period_col},
        CASE WHEN s.{period_col} IS NULL THEN 'missing' WHEN d.{period_col} IS NULL THEN 'unsupported' ELSE 'differs' END
            AS status,
        coalesce(d.impressions, 0) - coalesce(s.impressions, 0) AS impressions_diff,
        coalesce(d.clicks, 0) - coalesce(s.clicks, 0) AS clicks_diff,
        coalesce(d.signups, 0) - coalesce(s.signups, 0) AS signups_diff,
        coalesce(d.activations, 0) - coalesce(s.activations, 0) AS activations_diff,
        (coalesce(d.cost, 0) - coalesce(s.cost, 0))::DECIMAL(28, 6) AS cost_diff
    FROM ({derived_sql}) d FULL JOIN {stored_table} s USING (campaign_id, channel, {period_col})
    WHERE status <> 'differs' OR impressions_diff <> 0 OR clicks_diff <> 0 OR signups_diff <> 0
        OR activations_diff <> 0 OR cost_diff <> 0"""


ROLLUP_RECONCILIATION = f"""
FROM ({_mismatches_sql(HOURLY_METRICS, "campaign_metrics_hourly", "hour")})
WHERE hour >= '2025-03-10 00:00:00+00' AND hour < '2025-03-17 18:00:00+00'
"""

DAILY_RECONCILIATION = f"""
WITH span AS (SELECT min(hour)::DATE AS first_day, max(hour)::DATE AS last_day FROM campaign_metrics_hourly)
FROM ({_mismatches_sql(DAILY_FROM_HOURLY, "campaign_metrics_daily", "day")})
SEMI JOIN span ON day BETWEEN first_day AND last_day
UNION ALL BY NAME
SELECT campaign_id, channel, day, 'unchecked' AS status
FROM campaign_metrics_daily ANTI JOIN span ON day BETWEEN first_day AND last_day
"""

EVENT_RETENTION_JOB = f"""
WITH expiring AS (FROM raw_events WHERE ts >= '2025-03-10 00:00:00+00' AND ts < '2025-03-14 00:00:00+00'),
hours AS ({hourly_metrics_sql("expiring")}),
days AS ({daily_metrics_sql("expiring")}),
stores AS (
    SELECT if(ts < '2025-03-14 00:00:00+00', 'archive', 'log') AS store, ts::DATE AS day FROM raw_events
    UNION ALL BY NAME
    SELECT 'hourly' AS store, hour::DATE AS day, clicks AS hour_clicks
    FROM (FROM hours UNION ALL FROM campaign_metrics_hourly ANTI JOIN hours USING (campaign_id, channel, hour))
    UNION ALL BY NAME
    SELECT 'daily' AS store, *
    FROM (FROM days UNION ALL FROM campaign_metrics_daily ANTI JOIN days USING (campaign_id, channel, day))
)
SELECT day, count(*) FILTER (store = 'log') AS log_events, count(*) FILTER (store = 'archive') AS archived_events,
    count(*) FILTER (store = 'hourly') AS hourly_rows, count(*) FILTER (store = 'daily') AS daily_rows,
    coalesce(sum(hour_clicks), 0)::BIGINT AS hourly_clicks, {COUNT_SUMS},
    coalesce(sum(total_cost), 0)::DECIMAL(28, 6) AS total_cost
FROM stores GROUP BY day
"""
