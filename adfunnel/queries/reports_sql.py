"""DuckDB reference SQL for the reporting queries."""

from adfunnel.queries.shared_sql import (
    CLICK_SPEND,
    COUNT_SUMS,
    GROUPING_LEVEL,
    RATES,
    STAGE_COUNTS,
    HEALTH_STATUS,
    TOTAL_SPEND,
    scorecard_rate_sql,
)

REALTIME_FUNNEL = f"""
SELECT campaign_id, channel, {STAGE_COUNTS}, 60 AS window_minutes
FROM raw_events WHERE ts >= '2025-03-17 17:10:00+00' GROUP BY campaign_id, channel
"""

FUNNEL_TOTALS = f"""
SELECT * EXCLUDE (pairs, pairs_at_risk), {RATES}, pairs, pairs_at_risk FROM (
    SELECT {COUNT_SUMS}, count(*) AS pairs, count(*) FILTER (status = 'At Risk') AS pairs_at_risk
    FROM (SELECT *, {HEALTH_STATUS} AS status FROM ({REALTIME_FUNNEL})) HAVING count(*) > 0
)
"""

DASHBOARD_REFRESH = f"""
SELECT *, (SELECT least(count(*), 10) FROM alerts) AS alerts_shown,
    (SELECT max(triggered_at) FROM alerts) AS newest_alert_at
FROM ({FUNNEL_TOTALS})
"""

CAMPAIGN_SCORECARD = f"""
SELECT campaign_id, channel, {HEALTH_STATUS} AS status, impressions, clicks, signups, activations,
    round_even({scorecard_rate_sql("clicks", "impressions")} * 1000, 0) / 1000 AS ctr,
    round_even({scorecard_rate_sql("signups", "clicks")} * 1000, 0) / 1000 AS click_to_signup,
    round_even({scorecard_rate_sql("activations", "signups")} * 1000, 0) / 1000 AS signup_to_activation
FROM (
    SELECT campaign_id, channel, {STAGE_COUNTS} FROM raw_events WHERE ts >= '2025-03-17 12:10:00+00' GROUP BY ALL
)
"""

KPI_CARDS = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['Impressions', 'Clicks', 'Signups', 'Activations', 'CTR', 'Signup → Activation']) AS label,
    unnest([
        printf('%,d', impressions), printf('%,d', clicks), printf('%,d', signups), printf('%,d', activations),
        printf('%.2f%%', ctr * 100), printf('%.2f%%', signup_to_activation * 100)
    ]) AS value
FROM ({FUNNEL_TOTALS})
"""

FUNNEL_STAGES = f"""
SELECT unnest([1, 2, 3, 4]) AS stage_order, unnest(['Impressions', 'Clicks', 'Signups', 'Activations']) AS stage,
    unnest([impressions, clicks, signups, activations]) AS events
FROM ({FUNNEL_TOTALS})
"""

CLICKS_BY_CAMPAIGN_CHANNEL = f"""
SELECT {GROUPING_LEVEL}, campaign_id, channel, sum(clicks)::BIGINT AS clicks
FROM ({REALTIME_FUNNEL}) GROUP BY GROUPING SETS ((campaign_id, channel), (campaign_id), (channel))
"""

FUNNEL_ALL_WINDOWS = f"""
SELECT minutes::INT AS window_minutes, campaign_id, channel, {STAGE_COUNTS}
FROM raw_events JOIN range(10, 361, 10) slider(minutes)
    ON ts >= TIMESTAMPTZ '2025-03-17 18:10:00+00' - to_minutes(minutes)
GROUP BY ALL
"""

CAMPAIGN_KPIS = """
SELECT *, 24 AS hours FROM campaign_metrics_hourly
WHERE campaign_id = 'cmp_evergreen_core' AND hour >= '2025-03-09 00:10:00+00'
"""

KPI_REQUESTS_REPLAY = """
SELECT request_id, hours, stored.*
FROM (SELECT *, coalesce(lookback_hours, 24) AS hours FROM kpi_requests WHERE hours BETWEEN 1 AND 168)
JOIN campaign_metrics_hourly stored USING (campaign_id)
WHERE hour >= requested_at - to_hours(hours) AND hour + INTERVAL 1 HOUR <= requested_at
"""

HOURLY_SERIES_FILLED = """
WITH grid AS (
    SELECT *,
        unnest(range(TIMESTAMPTZ '2025-03-03 00:00:00+00', TIMESTAMPTZ '2025-03-10 00:00:00+00', INTERVAL 1 HOUR))
            AS hour
    FROM (
        SELECT DISTINCT campaign_id, channel FROM campaign_metrics_hourly
        WHERE hour >= '2025-03-03 00:00:00+00' AND hour < '2025-03-10 00:00:00+00'
    )
),
carried AS (
    SELECT grid.*, ctr AS last_ctr FROM grid ASOF LEFT JOIN campaign_metrics_hourly USING (campaign_id, channel, hour)
)
SELECT campaign_id, channel, hour, stored.hour IS NOT NULL AS observed, coalesce(impressions, 0) AS impressions,
    coalesce(clicks, 0) AS clicks, coalesce(signups, 0) AS signups, coalesce(activations, 0) AS activations,
    coalesce(cost, 0) AS cost, last_ctr
FROM carried LEFT JOIN campaign_metrics_hourly stored USING (campaign_id, channel, hour)
"""

ROLLING_KPIS = f"""
SELECT * EXCLUDE (active_hours), {RATES}, active_hours FROM (
    SELECT campaign_id, now.hour, {COUNT_SUMS}, {TOTAL_SPEND} AS cost, count(DISTINCT past.hour) AS active_hours
    FROM (SELECT DISTINCT campaign_id, hour FROM campaign_metrics_hourly) now
    JOIN campaign_metrics_hourly past USING (campaign_id)
    WHERE past.hour BETWEEN now.hour - INTERVAL 23 HOUR AND now.hour GROUP BY ALL
)
"""

HEALTH_STATUS_SPELLS = f"""
WITH judged AS (SELECT *, {HEALTH_STATUS} AS status FROM campaign_metrics_daily),
marked AS (
    SELECT *, coalesce(lag(day) OVER days = day - 1 AND lag(status) OVER days = status, false) AS continues
    FROM judged WINDOW days AS (PARTITION BY campaign_id, channel ORDER BY day)
),
spells AS (
    SELECT *, max(day) FILTER (NOT continues) OVER (PARTITION BY campaign_id, channel ORDER BY day) AS first_day
    FROM marked
)
SELECT campaign_id, channel, first_day, max(day) AS last_day, status, count(*) AS days,
    coalesce(sum(total_cost), 0)::DECIMAL(28, 6) AS total_cost
FROM spells GROUP BY ALL
"""

ACQUISITION_COSTS = f"""
SELECT {GROUPING_LEVEL}, campaign_id, channel, {STAGE_COUNTS}, {TOTAL_SPEND} AS total_cost,
    {CLICK_SPEND}::DOUBLE / nullif(clicks, 0) AS cost_per_click,
    total_cost::DOUBLE / nullif(signups, 0) AS cost_per_signup,
    total_cost::DOUBLE / nullif(activations, 0) AS cost_per_activation,
    total_cost::DOUBLE / (SELECT nullif(sum(cost), 0)::DOUBLE FROM raw_events) AS spend_share
FROM raw_events GROUP BY CUBE (campaign_id, channel) HAVING count(*) > 0
"""

TOP_CAMPAIGNS_PER_CHANNEL = """
SELECT day, channel, (row_number() OVER (PARTITION BY day, channel ORDER BY clicks DESC, campaign_id))::INT AS position,
    campaign_id, clicks, clicks / sum(clicks) OVER (PARTITION BY day, channel) AS click_share
FROM (
    SELECT ts::DATE AS day, channel, campaign_id, count(*) AS clicks
    FROM raw_events WHERE event_type = 'ad_click' GROUP BY ALL
)
QUALIFY position <= 5
"""

WEEK_OVER_WEEK = f"""
WITH weeks AS (
    SELECT *, coalesce(clicks / nullif(impressions, 0), 0) AS ctr FROM (
        SELECT campaign_id, channel, date_trunc('week', day)::DATE AS week_start, count(*) AS days_present,
            {COUNT_SUMS}, coalesce(sum(total_cost), 0)::DECIMAL(28, 6) AS total_cost
        FROM campaign_metrics_daily GROUP BY ALL
    )
)
SELECT now.*, past.clicks AS previous_clicks, past.total_cost AS previous_total_cost, past.ctr AS previous_ctr,
    (now.clicks - past.clicks) / nullif(past.clicks, 0) AS clicks_change
FROM weeks now LEFT JOIN weeks past
    ON past.campaign_id = now.campaign_id AND past.channel = now.channel AND past.week_start = now.week_start - 7
"""

HOUR_OF_WEEK_PROFILE = f"""
SELECT *, ctr / nullif(sum(clicks) OVER whole / nullif(sum(impressions) OVER whole, 0), 0) AS ctr_index
FROM (
    SELECT *, {RATES} FROM (
        SELECT channel, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour_of_day, {STAGE_COUNTS}
        FROM raw_events GROUP BY ALL
    )
)
WINDOW whole AS (PARTITION BY channel)
"""

RATE_CHANGE_DRIVERS = """
WITH metrics AS (
    SELECT unnest(['ctr', 'click_to_signup', 'signup_to_activation']) AS metric, campaign_id, channel,
        unnest([clicks, signups, activations]) AS n, unnest([impressions, clicks, signups]) AS d,
        day >= '2025-03-03' AS is_after
    FROM campaign_metrics_daily WHERE day BETWEEN '2025-02-24' AND '2025-03-09'
),
pairs AS (
    SELECT metric, campaign_id, channel,
        coalesce(sum(n) FILTER (NOT is_after), 0) AS n0, coalesce(sum(d) FILTER (NOT is_after), 0) AS d0,
        coalesce(sum(n) FILTER (is_after), 0) AS n1, coalesce(sum(d) FILTER (is_after), 0) AS d1
    FROM metrics GROUP BY ALL
),
shares AS (
    SELECT *, coalesce(n0 / nullif(d0, 0), 0) AS rate_before, coalesce(n1 / nullif(d1, 0), 0) AS rate_after,
        coalesce(d0 / all_d0, 0) AS share_before, coalesce(d1 / all_d1, 0) AS share_after,
        coalesce(all_n0 / all_d0, 0) AS overall
    FROM pairs JOIN (
        SELECT metric, sum(n0) AS all_n0, nullif(sum(d0), 0) AS all_d0, nullif(sum(d1), 0) AS all_d1
        FROM pairs GROUP BY metric
    ) USING (metric)
)
SELECT metric, campaign_id, channel, rate_before, rate_after, share_before, share_after,
    if(d0 > 0 AND d1 > 0, (rate_after - rate_before) * (share_before + share_after) / 2, 0) AS rate_effect,
    if(
        d0 > 0 AND d1 > 0,
        (share_after - share_before) * ((rate_before + rate_after) / 2 - overall),
        coalesce(n1 / all_d1, 0) - coalesce(n0 / all_d0, 0) - (share_after - share_before) * overall
    ) AS mix_effect
FROM shares
"""
