"""DuckDB reference SQL for the final output of each streaming query, computed over its full input."""

from adfunnel.queries.ingest_sql import FIRST_BATCH_EVENTS, LOG_WITH_ALL_POSTS
from adfunnel.queries.shared_sql import (
    EVENT_COLUMNS,
    FEED_CTES,
    IS_LATE_SQL,
    STAGE_COUNTS,
    HEALTH_STATUS,
    daily_metrics_sql,
    hourly_metrics_sql,
    appended_log_sql,
    baseline_comparison_sql,
)

STREAM_INGEST = FIRST_BATCH_EVENTS

STREAM_POSTS_TO_HOURLY = hourly_metrics_sql(f"({LOG_WITH_ALL_POSTS})")

STREAM_FEED_TO_DASHBOARD = f"""
WITH {FEED_CTES}, log AS ({appended_log_sql("first_valid")}), clock AS (SELECT max(received_at) AS as_of FROM event_feed)
SELECT *, {HEALTH_STATUS} AS status FROM (
    SELECT as_of, campaign_id, channel, {STAGE_COUNTS}
    FROM log JOIN clock ON ts >= as_of - INTERVAL 60 MINUTE GROUP BY ALL
)
"""

STREAM_DEDUP = f"""
WITH {FEED_CTES} SELECT {EVENT_COLUMNS}, received_at FROM first_valid ANTI JOIN raw_events USING (event_id)
"""

STREAM_HOURLY = f"WITH {FEED_CTES}, in_time AS (FROM first_valid WHERE NOT {IS_LATE_SQL}) {hourly_metrics_sql('in_time')}"

STREAM_DAILY = f"WITH {FEED_CTES} {daily_metrics_sql('first_valid')}"

STREAM_FUNNEL = f"""
WITH {FEED_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM first_valid
)
SELECT *, {HEALTH_STATUS} AS status FROM (
    SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, campaign_id, channel, {STAGE_COUNTS}
    FROM windowed WHERE window_end >= received_at GROUP BY ALL
)
"""

STREAM_ALERTS = f"""
WITH streamed AS ({STREAM_HOURLY}),
hourly AS (
    FROM streamed UNION ALL FROM campaign_metrics_hourly ANTI JOIN streamed USING (campaign_id, channel, hour)
)
SELECT campaign_id, channel, hour, metric, current_value, baseline_value, 0.3::DOUBLE AS threshold_value
FROM ({baseline_comparison_sql("hourly", "ctr")}) SEMI JOIN streamed USING (campaign_id, channel, hour)
WHERE relative_drop >= 0.3 AND hour + INTERVAL 115 MINUTE <= (SELECT max(received_at) FROM event_feed)
"""

STREAM_CLICK_TO_SIGNUP = f"""
WITH {FEED_CTES}, prompt AS (FROM first_valid WHERE received_at <= ts + INTERVAL 24 HOUR)
SELECT s.event_id AS signup_event_id, c.event_id AS click_event_id, user_id, campaign_id, channel,
    (epoch_us(s.ts) - epoch_us(c.ts)) / 1e6 AS lag_seconds, c.cost AS click_cost
FROM prompt s JOIN prompt c USING (user_id, campaign_id, channel)
WHERE s.event_type = 'signup' AND c.event_type = 'ad_click' AND s.ts BETWEEN c.ts AND c.ts + INTERVAL 60 MINUTE
"""
