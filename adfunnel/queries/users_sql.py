"""Brute-force DuckDB reference SQL for the journey, attribution and audience queries."""

from adfunnel.queries.shared_sql import CLICK_SPEND, STAGE_COUNTS, TOTAL_SPEND

_SAME_JOURNEY = "USING (user_id, campaign_id, channel)"

_STAGES = """
impressions AS (FROM raw_events WHERE event_type = 'ad_impression'),
clicks AS (FROM raw_events WHERE event_type = 'ad_click'),
signups AS (FROM raw_events WHERE event_type = 'signup'),
activations AS (FROM raw_events WHERE event_type = 'activation'),
touches AS (FROM impressions UNION ALL FROM clicks)"""

_WITH_PREVIOUS_STAGE = """
later AS (
    SELECT *, CASE event_type WHEN 'ad_click' THEN 'ad_impression' WHEN 'signup' THEN 'ad_click' ELSE 'signup' END
        AS previous_type
    FROM raw_events WHERE event_type IN ('ad_click', 'signup', 'activation')
),
linked AS (
    SELECT *, (
        SELECT max(e.ts) FROM raw_events e
        WHERE e.user_id = l.user_id AND e.campaign_id = l.campaign_id AND e.channel = l.channel
            AND e.event_type = l.previous_type AND e.ts <= l.ts
    ) AS previous_ts
    FROM later l
)"""

USER_FUNNEL = f"""
WITH {_STAGES},
reached AS (SELECT user_id, campaign_id, channel, min(ts) AS since FROM impressions GROUP BY ALL),
clicked AS (
    SELECT user_id, campaign_id, channel, min(ts) AS since
    FROM clicks JOIN reached r {_SAME_JOURNEY} WHERE ts >= r.since GROUP BY ALL
),
signed_up AS (
    SELECT user_id, campaign_id, channel, min(ts) AS since
    FROM signups JOIN clicked c {_SAME_JOURNEY} WHERE ts >= c.since GROUP BY ALL
),
activated AS (
    SELECT user_id, campaign_id, channel, min(ts) AS since
    FROM activations JOIN signed_up s {_SAME_JOURNEY} WHERE ts >= s.since GROUP BY ALL
)
SELECT campaign_id, channel, count(*) AS users_reached, count(clicked.since) AS users_clicked,
    count(signed_up.since) AS users_signed_up, count(activated.since) AS users_activated,
    users_activated / users_reached AS completion_rate
FROM reached LEFT JOIN clicked {_SAME_JOURNEY} LEFT JOIN signed_up {_SAME_JOURNEY}
LEFT JOIN activated {_SAME_JOURNEY}
GROUP BY campaign_id, channel
"""

STAGE_LAGS = f"""
WITH {_WITH_PREVIOUS_STAGE},
lags AS (SELECT *, (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS seconds FROM linked WHERE previous_ts IS NOT NULL)
SELECT channel, event_type, count(*) AS matched, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM lags GROUP BY channel, event_type
"""

ORPHAN_CONVERSIONS = f"""
WITH {_WITH_PREVIOUS_STAGE}
SELECT * EXCLUDE (previous_type, previous_ts), previous_type AS missing_type FROM linked WHERE previous_ts IS NULL
"""

CTR_BY_EXPOSURE = f"""
WITH {_STAGES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY ts, event_id) AS number FROM impressions
),
owners AS (
    SELECT arg_max(i.event_id, number) AS event_id
    FROM clicks c JOIN numbered i {_SAME_JOURNEY} WHERE i.ts <= c.ts GROUP BY c.event_id
)
SELECT *, clicked / impressions AS click_rate FROM (
    SELECT channel, least(number, 10)::INT AS exposure, count(*) AS impressions,
        count(*) FILTER (event_id IN (FROM owners)) AS clicked
    FROM numbered GROUP BY 1, 2
)
"""

SIGNUP_COHORTS = f"""
WITH {_STAGES},
users AS (
    SELECT ts::DATE AS cohort_day, channel, unnest(range(8))::INT AS day_offset,
        (SELECT min(a.ts)::DATE FROM activations a WHERE a.user_id = s.user_id AND a.ts >= s.ts) AS activation_day
    FROM (FROM signups QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1) s
)
SELECT cohort_day, channel, day_offset, count(*) AS cohort_users,
    count(*) FILTER (activation_day <= cohort_day + day_offset) AS activated_users,
    activated_users / cohort_users AS activation_rate
FROM users GROUP BY cohort_day, channel, day_offset
"""

CLICK_BURSTS = f"""
WITH {_STAGES},
marked AS (
    SELECT *, coalesce(
        lag(ts) OVER (PARTITION BY user_id, campaign_id, channel ORDER BY ts) < ts - INTERVAL 30 SECOND, true
    ) AS starts_run
    FROM clicks
),
runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY user_id, campaign_id, channel ORDER BY ts) AS run
    FROM marked
)
SELECT user_id, campaign_id, channel, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS clicks,
    coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
FROM runs GROUP BY user_id, campaign_id, channel, run HAVING count(*) >= 5
"""

CLICK_BURST_IMPACT = f"""
SELECT * EXCLUDE (signups, activations), coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
    coalesce((clicks - excess_clicks) / nullif(impressions, 0), 0) AS clean_ctr
FROM (SELECT campaign_id, channel, {STAGE_COUNTS}, {CLICK_SPEND} AS cost FROM raw_events GROUP BY ALL)
JOIN (
    SELECT campaign_id, channel, count(*) AS bursts, (sum(clicks) - count(*))::BIGINT AS excess_clicks,
        sum(cost::DOUBLE * (clicks - 1) / clicks) AS excess_cost
    FROM ({CLICK_BURSTS}) GROUP BY ALL
) USING (campaign_id, channel)
"""

LAST_CLICK_ATTRIBUTION = f"""
WITH {_STAGES}
SELECT s.event_id, s.user_id, s.ts, c.event_id AS click_event_id, c.campaign_id AS credited_campaign_id,
    c.channel AS credited_channel, (epoch_us(s.ts) - epoch_us(c.ts)) / 1e6 AS lag_seconds
FROM signups s LEFT JOIN clicks c ON c.user_id = s.user_id AND c.ts BETWEEN s.ts - INTERVAL 168 HOUR AND s.ts
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY c.ts DESC, c.event_id DESC) = 1
"""

LINEAR_ATTRIBUTION = f"""
WITH {_STAGES},
earnings AS (
    SELECT s.event_id, t.campaign_id, t.channel, 1 / count(*) OVER (PARTITION BY s.event_id) AS share
    FROM signups s JOIN touches t ON t.user_id = s.user_id AND t.ts BETWEEN s.ts - INTERVAL 168 HOUR AND s.ts
)
SELECT campaign_id, channel, sum(share) AS credited_signups, count(DISTINCT event_id) AS touched_signups
FROM earnings GROUP BY ALL
"""

CONVERSION_PATHS = f"""
WITH {_STAGES},
steps AS (
    SELECT * FROM touches LEFT JOIN (SELECT user_id, min(ts) AS signed_up_at FROM signups GROUP BY ALL) USING (user_id)
    WHERE signed_up_at IS NULL OR ts <= signed_up_at
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY user_id ORDER BY ts, event_id)
),
paths AS (
    SELECT string_agg(channel, ' > ' ORDER BY ts, event_id) AS path, max(signed_up_at) AS signed_up_at
    FROM steps GROUP BY user_id
)
SELECT path, count(*) AS users, count(signed_up_at) AS converted_users, converted_users / users AS conversion_rate
FROM paths GROUP BY path
"""

REACH_FREQUENCY = f"""
WITH {_STAGES}, viewers AS (SELECT campaign_id, user_id, count(*) AS frequency FROM impressions GROUP BY ALL)
SELECT campaign_id, level.frequency, count(*) FILTER (viewers.frequency = level.frequency) AS users,
    count(*) FILTER (viewers.frequency >= level.frequency) AS users_at_least, count(*) AS reach
FROM (SELECT DISTINCT campaign_id, frequency FROM viewers) level JOIN viewers USING (campaign_id) GROUP BY ALL
"""


def _shared_users_sql(event_type: str) -> str:
    return f"""
members AS (SELECT DISTINCT campaign_id, user_id FROM raw_events WHERE event_type = '{event_type}'),
sizes AS (SELECT campaign_id, count(*) AS audience_size FROM members GROUP BY ALL),
sized AS (FROM members JOIN sizes USING (campaign_id)),
shared AS (
    SELECT a.campaign_id, b.campaign_id AS other_campaign_id, count(*) AS shared_users,
        max(a.audience_size + b.audience_size) - count(*) AS combined_users
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.campaign_id <> b.campaign_id GROUP BY 1, 2
)"""


AUDIENCE_OVERLAP = f"""
WITH {_shared_users_sql("ad_impression")}
SELECT campaign_id,
    (row_number() OVER (PARTITION BY campaign_id ORDER BY shared_users DESC, other_campaign_id))::INT AS position,
    other_campaign_id, shared_users, shared_users / combined_users AS overlap
FROM shared QUALIFY position <= 5
"""

AUDIENCE_GROUPS = f"""
WITH RECURSIVE {_shared_users_sql("ad_click")},
links AS (FROM shared WHERE shared_users >= 2 AND shared_users * 20 >= combined_users),
connected(campaign_id, peer) AS (
    SELECT campaign_id, campaign_id FROM sizes
    UNION
    SELECT connected.campaign_id, other_campaign_id FROM connected JOIN links ON links.campaign_id = peer
)
SELECT campaign_id, audience_size, min(peer) AS group_id, count(*) AS group_size
FROM sizes JOIN connected USING (campaign_id) GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER in_order) > 1800000000, true) AS opens
    FROM raw_events WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_number FROM marked
)
SELECT user_id, session_number, min(ts) AS first_ts, max(ts) AS last_ts,
    first(campaign_id ORDER BY ts, event_id) AS entry_campaign_id,
    first(channel ORDER BY ts, event_id) AS entry_channel,
    count(*) AS events, count(DISTINCT campaign_id) AS campaigns, {STAGE_COUNTS}, {TOTAL_SPEND} AS total_cost
FROM numbered GROUP BY user_id, session_number
"""
