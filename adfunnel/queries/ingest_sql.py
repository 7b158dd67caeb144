"""DuckDB reference SQL for the ingestion queries."""

from adfunnel.queries.shared_sql import (
    EVENT_COLUMNS,
    FEED_CTES,
    FUNNEL_TYPES,
    IS_LATE_SQL,
    TOTAL_SPEND,
    daily_metrics_sql,
    hourly_metrics_sql,
    appended_log_sql,
    baseline_comparison_sql,
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them explicitly outside string literals.
_POSTS = rf"""
posts AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN body::JSON END AS parsed
    FROM (SELECT false AS is_batch, * FROM event_posts UNION ALL SELECT true, * FROM batch_posts)
),
requests AS (
    SELECT is_batch, request_id, received_at, CASE
        WHEN is_batch AND json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]')
        WHEN NOT is_batch AND json_type(parsed) = 'OBJECT' THEN [parsed] END AS items
    FROM posts
),
items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items)))::INT AS pos FROM requests
),
typed AS (
    SELECT *,
        CASE WHEN json_type(item, 'event_id') = 'VARCHAR' THEN item->>'event_id' END AS event_id,
        CASE WHEN json_type(item, 'user_id') = 'VARCHAR' THEN item->>'user_id' END AS user_id,
        CASE WHEN json_type(item, 'campaign_id') = 'VARCHAR' THEN item->>'campaign_id' END AS campaign_id,
        CASE WHEN json_type(item, 'channel') = 'VARCHAR' THEN item->>'channel' END AS channel,
        CASE WHEN (item->>'event_type') IN {FUNNEL_TYPES} THEN item->>'event_type' END AS event_type,
        try_cast(item->>'ts' AS DECIMAL(28, 12)) AS epoch,
        CASE
            WHEN json_type(item, 'ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try(make_timestamptz(trunc(epoch * if(abs(epoch) > 2e10, 1000, 1000000))::BIGINT))
            WHEN regexp_full_match(
                item->>'ts', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_cast(item->>'ts' AS TIMESTAMPTZ)
        END AS instant,
        CASE WHEN instant >= '0001-01-01' AND instant < '10000-01-01' THEN instant END AS ts,
        CASE WHEN json_exists(item, 'cost') THEN try_cast(item->>'cost' AS DECIMAL(18, 6)) ELSE 0 END AS cost
    FROM items
),
elements AS (
    SELECT *, event_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
        AND campaign_id IS NOT NULL AND channel IS NOT NULL AND cost IS NOT NULL AS is_valid
    FROM typed
),
accepted AS (FROM elements QUALIFY bool_and(is_valid) OVER (PARTITION BY is_batch, request_id))"""

_FIRST_COPY = "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, is_batch, request_id, pos) = 1"

INGEST_SINGLE_EVENTS = f"""
WITH {_POSTS}, kept AS (FROM accepted WHERE NOT is_batch {_FIRST_COPY}) {appended_log_sql("kept")}
"""

INGEST_EVENT_BATCHES = f"""
WITH {_POSTS}, kept AS (FROM accepted WHERE is_batch {_FIRST_COPY}) {appended_log_sql("kept")}
"""

FIRST_BATCH_EVENTS = (
    f"WITH {_POSTS} SELECT {EVENT_COLUMNS} FROM accepted WHERE is_batch {_FIRST_COPY}"
)

LOG_WITH_ALL_POSTS = (
    f"WITH {_POSTS}, kept AS (FROM accepted {_FIRST_COPY}) {appended_log_sql('kept')}"
)

EVENTS_APPEND = f"WITH {FEED_CTES} {appended_log_sql('first_accepted')}"

INGEST_TO_ALERTS_CYCLE = f"""
WITH log AS ({EVENTS_APPEND}), hourly AS ({hourly_metrics_sql("log")}), tests AS ({baseline_comparison_sql("hourly", "ctr")})
SELECT campaign_id, channel, hour, impressions, clicks, ctr, baseline_value AS baseline_ctr,
    coalesce(relative_drop >= 0.3, false) AS alerted
FROM hourly JOIN tests USING (campaign_id, channel, hour)
WHERE hour = '2025-03-17 17:00:00+00'
"""

POSTS_TO_DAILY_METRICS = (
    f"WITH {_POSTS}, kept AS (FROM accepted {_FIRST_COPY}) {daily_metrics_sql('kept')}"
)

EVENTS_PARSE_JSON = f"""
WITH {_POSTS} SELECT request_id, received_at, {EVENT_COLUMNS} FROM accepted WHERE NOT is_batch
"""

EVENTS_PARSE_BATCH = f"""
WITH {_POSTS}
SELECT request_id, pos, 'valid' AS status, {EVENT_COLUMNS} FROM elements WHERE is_batch AND is_valid
UNION ALL BY NAME
SELECT request_id, pos, 'invalid' AS status FROM elements WHERE is_batch AND NOT is_valid
UNION ALL BY NAME
SELECT request_id, -1 AS pos, if(items IS NULL, 'malformed', 'empty') AS status
FROM requests WHERE is_batch AND coalesce(len(items), 0) = 0
"""

EVENTS_VALIDATE = f"""
WITH {_POSTS},
fields AS (
    SELECT request_id, item,
        unnest(['event_id', 'ts', 'event_type', 'user_id', 'campaign_id', 'channel', 'cost']) AS field,
        unnest([event_id, ts::TEXT, event_type, user_id, campaign_id, channel, cost::TEXT]) AS value
    FROM elements WHERE NOT is_batch
)
SELECT request_id, field,
    CASE WHEN NOT json_exists(item, field) THEN 'missing' WHEN json_type(item, field) = 'NULL' THEN 'null'
    ELSE 'invalid' END AS reason
FROM fields WHERE value IS NULL
UNION ALL SELECT request_id, 'body', 'malformed' FROM requests WHERE NOT is_batch AND items IS NULL
"""

INGEST_RECEIPTS = f"""
WITH {_POSTS},
counted AS (
    SELECT request_id, len(items) AS submitted, CASE WHEN items IS NOT NULL THEN (
        SELECT count(*) FROM elements e WHERE e.is_batch AND e.request_id = r.request_id AND NOT is_valid
    ) END AS invalid_events
    FROM requests r WHERE is_batch
)
SELECT request_id, coalesce(invalid_events = 0, false) AS accepted, submitted, invalid_events,
    if(invalid_events = 0, submitted, 0) AS ingested
FROM counted
"""

EVENTS_BATCH_ATOMIC = f"WITH {FEED_CTES} SELECT * EXCLUDE (is_valid) FROM accepted"

REJECTED_BATCH_SALVAGE = f"""
WITH {FEED_CTES}
SELECT {EVENT_COLUMNS}, batch_id, pos
FROM first_valid ANTI JOIN accepted USING (event_id) ANTI JOIN raw_events USING (event_id)
"""

EVENTS_DEDUP = f"""
WITH {FEED_CTES}, copies AS (SELECT event_id, count(*) AS deliveries FROM deliveries WHERE is_valid GROUP BY ALL)
SELECT {EVENT_COLUMNS}, received_at, copies.deliveries FROM first_valid JOIN copies USING (event_id)
"""

REDELIVERY_CONFLICTS = f"""
WITH {FEED_CTES}
SELECT batch_id, pos, event_id,
    concat_ws(',',
        if(d.ts <> s.ts, 'ts', NULL), if(d.event_type <> s.event_type, 'event_type', NULL),
        if(d.user_id <> s.user_id, 'user_id', NULL), if(d.campaign_id <> s.campaign_id, 'campaign_id', NULL),
        if(d.channel <> s.channel, 'channel', NULL), if(d.cost <> coalesce(s.cost, 0), 'cost', NULL)
    ) AS changed_fields,
    (d.cost::DECIMAL(28, 6) - coalesce(s.cost, 0))::DECIMAL(28, 6) AS cost_change
FROM deliveries d JOIN raw_events s USING (event_id)
WHERE is_valid AND changed_fields <> ''
"""

INGEST_HEALTH_HOURLY = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, is_valid
        AND row_number() OVER (PARTITION BY event_id, is_valid ORDER BY received_at, batch_id, pos) = 1 AS is_fresh
    FROM deliveries
)
SELECT date_trunc('hour', received_at) AS received_hour, count(DISTINCT batch_id) AS batches,
    count(*) AS deliveries, count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (is_fresh) AS fresh,
    count(*) FILTER (is_valid AND NOT is_fresh) AS resent, count(*) FILTER (is_fresh AND {IS_LATE_SQL}) AS late,
    count(*) FILTER (is_fresh AND ts > received_at) AS future_dated
FROM marked GROUP BY ALL
"""

EVENT_LOG_LOAD = f"""
SELECT ts::DATE AS event_date, count(*) AS events, count(DISTINCT campaign_id) AS campaigns,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) - count(cost) AS null_costs, {TOTAL_SPEND} AS total_cost
FROM raw_events GROUP BY ALL
"""
