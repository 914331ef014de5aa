"""Reference SQL (DuckDB dialect) for the event-cleaning and event-report jobs.

Each constant states, as one query over the landed tables registered as
views under their table names, what the job of the same name returns.  The
tests run both and compare the rows.  The SQL is written independently of
the DataFrame code and shares only the declared schema of the event families.
"""

from __future__ import annotations

from tidemark.operators.cleaning import (COMMON_REQUIRED, MEASUREMENT_ITEM, OPTIONAL,
                                         PERFORMANCE_CATEGORIES, REQUIRED, VIDEO_EVENT_NAMES)

# JSON type names DuckDB reports for numbers.
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_LOWER_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _t(path: str, doc: str = "j") -> str:
    return f"json_type({doc}, '$.{path}')"


def _str(path: str, doc: str = "j") -> str:
    return f"CASE WHEN {_t(path, doc)} = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def _ok_type(kind: str, t: str) -> str:
    if kind == "string":
        return f"{t} = 'VARCHAR'"
    if kind == "number":
        return f"{t} IN {_NUMBER_TYPES}"
    return f"{t} = '{kind.upper()}'"


def _checks() -> list[str]:
    out = []

    def path(p: str, kind: str, required: bool, fam: str | None) -> None:
        guard = f"fam = '{fam}' AND " if fam else ""
        t = _t(p)
        present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
        out.append(f"CASE WHEN {guard}{present} AND NOT ({_ok_type(kind, t)}) THEN 'type:{p}' END")
        if required:
            out.append(f"CASE WHEN {guard}NOT {present} THEN 'missing:{p}' END")

    for p, kind in COMMON_REQUIRED:
        path(p, kind, True, None)
    for fam in ("interaction", "performance", "video"):
        for p, kind in REQUIRED[fam]:
            path(p, kind, True, fam)
        for p, kind in OPTIONAL[fam]:
            path(p, kind, False, fam)
    for key, kind in MEASUREMENT_ITEM:
        t = _t(key, "x")
        present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
        out.append(f"CASE WHEN fam = 'performance' AND len(list_filter(items, lambda x: NOT {present})) > 0 "
                   f"THEN 'missing:properties.measurements[].{key}' END")
        out.append(f"CASE WHEN fam = 'performance' AND len(list_filter(items, lambda x: {present} "
                   f"AND NOT ({_ok_type(kind, t)}))) > 0 "
                   f"THEN 'type:properties.measurements[].{key}' END")
    out.append(f"CASE WHEN doc_id IS NOT NULL AND NOT regexp_full_match(doc_id, '{_LOWER_UUID}') "
               f"THEN 'uuid:event_id' END")
    out.append(f"CASE WHEN doc_user IS NOT NULL AND NOT regexp_full_match(doc_user, '{_LOWER_UUID}') "
               f"THEN 'uuid:user_id' END")
    out.append(f"CASE WHEN ts_text IS NOT NULL AND NOT (regexp_full_match(ts_text, '{_ISO_TIME}') "
               f"AND try_cast(ts_text AS TIMESTAMPTZ) IS NOT NULL) THEN 'time:timestamp' END")
    cats = ", ".join(f"'{c}'" for c in PERFORMANCE_CATEGORIES)
    names = ", ".join(f"'{c}'" for c in VIDEO_EVENT_NAMES)
    out.append(f"CASE WHEN fam = 'performance' AND category IS NOT NULL AND category NOT IN ({cats}) "
               f"THEN 'enum:category' END")
    out.append(f"CASE WHEN fam = 'video' AND ev_name IS NOT NULL AND ev_name NOT IN ({names}) "
               f"THEN 'enum:event_name' END")
    return out


_FAMILY = (f"CASE {_str('event_type')} WHEN 'performance' THEN 'performance' "
           f"WHEN 'video' THEN 'video' ELSE 'interaction' END")

# Every distinct delivery with its sorted error codes (empty when valid).
VALIDATED_DELIVERIES_SQL = f"""
WITH deliveries AS (
  SELECT event_id, received_at, raw_data,
         CASE WHEN json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
              THEN CAST(raw_data AS JSON) END AS j
  FROM (SELECT DISTINCT event_id, received_at, raw_data FROM raw_events)
), fields AS (
  SELECT *, {_FAMILY} AS fam,
         {_str('event_id')} AS doc_id, {_str('user_id')} AS doc_user,
         {_str('timestamp')} AS ts_text, {_str('category')} AS category,
         {_str('event_name')} AS ev_name,
         CASE WHEN {_t('properties.measurements')} = 'ARRAY'
              THEN json_extract(j, '$.properties.measurements[*]') END AS items
  FROM deliveries
)
SELECT event_id, timezone('UTC', received_at) AS received_at, raw_data,
       CASE WHEN j IS NULL THEN ['malformed']
            ELSE list_sort(list_distinct(list_filter([{", ".join(_checks())}], lambda c: c IS NOT NULL)))
       END AS errors
FROM fields
"""

# Raw deliveries that fail validation, with all their error codes.
QUARANTINE_EVENTS_SQL = f"""
SELECT event_id, received_at, raw_data, errors
FROM ({VALIDATED_DELIVERIES_SQL})
WHERE len(errors) > 0
"""

# One normalized row per valid event id: the earliest-received valid copy.
CLEAN_EVENTS_SQL = f"""
WITH v AS ({VALIDATED_DELIVERIES_SQL}),
valid AS (SELECT DISTINCT event_id, received_at, raw_data FROM v WHERE len(errors) = 0),
copies AS (SELECT event_id, count(*) AS copies FROM raw_events GROUP BY event_id),
ranked AS (
  SELECT e.event_id, e.received_at, e.raw_data, e.client_ip, e.user_agent,
         row_number() OVER (PARTITION BY e.event_id ORDER BY e.received_at, e.raw_data,
                            e.client_ip NULLS FIRST, e.user_agent NULLS FIRST) AS rn
  FROM (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM raw_events) e
  JOIN valid USING (event_id, received_at, raw_data)
),
chosen AS (
  SELECT event_id, received_at, raw_data, CAST(raw_data AS JSON) AS j, client_ip, user_agent
  FROM ranked WHERE rn = 1
), typed AS (
  SELECT *, {_FAMILY} AS fam,
         timezone('UTC', try_cast({_str('timestamp')} AS TIMESTAMPTZ)) AS event_ts
  FROM chosen
)
SELECT t.event_id, t.event_ts, t.received_at,
       lower(trim({_str('platform')})) AS platform,
       t.fam AS event_type,
       CASE WHEN t.fam = 'performance' THEN {_str('category')} ELSE {_str('event_name')} END AS event_name,
       CASE WHEN t.fam = 'performance' THEN {_str('context.session_id')}
            WHEN t.fam = 'video' THEN NULL ELSE {_str('session_id')} END AS session_id,
       {_str('user_id')} AS user_id,
       CASE WHEN {_t('properties')} NOT IN ('NULL') THEN CAST(json_extract(j, '$.properties') AS VARCHAR) END
         AS properties,
       CASE WHEN {_t('context')} NOT IN ('NULL') THEN CAST(json_extract(j, '$.context') AS VARCHAR) END
         AS context,
       t.client_ip, t.user_agent, c.copies,
       strftime(t.event_ts, '%Y%m') AS event_month
FROM typed t JOIN copies c USING (event_id)
"""


def with_clean_events(body: str) -> str:
    """``body`` over the clean events, named ``clean_events``."""
    return f"WITH clean_events AS ({CLEAN_EVENTS_SQL}) {body}"


# Processing outcome of every distinct delivery.
EVENT_RECEIPTS_SQL = f"""
WITH v AS ({VALIDATED_DELIVERIES_SQL}),
winners AS (
  SELECT event_id, received_at, raw_data,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at, raw_data) AS rn
  FROM v WHERE len(errors) = 0
)
SELECT v.event_id, v.received_at, v.raw_data,
       CASE WHEN len(v.errors) = 0 THEN 'processed' ELSE 'failed' END AS status,
       CASE WHEN len(v.errors) > 0 THEN array_to_string(v.errors, ', ') END AS error_message,
       len(v.errors) = 0 AND w.rn IS DISTINCT FROM 1 AS duplicate
FROM v LEFT JOIN winners w USING (event_id, received_at, raw_data)
"""

# Events, distinct users and distinct sessions per UTC hour, platform and type.
AGGREGATE_EVENTS_SQL = with_clean_events("""
SELECT date_trunc('hour', event_ts) AS hour, platform, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM clean_events GROUP BY ALL
""")

# Daily rollup by platform and event type; level 3 detail down to 0 grand total.
GENERATE_REPORT_SQL = with_clean_events("""
SELECT CASE grouping(day, platform, event_type) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
         AS level, day, platform, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT CAST(event_ts AS DATE) AS day, * EXCLUDE (event_ts) FROM clean_events)
GROUP BY ROLLUP (day, platform, event_type)
""")

# Each day's count per event type against the same day one week before.
HISTORICAL_COMPARE_SQL = with_clean_events("""
, d AS (SELECT CAST(event_ts AS DATE) AS day, event_type, count(*) AS events
        FROM clean_events GROUP BY ALL)
SELECT c.day, c.event_type, c.events, p.events AS prior_events, c.events - p.events AS diff,
       CAST(c.events AS DOUBLE) / p.events AS ratio
FROM d c LEFT JOIN d p ON p.day + 7 = c.day AND p.event_type = c.event_type
""")

# Zero-filled daily counts per event name with a 7-day moving mean and slope.
COMPUTE_TRENDS_SQL = with_clean_events("""
, c AS (SELECT event_name, CAST(event_ts AS DATE) AS day, count(*) AS events
        FROM clean_events GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM c),
dense AS (
  SELECT n.event_name, days.day, coalesce(c.events, 0) AS events,
         date_diff('day', DATE '1970-01-01', days.day) AS x
  FROM (SELECT DISTINCT event_name FROM c) n CROSS JOIN days
  LEFT JOIN c ON c.event_name = n.event_name AND c.day = days.day
)
SELECT event_name, day, events, avg(events) OVER w AS moving_mean,
       CASE WHEN count(*) OVER w >= 2 THEN
         CAST(count(*) OVER w * sum(x * events) OVER w - sum(x) OVER w * sum(events) OVER w AS DOUBLE)
         / CAST(count(*) OVER w * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS DOUBLE)
       END AS slope
FROM dense
WINDOW w AS (PARTITION BY event_name ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

# Hourly counts per event type flagged against the previous 24 hours.
DETECT_ANOMALIES_SQL = with_clean_events("""
, c AS (SELECT event_type, date_trunc('hour', event_ts) AS hour, count(*) AS events
        FROM clean_events GROUP BY ALL),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
dense AS (
  SELECT t.event_type, hours.hour, coalesce(c.events, 0) AS events
  FROM (SELECT DISTINCT event_type FROM c) t CROSS JOIN hours
  LEFT JOIN c ON c.event_type = t.event_type AND c.hour = hours.hour
),
stats AS (
  SELECT *, count(*) OVER w AS n, avg(events) OVER w AS baseline_mean,
         stddev_samp(events) OVER w AS baseline_stddev
  FROM dense
  WINDOW w AS (PARTITION BY event_type ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT event_type, hour, events, baseline_mean, baseline_stddev,
       CASE WHEN n < 12 THEN NULL
            WHEN baseline_stddev = 0 THEN abs(events - baseline_mean) > 0
            ELSE abs(events - baseline_mean) > 3 * baseline_stddev END AS anomaly
FROM stats
""")

# Users shared by each pair of platforms and their Jaccard overlap.
CROSS_PLATFORM_USERS_SQL = with_clean_events("""
, pu AS (SELECT DISTINCT platform, user_id FROM clean_events WHERE user_id IS NOT NULL),
sizes AS (SELECT platform, count(*) AS users FROM pu GROUP BY platform),
pairs AS (
  SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS shared
  FROM pu a JOIN pu b ON a.user_id = b.user_id AND a.platform < b.platform GROUP BY ALL
)
SELECT platform_a, platform_b, sa.users AS users_a, sb.users AS users_b, shared,
       CAST(shared AS DOUBLE) / (sa.users + sb.users - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.platform = platform_a JOIN sizes sb ON sb.platform = platform_b
""")

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"

# Country and region of the narrowest IPv4 range holding each event's address.
ENRICH_GEO_SQL = with_clean_events(f"""
, ip AS (
  SELECT event_id, client_ip, trim(client_ip) AS t FROM clean_events
), num AS (
  SELECT event_id, client_ip,
         CASE WHEN regexp_full_match(t, '{_IPV4}')
               AND CAST(regexp_extract(t, '{_IPV4}', 1) AS BIGINT) <= 255
               AND CAST(regexp_extract(t, '{_IPV4}', 2) AS BIGINT) <= 255
               AND CAST(regexp_extract(t, '{_IPV4}', 3) AS BIGINT) <= 255
               AND CAST(regexp_extract(t, '{_IPV4}', 4) AS BIGINT) <= 255
              THEN CAST(regexp_extract(t, '{_IPV4}', 1) AS BIGINT) * 16777216
                 + CAST(regexp_extract(t, '{_IPV4}', 2) AS BIGINT) * 65536
                 + CAST(regexp_extract(t, '{_IPV4}', 3) AS BIGINT) * 256
                 + CAST(regexp_extract(t, '{_IPV4}', 4) AS BIGINT) END AS n
  FROM ip
), ranked AS (
  SELECT num.event_id, num.client_ip, r.country, r.region,
         row_number() OVER (PARTITION BY num.event_id
                            ORDER BY r.ip_to - r.ip_from NULLS LAST, r.range_id) AS rn
  FROM num LEFT JOIN ip_ranges r ON num.n BETWEEN r.ip_from AND r.ip_to
)
SELECT event_id, client_ip, country, region FROM ranked WHERE rn = 1
""")

# Browser, operating system and bot flag of the first matching user-agent rule.
ENRICH_USER_AGENT_SQL = with_clean_events("""
, ranked AS (
  SELECT e.event_id, e.user_agent, r.browser, r.os, r.is_bot, r.priority,
         row_number() OVER (PARTITION BY e.event_id ORDER BY r.priority NULLS LAST) AS rn
  FROM clean_events e
  LEFT JOIN ua_rules r ON e.user_agent <> '' AND regexp_matches(e.user_agent, r.pattern)
)
SELECT event_id, user_agent, browser, os, is_bot, CAST(priority AS INTEGER) AS rule_priority
FROM ranked WHERE rn = 1
""")

# Session events with an actor: their own user, else the session's nearest known user.
IDENTIFIED_EVENTS_SQL = with_clean_events("""
, s AS (
  SELECT *,
         coalesce(user_id,
                  last_value(user_id IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY event_ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(user_id IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY event_ts, event_id
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS resolved_user_id
  FROM clean_events WHERE session_id IS NOT NULL
)
SELECT event_id, session_id, user_id, resolved_user_id, coalesce(resolved_user_id, session_id) AS actor,
       event_ts, event_type, event_name, platform, properties
FROM s
""")

# Actor sessions: a pause of more than 30 minutes opens the next one.
STITCHED_EVENTS_SQL = f"""
WITH r AS ({IDENTIFIED_EVENTS_SQL}),
p AS (SELECT *, lag(event_ts) OVER (PARTITION BY actor ORDER BY event_ts, event_id) AS prev FROM r),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY actor ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sno
  FROM p
)
SELECT event_id, actor, CAST(sno AS INTEGER) AS session_no, actor || ':' || CAST(sno AS VARCHAR) AS session_key,
       min(event_ts) OVER (PARTITION BY actor, sno) AS session_start,
       event_ts, platform, event_type, event_name, properties
FROM n
"""

RESOLVE_IDENTITY_SQL = f"""
SELECT event_id, session_id, user_id, resolved_user_id, actor FROM ({IDENTIFIED_EVENTS_SQL})
"""

STITCH_SESSIONS_SQL = f"""
SELECT event_id, actor, session_no, session_key, session_start FROM ({STITCHED_EVENTS_SQL})
"""

# One row per stitched session with its span, size, entry and exit screens.
USER_SESSIONS_TABLE_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN json_type(properties, '$.screen_name') = 'VARCHAR'
                 THEN json_extract_string(properties, '$.screen_name') END AS screen
  FROM ({STITCHED_EVENTS_SQL})
), g AS (
  SELECT session_key, any_value(actor) AS actor, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
         count(*) AS events,
         list(screen ORDER BY event_ts, event_id) FILTER (WHERE screen IS NOT NULL) AS screens,
         count(DISTINCT platform) AS platforms
  FROM s GROUP BY session_key
)
SELECT session_key, actor, start_ts, end_ts,
       date_diff('microsecond', start_ts, end_ts) / 1e6 AS duration_seconds, events,
       screens[1] AS entry_screen, screens[-1] AS exit_screen, events = 1 AS bounce, platforms
FROM g
"""

# Ordered view, add-to-cart, purchase funnel within 72 hours of each actor's first view.
FUNNEL_SQL = f"""
WITH i AS (
  SELECT actor, event_ts AS ts, event_id AS id, event_name
  FROM ({IDENTIFIED_EVENTS_SQL}) WHERE event_type = 'interaction'
),
s1 AS (
  SELECT actor, ts, id, ts AS entry FROM (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY ts, id) AS rn FROM i WHERE event_name = 'view')
  WHERE rn = 1
),
s2 AS (
  SELECT actor, ts, id, entry FROM (
    SELECT i.actor, i.ts, i.id, p.entry, row_number() OVER (PARTITION BY i.actor ORDER BY i.ts, i.id) AS rn
    FROM i JOIN s1 p USING (actor)
    WHERE i.event_name = 'add_to_cart' AND (i.ts > p.ts OR (i.ts = p.ts AND i.id > p.id))
      AND i.ts <= p.entry + INTERVAL 72 HOUR)
  WHERE rn = 1
),
s3 AS (
  SELECT actor FROM (
    SELECT i.actor, row_number() OVER (PARTITION BY i.actor ORDER BY i.ts, i.id) AS rn
    FROM i JOIN s2 p USING (actor)
    WHERE i.event_name = 'purchase' AND (i.ts > p.ts OR (i.ts = p.ts AND i.id > p.id))
      AND i.ts <= p.entry + INTERVAL 72 HOUR)
  WHERE rn = 1
),
steps AS (
  SELECT 1 AS step, 'view' AS event_name, (SELECT count(*) FROM s1) AS actors
  UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM s3)
)
SELECT CAST(step AS INTEGER) AS step, event_name, actors,
       CAST(actors AS DOUBLE) / (SELECT actors FROM steps WHERE step = 1) AS share_of_entry
FROM steps
"""

# A landed row's document time, else its receipt.
RAW_TIME = f"""coalesce(
         CASE WHEN json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
               AND regexp_full_match({_str('timestamp', 'raw_data')}, '{_ISO_TIME}')
              THEN timezone('UTC', try_cast({_str('timestamp', 'raw_data')} AS TIMESTAMPTZ)) END,
         timezone('UTC', received_at))"""

# Every landed row with the month of that time.
RAW_EVENT_STORE_SQL = f"""
SELECT event_id, timezone('UTC', received_at) AS received_at, raw_data, strftime({RAW_TIME}, '%Y%m') AS event_month
FROM raw_events
"""

# Rows inside the retention window, marked where snapshots take them too.
APPLY_RETENTION_SQL = f"""
SELECT *, event_time >= TIMESTAMP '2026-03-14' AS in_snapshot_window
FROM (SELECT event_id, timezone('UTC', received_at) AS received_at, raw_data, {RAW_TIME} AS event_time FROM raw_events)
WHERE event_time >= TIMESTAMP '2026-03-06'
"""

# Screen path of each stitched session, runs of one screen collapsed.
USER_JOURNEYS_SQL = f"""
WITH s AS (
  SELECT session_key, actor, event_ts, event_id,
         CASE WHEN json_type(properties, '$.screen_name') = 'VARCHAR'
              THEN json_extract_string(properties, '$.screen_name') END AS screen
  FROM ({STITCHED_EVENTS_SQL})
), named AS (
  SELECT *, lag(screen) OVER (PARTITION BY session_key ORDER BY event_ts, event_id) AS prev
  FROM s WHERE screen IS NOT NULL
), steps AS (
  SELECT session_key, any_value(actor) AS actor, list(screen ORDER BY event_ts, event_id) AS full_path
  FROM named WHERE prev IS DISTINCT FROM screen GROUP BY session_key
)
SELECT session_key, actor, full_path[1:20] AS path, CAST(len(full_path) AS INTEGER) AS steps,
       len(full_path) > 20 AS truncated
FROM steps
"""

# Daily, weekly and monthly active users and the daily-to-monthly ratio.
ENGAGEMENT_METRICS_SQL = f"""
WITH ud AS (
  SELECT DISTINCT CAST(event_ts AS DATE) AS day, resolved_user_id AS u
  FROM ({IDENTIFIED_EVENTS_SQL}) WHERE resolved_user_id IS NOT NULL
), bounds AS (
  SELECT min(day) AS lo, max(day) AS hi FROM (SELECT CAST(event_ts AS DATE) AS day FROM ({IDENTIFIED_EVENTS_SQL}))
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), c AS (
  SELECT d.day,
         count(DISTINCT ud.u) FILTER (WHERE ud.day = d.day) AS dau,
         count(DISTINCT ud.u) FILTER (WHERE ud.day > d.day - 7) AS wau,
         count(DISTINCT ud.u) AS mau
  FROM days d LEFT JOIN ud ON ud.day BETWEEN d.day - 29 AND d.day
  GROUP BY d.day
)
SELECT day, dau, wau, mau, CASE WHEN mau > 0 THEN CAST(dau AS DOUBLE) / mau END AS stickiness FROM c
"""

# Share of each weekly first-seen cohort active in each later week.
RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT resolved_user_id AS u, CAST(date_trunc('week', event_ts) AS DATE) AS week
  FROM ({IDENTIFIED_EVENTS_SQL}) WHERE resolved_user_id IS NOT NULL
), cohort AS (SELECT u, min(week) AS cohort_week FROM a GROUP BY u),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week),
act AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS period,
         count(DISTINCT a.u) AS active
  FROM a JOIN cohort c USING (u) GROUP BY ALL
)
SELECT act.cohort_week, act.period, sizes.cohort_size, act.active,
       CAST(act.active AS DOUBLE) / sizes.cohort_size AS retention
FROM act JOIN sizes USING (cohort_week)
"""
