"""Reference SQL (DuckDB dialect) for the metric, span, log and infrastructure jobs.

Each constant states what the job of the same name returns, as one query over
the landed tables registered as views under their table names.  Timestamps
are returned as UTC wall-clock values.
"""

# Deduplicated metric points with an order-free series key.
TYPED_APP_METRICS_SQL = """
WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY metric_id) AS rn FROM app_metrics
)
SELECT metric_id, timezone('UTC', event_ts) AS event_ts, service,
       lower(trim(environment)) AS environment, metric_type, name, value, labels,
       name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                                                     lambda e: e.key || '=' || e.value), ',')
            || '}' AS series_key,
       host_info.hostname AS hostname
FROM one WHERE rn = 1
"""

# Deduplicated spans with attributes lifted and a duration check.
TYPED_SPANS_SQL = """
WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans
)
SELECT trace_id, span_id, parent_span_id, service, operation,
       timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       duration_ms, status, attributes.http_method AS http_method, attributes.http_url AS http_url,
       attributes.http_status_code AS http_status_code, attributes.db_statement AS db_statement,
       attributes.error_message AS error_message, resource.service_version AS service_version,
       resource.host_name AS host_name,
       CASE WHEN end_time IS NOT NULL THEN
         abs(duration_ms - date_diff('microsecond', start_time, end_time) / 1000.0) > 1 END
         AS duration_mismatch
FROM one WHERE rn = 1
"""

# Logs at or above warn, with levels normalized.
TYPED_LOGS_SQL = """
WITH norm AS (
  SELECT *, CASE lower(trim(level)) WHEN 'warning' THEN 'warn' ELSE lower(trim(level)) END AS lvl
  FROM service_logs
)
SELECT log_id, timezone('UTC', event_ts) AS event_ts, service, lvl AS level, message, logger_name,
       context.request_id AS request_id, context.user_id AS user_id, context.trace_id AS trace_id
FROM norm WHERE lvl IN ('warn', 'error', 'fatal')
"""

# Deduplicated resource samples with measurements and optional cost lifted.
TYPED_INFRA_SQL = """
WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY metric_id) AS rn FROM infra_samples
)
SELECT metric_id, timezone('UTC', event_ts) AS event_ts, resource_type, resource_id, provider, region,
       measurements.cpu_usage AS cpu_usage, measurements.memory_usage AS memory_usage,
       measurements.disk_io AS disk_io, measurements.network_io AS network_io,
       cost_data.cost_per_hour AS cost_per_hour, upper(trim(cost_data.currency)) AS currency
FROM one WHERE rn = 1
"""

# Error share of spans per service and UTC hour.
ERROR_RATES_SQL = f"""
WITH s AS ({TYPED_SPANS_SQL})
SELECT service, date_trunc('hour', start_time) AS hour, count(*) AS spans,
       count_if(status = 'error') AS errors,
       CAST(count_if(status = 'error') AS DOUBLE) / count(*) AS error_rate
FROM s GROUP BY ALL
"""

# Exact latency percentiles per service, version and operation.
SERVICE_PERFORMANCE_SQL = f"""
WITH s AS ({TYPED_SPANS_SQL})
SELECT service, service_version, operation, count(*) AS spans,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95,
       quantile_cont(duration_ms, 0.99) AS p99
FROM s GROUP BY ALL
"""

# Each span's place in its trace tree, following parents up to 32 levels.
TRACE_TREE_SQL = f"""
WITH RECURSIVE s AS ({TYPED_SPANS_SQL}),
p AS (
  SELECT c.trace_id, c.span_id, c.parent_span_id, par.span_id AS par_id, par.service AS par_service
  FROM s c LEFT JOIN s par ON par.trace_id = c.trace_id AND par.span_id = c.parent_span_id
),
walk (trace_id, span_id, depth, root) AS (
  SELECT trace_id, span_id, 0, span_id FROM p WHERE par_id IS NULL
  UNION ALL
  SELECT p.trace_id, p.span_id, w.depth + 1, w.root
  FROM p JOIN walk w ON p.trace_id = w.trace_id AND p.par_id = w.span_id
  WHERE w.depth < 32
)
SELECT p.trace_id, p.span_id, CAST(w.depth AS INTEGER) AS depth, w.root AS root_span_id,
       p.par_service AS parent_service, p.parent_span_id IS NOT NULL AND p.par_id IS NULL AS orphan
FROM p LEFT JOIN walk w ON w.trace_id = p.trace_id AND w.span_id = p.span_id
"""

# Each log with the shortest span of its trace and service that contains it.
CORRELATE_LOGS_SPANS_SQL = f"""
WITH s AS (
  SELECT *, coalesce(end_time, start_time + to_microseconds(CAST(round(duration_ms * 1000) AS BIGINT)))
              AS end_eff
  FROM ({TYPED_SPANS_SQL})
),
l AS (SELECT log_id, service, timezone('UTC', event_ts) AS ts, context.trace_id AS trace_id
      FROM service_logs),
ranked AS (
  SELECT l.log_id, l.trace_id, s.span_id, s.operation, s.status,
         row_number() OVER (PARTITION BY l.log_id ORDER BY s.duration_ms, s.span_id) AS rn
  FROM l LEFT JOIN s ON s.trace_id = l.trace_id AND s.service = l.service
                    AND s.start_time <= l.ts AND l.ts <= s.end_eff
)
SELECT log_id, trace_id, span_id, operation, status AS span_status FROM ranked WHERE rn = 1
"""

# The 50 latest logs per service, then those mentioning error in any case.
RECENT_ERRORS_SQL = """
WITH tail AS (
  SELECT service, log_id, timezone('UTC', event_ts) AS event_ts, message,
         row_number() OVER (PARTITION BY service ORDER BY event_ts DESC, log_id DESC) AS rn
  FROM service_logs
)
SELECT service, log_id, event_ts, message FROM tail
WHERE rn <= 50 AND contains(lower(message), 'error')
"""

# Mean, exact 95th percentile and peak of each measurement per resource and day.
RESOURCE_UTILIZATION_SQL = f"""
WITH t AS ({TYPED_INFRA_SQL}),
long AS (
  SELECT resource_id, CAST(event_ts AS DATE) AS day, 'cpu_usage' AS measure, cpu_usage AS v FROM t
  UNION ALL SELECT resource_id, CAST(event_ts AS DATE), 'memory_usage', memory_usage FROM t
  UNION ALL SELECT resource_id, CAST(event_ts AS DATE), 'disk_io', disk_io FROM t
  UNION ALL SELECT resource_id, CAST(event_ts AS DATE), 'network_io', network_io FROM t
)
SELECT resource_id, day, measure, count(v) AS samples, avg(v) AS mean,
       quantile_cont(v, 0.95) AS p95, max(v) AS peak
FROM long WHERE v IS NOT NULL GROUP BY ALL
"""

# Plain-text log lines grouped into events: a stamped line plus its continuation lines.
PARSE_LOG_LINES_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, text,
         try_strptime(regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] ', 1),
                      '%Y-%m-%d %H:%M:%S') AS ts
  FROM log_lines
),
g AS (
  SELECT *, sum(CASE WHEN ts IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no) AS grp
  FROM l
),
parts AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN substr(text, 23) ELSE text END AS piece FROM g
),
events AS (
  SELECT file_name, grp, min(line_no) AS first_line_no, count(*) AS line_count,
         max(ts) AS event_ts, string_agg(piece, chr(10) ORDER BY line_no) AS message
  FROM parts GROUP BY file_name, grp
)
SELECT file_name, first_line_no, line_count, event_ts, message,
       CASE WHEN starts_with(message, 'ERROR:') OR starts_with(message, 'Error:') THEN 'error'
            WHEN starts_with(message, 'WARNING:') THEN 'warn' ELSE 'info' END AS level
FROM events
"""

# Per-service daily share of root requests that succeeded within the latency limit.
SLA_COMPLIANCE_SQL = f"""
WITH r AS (
  SELECT s.service, CAST(s.start_time AS DATE) AS day, s.status, s.duration_ms,
         c.latency_limit_ms, c.availability_target AS target
  FROM ({TYPED_SPANS_SQL}) s JOIN service_catalog c ON c.service = s.service
  WHERE s.parent_span_id IS NULL
), d AS (
  SELECT service, day, count(*) AS requests,
         count_if(status = 'success' AND duration_ms <= latency_limit_ms) AS good, any_value(target) AS target
  FROM r GROUP BY service, day
)
SELECT service, day, requests, good, CAST(good AS DOUBLE) / requests AS compliance, target,
       CAST(good AS DOUBLE) / requests >= target AS met,
       CASE WHEN target <> 1 THEN 1 - (requests - good) / ((1 - target) * requests) END AS budget_left
FROM d
"""

# Cost per resource, UTC hour and currency, each sampled rate held until the next sample or an hour.
COST_ANALYSIS_TABLE_SQL = f"""
WITH t AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY resource_id ORDER BY event_ts, metric_id) AS next_ts
  FROM ({TYPED_INFRA_SQL})
), held AS (
  SELECT resource_id, currency, cost_per_hour AS rate, event_ts AS a,
         least(coalesce(next_ts, event_ts + INTERVAL 1 HOUR), event_ts + INTERVAL 1 HOUR) AS b
  FROM t WHERE cost_per_hour IS NOT NULL
), pieces AS (
  SELECT resource_id, currency, rate, h AS hour,
         date_diff('microsecond', greatest(a, h), least(b, h + INTERVAL 1 HOUR)) AS micros
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM held)
)
SELECT resource_id, hour, currency, sum(micros) / 1e6 AS charged_seconds,
       CAST(round(sum(CAST(rate AS DOUBLE) * micros / 3.6e9), 6) AS DECIMAL(18, 6)) AS cost
FROM pieces WHERE micros > 0 GROUP BY ALL
"""

# Hourly costs rolled up by provider, region and resource type inside each currency.
RESOURCE_COSTS_SQL = f"""
WITH c AS ({COST_ANALYSIS_TABLE_SQL}),
dims AS (
  SELECT resource_id, any_value(provider) AS provider, any_value(region) AS region,
         any_value(resource_type) AS resource_type
  FROM ({TYPED_INFRA_SQL}) GROUP BY resource_id
)
SELECT currency,
       CASE grouping(provider, region, resource_type) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
         AS level, provider, region, resource_type, CAST(sum(cost) AS DECIMAL(18, 6)) AS cost
FROM c LEFT JOIN dims USING (resource_id)
GROUP BY currency, ROLLUP (provider, region, resource_type)
"""

def aligned_series_sql(name: str) -> str:
    """Latest value of each ``name`` series at every 15-second tick within a 5-minute lookback."""
    return f"""
WITH p AS (
  SELECT series_key, labels, value, epoch_us(event_ts) AS t,
         row_number() OVER (PARTITION BY series_key, event_ts ORDER BY metric_id DESC) AS rn
  FROM ({TYPED_APP_METRICS_SQL}) WHERE name = '{name}'
), pts AS (SELECT * FROM p WHERE rn = 1),
bounds AS (
  SELECT CAST(ceil(epoch_us(min(event_ts)) / 15e6) * 15e6 AS BIGINT) AS lo,
         CAST(floor(epoch_us(max(event_ts)) / 15e6) * 15e6 AS BIGINT) AS hi
  FROM app_metrics
), grid AS (
  SELECT s.series_key, g.tick
  FROM (SELECT DISTINCT series_key FROM pts) s
  CROSS JOIN (SELECT unnest(range(lo, hi + 1, 15000000)) AS tick FROM bounds) g
)
SELECT grid.series_key, make_timestamp(grid.tick) AS tick, pts.labels, pts.value
FROM grid ASOF JOIN pts ON grid.series_key = pts.series_key AND pts.t <= grid.tick
WHERE pts.t > grid.tick - 300000000
"""


# Latest value of each 'up' series at every tick.
ALIGN_SERIES_SQL = aligned_series_sql("up")

_LABEL_KEY = ("array_to_string(list_transform(list_sort(map_entries(labels)), "
              "lambda e: e.key || '=' || e.value), ',')")

# Percent of memory in use per label set and tick, from total and available memory.
MEMORY_USAGE_SERIES_SQL = f"""
WITH total AS (SELECT {_LABEL_KEY} AS lk, tick, labels, value AS total
               FROM ({aligned_series_sql("node_memory_MemTotal_bytes")})),
avail AS (SELECT {_LABEL_KEY} AS lk, tick, value AS avail
          FROM ({aligned_series_sql("node_memory_MemAvailable_bytes")}))
SELECT total.labels['job'] AS job, total.labels['instance'] AS instance, tick,
       (total - avail) / total * 100 AS used_pct
FROM total JOIN avail USING (lk, tick)
WHERE total <> 0
"""

# One row per span, for the reports below.
ONE_SPAN = """one AS (
  SELECT *, timezone('UTC', start_time) AS began FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans) WHERE rn = 1
)"""

# Calls between services per day.
SERVICE_MAP_SQL = f"""
WITH {ONE_SPAN}
SELECT s.began::DATE AS day, p.service AS caller, s.service AS callee, count(*) AS calls,
       count(*) FILTER (s.status = 'error') AS errors,
       count(*) FILTER (s.status = 'error') / count(*) AS error_share,
       quantile_cont(s.duration_ms, 0.95) AS p95_ms
FROM one s JOIN one p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
WHERE p.service <> s.service GROUP BY ALL
"""

# Failing spans without a failing child, and what their traces hit.
FAILURE_ORIGINS_SQL = f"""
WITH {ONE_SPAN},
failing AS (SELECT * FROM one WHERE status = 'error'),
origins AS (
  SELECT * FROM failing f WHERE NOT EXISTS (
    FROM failing c WHERE c.trace_id = f.trace_id AND c.parent_span_id = f.span_id AND c.span_id <> f.span_id)
),
users AS (SELECT context.trace_id AS trace_id, min(context.user_id) AS user_id FROM service_logs GROUP BY 1)
SELECT o.service, o.operation, count(DISTINCT (o.trace_id, o.span_id)) AS failures, count(DISTINCT o.trace_id) AS traces,
       count(DISTINCT f.service) FILTER (f.service <> o.service) AS affected_services,
       count(DISTINCT u.user_id) AS users, min(o.began) AS first_seen, max(o.began) AS last_seen
FROM origins o JOIN failing f USING (trace_id) LEFT JOIN users u USING (trace_id) GROUP BY ALL
"""

# Time of each operation that no child span covers: runs of overlapping children are merged first.
LATENCY_BREAKDOWN_SQL = f"""
WITH {ONE_SPAN},
runs AS (
  SELECT trace_id, span_id, parent_span_id, service, operation, epoch_us(start_time) AS a,
         greatest(epoch_us(start_time), coalesce(epoch_us(end_time), CASE WHEN isfinite(duration_ms)
           THEN epoch_us(start_time) + round(duration_ms * 1000)::BIGINT END, epoch_us(start_time))) AS z
  FROM one
),
parts AS (
  SELECT p.trace_id, p.span_id, greatest(c.a, p.a) AS a, least(c.z, p.z) AS z
  FROM runs p JOIN runs c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
  WHERE greatest(c.a, p.a) < least(c.z, p.z)
),
marked AS (
  SELECT *, CASE WHEN a <= max(z) OVER (PARTITION BY trace_id, span_id ORDER BY a, z
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS starts FROM parts
),
merged AS (
  SELECT trace_id, span_id, max(z) - min(a) AS us FROM (
    SELECT *, sum(starts) OVER (PARTITION BY trace_id, span_id ORDER BY a, z ROWS UNBOUNDED PRECEDING) AS run FROM marked)
  GROUP BY trace_id, span_id, run
),
own AS (
  SELECT r.service, r.operation, r.z - r.a AS total, r.z - r.a - coalesce(m.us, 0) AS self
  FROM runs r LEFT JOIN (SELECT trace_id, span_id, sum(us) AS us FROM merged GROUP BY ALL) m USING (trace_id, span_id)
)
SELECT service, operation, count(*) AS spans, sum(total) / 1000 AS total_ms, sum(self) / 1000 AS self_ms,
       sum(self) / nullif((SELECT sum(self) FROM own), 0) AS self_share
FROM own GROUP BY ALL
"""
