"""Trace trees, log-span correlation, error grouping and service reports.

Range and as-of joins always carry an equality key (trace, service or user);
the user-to-interaction as-of join also buckets time so that a very active
user never pairs every trace with every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import ANY_UUID
from tidemark.functions.stats import ratio
from tidemark.functions.text import mask_message, version_parts
from tidemark.operators.families import normalize_level
from tidemark.operators.selection import group_percentiles
from tidemark.session import stored


def trace_tree(spans: DataFrame, max_depth: int = 32) -> DataFrame:
    """Depth, root, calling service and orphan flag of every span.

    Ancestors are found by pointer doubling: each round replaces a span's
    ancestor pointer with its ancestor's pointer, so depth ``2^k`` is reached
    in ``k`` self-joins on ``(trace_id, span_id)``.
    """
    s = spans.select("trace_id", "span_id", "parent_span_id", "service")
    p = s.select("trace_id", F.col("span_id").alias("parent_span_id"),
                 F.col("service").alias("parent_service"))
    linked = s.join(p, ["trace_id", "parent_span_id"], "left").withColumn(
        "_has_parent", F.col("parent_service").isNotNull())
    state = linked.select(
        "trace_id", "span_id",
        F.when(F.col("_has_parent"), F.col("parent_span_id")).otherwise(F.col("span_id"))
        .alias("ptr"),
        F.when(F.col("_has_parent"), 1).otherwise(0).alias("dist"))
    rounds = max(1, (max_depth - 1).bit_length())
    for _ in range(rounds):
        nxt = state.select("trace_id", F.col("span_id").alias("ptr"),
                           F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"))
        state = state.join(nxt, ["trace_id", "ptr"], "left").select(
            "trace_id", "span_id", F.coalesce("ptr2", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"))
        # Each round uses the last one twice; stored, it is not worked out again.
        state = stored(state, "ancestors")
    roots = state.select("trace_id", F.col("span_id").alias("ptr"),
                         (F.col("dist") == 0).alias("_is_root"))
    resolved = state.join(roots, ["trace_id", "ptr"], "left")
    out = linked.join(resolved, ["trace_id", "span_id"])
    ok = F.coalesce(F.col("_is_root"), F.lit(False)) & (F.col("dist") <= max_depth)
    return out.select(
        "trace_id", "span_id", F.when(ok, F.col("dist")).cast("int").alias("depth"),
        F.when(ok, F.col("ptr")).alias("root_span_id"), "parent_service",
        (F.col("parent_span_id").isNotNull() & ~F.col("_has_parent")).alias("orphan"))


def span_end(spans: DataFrame) -> Column:
    return F.coalesce(F.col("end_time"), F.col("start_time")
                      + F.make_interval(secs=F.col("duration_ms") / 1000.0))


def correlate_logs_spans(logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Attach each log to the shortest span of its trace and service covering its time."""
    lg = logs.select("log_id", "event_ts", "service", F.col("context.trace_id").alias("trace_id"))
    sp = spans.select(F.col("trace_id").alias("_tid"), F.col("service").alias("_svc"),
                      "span_id", "operation", F.col("status").alias("span_status"),
                      "duration_ms", "start_time", span_end(spans).alias("_end"))
    cond = ((F.col("trace_id") == F.col("_tid")) & (F.col("service") == F.col("_svc"))
            & (F.col("start_time") <= F.col("event_ts")) & (F.col("event_ts") <= F.col("_end")))
    j = lg.join(sp, cond, "left")
    best = F.min(F.when(F.col("span_id").isNotNull(),
                        F.struct("duration_ms", "span_id", "operation", "span_status")))
    agg = j.groupBy("log_id", "trace_id").agg(best.alias("b"))
    return agg.select("log_id", "trace_id", F.col("b.span_id").alias("span_id"),
                      F.col("b.operation").alias("operation"),
                      F.col("b.span_status").alias("span_status"))


def correlate_end_to_end(interactions: DataFrame, logs: DataFrame, spans: DataFrame,
                         tolerance_seconds: int = 300) -> DataFrame:
    """Link each trace through its logged user to that user's latest prior interaction."""
    traces = spans.groupBy("trace_id").agg(
        F.min("start_time").alias("trace_start"),
        F.sum(F.when(F.col("db_statement").isNotNull(), F.col("duration_ms"))).alias("db_ms"),
        F.count_if(F.col("status") == "error").alias("error_spans"))
    users = (logs.filter(F.col("context.user_id").isNotNull())
             .groupBy(F.col("context.trace_id").alias("trace_id"))
             .agg(F.min("context.user_id").alias("user_id")))
    t = traces.join(users, "trace_id", "left")
    tol = tolerance_seconds * 1_000_000
    ts = F.unix_micros("trace_start")
    # Bucketed as-of join: a trace looks at the tolerance-wide buckets its window touches.
    tb = t.filter(F.col("user_id").isNotNull()).select(
        "trace_id", "trace_start", F.col("user_id").alias("uid"),
        F.explode(F.sequence(F.floor((ts - tol) / tol), F.floor(ts / tol))).alias("_b"))
    ev = interactions.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("uid"), "event_ts", "event_id",
        F.floor(F.unix_micros("event_ts") / tol).alias("_b"))
    cand = tb.join(ev, ["uid", "_b"]).filter(
        (F.col("event_ts") <= F.col("trace_start"))
        & (F.unix_micros("event_ts") >= ts - tol))
    best = cand.groupBy("trace_id").agg(F.max(F.struct("event_ts", "event_id")).alias("m"))
    out = t.join(best, "trace_id", "left")
    return out.select("trace_id", "trace_start", "user_id", F.col("m.event_id").alias("event_id"),
                      "db_ms", "error_spans")


def error_tracking_table(logs: DataFrame, spans: DataFrame, video: DataFrame) -> DataFrame:
    """Errors from logs, spans and playback grouped by origin and masked message."""
    lv = normalize_level(F.col("level"))
    le = logs.filter(lv.isin("error", "fatal")).select(
        F.col("service").alias("origin"), F.col("message"), F.col("event_ts").alias("ts"))
    se = spans.filter(F.col("status") == "error").select(
        F.col("service").alias("origin"),
        F.coalesce(F.col("error_message"),
                   F.concat(F.lit("status "), F.col("http_status_code").cast("string")))
        .alias("message"), F.col("start_time").alias("ts"))
    ve = video.filter(F.col("event_name") == "error").select(
        F.concat(F.lit("video:"), F.col("player_type")).alias("origin"),
        F.lit("").alias("message"), F.col("event_ts").alias("ts"))
    allerr = le.unionByName(se).unionByName(ve).withColumn("message", mask_message(F.col("message")))
    return allerr.groupBy("origin", "message").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_on: str | None = None) -> DataFrame:
    """The first ``k`` rows per group in ``order``, in two salted rounds.

    Round one ranks inside ``(group, salt)`` sub-groups, round two inside the
    group over at most ``k * salt_buckets`` survivors, so one huge group is
    never sorted by a single task.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(F.col(salt_on) if salt_on else F.rand(7)),
                                               F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (first.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k)
            .drop("_r", "_salt"))


def recent_errors(logs: DataFrame, tail: int = 50) -> DataFrame:
    """Per service, the ``tail`` latest log lines, then those mentioning 'error'."""
    last = top_k_per_group(logs.select("service", "log_id", "event_ts", "message"), ["service"],
                           [F.col("event_ts").desc(), F.col("log_id").desc()], tail,
                           salt_on="log_id")
    return last.filter(F.lower(F.col("message")).contains("error"))


def service_performance(spans: DataFrame) -> DataFrame:
    """Exact latency percentiles per service, version and operation."""
    keys = ["service", "service_version", "operation"]
    found = group_percentiles(spans, keys, {"p": ("duration_ms", [0.5, 0.95, 0.99])})
    return found.select(*keys, F.col("rows").alias("spans"),
                        *(F.col("p")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))))


def latency_breakdown(spans: DataFrame) -> DataFrame:
    """Each operation's own time: its spans without the time that at least one child runs.

    Children that overlap count once, and only within their parent's run.  A run is
    cut at full hours, where its parts simply add up, so a span with very many
    children is not one task's work.
    """
    start = F.unix_micros("start_time")
    known = ~F.isnan("duration_ms") & (F.abs("duration_ms") < float("inf"))
    end = F.coalesce(F.unix_micros("end_time"), F.when(known, start + F.round(F.col("duration_ms") * 1000).cast("long")), start)
    runs = stored(spans.select("trace_id", "span_id", "parent_span_id", "service", "operation", start.alias("start"),
                               F.greatest(end, start).alias("end")), "runs")
    own = ["trace_id", "span_id"]
    children = runs.filter("parent_span_id != span_id").select(
        "trace_id", F.col("parent_span_id").alias("span_id"), F.col("start").alias("from"), F.col("end").alias("to"))
    hour = 3_600_000_000
    inside = (children.join(runs.select(*own, "start", "end"), own)
              .select(*own, F.greatest("from", "start").alias("from"), F.least("to", "end").alias("to")).filter("from < to")
              .select("*", F.explode(F.sequence(F.floor(F.col("from") / hour), F.floor((F.col("to") - 1) / hour))).alias("hour"))
              .select(*own, "hour", F.greatest("from", F.col("hour") * hour).alias("from"),
                      F.least("to", (F.col("hour") + 1) * hour).alias("to")))
    so_far = Window.partitionBy(*own, "hour").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("to") - F.greatest("from", F.coalesce(F.max("to").over(so_far), "from"))
    covered = inside.select(*own, F.greatest(new, F.lit(0)).alias("covered")).groupBy(*own).agg(F.sum("covered").alias("covered"))
    length = F.col("end") - F.col("start")
    agg = runs.join(covered, own, "left").groupBy("service", "operation").agg(
        F.count(F.lit(1)).alias("spans"), F.sum(length).alias("total"),
        F.sum(length - F.coalesce("covered", F.lit(0))).alias("self"))
    every = agg.agg(F.sum("self").alias("every"))
    return agg.join(F.broadcast(every)).select(  # one row
        "service", "operation", "spans", (F.col("total") / 1000).alias("total_ms"), (F.col("self") / 1000).alias("self_ms"),
        F.try_divide(F.col("self").cast("double"), F.col("every")).alias("self_share"))


def service_map(spans: DataFrame) -> DataFrame:
    """Calls from one service to another per day: number, errors and exact 95th percentile of duration."""
    callers = spans.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    calls = spans.join(callers, ["trace_id", "parent_span_id"]).filter("service != caller").select(
        F.to_date("start_time").alias("day"), "caller", F.col("service").alias("callee"), "status", "duration_ms")
    calls, keys = stored(calls, "calls"), ["day", "caller", "callee"]
    errors = calls.groupBy(*keys).agg(F.count_if(F.col("status") == "error").alias("errors"))
    return (group_percentiles(calls, keys, {"p": ("duration_ms", [0.95])}).join(errors, keys)
            .select(*keys, F.col("rows").alias("calls"), "errors", (F.col("errors") / F.col("rows")).alias("error_share"),
                    F.col("p")[0].alias("p95_ms")))


def failure_origins(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Where errors began: failing spans without a failing child, and the traces, services and users they hit."""
    failing = stored(spans.filter("status = 'error'").select(
        "trace_id", "span_id", "parent_span_id", "service", "operation", "start_time"), "failing")
    parents = failing.filter("parent_span_id != span_id").select("trace_id", F.col("parent_span_id").alias("span_id")).distinct()
    origins = failing.join(parents, ["trace_id", "span_id"], "left_anti")
    keys = ["service", "operation"]
    traces = stored(origins.select(*keys, "trace_id").distinct(), "traces")
    hit = failing.select("trace_id", F.col("service").alias("other")).distinct()
    users = logs.filter("context.user_id is not null").groupBy(F.col("context.trace_id").alias("trace_id")).agg(
        F.min("context.user_id").alias("user"))
    others = traces.join(hit, "trace_id").filter("other != service").groupBy(*keys).agg(
        F.count_distinct("other").alias("affected_services"))
    people = traces.join(users, "trace_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("traces"), F.count_distinct("user").alias("users"))
    agg = origins.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"), F.min("start_time").alias("first_seen"),
                                     F.max("start_time").alias("last_seen"))
    return agg.join(people, keys).join(others, keys, "left").select(
        *keys, "failures", "traces", F.coalesce("affected_services", F.lit(0)).alias("affected_services"), "users",
        "first_seen", "last_seen")


def error_rates(spans: DataFrame, grain: str = "hour") -> DataFrame:
    agg = spans.groupBy("service", F.date_trunc(grain, "start_time").alias(grain)).agg(
        F.count(F.lit(1)).alias("spans"), F.count_if(F.col("status") == "error").alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("spans"))


def url_route(url: Column) -> Column:
    """URL path without scheme, host, query or fragment; ids become ``{id}``."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)
    decoded = F.coalesce(F.try_url_decode(F.regexp_replace(path, r"\+", "%2B")), path)
    segs = F.split(decoded, "/", -1)
    masked = F.transform(segs, lambda s: F.when(
        s.rlike(r"^[0-9]+$") | s.rlike("^" + ANY_UUID + "$"), F.lit("{id}")).otherwise(s))
    return F.array_join(masked, "/")


def api_usage(spans: DataFrame) -> DataFrame:
    s = spans.filter(F.col("http_url").isNotNull())
    code = F.col("http_status_code").cast("string")
    status_class = F.when(code.isNotNull(), F.concat(F.substring(code, 1, 1), F.lit("xx")))
    return s.groupBy("http_method", url_route(F.col("http_url")).alias("route"),
                     status_class.alias("status_class")).agg(F.count(F.lit(1)).alias("calls"))


def tech_debt_indicators(spans: DataFrame, recur_days: int = 7) -> DataFrame:
    """Traffic on versions older than each service's newest, and long-recurring errors."""
    newest = spans.groupBy("service").agg(
        F.max(F.struct(version_parts(F.col("service_version")).alias("v"),
                       F.col("service_version").alias("s"))).alias("m"),
        F.count(F.lit(1)).alias("spans"))
    newest = newest.select("service", F.col("m.s").alias("newest_version"), "spans")
    j = spans.select("service", "service_version").join(newest, "service")
    old = j.groupBy("service").agg(
        F.count_if(F.col("service_version") != F.col("newest_version")).alias("_old"))
    errs = (spans.filter((F.col("status") == "error") & F.col("error_message").isNotNull())
            .groupBy("service", "error_message")
            .agg(F.min("start_time").alias("a"), F.max("start_time").alias("b")))
    long = errs.filter(F.col("b") >= F.col("a") + F.expr(f"INTERVAL {recur_days} DAYS")) \
        .groupBy("service").agg(F.count(F.lit(1)).alias("recurring_errors"))
    out = newest.join(old, "service").join(long, "service", "left")
    return out.select("service", "newest_version", "spans",
                      (F.col("_old") / F.col("spans")).alias("old_version_share"),
                      F.coalesce("recurring_errors", F.lit(0)).cast("bigint")
                      .alias("recurring_errors"))


def sla_compliance(spans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per service and day: requests within the latency limit against the target."""
    req = spans.filter(F.col("parent_span_id").isNull())
    j = req.join(catalog.select("service", "availability_target", "latency_limit_ms"), "service")
    good = (F.col("status") == "success") & (F.col("duration_ms") <= F.col("latency_limit_ms"))
    agg = j.groupBy("service", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(good).alias("good"),
        F.first("availability_target").alias("target"))
    comp = F.col("good") / F.col("requests")
    budget = F.when(F.col("target") != 1, 1 - (F.col("requests") - F.col("good"))
                    / ((1 - F.col("target")) * F.col("requests")))
    return agg.select("service", "day", "requests", "good", comp.alias("compliance"), "target",
                      (comp >= F.col("target")).alias("met"), budget.alias("budget_left"))


STAMP = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] "


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Plain-text log lines as events; unstamped lines continue the stamped line before."""
    stamp_text = F.regexp_extract("text", STAMP, 1)
    ts = F.when(F.col("text").rlike(STAMP),
                F.try_to_timestamp(stamp_text, F.lit("yyyy-MM-dd HH:mm:ss")))
    marked = lines.withColumn("_ts", ts).withColumn("_stamped", F.col("_ts").isNotNull())
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = marked.withColumn("_event", F.sum(F.col("_stamped").cast("int")).over(w))
    body = F.when(F.col("_stamped"), F.regexp_replace("text", STAMP, "")).otherwise(F.col("text"))
    grouped = marked.groupBy("file_name", "_event").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("line_count"),
        F.max("_ts").alias("event_ts"),
        F.array_sort(F.collect_list(F.struct("line_no", body.alias("b")))).alias("_parts"))
    message = F.array_join(F.transform("_parts", lambda x: x["b"]), "\n")
    first_line = F.element_at("_parts", 1)["b"]
    level = (F.when(first_line.startswith("ERROR:") | first_line.startswith("Error:"), "error")
             .when(first_line.startswith("WARNING:"), "warn").otherwise("info"))
    return grouped.select("file_name", "first_line_no", "line_count", "event_ts",
                          message.alias("message"), level.alias("level"))
