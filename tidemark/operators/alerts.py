"""Alert rules evaluated on the tick grid, and what happens to alerts afterwards.

An episode is a maximal run of consecutive ticks at which a rule's condition
holds for one label set (gaps and islands: tick index minus row number is
constant within a run).  Routing steps - grouping, inhibition, incident
statistics - merge intervals with a running maximum of end times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import series as S

STEP_US = S.STEP_SECONDS * 1_000_000

# The three shipped rules: name, severity, hold, and summary/description templates
# in which {job} and {instance} are filled from the alert's labels.
RULES = {
    "ServiceDown": {
        "severity": "critical", "hold_seconds": 60,
        "summary": "Service {job} is down",
        "description": "Service {job} has been down for more than 1 minute"},
    "HighMemoryUsage": {
        "severity": "warning", "hold_seconds": 300,
        "summary": "High memory usage on {instance}",
        "description": "Memory usage is above 85% for more than 5 minutes"},
    "HighCPUUsage": {
        "severity": "warning", "hold_seconds": 300,
        "summary": "High CPU usage on {instance}",
        "description": "CPU usage is above 90% for more than 5 minutes"},
}

EPISODE_COLUMNS = ["alertname", "job", "instance", "active_at", "fired_at", "resolved_at",
                   "severity"]


def alert_episodes(condition: DataFrame, keys: list[str], bounds: DataFrame,
                   hold_seconds: int) -> DataFrame:
    """Runs of true ticks per label set.

    ``condition`` has ``keys``, ``tick`` and boolean ``cond``; a tick that is
    missing or false ends a run.  ``fired_at`` is the first tick at least
    ``hold`` after ``active_at`` inside the run; ``resolved_at`` is the tick
    after the run unless the run reaches the last tick.
    """
    t = condition.filter(F.col("cond")).select(*keys, (F.unix_micros("tick") / STEP_US)
                                               .cast("bigint").alias("_i"))
    w = Window.partitionBy(*keys).orderBy("_i")
    runs = t.withColumn("_grp", F.col("_i") - F.row_number().over(w))
    ep = runs.groupBy(*keys, "_grp").agg(F.min("_i").alias("_a"), F.max("_i").alias("_z"))
    hold_ticks = -(-hold_seconds // S.STEP_SECONDS)
    ep = ep.join(F.broadcast(bounds))
    fired = F.when(F.col("_a") + hold_ticks <= F.col("_z"), F.col("_a") + hold_ticks)
    resolved = F.when(F.col("_z") * STEP_US < F.col("last_tick"), F.col("_z") + 1)
    return ep.select(*keys, _tick_ts(F.col("_a")).alias("active_at"),
                     _tick_ts(fired).alias("fired_at"), _tick_ts(resolved).alias("resolved_at"))


def _tick_ts(index: Column) -> Column:
    return F.timestamp_micros(index * STEP_US)


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def _finish(ep: DataFrame, alertname: str) -> DataFrame:
    rule = RULES[alertname]
    return ep.select(F.lit(alertname).alias("alertname"), "job", "instance", "active_at",
                     "fired_at", "resolved_at", F.lit(rule["severity"]).alias("severity"))


def _label(name: str) -> Column:
    return F.coalesce(F.try_element_at("labels", F.lit(name)), F.lit(""))


def _down(points: DataFrame, bounds: DataFrame) -> DataFrame:
    up = S.align_series(points, bounds, "up")
    return up.select(S.label_key(F.col("labels")).alias("labels_key"), _label("job").alias("job"),
                     _label("instance").alias("instance"), "tick", (F.col("value") == 0).alias("cond"))


def _memory(points: DataFrame, bounds: DataFrame) -> DataFrame:
    mem = S.memory_usage_series(points, bounds)
    return mem.select(F.lit("").alias("labels_key"), F.coalesce("job", F.lit("")).alias("job"),
                      F.coalesce("instance", F.lit("")).alias("instance"), "tick",
                      (F.col("used_pct") > 85).alias("cond"))


def _cpu(points: DataFrame, bounds: DataFrame) -> DataFrame:
    cpu = S.cpu_busy_series(points, bounds)
    return cpu.select(F.lit("").alias("labels_key"), F.lit("").alias("job"),
                      F.coalesce("instance", F.lit("")).alias("instance"), "tick",
                      (F.col("busy_pct") > 90).alias("cond"))


CONDITIONS = {"ServiceDown": _down, "HighMemoryUsage": _memory, "HighCPUUsage": _cpu}


def conditions(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Whether each rule's condition holds, per alert name, labels and tick."""
    found = None
    for name, condition in CONDITIONS.items():
        rows = condition(points, bounds).withColumn("alertname", F.lit(name))
        found = rows if found is None else found.unionByName(rows)
    return found


def _episodes(name: str, points: DataFrame, bounds: DataFrame) -> DataFrame:
    ep = alert_episodes(CONDITIONS[name](points, bounds), ["labels_key", "job", "instance"], bounds,
                        RULES[name]["hold_seconds"])
    return _finish(ep, name)


def alert_service_down(points: DataFrame, bounds: DataFrame) -> DataFrame:
    return _episodes("ServiceDown", points, bounds)


def alert_high_memory(points: DataFrame, bounds: DataFrame) -> DataFrame:
    return _episodes("HighMemoryUsage", points, bounds)


def alert_high_cpu(points: DataFrame, bounds: DataFrame) -> DataFrame:
    return _episodes("HighCPUUsage", points, bounds)


def all_episodes(points: DataFrame, bounds: DataFrame) -> DataFrame:
    return (alert_service_down(points, bounds).unionByName(alert_high_memory(points, bounds))
            .unionByName(alert_high_cpu(points, bounds)))


def _template(text: str) -> Column:
    parts = []
    rest = text
    while "{" in rest:
        before, _, after = rest.partition("{")
        label, _, rest = after.partition("}")
        parts += [F.lit(before), F.coalesce(F.col(label), F.lit(""))]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def annotate_alerts(episodes: DataFrame) -> DataFrame:
    """Fired episodes with severity, summary and description from the rule templates."""
    fired = episodes.filter(F.col("fired_at").isNotNull())
    summary = description = None
    for name, rule in RULES.items():
        is_rule = F.col("alertname") == name
        summary = (F.when(is_rule, _template(rule["summary"])) if summary is None
                   else summary.when(is_rule, _template(rule["summary"])))
        description = (F.when(is_rule, _template(rule["description"])) if description is None
                       else description.when(is_rule, _template(rule["description"])))
    return fired.select(*EPISODE_COLUMNS, summary.alias("summary"),
                        description.alias("description"))


def merge_intervals(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Merge overlapping or touching ``[start, end)`` intervals per key (null end = open).

    Adds ``_group`` numbering merged intervals within each key.
    """
    far = F.lit(253402300799999999)  # 9999-12-31, stands for an open end
    e = F.coalesce(F.unix_micros(end), far)
    w = Window.partitionBy(*keys).orderBy(F.col(start), e)
    prev_max = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_max.isNull() | (F.unix_micros(start) > prev_max), 1).otherwise(0)
    flagged = intervals.withColumn("_new", starts)
    return flagged.withColumn("_group", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def group_alerts(episodes: DataFrame) -> DataFrame:
    """Notification groups: overlapping firing alerts of one alert name and job."""
    fired = episodes.filter(F.col("fired_at").isNotNull()).withColumn(
        "job", F.coalesce("job", F.lit("")))
    g = merge_intervals(fired, ["alertname", "job"], "fired_at", "resolved_at")
    agg = g.groupBy("alertname", "job", "_group").agg(
        F.min("fired_at").alias("group_start"),
        F.when(F.count_if(F.col("resolved_at").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.max("resolved_at")).alias("group_end"),
        F.array_sort(F.collect_set("instance")).alias("members"))
    return agg.drop("_group")


def inhibit_alerts(episodes: DataFrame, bounds: DataFrame,
                   equal: tuple[str, ...] = ("alertname", "job")) -> DataFrame:
    """Count the firing ticks of each warning muted by an equal firing critical alert."""
    fired = episodes.filter(F.col("fired_at").isNotNull()).join(F.broadcast(bounds))
    last = F.col("last_tick")
    end_incl = F.coalesce(F.unix_micros("resolved_at") - STEP_US, last)
    ticks = F.sequence(F.unix_micros("fired_at"), end_incl, F.lit(STEP_US))
    warn = fired.filter(F.col("severity") == "warning").select(
        *EPISODE_COLUMNS, F.explode_outer(
            F.when(F.unix_micros("fired_at") <= end_incl, ticks)).alias("_tick"))
    crit = fired.filter(F.col("severity") == "critical").select(
        *[F.col(k).alias("_c_" + k) for k in equal],
        F.unix_micros("fired_at").alias("_cs"), end_incl.alias("_ce"))
    cond = F.col("_tick").between(F.col("_cs"), F.col("_ce"))
    for k in equal:
        cond = cond & (F.col(k) == F.col("_c_" + k))
    j = warn.join(crit, cond, "left")
    per_tick = j.groupBy(*EPISODE_COLUMNS, "_tick").agg(
        F.count("_cs").alias("_m"))
    agg = per_tick.groupBy("alertname", "job", "instance", "active_at").agg(
        F.count("_tick").alias("firing_ticks"), F.count_if(F.col("_m") > 0).alias("muted_ticks"))
    return agg.withColumn("notified", F.col("firing_ticks") > F.col("muted_ticks"))


def incident_metrics(episodes: DataFrame) -> DataFrame:
    """Per job: merged outage count, mean time to recover, mean time between incidents."""
    fired = episodes.filter((F.col("alertname") == "ServiceDown") & F.col("fired_at").isNotNull())
    g = merge_intervals(fired, ["job"], "active_at", "resolved_at")
    merged = g.groupBy("job", "_group").agg(
        F.min("active_at").alias("s"),
        F.when(F.count_if(F.col("resolved_at").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.max("resolved_at")).alias("e"))
    w = Window.partitionBy("job").orderBy("s")
    m = merged.withColumn("_between", _seconds(F.col("s"), F.lag("e").over(w)))
    return m.groupBy("job").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(_seconds(F.col("e"), F.col("s"))).alias("mttr_seconds"),
        F.avg("_between").alias("mtbf_seconds"))


def system_availability(points: DataFrame, hold_seconds: int = 300) -> DataFrame:
    """Time-weighted up, down and unknown seconds per job and UTC day."""
    up = points.filter(F.col("name") == "up").withColumn("job", _label("job")) \
               .withColumn("instance", _label("instance"))
    w = Window.partitionBy("series_key").orderBy("event_ts", "metric_id")
    t = F.unix_micros("event_ts")
    end = F.least(F.coalesce(F.lead(t).over(w), t + hold_seconds * 1_000_000),
                  t + hold_seconds * 1_000_000)
    seg = up.select("job", "instance", "value", t.alias("s"), end.alias("e")) \
            .filter(F.col("e") > F.col("s"))
    day_us = 86400 * 1_000_000
    days = F.sequence(F.floor(F.col("s") / day_us), F.floor((F.col("e") - 1) / day_us))
    parts = seg.select("job", "instance", "value", "s", "e", F.explode(days).alias("_d"))
    lo = F.greatest(F.col("s"), F.col("_d") * day_us)
    hi = F.least(F.col("e"), (F.col("_d") + 1) * day_us)
    secs = (hi - lo) / F.lit(1e6)
    parts = parts.select("job", "instance", "value", F.col("_d"), secs.alias("secs"))
    agg = parts.groupBy("job", "_d").agg(
        F.sum(F.when(F.col("value") == 1, F.col("secs")).otherwise(0.0)).alias("up_seconds"),
        F.sum(F.when(F.col("value") == 0, F.col("secs")).otherwise(0.0)).alias("down_seconds"),
        F.count_distinct("instance").alias("_inst"))
    return agg.select(
        "job", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), "up_seconds",
        "down_seconds",
        (F.col("_inst") * 86400.0 - F.col("up_seconds") - F.col("down_seconds"))
        .alias("unknown_seconds"),
        F.when(F.col("up_seconds") + F.col("down_seconds") > 0,
               F.col("up_seconds") / (F.col("up_seconds") + F.col("down_seconds")))
        .alias("availability"))


def alert_digests(groups_src: DataFrame, bounds: DataFrame, wait_seconds: int = 30,
                  interval_seconds: int = 300, repeat_seconds: int = 14400) -> DataFrame:
    """Notification outbox for alert groups.

    A group is first checked ``wait`` after it starts, then every
    ``interval``.  At a check a notification is due when the firing member
    set changed since the last notification, when the group resolved, or
    when ``repeat`` has passed since the last notification.
    """
    fired = groups_src.filter(F.col("fired_at").isNotNull()).withColumn(
        "job", F.coalesce("job", F.lit("")))
    g = merge_intervals(fired, ["alertname", "job"], "fired_at", "resolved_at")
    g = g.join(F.broadcast(bounds))
    grp = g.groupBy("alertname", "job", "_group").agg(
        F.min(F.unix_micros("fired_at")).alias("gs"),
        F.max(F.coalesce(F.unix_micros("resolved_at"), F.col("last_tick"))).alias("ge"),
        F.max(F.col("resolved_at").isNull()).alias("open"))
    wait, ivl = wait_seconds * 1_000_000, interval_seconds * 1_000_000
    # The first check after the end of a group announces that it has resolved.
    after = F.when(F.col("open"), 0).otherwise(ivl - 1)
    checks = grp.select("alertname", "job", "_group", "gs", "ge", F.explode(
        F.sequence(F.col("gs") + wait, F.greatest(F.col("ge") + after, F.col("gs") + wait),
                   F.lit(ivl))).alias("check"))
    members = g.select("alertname", "job", "_group", "instance",
                       F.unix_micros("fired_at").alias("fs"),
                       F.coalesce(F.unix_micros("resolved_at"), F.lit(253402300799999999))
                       .alias("fe"))
    c = checks.alias("c").join(members.alias("m"), ["alertname", "job", "_group"], "left") \
        .filter((F.col("fs") <= F.col("check")) & (F.col("fe") > F.col("check")))
    at_check = c.groupBy("alertname", "job", "_group", "check").agg(
        F.array_sort(F.collect_set("instance")).alias("firing"))
    full = checks.join(at_check, ["alertname", "job", "_group", "check"], "left").withColumn(
        "firing", F.coalesce("firing", F.array().cast("array<string>")))
    w = Window.partitionBy("alertname", "job", "_group").orderBy("check")
    prev = F.lag("firing").over(w)
    changed = prev.isNull() | (prev != F.col("firing"))
    resolved = F.size("firing") == 0
    flagged = full.withColumn("_changed", changed | (resolved & (prev.isNull() | (F.size(prev) > 0))))
    # Within a run of unchanged checks a repeat is due every ``repeat`` after the run's start.
    run = F.sum(F.col("_changed").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    flagged = flagged.withColumn("_run", run)
    wr = Window.partitionBy("alertname", "job", "_group", "_run").orderBy("check")
    run_start = F.first("check").over(wr)
    since = F.col("check") - run_start
    repeat_us = repeat_seconds * 1_000_000
    due = F.col("_changed") | ((since > 0) & (since % repeat_us < ivl) & ~resolved)
    out = flagged.withColumn("_due", due).filter("_due")
    return out.select("alertname", "job", F.timestamp_micros("gs").alias("group_start"),
                      F.timestamp_micros("check").alias("notify_at"),
                      F.when(resolved, "resolved").otherwise("firing").alias("status"),
                      F.col("firing").alias("members"))


def resolve_stale_alerts(updates: DataFrame, timeout_seconds: int = 300) -> DataFrame:
    """Close alerts that have no end time once they go ``timeout`` without an update.

    ``updates`` has ``alert_key``, ``updated_at`` and a nullable ``ends_at``.
    Updates less than ``timeout`` apart belong to one activity window (a
    session window); an alert whose last update has no end is closed at that
    update plus the timeout.
    """
    win = F.session_window("updated_at", f"{timeout_seconds} seconds")
    s = updates.groupBy("alert_key", win.alias("w")).agg(
        F.min("updated_at").alias("first_update"),
        F.max_by("ends_at", "updated_at").alias("ends_at"),
        F.max("updated_at").alias("last_update"))
    closed = F.coalesce(F.col("ends_at"),
                        F.col("last_update") + F.expr(f"INTERVAL {timeout_seconds} SECONDS"))
    return s.select("alert_key", "first_update", "last_update",
                    closed.alias("resolved_at"),
                    F.col("ends_at").isNull().alias("auto_resolved"))
