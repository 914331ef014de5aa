"""Client health reports: one preset per client platform over performance signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import percentile, ratio
from tidemark.operators.selection import group_percentiles, same


def _rows(perf: DataFrame, platform: str) -> DataFrame:
    return perf.filter((F.col("platform") == platform) & F.col("value").isNotNull()) \
               .withColumn("day", F.to_date("event_ts"))


def _v(name: str) -> Column:
    """The measurement value when the row's measurement is ``name``."""
    return F.when(F.col("name") == name, F.col("value"))


def _sessions() -> Column:
    return F.count_distinct("session_id").alias("sessions")


def web_health(perf: DataFrame) -> DataFrame:
    rows = _rows(perf, "web")
    agg = rows.groupBy("view_name").agg(
        _sessions(), F.sum(_v("script_error")).alias("_errors"),
        F.avg(_v("recording_length")).alias("mean_recording_length"))
    found = group_percentiles(rows, ["view_name"], {"load": (_v("page_load"), [0.75]), "change": (_v("route_change"), [0.75])})
    return agg.alias("a").join(found.alias("f"), same(["view_name"], "a", "f")).select(
        "a.view_name", "sessions", F.col("load")[0].alias("page_load_p75"), F.col("change")[0].alias("route_change_p75"),
        ratio(F.col("_errors"), F.col("sessions")).alias("errors_per_session"), "mean_recording_length")


def _per_session_day(rows: DataFrame, **flags: Column) -> DataFrame:
    """Per (day, session) flags, for shares of sessions."""
    return (rows.filter(F.col("session_id").isNotNull()).groupBy("day", "session_id")
            .agg(*[c.alias(n) for n, c in flags.items()]))


def ios_health(perf: DataFrame, approx: bool = False) -> DataFrame:
    rows = _rows(perf, "ios")
    daily = rows.groupBy("day").agg(
        _sessions(),
        percentile(_v("network_time"), 0.95, approx).alias("network_time_p95"),
        percentile(_v("render_time"), 0.95, approx).alias("render_time_p95"),
        F.avg(_v("battery_drain")).alias("mean_battery_drain"))
    crashed = _per_session_day(rows, crashed=F.bool_or(F.coalesce(_v("crash") > 0, F.lit(False))))
    shares = crashed.groupBy("day").agg(
        (1 - F.count_if("crashed") / F.count(F.lit(1))).alias("crash_free_share"))
    j = daily.join(shares, "day", "left")
    return j.select("day", "sessions", "crash_free_share", "network_time_p95",
                    "render_time_p95", "mean_battery_drain")


def android_health(perf: DataFrame, approx: bool = False) -> DataFrame:
    rows = _rows(perf, "android")
    daily = rows.groupBy("day").agg(
        _sessions(), F.avg(_v("battery_drain")).alias("mean_battery_drain"),
        percentile(_v("frame_time"), 0.95, approx).alias("frame_time_p95"))
    t = F.unix_micros("event_ts").cast("double") / 1e6
    mem = _v("memory")
    flags = _per_session_day(
        rows, anr=F.bool_or(F.coalesce(_v("anr") > 0, F.lit(False))),
        _mem_n=F.count(mem), _slope=F.regr_slope(mem, F.when(mem.isNotNull(), t)))
    flags = flags.withColumn("rising", (F.col("_mem_n") >= 2) & F.coalesce(F.col("_slope") > 0,
                                                                           F.lit(False)))
    shares = flags.groupBy("day").agg(
        (F.count_if("anr") / F.count(F.lit(1))).alias("anr_share"),
        (F.count_if("rising") / F.count(F.lit(1))).alias("rising_memory_share"))
    j = daily.join(shares, "day", "left")
    return j.select("day", "sessions", "anr_share", "rising_memory_share",
                    "mean_battery_drain", "frame_time_p95")


def react_native_health(perf: DataFrame, approx: bool = False) -> DataFrame:
    agg = _rows(perf, "react_native").groupBy("day").agg(
        _sessions(),
        percentile(_v("bridge_time"), 0.95, approx).alias("bridge_time_p95"),
        percentile(_v("navigation_time"), 0.95, approx).alias("navigation_time_p95"),
        F.sum(_v("module_calls")).alias("module_calls"),
        F.sum(_v("script_error")).alias("_errors"))
    return agg.select("day", "sessions", "bridge_time_p95", "navigation_time_p95",
                      "module_calls",
                      ratio(F.col("_errors"), F.col("sessions")).alias("script_errors_per_session"))


def flutter_health(perf: DataFrame) -> DataFrame:
    frame = _v("frame_time")
    return _rows(perf, "flutter").groupBy("view_name").agg(
        F.avg(_v("rebuilds")).alias("mean_rebuilds"),
        ratio(F.count_if(frame > 16), F.count(frame)).alias("slow_frame_share"),
        F.max(_v("memory")).alias("peak_memory"),
        F.sum(_v("channel_calls")).alias("channel_calls"))


def tv_health(perf: DataFrame, video: DataFrame) -> DataFrame:
    p = _rows(perf, "tv").groupBy("day").agg(
        _sessions(), F.sum(_v("remote_presses")).alias("_presses"),
        F.max(_v("memory")).alias("peak_memory"),
        F.avg(_v("background_processes")).alias("mean_background_processes"))
    v = (video.filter(F.col("platform") == "tv").groupBy(F.to_date("event_ts").alias("day"))
         .agg(F.avg("buffering_ratio").alias("mean_buffering_ratio")))
    j = p.join(v, "day", "full_outer")
    return j.select("day", "mean_buffering_ratio", F.coalesce("sessions", F.lit(0)).alias("sessions"),
                    ratio(F.col("_presses"), F.col("sessions")).alias("remote_presses_per_session"),
                    "peak_memory", "mean_background_processes")


def iot_health(perf: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    rows = _rows(perf, "iot").filter(F.col("session_id").isNotNull())
    agg = rows.groupBy("session_id").agg(
        F.count_distinct("event_id").alias("events"), F.avg(_v("cpu")).alias("mean_cpu"),
        F.avg(_v("battery_drain")).alias("mean_battery_drain"),
        F.min(_v("free_storage")).alias("min_free_storage"))
    events = rows.select("session_id", "event_ts", "event_id").distinct()
    w = Window.partitionBy("session_id").orderBy("event_ts", "event_id")
    prev = F.lag("event_ts").over(w)
    gaps = (events.withColumn("_gap", F.unix_micros("event_ts") - F.unix_micros(prev))
            .groupBy("session_id")
            .agg(F.count_if(F.col("_gap") > gap_seconds * 1_000_000).alias("reporting_gaps")))
    j = agg.join(gaps, "session_id", "left")
    return j.select("session_id", "events", "mean_cpu", "mean_battery_drain",
                    F.coalesce("reporting_gaps", F.lit(0)).alias("reporting_gaps"),
                    "min_free_storage")
