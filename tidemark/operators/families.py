"""Typed tables for the seven event families.

Client families (interaction, performance, video) are lifted out of the
clean events' parsed document; server families are deduplicated by their
key.  Whole repeats collapse through ``dropDuplicates`` on the key, which
Spark runs as a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J

# Log levels in increasing severity.
LOG_LEVELS = ["debug", "info", "warn", "error", "fatal"]


def _doc() -> str:
    return "doc"


def typed_interactions(clean_wide: DataFrame) -> DataFrame:
    """Interaction events with device, screen, element, action and context fields."""
    d = _doc()
    revenue_text = F.trim(J.text_at(d, "properties.revenue"))
    rating = J.number_at(d, "properties.rating")
    return clean_wide.filter(F.col("event_type") == "interaction").select(
        "event_id", "event_ts", "platform", "session_id", "user_id", "event_name",
        J.string_at(d, "device_info.type").alias("device_type"),
        J.string_at(d, "device_info.os").alias("device_os"),
        J.string_at(d, "device_info.version").alias("device_version"),
        J.string_at(d, "device_info.manufacturer").alias("manufacturer"),
        J.string_at(d, "properties.screen_name").alias("screen_name"),
        J.string_at(d, "properties.element_id").alias("element_id"),
        J.string_at(d, "properties.element_type").alias("element_type"),
        J.string_at(d, "properties.action").alias("action"),
        J.json_text_at(d, "properties.value").alias("value"),
        J.text_at(d, "properties.channel").alias("channel"),
        J.text_at(d, "properties.campaign").alias("campaign"),
        revenue_text.try_cast("decimal(18,6)").alias("revenue"),
        F.upper(F.trim(J.text_at(d, "properties.currency"))).alias("currency"),
        F.when((rating == F.floor(rating)) & rating.between(0, 10), rating.cast("int"))
         .alias("rating"),
        J.string_at(d, "context.app_version").alias("app_version"),
        J.string_at(d, "context.network_type").alias("network_type"),
        J.string_at(d, "context.carrier").alias("carrier"),
        J.string_at(d, "context.locale").alias("locale"),
        J.string_at(d, "context.timezone").alias("timezone"),
    )


def typed_performance(clean_wide: DataFrame) -> DataFrame:
    """One row per performance measurement; an empty list keeps one null row."""
    d = _doc()
    items = F.try_variant_get(d, "$.properties.measurements", "array<variant>")
    perf = clean_wide.filter(F.col("event_type") == "performance").select(
        "event_id", "event_ts", "platform", "session_id",
        J.string_at(d, "category").alias("category"),
        J.string_at(d, "context.view_name").alias("view_name"),
        J.string_at(d, "context.network_info.type").alias("network_type"),
        J.number_at(d, "context.network_info.strength").alias("network_strength"),
        F.posexplode_outer(items).alias("pos", "item"))
    item = "item"
    return perf.select(
        "event_id", F.col("pos").cast("int").alias("pos"), "event_ts", "platform",
        "session_id", "category", "view_name",
        J.string_at(item, "name").alias("name"),
        J.number_at(item, "value").alias("value"),
        J.string_at(item, "unit").alias("unit"),
        "network_type", "network_strength")


def typed_video(clean_wide: DataFrame) -> DataFrame:
    """Video playback events; an absent measurement stays null, never zero."""
    d = _doc()
    m = "properties.measurements."
    q = "properties.quality_metrics."
    return clean_wide.filter(F.col("event_type") == "video").select(
        "event_id", "event_ts", "platform",
        J.string_at(d, "video_id").alias("video_id"),
        J.string_at(d, "player_type").alias("player_type"),
        "event_name",
        J.number_at(d, m + "startup_time").alias("startup_time"),
        J.number_at(d, m + "buffer_duration").alias("buffer_duration"),
        J.number_at(d, m + "bitrate").alias("bitrate"),
        J.text_at(d, m + "resolution").alias("resolution"),
        J.number_at(d, m + "fps").alias("fps"),
        J.number_at(d, m + "latency").alias("latency"),
        J.number_at(d, q + "video_quality_score").alias("video_quality_score"),
        J.number_at(d, q + "buffering_ratio").alias("buffering_ratio"),
        J.number_at(d, q + "startup_time_score").alias("startup_time_score"),
        J.string_at(d, "context.cdn_provider").alias("cdn_provider"),
        J.string_at(d, "context.player_version").alias("player_version"),
        J.string_at(d, "context.drm_type").alias("drm_type"),
    )


def series_key(name: Column, labels: Column) -> Column:
    """``name{k1=v1,k2=v2}`` with labels sorted by key: label order carries no meaning."""
    entries = F.array_sort(F.map_entries(labels))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.concat(name, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def typed_app_metrics(app_metrics: DataFrame) -> DataFrame:
    """Deduplicated metric points with an order-free series key."""
    m = app_metrics.dropDuplicates(["metric_id"])
    return m.select(
        "metric_id", "event_ts", "service",
        F.lower(F.trim("environment")).alias("environment"),
        "metric_type", "name", "value", "labels",
        series_key(F.col("name"), F.col("labels")).alias("series_key"),
        F.col("host_info.hostname").alias("hostname"))


def typed_spans(spans: DataFrame) -> DataFrame:
    """Deduplicated spans with attributes lifted and a duration consistency flag."""
    s = spans.dropDuplicates(["trace_id", "span_id"])
    elapsed_ms = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000.0
    return s.select(
        "trace_id", "span_id", "parent_span_id", "service", "operation", "start_time",
        "end_time", "duration_ms", "status",
        F.col("attributes.http_method").alias("http_method"),
        F.col("attributes.http_url").alias("http_url"),
        F.col("attributes.http_status_code").alias("http_status_code"),
        F.col("attributes.db_statement").alias("db_statement"),
        F.col("attributes.error_message").alias("error_message"),
        F.col("resource.service_version").alias("service_version"),
        F.col("resource.host_name").alias("host_name"),
        F.when(F.col("end_time").isNotNull(),
               F.abs(F.col("duration_ms") - elapsed_ms) > 1.0).alias("duration_mismatch"))


def normalize_level(level: Column) -> Column:
    """Trimmed lower-case level, with 'warning' read as 'warn'."""
    lv = F.lower(F.trim(level))
    return F.when(lv == "warning", "warn").otherwise(lv)


def level_rank(level: Column) -> Column:
    """Position of a normalized level in severity order (1-based); 0 when unknown."""
    return F.array_position(F.array(*[F.lit(x) for x in LOG_LEVELS]), level)


def typed_logs(logs: DataFrame, min_level: str = "warn") -> DataFrame:
    """Structured logs at or above ``min_level``; unknown levels are dropped."""
    threshold = LOG_LEVELS.index(min_level) + 1
    lv = normalize_level(F.col("level"))
    return (logs.withColumn("level", lv)
            .filter(level_rank(F.col("level")) >= threshold)
            .select("log_id", "event_ts", "service", "level", "message", "logger_name",
                    F.col("context.request_id").alias("request_id"),
                    F.col("context.user_id").alias("user_id"),
                    F.col("context.trace_id").alias("trace_id")))


def typed_infra(infra: DataFrame) -> DataFrame:
    """Deduplicated resource samples with measurements and optional cost lifted out."""
    s = infra.dropDuplicates(["metric_id"])
    return s.select(
        "metric_id", "event_ts", "resource_type", "resource_id", "provider", "region",
        F.col("measurements.cpu_usage").alias("cpu_usage"),
        F.col("measurements.memory_usage").alias("memory_usage"),
        F.col("measurements.disk_io").alias("disk_io"),
        F.col("measurements.network_io").alias("network_io"),
        F.col("cost_data.cost_per_hour").cast("decimal(18,6)").alias("cost_per_hour"),
        F.upper(F.trim(F.col("cost_data.currency"))).alias("currency"))


def unify_events(clean: DataFrame, app_metrics: DataFrame, spans: DataFrame,
                 logs: DataFrame, infra: DataFrame) -> DataFrame:
    """All seven families on one envelope, tagged with the family they came from."""
    server = F.lit("server")
    none = F.lit(None).cast("string")
    client = clean.select(F.col("event_type").alias("family"), "event_id", "event_ts",
                          "platform", "event_type", "event_name", "session_id", "user_id")
    metrics = typed_app_metrics(app_metrics).select(
        F.lit("application_metric").alias("family"), F.col("metric_id").alias("event_id"),
        "event_ts", server.alias("platform"), F.lit("application_metric").alias("event_type"),
        F.col("name").alias("event_name"), none.alias("session_id"), none.alias("user_id"))
    span_rows = typed_spans(spans).select(
        F.lit("span").alias("family"), F.col("span_id").alias("event_id"),
        F.col("start_time").alias("event_ts"), server.alias("platform"),
        F.lit("span").alias("event_type"), F.col("operation").alias("event_name"),
        none.alias("session_id"), none.alias("user_id"))
    log_rows = logs.select(
        F.lit("log").alias("family"), F.col("log_id").alias("event_id"), "event_ts",
        server.alias("platform"), F.lit("log").alias("event_type"),
        normalize_level(F.col("level")).alias("event_name"), none.alias("session_id"),
        F.col("context.user_id").alias("user_id"))
    infra_rows = typed_infra(infra).select(
        F.lit("infrastructure").alias("family"), F.col("metric_id").alias("event_id"),
        "event_ts", server.alias("platform"), F.lit("infrastructure").alias("event_type"),
        F.col("resource_type").alias("event_name"), none.alias("session_id"),
        none.alias("user_id"))
    return (client.unionByName(metrics).unionByName(span_rows)
            .unionByName(log_rows).unionByName(infra_rows))
