"""Video playback reports over typed video events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import ratio
from tidemark.operators.selection import group_percentiles, same

# The five playback event names, each counted as its own column.
PLAYBACK_EVENTS = [("start", "starts"), ("pause", "pauses"), ("buffer", "buffers"),
                   ("quality_change", "quality_changes"), ("error", "errors")]


def _event_counts():
    return [F.count_if(F.col("event_name") == name).alias(alias) for name, alias in PLAYBACK_EVENTS]


def video_analytics_table(video: DataFrame) -> DataFrame:
    """Per video and day: playback event counts, total buffer time and mean quality."""
    return (video.groupBy("video_id", F.to_date("event_ts").alias("day"))
            .agg(*_event_counts(),
                 F.coalesce(F.sum("buffer_duration"), F.lit(0.0)).alias("buffer_time"),
                 F.avg("video_quality_score").alias("mean_quality")))


def playback_quality(video: DataFrame) -> DataFrame:
    """Mean quality scores and buffer events per start, by platform and day."""
    agg = (video.groupBy("platform", F.to_date("event_ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.avg("video_quality_score").alias("mean_quality_score"),
                F.avg("buffering_ratio").alias("mean_buffering_ratio"),
                F.avg("startup_time_score").alias("mean_startup_score"),
                F.count_if(F.col("event_name") == "buffer").alias("_buffers"),
                F.count_if(F.col("event_name") == "start").alias("_starts")))
    return agg.select("platform", "day", "events", "mean_quality_score", "mean_buffering_ratio",
                      "mean_startup_score",
                      ratio(F.col("_buffers"), F.col("_starts")).alias("buffers_per_start"))


def streaming_performance(video: DataFrame) -> DataFrame:
    """Startup and latency percentiles, mean bitrate and frame rate per resolution."""
    means = video.groupBy("resolution").agg(F.avg("bitrate").alias("mean_bitrate"), F.avg("fps").alias("mean_fps"))
    found = group_percentiles(video, ["resolution"], {"s": ("startup_time", [0.5, 0.95]), "l": ("latency", [0.5, 0.95])})
    return means.alias("m").join(found.alias("f"), same(["resolution"], "m", "f")).select(
        "m.resolution", F.col("rows").alias("events"), F.col("s")[0].alias("startup_p50"), F.col("s")[1].alias("startup_p95"),
        F.col("l")[0].alias("latency_p50"), F.col("l")[1].alias("latency_p95"), "mean_bitrate", "mean_fps")


def cdn_ranking(video: DataFrame, min_events: int = 30) -> DataFrame:
    """Rank CDNs per platform by buffering ratio, then p95 startup time."""
    keys = ["platform", "cdn_provider"]
    means = video.groupBy(*keys).agg(F.avg("buffering_ratio").alias("mean_buffering_ratio"))
    found = group_percentiles(video, keys, {"s": ("startup_time", [0.95])}).filter(F.col("rows") >= min_events)
    agg = means.alias("m").join(found.alias("f"), same(keys, "m", "f")).select(
        *(f"m.{k}" for k in keys), F.col("rows").alias("events"), "mean_buffering_ratio", F.col("s")[0].alias("startup_p95"))
    w = Window.partitionBy("platform").orderBy(F.col("mean_buffering_ratio").asc(),
                                               F.col("startup_p95").asc_nulls_last())
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def player_analytics(video: DataFrame) -> DataFrame:
    """Pauses, quality changes and errors per start, by player type and version."""
    agg = video.groupBy("player_type", "player_version").agg(*_event_counts())
    return agg.select("player_type", "player_version", "starts", "pauses", "buffers",
                      "quality_changes", "errors",
                      ratio(F.col("pauses"), F.col("starts")).alias("pauses_per_start"),
                      ratio(F.col("quality_changes"), F.col("starts"))
                      .alias("quality_changes_per_start"),
                      ratio(F.col("errors"), F.col("starts")).alias("errors_per_start"))


def drm_insights(video: DataFrame) -> DataFrame:
    """Error share and startup time per DRM type against playback without DRM."""
    agg = (video.groupBy(F.coalesce("drm_type", F.lit("none")).alias("drm"))
           .agg(F.count(F.lit(1)).alias("events"),
                (F.count_if(F.col("event_name") == "error") / F.count(F.lit(1))).alias("error_share"),
                F.avg(F.when(F.col("event_name") == "start", F.col("startup_time")))
                .alias("mean_startup")))
    base = agg.filter(F.col("drm") == "none").select(
        F.col("error_share").alias("_e0"), F.col("mean_startup").alias("_s0"))
    # The baseline is at most one row, so broadcasting it is size-safe.
    j = agg.join(F.broadcast(base), how="left")
    return j.select("drm", "events", "error_share", "mean_startup",
                    (F.col("error_share") - F.col("_e0")).alias("error_share_vs_none"),
                    (F.col("mean_startup") - F.col("_s0")).alias("startup_vs_none"))
