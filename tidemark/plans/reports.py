"""Jobs for event reports, video and client health, enrichment and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import attribution as credit
from tidemark.operators import catalog, clients, enrich, insights, reports, sequences, video
from tidemark.plans import inputs
from tidemark.session import stored
from tidemark.sources.tables import read_table


def aggregate_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aggregate_events(inputs.clean(spark, folder))


def generate_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.generate_report(inputs.clean(spark, folder))


def historical_compare(spark: SparkSession, folder: str) -> DataFrame:
    return reports.historical_compare(inputs.clean(spark, folder))


def compute_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compute_trends(inputs.clean(spark, folder))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.detect_anomalies(inputs.clean(spark, folder))


def cross_platform_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_platform_users(inputs.clean(spark, folder))


def event_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    clean = inputs.clean(spark, folder).select("event_type", "event_name", "event_ts", "properties", "context")
    return catalog.event_field_catalog(stored(clean, "documents"))


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_events(inputs.clean(spark, folder))


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    return reports.select_fields(inputs.clean(spark, folder))


def paginate_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.paginate_events(inputs.clean(spark, folder))


def performance_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.performance_table(inputs.performance(spark, folder))


def video_analytics_table(spark: SparkSession, folder: str) -> DataFrame:
    return video.video_analytics_table(inputs.video(spark, folder))


def playback_quality(spark: SparkSession, folder: str) -> DataFrame:
    return video.playback_quality(inputs.video(spark, folder))


def streaming_performance(spark: SparkSession, folder: str) -> DataFrame:
    return video.streaming_performance(inputs.video(spark, folder))


def cdn_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return video.cdn_ranking(inputs.video(spark, folder))


def player_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return video.player_analytics(inputs.video(spark, folder))


def drm_insights(spark: SparkSession, folder: str) -> DataFrame:
    return video.drm_insights(inputs.video(spark, folder))


def web_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.web_health(inputs.performance(spark, folder))


def ios_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.ios_health(inputs.performance(spark, folder))


def android_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.android_health(inputs.performance(spark, folder))


def react_native_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.react_native_health(inputs.performance(spark, folder))


def flutter_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.flutter_health(inputs.performance(spark, folder))


def tv_health(spark: SparkSession, folder: str) -> DataFrame:
    wide = inputs.clean_wide(spark, folder)
    from tidemark.operators import families
    return clients.tv_health(families.typed_performance(wide), families.typed_video(wide))


def iot_health(spark: SparkSession, folder: str) -> DataFrame:
    return clients.iot_health(inputs.performance(spark, folder))


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_geo(inputs.clean(spark, folder), read_table(spark, folder, "ip_ranges"))


def enrich_user_agent(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_user_agent(inputs.clean(spark, folder),
                                    read_table(spark, folder, "ua_rules"))


def normalize_timezone(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.normalize_timezone(inputs.clean_wide(spark, folder), enrich.valid_zones(spark))


def apply_privacy(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.apply_privacy(inputs.clean(spark, folder))


def acquisition_channels(spark: SparkSession, folder: str) -> DataFrame:
    return insights.acquisition_channels(inputs.identified(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return insights.campaign_performance(inputs.interactions(spark, folder),
                                         read_table(spark, folder, "campaign_spend"))


def attribution(spark: SparkSession, folder: str) -> DataFrame:
    return credit.attribution(inputs.identified(spark, folder))


def engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    events = inputs.ordered(spark, folder)
    return insights.engagement_metrics(sequences.with_identity(events), events)


def feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    return insights.feature_usage(inputs.identified(spark, folder))


def ab_test_results(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ab_test_results(inputs.clean(spark, folder),
                                    read_table(spark, folder, "experiment_assignments"))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.retention_cohorts(inputs.identified(spark, folder))


def user_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return insights.user_feedback(inputs.interactions(spark, folder))


def roi_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return insights.roi_analysis(inputs.interactions(spark, folder),
                                 read_table(spark, folder, "campaign_spend"))


def located_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Identified interactions with geo country and local time attached."""
    ev = inputs.interaction_actors(spark, folder)
    ev = enrich.with_geo(ev, read_table(spark, folder, "ip_ranges"))
    return stored(enrich.with_local_time(ev, enrich.valid_zones(spark)), "located")


def access_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return insights.access_patterns(located_interactions(spark, folder))


def threat_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return insights.threat_indicators(located_interactions(spark, folder))
