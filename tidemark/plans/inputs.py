"""Shared derived inputs of the jobs (clean events, identities, sessions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import json as J
from tidemark.operators import cleaning, enrich, families, sequences
from tidemark.session import stored
from tidemark.sources.tables import read_raw_events, read_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_events(spark, folder)


def clean_wide(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events_wide(raw(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(raw(spark, folder))


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_interactions(clean_wide(spark, folder))


def performance(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_performance(clean_wide(spark, folder))


def video(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_video(clean_wide(spark, folder))


def ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with the few document fields that reports by user need.

    They are stored, because identity and sessions read them several times;
    no whole document goes through a join or window.
    """
    events = enrich.with_zone_fields(clean_wide(spark, folder))
    return stored(events.select(
        "event_id", "event_ts", "platform", "event_type", "event_name", "session_id", "user_id", "client_ip",
        "timezone", "stamp", J.string_at("doc", "properties.screen_name").alias("screen_name"),
        J.string_at("doc", "properties.element_id").alias("element_id"),
        J.text_at("doc", "properties.channel").alias("channel"),
        J.text_at("doc", "properties.campaign").alias("campaign")), "ordered")


def identified(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events that have a session, with ``resolved_user_id`` and ``actor``."""
    return stored(sequences.with_identity(ordered(spark, folder)), "identified")


def interaction_actors(spark: SparkSession, folder: str) -> DataFrame:
    ev = identified(spark, folder)
    return ev.filter(ev.event_type == "interaction")


def sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    return stored(sequences.with_sessions(identified(spark, folder), gap), "sessions")


def spans(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_spans(read_table(spark, folder, "spans"))


def app_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_app_metrics(read_table(spark, folder, "app_metrics"))


def infra(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_infra(read_table(spark, folder, "infra_samples"))
