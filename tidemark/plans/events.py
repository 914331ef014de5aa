"""Jobs over landed client events: validation, cleaning, typing and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, families, sequences
from tidemark.plans import inputs
from tidemark.session import scratch_path, stored
from tidemark.sources.tables import read_table


def quarantine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store the failing raw rows with all their errors; return the stored rows."""
    return stored(cleaning.quarantine_events(inputs.raw(spark, folder)), "quarantine")


def event_receipts(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Append the outcome of each delivery to the status log ``log``; return the latest outcome of each."""
    receipts = cleaning.event_receipts(inputs.raw(spark, folder)).withColumn("attempted_at", F.current_timestamp())
    log = log or scratch_path(spark, "status")
    receipts.write.mode("append").parquet(log)
    delivery, outcome = ["event_id", "received_at", "raw_data"], ["status", "error_message", "duplicate"]
    latest = spark.read.schema(receipts.schema).parquet(log).groupBy(*delivery).agg(
        F.max(F.struct("attempted_at", *outcome)).alias("latest"))
    return latest.select(*delivery, *(f"latest.{c}" for c in outcome))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.clean(spark, folder)


def typed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.interactions(spark, folder)


def typed_performance(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.performance(spark, folder)


def typed_video(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.video(spark, folder)


def typed_app_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.app_metrics(spark, folder)


def typed_spans(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.spans(spark, folder)


def typed_logs(spark: SparkSession, folder: str) -> DataFrame:
    return families.typed_logs(read_table(spark, folder, "service_logs"))


def typed_infra(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.infra(spark, folder)


def unify_events(spark: SparkSession, folder: str) -> DataFrame:
    return families.unify_events(
        inputs.clean(spark, folder), read_table(spark, folder, "app_metrics"),
        read_table(spark, folder, "spans"), read_table(spark, folder, "service_logs"),
        read_table(spark, folder, "infra_samples"))


def resolve_identity(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.resolve_identity(inputs.ordered(spark, folder))


def stitch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.stitch_sessions(inputs.identified(spark, folder))


def user_sessions_table(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.user_sessions_table(inputs.sessions(spark, folder))


def user_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.user_journeys(inputs.sessions(spark, folder))


def user_flows(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.user_flows(inputs.sessions(spark, folder))


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.funnel(inputs.interaction_actors(spark, folder))


def conversion_funnels(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.conversion_funnels(inputs.interaction_actors(spark, folder))
