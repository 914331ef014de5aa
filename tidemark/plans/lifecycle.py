"""Jobs that store, maintain and audit the event tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cleaning, enrich, lifecycle, posture
from tidemark.plans import inputs
from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.sources.tables import read_table


def raw_event_store(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Store landed rows whole by event month; return each stored row's id, receipt, text and month."""
    raw = read_table(spark, folder, "raw_events")
    dest = dest or scratch_path(spark, "raw-store")
    sinks.write_raw_events(raw, dest)
    return sinks.read_raw_store(spark, raw, dest).select(
        "event_id", "received_at", "raw_data", "event_month")


def base_events_table(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    base = sinks.base_events(inputs.clean_wide(spark, folder))
    dest = dest or scratch_path(spark, "base-events")
    sinks.write_base_events(base, dest)
    return spark.read.schema(base.schema).parquet(dest).select(*base.columns)


def metrics_store(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    m = read_table(spark, folder, "app_metrics").dropDuplicates(["metric_id"]).withColumn(
        "environment", F.lower(F.trim("environment")))
    rows = sinks.metrics_rows(m)
    dest = dest or scratch_path(spark, "metrics")
    sinks.write_metrics(rows, dest)
    return spark.read.schema(rows.schema).parquet(dest).select(*rows.columns)


def clean_events_batch(spark: SparkSession, folder: str, dest: str | None = None,
                       batch_id: str = "full") -> DataFrame:
    """Validate, deduplicate and store one batch; return the stored processed events."""
    raw = inputs.raw(spark, folder)
    dest = dest or scratch_path(spark, "processed")
    clean = cleaning.clean_events(raw)
    sinks.write_processed(clean, cleaning.quarantine_events(raw), dest, batch_id)
    # A copy: ``StructType.add`` would change the DataFrame's own cached schema.
    stored = T.StructType(clean.schema.fields + [T.StructField("batch_id", T.StringType())])
    return (spark.read.schema(stored)
            .parquet(f"{dest}/processed").select(*clean.columns))


def cleanup_events(spark: SparkSession, folder: str, dest: str | None = None,
                   as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Rewrite closed months without failed rows or duplicates into a new location."""
    classified = lifecycle.cleanup_counts(inputs.raw(spark, folder), as_of)
    dest = dest or scratch_path(spark, "cleaned")
    kept = classified.filter(F.col("reason") == "kept").select(
        "event_id", "received_at", "event_ts", "platform", "event_type", "event_name",
        "session_id", "user_id", "properties", "context", "raw_data", "client_ip",
        "user_agent", "_event_time", "event_month").dropDuplicates(["event_id", "received_at", "raw_data"])
    sinks.write_by_month(kept, dest)
    return lifecycle.cleanup_report(classified)


def retention_partitions(spark: SparkSession, folder: str, dest: str | None = None,
                         as_of: str = "2026-03-21 00:00:00", keep_days: int = 15) -> DataFrame:
    """Store rows by event day, then delete only the day partitions past retention."""
    raw = read_table(spark, folder, "raw_events")
    report = lifecycle.retention_days(raw, as_of, keep_days)
    dest = dest or scratch_path(spark, "retained")
    stored = sinks.raw_event_month(raw).withColumn("day", F.to_date("_event_time").cast("string"))
    sinks.sorted_write(stored.drop("_event_time"), dest, "day", ["received_at", "event_id"])
    expired = [str(r["day"]) for r in report.filter("expired").select("day").collect()]
    sinks.delete_partitions(spark, dest, "day", expired)
    return report


def apply_retention(spark: SparkSession, folder: str, dest: str | None = None, as_of: str = "2026-03-21 00:00:00",
                    keep_days: int = 15, snapshot_days: int = 7) -> DataFrame:
    """Store events by day, drop those before the retention window, and mark those that snapshots take.

    ``dest`` gets the ``events`` and the list of ``expired_partitions`` of both windows.
    """
    rows = sinks.raw_event_month(read_table(spark, folder, "raw_events")).select(
        "event_id", "received_at", "raw_data", F.col("_event_time").alias("event_time"),
        F.to_date("_event_time").alias("day"))
    dest = dest or scratch_path(spark, "retention")
    sinks.sorted_write(rows, f"{dest}/events", "day", ["event_time", "event_id"])
    table = spark.read.schema(rows.schema).parquet(f"{dest}/events")
    windows = {"events": keep_days, "snapshots": snapshot_days}
    lifecycle.expired_partitions(table, as_of, windows).write.mode("overwrite").parquet(f"{dest}/expired_partitions")
    end = dt.datetime.fromisoformat(as_of)
    sinks.drop_before(table, f"{dest}/events", "event_time", end - dt.timedelta(days=keep_days))
    recent = F.col("event_time") >= F.lit(end - dt.timedelta(days=snapshot_days))
    return (spark.read.schema(rows.schema).parquet(f"{dest}/events")
            .select("event_id", "received_at", "raw_data", "event_time", recent.alias("in_snapshot_window")))


def snapshot_table(spark: SparkSession, folder: str, dest: str | None = None,
                   as_of: str = "2026-03-21") -> DataFrame:
    """Copy the raw event table to a dated snapshot; return its per-month manifest."""
    raw = sinks.raw_event_month(read_table(spark, folder, "raw_events")).drop("_event_time")
    dest = dest or scratch_path(spark, "snapshots")
    return sinks.snapshot_table(raw, "event_month", dest, as_of)


def restore_table(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Snapshot the raw table, restore it elsewhere and compare with the manifest."""
    raw = sinks.raw_event_month(read_table(spark, folder, "raw_events")).drop("_event_time")
    base = dest or scratch_path(spark, "restore")
    sinks.snapshot_table(raw, "event_month", f"{base}/snapshots", "latest")
    return sinks.restore_table(spark, f"{base}/snapshots/latest", raw.schema, "event_month",
                               f"{base}/restored")


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw(spark, folder)
    return lifecycle.data_quality(raw, cleaning.clean_events(raw))


def event_lineage(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw(spark, folder)
    return lifecycle.event_lineage(raw, cleaning.clean_events(raw))


def _first_pass_log(raw: DataFrame, received_before: str) -> DataFrame:
    """Status log of a first run over the rows received before a cutoff (attempt 1)."""
    early = raw.filter(F.col("received_at") < F.to_timestamp(F.lit(received_before)))
    return cleaning.event_receipts(early).withColumn("attempt", F.lit(1))


def pending_events(spark: SparkSession, folder: str,
                   received_before: str = "2026-03-15 00:00:00") -> DataFrame:
    """Rows landed after the last processing run: the next incremental run's input."""
    raw = inputs.raw(spark, folder)
    return lifecycle.pending_events(raw, _first_pass_log(raw, received_before)).select(
        "event_id", "received_at", "raw_data")


def retry_failed(spark: SparkSession, folder: str,
                 received_before: str = "2026-03-15 00:00:00") -> DataFrame:
    raw = inputs.raw(spark, folder)
    return lifecycle.retry_failed(raw, _first_pass_log(raw, received_before))


def sample_events(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.sample_events(inputs.clean(spark, folder))


def compliance_metrics(spark: SparkSession, folder: str, opted_out: DataFrame | None = None) -> DataFrame:
    """``opted_out`` lists the ``user_id`` of users who withdrew their consent; without it, none has."""
    return lifecycle.compliance_metrics(inputs.clean(spark, folder), opted_out=opted_out)


def compute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.compute_metrics(inputs.clean(spark, folder))


def typed_custom(spark: SparkSession, folder: str) -> DataFrame:
    """The custom ``feedback`` event: rating, reason and screen."""
    return lifecycle.typed_custom(inputs.clean_wide(spark, folder), "feedback",
                                  {"properties.rating": "int", "properties.reason": "string",
                                   "properties.screen_name": "string"})


def system_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health probes are the ``up`` samples each service reports."""
    m = inputs.app_metrics(spark, folder).filter(F.col("name") == "up")
    probes = m.select("service", F.col("event_ts").alias("probed_at"),
                      (F.col("value") == 1).alias("ok"))
    return posture.system_health(probes, read_table(spark, folder, "service_catalog"))


# Relative importance of each derived control in the posture score.
CONTROL_WEIGHTS = [("https_only", 3.0), ("no_email_in_logs", 2.0), ("error_budget", 1.0)]


def security_posture(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "service_catalog")
    checks = posture.service_checks(inputs.spans(spark, folder),
                                    read_table(spark, folder, "service_logs"), catalog)
    weights = spark.createDataFrame(CONTROL_WEIGHTS, "control string, weight double")
    return posture.security_posture(checks, weights)


def read_metadata(spark: SparkSession, folder: str, url: str | None = None,
                  table: str = "service_catalog", properties: dict | None = None) -> DataFrame:
    """Load a dimension table: over JDBC when ``url`` is given, else from the dataset folder."""
    if url:
        df = spark.read.jdbc(url, table, properties=properties or {})
    else:
        df = read_table(spark, folder, table)
    return df


def enrich_device(spark: SparkSession, folder: str) -> DataFrame:
    wide = inputs.clean_wide(spark, folder).filter(F.col("event_type") == "interaction")
    with_ua = enrich.with_user_agent(wide, read_table(spark, folder, "ua_rules"))
    return posture.enrich_device(with_ua)


def reconcile_late_events(spark: SparkSession, folder: str, dest: str | None = None,
                          delay_seconds: int = 300) -> DataFrame:
    """Hours touched by late events, with their corrected event and user totals."""
    from tidemark.streaming.jobs import reconcile_late_events as reconcile
    dest = dest or scratch_path(spark, "hourly")
    return reconcile(inputs.clean(spark, folder), dest, delay_seconds)
