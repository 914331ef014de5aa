"""Jobs over application metrics: alignment, rules, alert routing and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts, series
from tidemark.plans import inputs
from tidemark.sources.tables import read_table


def _points_and_bounds(spark: SparkSession, folder: str):
    raw = read_table(spark, folder, "app_metrics")
    return inputs.app_metrics(spark, folder), series.tick_bounds(raw)


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    points, bounds = _points_and_bounds(spark, folder)
    return series.align_series(points, bounds, "up")


def memory_usage_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.memory_usage_series(*_points_and_bounds(spark, folder))


def cpu_busy_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.cpu_busy_series(*_points_and_bounds(spark, folder))


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rate of every counter series at each tick."""
    return series.instant_rates(*_points_and_bounds(spark, folder))


def series_arithmetic(spark: SparkSession, folder: str, left: str = "node_memory_MemTotal_bytes",
                      right: str = "node_memory_MemAvailable_bytes", op: str = "-") -> DataFrame:
    """Two metrics combined tick by tick; by default the memory in use, in bytes, per host."""
    points, bounds = _points_and_bounds(spark, folder)
    return series.series_arithmetic(*(series.align_series(points, bounds, name) for name in (left, right)), op)


def series_aggregate(spark: SparkSession, folder: str, name: str = "up", by: tuple[str, ...] = ("job",),
                     fn: str = "avg") -> DataFrame:
    """A metric's series aggregated per tick and label; by default the share of instances up per job."""
    points, bounds = _points_and_bounds(spark, folder)
    return series.series_aggregate(series.align_series(points, bounds, name), list(by), fn)


def downsample_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return series.downsample_metrics(inputs.app_metrics(spark, folder))


def alert_service_down(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_service_down(*_points_and_bounds(spark, folder))


def alert_high_memory(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_high_memory(*_points_and_bounds(spark, folder))


def alert_high_cpu(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_high_cpu(*_points_and_bounds(spark, folder))


def _episodes(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.all_episodes(*_points_and_bounds(spark, folder))


def annotate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.annotate_alerts(_episodes(spark, folder))


def group_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.group_alerts(_episodes(spark, folder))


def inhibit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    points, bounds = _points_and_bounds(spark, folder)
    return alerts.inhibit_alerts(alerts.all_episodes(points, bounds), bounds)


def incident_metrics(spark: SparkSession, folder: str) -> DataFrame:
    points, bounds = _points_and_bounds(spark, folder)
    return alerts.incident_metrics(alerts.alert_service_down(points, bounds))


def system_availability(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.system_availability(inputs.app_metrics(spark, folder))


def alert_digests(spark: SparkSession, folder: str) -> DataFrame:
    points, bounds = _points_and_bounds(spark, folder)
    return alerts.alert_digests(alerts.all_episodes(points, bounds), bounds)


def resolve_stale_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert updates are the per-scrape firing states of the alert episodes.

    Each firing tick of an episode is an update of its alert; the episode's
    resolution (when known) is its end time.  Alerts still firing at the end
    of the data have no end and are closed by the stale timeout.
    """
    points, bounds = _points_and_bounds(spark, folder)
    ep = alerts.all_episodes(points, bounds).filter(F.col("fired_at").isNotNull())
    key = F.concat_ws("|", "alertname", "job", "instance", F.col("active_at").cast("string"))
    ep = ep.join(F.broadcast(bounds))
    last = F.coalesce(F.unix_micros("resolved_at") - alerts.STEP_US, F.col("last_tick"))
    ticks = F.sequence(F.unix_micros("fired_at"), last, F.lit(alerts.STEP_US))
    upd = ep.select(key.alias("alert_key"), "resolved_at", last.alias("_last"),
                    F.explode(ticks).alias("_t"))
    updates = upd.select("alert_key", F.timestamp_micros("_t").alias("updated_at"),
                         F.when(F.col("_t") == F.col("_last"), F.col("resolved_at"))
                         .alias("ends_at"))
    return alerts.resolve_stale_alerts(updates)
