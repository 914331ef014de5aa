"""Reading the landed Parquet tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a dataset folder; each is one Parquet file or folder named <table>.parquet.
TABLES = ("raw_events", "app_metrics", "spans", "service_logs", "log_lines", "infra_samples",
          "experiment_assignments", "ip_ranges", "ua_rules", "campaign_spend",
          "service_catalog")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table.  Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw client events."""
    return read_table(spark, folder, "raw_events")
