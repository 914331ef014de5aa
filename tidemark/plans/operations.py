"""Jobs over spans, logs, log files and infrastructure samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import costs, timeline, tracing
from tidemark.plans import inputs
from tidemark.sources.tables import read_table


def trace_tree(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.trace_tree(inputs.spans(spark, folder))


def correlate_logs_spans(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.correlate_logs_spans(read_table(spark, folder, "service_logs"),
                                        inputs.spans(spark, folder))


def correlate_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    inter = inputs.clean(spark, folder).filter(F.col("event_type") == "interaction")
    return tracing.correlate_end_to_end(inter, read_table(spark, folder, "service_logs"),
                                        inputs.spans(spark, folder))


def error_tracking_table(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.error_tracking_table(read_table(spark, folder, "service_logs"),
                                        inputs.spans(spark, folder), inputs.video(spark, folder))


def recent_errors(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.recent_errors(read_table(spark, folder, "service_logs"))


def service_performance(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.service_performance(inputs.spans(spark, folder))


def latency_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.latency_breakdown(inputs.spans(spark, folder))


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.user_timeline(inputs.identified(spark, folder), read_table(spark, folder, "service_logs"),
                                  inputs.spans(spark, folder))


def error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.error_rates(inputs.spans(spark, folder))


def api_usage(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.api_usage(inputs.spans(spark, folder))


def tech_debt_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.tech_debt_indicators(inputs.spans(spark, folder))


def sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.sla_compliance(inputs.spans(spark, folder),
                                  read_table(spark, folder, "service_catalog"))


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.parse_log_lines(read_table(spark, folder, "log_lines"))


def cost_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    return costs.cost_analysis_table(inputs.infra(spark, folder))


def resource_costs(spark: SparkSession, folder: str) -> DataFrame:
    infra = inputs.infra(spark, folder)
    return costs.resource_costs(infra, costs.cost_analysis_table(infra))


def resource_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return costs.resource_utilization(inputs.infra(spark, folder))


def capacity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return costs.capacity_forecast(costs.resource_utilization(inputs.infra(spark, folder)))


def usage_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return costs.usage_patterns(inputs.infra(spark, folder))


def optimization_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    infra = inputs.infra(spark, folder)
    return costs.optimization_opportunities(infra, costs.cost_analysis_table(infra))


def service_cost_attribution(spark: SparkSession, folder: str) -> DataFrame:
    infra = inputs.infra(spark, folder)
    return costs.service_cost_attribution(infra, costs.cost_analysis_table(infra), read_table(spark, folder, "service_logs"),
                                          read_table(spark, folder, "service_catalog"))


def service_map(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.service_map(inputs.spans(spark, folder))


def failure_origins(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.failure_origins(inputs.spans(spark, folder), read_table(spark, folder, "service_logs"))


def attribute_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cost split between the resource's own workload and unused capacity.

    The workload's usage is its mean CPU percent in the hour (capacity 100);
    consumers with finer usage records can be passed to the operator directly.
    """
    infra = inputs.infra(spark, folder)
    hourly = costs.cost_analysis_table(infra)
    usage = (infra.filter(F.col("cpu_usage").isNotNull())
             .groupBy("resource_id", F.date_trunc("hour", "event_ts").alias("hour"))
             .agg(F.avg("cpu_usage").alias("units"))
             .withColumn("consumer", F.lit("workload")))
    return costs.attribute_costs(hourly, usage)


def budget_tracking(spark: SparkSession, folder: str, monthly_budget: float = 500.0,
                    as_of: str = "2026-03-21 00:00:00") -> DataFrame:
    """Month-to-date spend per currency against one monthly budget per currency."""
    hourly = costs.cost_analysis_table(inputs.infra(spark, folder))
    budgets = hourly.select("currency").distinct().withColumn(
        "budget", F.lit(monthly_budget).cast("decimal(18,6)"))
    return costs.budget_tracking(hourly, budgets, as_of)
