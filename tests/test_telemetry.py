"""Metric, span, log and infrastructure jobs against reference SQL."""

import pytest

from conftest import assert_same_rows, dataset, duck
from tidemark.plans import events, metrics, operations, telemetry_sql

CASES = [
    (events.typed_app_metrics, telemetry_sql.TYPED_APP_METRICS_SQL),
    (events.typed_spans, telemetry_sql.TYPED_SPANS_SQL),
    (events.typed_logs, telemetry_sql.TYPED_LOGS_SQL),
    (events.typed_infra, telemetry_sql.TYPED_INFRA_SQL),
    (operations.error_rates, telemetry_sql.ERROR_RATES_SQL),
    (operations.service_performance, telemetry_sql.SERVICE_PERFORMANCE_SQL),
    (operations.service_map, telemetry_sql.SERVICE_MAP_SQL),
    (operations.failure_origins, telemetry_sql.FAILURE_ORIGINS_SQL),
    (operations.latency_breakdown, telemetry_sql.LATENCY_BREAKDOWN_SQL),
    (operations.trace_tree, telemetry_sql.TRACE_TREE_SQL),
    (operations.correlate_logs_spans, telemetry_sql.CORRELATE_LOGS_SPANS_SQL),
    (operations.recent_errors, telemetry_sql.RECENT_ERRORS_SQL),
    (operations.resource_utilization, telemetry_sql.RESOURCE_UTILIZATION_SQL),
    (operations.parse_log_lines, telemetry_sql.PARSE_LOG_LINES_SQL),
    (operations.sla_compliance, telemetry_sql.SLA_COMPLIANCE_SQL),
    (operations.cost_analysis_table, telemetry_sql.COST_ANALYSIS_TABLE_SQL),
    (operations.resource_costs, telemetry_sql.RESOURCE_COSTS_SQL),
    (metrics.align_series, telemetry_sql.ALIGN_SERIES_SQL),
    (metrics.memory_usage_series, telemetry_sql.MEMORY_USAGE_SERIES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, name, job, sql):
    folder = dataset(name)
    assert_same_rows(job(spark, folder), duck(folder), sql)
