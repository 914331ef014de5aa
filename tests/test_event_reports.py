"""Event reports over clean events against reference SQL."""

import pytest

from conftest import assert_same_rows, dataset, duck
from tidemark.plans import event_sql, events, reports

CASES = [
    (reports.aggregate_events, event_sql.AGGREGATE_EVENTS_SQL),
    (reports.generate_report, event_sql.GENERATE_REPORT_SQL),
    (reports.historical_compare, event_sql.HISTORICAL_COMPARE_SQL),
    (reports.compute_trends, event_sql.COMPUTE_TRENDS_SQL),
    (reports.detect_anomalies, event_sql.DETECT_ANOMALIES_SQL),
    (reports.cross_platform_users, event_sql.CROSS_PLATFORM_USERS_SQL),
    (reports.enrich_geo, event_sql.ENRICH_GEO_SQL),
    (reports.enrich_user_agent, event_sql.ENRICH_USER_AGENT_SQL),
    (events.resolve_identity, event_sql.RESOLVE_IDENTITY_SQL),
    (events.stitch_sessions, event_sql.STITCH_SESSIONS_SQL),
    (events.user_sessions_table, event_sql.USER_SESSIONS_TABLE_SQL),
    (events.funnel, event_sql.FUNNEL_SQL),
    (events.user_journeys, event_sql.USER_JOURNEYS_SQL),
    (reports.engagement_metrics, event_sql.ENGAGEMENT_METRICS_SQL),
    (reports.retention_cohorts, event_sql.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_sql(spark, name, job, sql):
    folder = dataset(name)
    assert_same_rows(job(spark, folder), duck(folder), sql)
