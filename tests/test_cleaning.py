"""Validation, deduplication and normalization of landed events against reference SQL."""

import pytest

from conftest import assert_same_rows, dataset, duck
from tidemark.operators import cleaning
from tidemark.plans import event_sql, events

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_events(spark, name):
    folder = dataset(name)
    assert_same_rows(events.quarantine_events(spark, folder), duck(folder),
                     event_sql.QUARANTINE_EVENTS_SQL)


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_events(spark, name):
    folder = dataset(name)
    assert_same_rows(events.clean_events(spark, folder), duck(folder),
                     event_sql.CLEAN_EVENTS_SQL, json_cols=("properties", "context"))


@pytest.mark.parametrize("name", FOLDERS)
def test_event_receipts(spark, name):
    folder = dataset(name)
    assert_same_rows(events.event_receipts(spark, folder), duck(folder),
                     event_sql.EVENT_RECEIPTS_SQL)


@pytest.mark.parametrize("name", FOLDERS)
def test_raw_event_store(spark, name):
    from tidemark.plans import lifecycle
    folder = dataset(name)
    assert_same_rows(lifecycle.raw_event_store(spark, folder), duck(folder),
                     event_sql.RAW_EVENT_STORE_SQL)


@pytest.mark.parametrize("name", FOLDERS)
def test_apply_retention(spark, name):
    from tidemark.plans import lifecycle
    folder = dataset(name)
    assert_same_rows(lifecycle.apply_retention(spark, folder), duck(folder), event_sql.APPLY_RETENTION_SQL)


def test_fields_are_looked_up_in_one_pass(spark):
    # Made-up documents: a measurement that is no object, one with a wrong type, and a context that is a number.
    items = '[3, {"name": "n", "value": "high", "unit": "ms"}]'
    docs = ['{"event_type": "performance", "category": "disk", "properties": {"measurements": %s}}' % items,
            '{"event_type": "performance", "category": "memory", "context": 3}', '{} and more']
    raw = spark.createDataFrame(list(enumerate(docs)), "n int, raw_data string")
    checked = cleaning.with_validation(raw)
    common = ["missing:context.session_id", "missing:event_id", "missing:platform"]
    fields = ["missing:properties.measurements[].name", "missing:properties.measurements[].unit",
              "missing:properties.measurements[].value", "missing:timestamp", "type:properties.measurements[].value"]
    assert [r.errors for r in checked.orderBy("n").collect()] == [
        ["enum:category", *common, *fields], [*common, "missing:properties.measurements", "missing:timestamp"], ["malformed"]]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(doc") == 1
    # Spark interprets what is inside these, and the list of checks is long.
    assert "array_sort(" not in plan and "filter(" not in plan
