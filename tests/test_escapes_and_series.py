"""Escapes in metric text and JSON, reruns of a batch, and arithmetic on series; all input is made up."""

import json

import pytest

from tidemark.operators import cleaning, enrich, series
from tidemark.sources import ingest


def test_metric_lines_with_escapes(spark):
    lines = [r'disk\ io,host=a\,b,pa\=th=C:\\x used=1.5,note="two, words = 3",total=7i 1700000000000000000', "cpu,host=a,host=b v=1",
             "cpu v=1 12x", "cpu", "", ",a=b v=1", 'cpu note="only text"', "cpu,t= v=1"]
    got = ingest.ingest_metric_lines(spark.createDataFrame(enumerate(lines), "line_no int, line string")).collect()
    assert sorted((r.measurement, r.tags["host"], r.tags["pa=th"], r.field, r.value, r.ts.year) for r in got if r.line_no == 0) == [
        ("disk io", "a,b", r"C:\x", "total", 7.0, 2023), ("disk io", "a,b", r"C:\x", "used", 1.5, 2023)]
    assert {r.line_no: r.error for r in got if r.line_no} == {
        **dict.fromkeys(range(1, 6), "malformed"), 6: "no numeric field", 7: None}


def test_label_escapes(spark):
    body = r'up_time{path="C:\\new \"x\"\n",job="own"} 3'
    scrape = spark.createDataFrame([("j", "i", None, body)], "job string, instance string, scraped_at timestamp, body string")
    row, = ingest.ingest_metric_scrapes(scrape).where("name = 'up_time'").collect()
    assert row.labels == {"path": 'C:\\new "x"\n', "exported_job": "own", "job": "j", "instance": "i"}


def test_redacted_documents_stay_json(spark):
    text = {"a": 'hi\nbob@x.com "eve@y.org"\\ann@z.net', "b\t": ["é", "no@mail"]}
    df = spark.createDataFrame([("e", "u", "1.2.3.4", json.dumps(text), None)],
                               "event_id string, user_id string, client_ip string, properties string, context string")
    row = enrich.apply_privacy(df).first()
    assert json.loads(row.properties) == {"a": 'hi\n[email] "[email]"\\[email]', "b\t": ["é", "no@mail"]} and row.context is None


@pytest.mark.parametrize("text, malformed", [
    ("{} more", True), ("\n{}", False), ("{}\n ", False), ("{},{}", True), ("{}]", True), ("[]", True), ("", True), ("{}, 5] [", True)])
def test_only_whole_objects_are_documents(spark, text, malformed):
    raw = spark.createDataFrame([("e", None, text)], "event_id string, received_at timestamp, raw_data string")
    assert (cleaning.quarantine_events(raw).first().errors == ["malformed"]) == malformed


def test_series_arithmetic_and_aggregate(spark):
    def table(rows):
        return spark.createDataFrame(rows, "tick timestamp, labels map<string,string>, value double").selectExpr("*", "'m' as series_key")

    left = table([(None, {"a": "1", "b": "2"}, 6.0)]).na.drop(subset=["value"]).selectExpr("timestamp'2026-03-01' as tick", "labels", "value", "series_key")
    right = left.selectExpr("tick", "map('b', '2', 'a', '1') as labels", "explode(array(0D, 3D)) as value", "series_key")
    assert [(r.series_key, r.value) for r in series.series_arithmetic(left, right, "/").collect()] == [("{a=1,b=2}", 2.0)]
    up = left.selectExpr("tick", "explode(array(map('job', 'x'), map('job', ''), map('other', 'y'))) as labels", "value", "series_key")
    got = series.series_aggregate(up, ["job"], "count").orderBy("series_key").collect()
    assert [(r.series_key, r.labels, r.value) for r in got] == [("{job=x}", {"job": "x"}, 1.0), ("{job=}", {"job": ""}, 2.0)]
    assert [r.series_key for r in series.series_aggregate(up, []).collect()] == ["{}"]
