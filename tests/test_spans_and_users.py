"""Own time of spans, event fields and user timelines on small made-up tables."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from tidemark.operators import catalog, costs, timeline, tracing

START = dt.datetime(2026, 3, 1, 23, 59)
SPANS = ("trace_id string, span_id string, parent_span_id string, service string, operation string, start_time timestamp, "
         "end_time timestamp, duration_ms double, db_statement string")


def second(n):
    return START + dt.timedelta(seconds=n)


def test_own_time_of_spans(spark):
    draw = random.Random(9)
    rows = []
    for i in range(300):
        begin = draw.randrange(200)
        ended = draw.choice([None, begin + draw.randrange(-3, 90)])
        length = draw.choice([float("nan"), float("inf"), -5.0, draw.randrange(90) * 1000.0, 12.3456])
        parent = draw.choice([None, "gone", f"s{draw.randrange(40)}", f"s{draw.randrange(5)}"])
        rows.append((f"t{i % 3}", f"s{i // 3}", parent, draw.choice(["a", "b", None]), "o", second(begin),
                     None if ended is None else second(ended), length, None))
    runs = {}
    for trace, span, _, _, _, begin, end, length, _ in rows:
        us = round(length * 1000) if length == length and abs(length) < 1e300 else 0
        last = end or begin + dt.timedelta(microseconds=us)
        runs[trace, span] = [int((t - START) / dt.timedelta(microseconds=1)) for t in (begin, max(begin, last))]
    want = defaultdict(lambda: [0, 0, 0])
    for trace, span, _, service, *_ in rows:
        begin, end = runs[trace, span]
        parts = sorted((max(begin, runs[t, s][0]), min(end, runs[t, s][1])) for t, s, parent, *_ in rows
                       if (t, parent) == (trace, span) and s != span)
        covered, at = 0, begin
        for a, b in parts:
            covered, at = covered + max(0, b - max(a, at)), max(at, b)
        want[service] = [x + y for x, y in zip(want[service], (1, end - begin, end - begin - covered))]
    got = {r.service: r for r in tracing.latency_breakdown(spark.createDataFrame(rows, SPANS)).collect()}
    assert {k: [r.spans, round(r.total_ms * 1000), round(r.self_ms * 1000)] for k, r in got.items()} == want
    assert sum(r.self_share for r in got.values()) == pytest.approx(1)


def test_event_fields(spark):
    docs = [({"a": [{"b": 1}, {"b": None}, [True]], "ä b": {}, "n": None}, {"x": 1.5}), ({"a": "text", "n": None}, {}), (None, None)]
    rows = [("interaction", None, second(i), *(None if d is None else json.dumps(d) for d in pair)) for i, pair in enumerate(docs)]
    got = {r.path: (r.types, r.events, round(r.fill, 3), r.first_seen, r.last_seen) for r in catalog.event_field_catalog(
        spark.createDataFrame(rows, "event_type string, event_name string, event_ts timestamp, properties string, context string")).collect()}
    first, both = (second(0), second(0)), (second(0), second(1))
    assert got == {
        "properties.a": (["array", "string"], 2, .667, *both), "properties.a[]": (["array", "object"], 1, .333, *first),
        "properties.a[].b": (["null", "number"], 1, .333, *first), "properties.a[][]": (["boolean"], 1, .333, *first),
        "properties.ä b": (["object"], 1, .333, *first), "properties.n": (["null"], 0, 0, *both), "context.x": (["number"], 1, .333, *first)}


def test_user_timeline(spark):
    events = spark.createDataFrame([("u", f"e{i}", second(i * 45), "web", "view") for i in range(200)] + [(None, "x", START, "web", "view")],
                                   "resolved_user_id string, event_id string, event_ts timestamp, platform string, event_name string")
    logs = spark.createDataFrame([("l1", second(1), "api", "said", ("v", "t1")), ("l2", second(2), "api", "more", (None, "t1")),
                                  ("l3", second(3), "api", "no span", (None, "t2")), ("l4", second(46), "api", "own", ("u", "t1"))],
                                 "log_id string, event_ts timestamp, service string, message string, context struct<user_id:string,trace_id:string>")
    spans = spark.createDataFrame([("t1", "s1", None, "api", "GET", second(0), None, 1.0, None),
                                   ("t1", "s2", "s1", "db", "query", second(45), None, 1.0, "select 1"),
                                   ("t3", "s3", None, "api", "GET", START, None, 1.0, None)], SPANS)
    rows = timeline.user_timeline(events, logs, spans).orderBy("user_id", "position").collect()
    mine = [(r.position, r.item_id, r.kind, r.name) for r in rows if r.user_id == "u"]
    assert mine[:7] == [(1, "e0", "event", "view"), (2, "s1", "request", "GET"), (3, "l2", "log", "more"), (4, "s2", "database", "select 1"),
                        (5, "e1", "event", "view"), (6, "l4", "log", "own"), (7, "e2", "event", "view")]
    assert [p for p, *_ in mine] == list(range(1, 205)) and [r.item_id for r in rows if r.user_id == "v"] == ["l1"]


def test_calls_and_failures(spark):
    # Trace t: a -> a -> b (fails), and a -> c (fails) -> b (fails twice); trace u: one failing root.
    rows = [("t", "1", None, "a", "error"), ("t", "2", "1", "a", "success"), ("t", "3", "2", "b", "error"), ("t", "4", "1", "c", "error"),
            ("t", "5", "4", "b", "error"), ("t", "6", "4", "b", "error"), ("u", "1", "1", "a", "error"), ("u", "9", "lost", "c", "success")]
    spans = spark.createDataFrame([(t, s, p, service, "o", second(i), 10.0 * i, status) for i, (t, s, p, service, status) in enumerate(rows)],
                                  "trace_id string, span_id string, parent_span_id string, service string, operation string, "
                                  "start_time timestamp, duration_ms double, status string")
    calls = {(r.caller, r.callee): (r.calls, r.errors, r.error_share, r.p95_ms) for r in tracing.service_map(spans).collect()}
    assert calls == {("a", "b"): (1, 1, 1.0, 20.0), ("a", "c"): (1, 1, 1.0, 30.0), ("c", "b"): (2, 2, 1.0, pytest.approx(49.5))}
    logs = spark.createDataFrame([(("z", "t"),), (("y", "t"),), ((None, "u"),)], "context struct<user_id:string,trace_id:string>")
    got = {r.service: r[2:] for r in tracing.failure_origins(spans, logs).collect()}
    assert got == {"b": (3, 1, 2, 1, second(2), second(5)), "a": (1, 1, 0, 0, second(6), second(6))}


def test_cost_of_services(spark):
    day = dt.datetime(2026, 3, 2)
    infra = spark.createDataFrame([("r", day, "1", "old"), ("r", day, "2", "north"), ("q", day, "1", "south")],
                                  "resource_id string, event_ts timestamp, metric_id string, region string")
    spent = spark.createDataFrame([("r", day, "USD", 1.0), ("r", day + dt.timedelta(hours=1), "EUR", 2.0), ("q", day, "USD", 0.5)],
                                  "resource_id string, hour timestamp, currency string, cost double").selectExpr(
        "resource_id", "hour", "currency", "cast(cost as decimal(18,6)) as cost")
    logs = spark.createDataFrame([(day, s, {"region": r}) for s, r in [("b", "north"), ("a", "north"), ("c", "north"), ("c", "North")]],
                                 "event_ts timestamp, service string, metadata map<string,string>")
    teams = spark.createDataFrame([("a", "team")], "service string, owner_team string")
    got = sorted((r.region, r.currency, r.service, r.owner_team, r.records, str(r.cost))
                 for r in costs.service_cost_attribution(infra, spent, logs, teams).collect())
    assert got == [("north", "EUR", "a", "team", 1, "0.666666"), ("north", "EUR", "b", None, 1, "0.666667"),
                   ("north", "EUR", "c", None, 1, "0.666667"), ("north", "USD", "a", "team", 1, "0.333334"),
                   ("north", "USD", "b", None, 1, "0.333333"), ("north", "USD", "c", None, 1, "0.333333"),
                   ("south", "USD", "unallocated", None, 0, "0.500000")]
