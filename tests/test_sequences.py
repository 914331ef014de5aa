"""Identity, sessions and screen steps that span hours, compared with plain loops over made-up events."""

import datetime as dt
import random
from collections import Counter

import pytest

from tidemark.operators import enrich, insights, sequences

SCHEMA = "event_id string, event_ts timestamp, session_id string, user_id string, screen_name string"


@pytest.fixture(scope="module")
def rows():
    """Events of three sessions: one without a pause for two days, one with pauses, one without users."""
    draw = random.Random(1)
    made = []
    for session, step in (("busy", 20), ("calm", 90), ("nobody", 45)):
        at = dt.datetime(2026, 3, 1, 22)
        for i in range(150):
            at += dt.timedelta(minutes=draw.choice([0, 1, step]))
            user = draw.choice([None] * 9 + ["u1", "u2"]) if session != "nobody" and 20 < i < 120 else None
            made.append((f"{session}{i:03}", at, session, user, draw.choice([None, "home", "home", "cart"])))
    return made


def in_order(rows, key):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        groups.setdefault(key(r), []).append(r)
    return groups


def test_identity_across_hours(spark, rows):
    got = {r.event_id: r.resolved_user_id for r in sequences.with_identity(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for events in in_order(rows, lambda r: r[2]).values():
        users = [r[3] for r in events]
        for i, r in enumerate(events):
            near = [u for u in users[i::-1] if u] + [u for u in users[i:] if u]
            want[r[0]] = near[0] if near else None
    assert got == want


def test_sessions_steps_and_flows_across_hours(spark, rows):
    sessions = sequences.with_sessions(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("session_id", "actor"))
    want, steps, flows = {}, set(), Counter()
    for actor, events in in_order(rows, lambda r: r[2]).items():
        number, last, start, screens = 0, None, None, {}
        for r in events:
            if last is None or r[1] - last > dt.timedelta(minutes=30):
                number, start = number + 1, r[1]
            last = r[1]
            want[r[0]] = (number, f"{actor}:{number}", start)
            path = screens.setdefault(number, [])
            if r[4] and path[-1:] != [r[4]]:
                path.append(r[4])
        for n, path in screens.items():
            steps |= {(f"{actor}:{n}", i, screen) for i, screen in enumerate(path, 1)}
            if path:
                flows.update(zip(["(entry)", *path], [*path, "(exit)"]))
    assert {r.event_id: (r.session_no, r.session_key, r.session_start) for r in sessions.collect()} == want
    found = sequences.collapsed_steps(sessions).collect()
    assert len(found) == len(steps) and {(r.session_key, r.step, r.screen_name) for r in found} == steps
    assert {(r.from_screen, r.to_screen): r.transitions for r in sequences.user_flows(sessions).collect()} == flows


def test_days_without_users_have_a_row(spark):
    events = spark.sql("""select timestamp '2026-03-01 05:00:00' event_ts, null resolved_user_id
                          union all select timestamp '2026-03-02 05:00:00', 'u' union all
                          select timestamp '2026-04-03 05:00:00', null""")
    got = {str(r.day): (r.dau, r.wau, r.mau) for r in insights.engagement_metrics(events, events).collect()}
    assert len(got) == 34 and got["2026-03-01"] == got["2026-04-03"] == (0, 0, 0)
    assert got["2026-03-02"] == (1, 1, 1) and got["2026-03-31"] == (0, 0, 1)


def test_narrowest_range_and_first_rule(spark):
    events = spark.createDataFrame([(1, "1.2.3.4", "bot x"), (2, "1.2.3.9", "x"), (3, "1.3.0.1", ""), (4, "9.9.9.9", "y"),
                                    (5, None, None)], "event_id int, client_ip string, user_agent string")
    first = (1 << 24) + (2 << 16)
    ranges = spark.createDataFrame(
        [(1, first, first + 2 * 65536 - 1, "A", "a"), (2, first + 768, first + 768 + 7, "B", "b"),
         (3, first + 768, first + 768 + 7, "C", "c")],
        "range_id int, ip_from long, ip_to long, country string, region string")
    got = {r.event_id: r.country for r in enrich.with_geo(events, ranges).collect()}
    assert got == {1: "B", 2: "A", 3: "A", 4: None, 5: None}
    rules = spark.createDataFrame([(2, "x", "X", "o", False), (1, "^bot", "Bot", None, True)],
                                  "priority int, pattern string, browser string, os string, is_bot boolean")
    got = {r.event_id: (r.browser, r.rule_priority) for r in enrich.with_user_agent(events, rules).collect()}
    assert got == {1: ("Bot", 1), 2: ("X", 2), 3: (None, None), 4: (None, None), 5: (None, None)}
