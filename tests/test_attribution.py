"""Attribution of made-up purchases, compared with weighing every touch of every purchase."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tidemark.operators.attribution import attribution

START, WEEK, DAY = dt.datetime(2026, 3, 1), dt.timedelta(days=7), dt.timedelta(days=1)


def weighed(rows):
    credit = defaultdict(float)
    for user, _, at, name, _ in rows:
        if name != "purchase" or user is None:
            continue
        touches = sorted((t, i, c) for u, i, t, _, c in rows if u == user and c is not None and at - WEEK <= t < at)
        n, total = len(touches), sum(2 ** -((at - t) / DAY) for t, _, _ in touches)
        for place, (t, _, campaign) in enumerate(touches):
            first, last = place == 0, place == n - 1
            position = 1 / n if n < 3 else .4 * (first + last) + .2 / (n - 2) * (not first and not last)
            for model, w in (("first", first), ("last", last), ("linear", 1 / n), ("position", position),
                             ("time_decay", 2 ** -((at - t) / DAY) / total)):
                credit[model, campaign] += w
        for model in ("first", "last", "linear", "position", "time_decay"):
            credit[model, "direct"] += not touches
    return {k: v for k, v in credit.items() if v or k[1] != "direct"}


def test_credit_equals_weighing_each_touch(spark):
    draw = random.Random(7)
    rows = []
    for i in range(900):
        minutes = draw.choice([draw.randrange(60 * 24 * 20), draw.randrange(60), 60 * draw.randrange(24 * 20)])
        rows.append((draw.choice(["a", "b", "b", "c", None]), f"{i:04d}", START + dt.timedelta(minutes=minutes),
                     draw.choice(["purchase", "view", "view"]), draw.choice([None, None, "x", "y", "z"])))
    # Touches exactly a week before, just outside, and at the time of a purchase.
    rows += [("d", f"d{i}", START + WEEK * 2 + gap, name, campaign) for i, (gap, name, campaign) in enumerate([
        (dt.timedelta(0), "purchase", "x"), (-WEEK, "view", "y"), (-WEEK - dt.timedelta(microseconds=1), "view", "z")])]
    rows += [("e", "e", START, "purchase", None)]
    table = spark.createDataFrame(rows, "resolved_user_id string, event_id string, event_ts timestamp, event_name string, campaign string")
    got = {(r.model, r.campaign): r.credited_purchases for r in attribution(table).collect()}
    assert got == pytest.approx(weighed(rows), rel=1e-9)
    assert attribution(table.limit(0)).count() == 0
