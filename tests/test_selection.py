"""Exact percentiles equal Spark's own, however few values a task may sort."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import selection


@pytest.mark.parametrize("limit", [3, 100_000])
def test_equal_to_percentile(spark, monkeypatch, limit):
    monkeypatch.setattr(selection, "LIMIT", limit)
    monkeypatch.setattr(selection, "BINS", 8)
    rows = spark.createDataFrame(
        [(i % 3 or None, None if i % 7 == 0 else math.exp(i * 7919 % 6000 / 300) - 1000, i * 31 % 9 if i % 3 == 1 else None)
         for i in range(6000)] + [(5, math.inf, 1), (5, -math.inf, 2), (5, 1.5, None), (6, math.nan, None), (6, 1.0, None)] * 2,
        "g long, x double, y long")
    shares = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = selection.group_percentiles(rows, ["g"], {"x": ("x", shares), "y": (F.col("y") * 2, [0.9])})
    want = rows.groupBy("g").agg(F.count("*"), F.percentile("x", F.array(*map(F.lit, shares))),
                                 F.percentile(F.col("y") * 2, F.array(F.lit(0.9))))
    got, want = ({r[0]: tuple(r) for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() == {None, 1, 2, 5, 6}
    for g, row in want.items():
        assert got[g][1] == row[1]
        for a, b in zip(got[g][2:], row[2:]):
            assert (a is None and b is None) or a == pytest.approx(b, nan_ok=True)
