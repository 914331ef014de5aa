"""Field selection and counter rates on small tables made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import reports, series


def test_select_fields(spark):
    rows = [("a", '{"value": "x \\"y\\"", "Value": 1, "list": [1, {"k": 2}]}', '{"net": {"type": "wifi"}}'),
            ("b", '{"value": {"n": [1, 2]}}', '{"net": "wifi"}'), ("c", '{"value": null}', None)]
    clean = spark.createDataFrame(rows, "event_id string, properties string, context string")
    got = reports.select_fields(clean, ["properties.value", "event_id", "context.net.type", "properties.list.k"])
    assert got.columns == ["properties_value", "event_id", "context_net_type", "properties_list_k"]
    assert {tuple(r) for r in got.collect()} == {
        ('x "y"', "a", "wifi", None), ('{"n":[1,2]}', "b", None, None), (None, "c", None, None)}
    for unknown in ("nothing", "raw.value", "properties."):
        with pytest.raises(ValueError, match=unknown):
            reports.select_fields(clean, ["event_id", unknown])


def test_counter_rates(spark):
    points = [("s", 0, "a", 10.0), ("s", 15, "b", 99.0), ("s", 15, "c", 40.0), ("s", 30, "d", 3.0),
              ("n", 0, "e", math.nan), ("n", 15, "f", 5.0), ("one", 0, "g", 1.0)]
    df = spark.createDataFrame(points, "series_key string, at long, metric_id string, value double").select(
        "series_key", "metric_id", "value", F.timestamp_seconds("at").alias("event_ts"),
        F.lit("counter").alias("metric_type"), F.create_map(F.lit("job"), F.lit("x")).alias("labels"))
    got = {(r.series_key, r.at): r.rate for r in series.instant_rates(df, series.tick_bounds(df)).select(
        "series_key", F.unix_seconds("tick").alias("at"), "rate").collect()}
    assert set(got) == {("s", 15), ("s", 30), ("n", 15), ("n", 30)}
    assert got["s", 15] == 2.0 and got["s", 30] == pytest.approx(0.2) and math.isnan(got["n", 15])
