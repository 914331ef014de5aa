"""Alert transitions from a stream, compared with the episodes of the whole table."""

import pytest
from pyspark.sql import functions as F

from conftest import dataset
from tidemark.operators import alerts, families, series
from tidemark.sources.tables import read_table
from tidemark.streaming.jobs import run_stream_alerts


def episode_transitions(episodes):
    """pending at active_at; firing at fired_at; resolved at resolved_at once fired."""
    keys = ["alertname", "job", "instance", "active_at"]
    pend = episodes.select(*keys, F.lit("pending").alias("state"), F.col("active_at").alias("at"))
    fire = episodes.filter(F.col("fired_at").isNotNull()).select(
        *keys, F.lit("firing").alias("state"), F.col("fired_at").alias("at"))
    res = episodes.filter(F.col("fired_at").isNotNull() & F.col("resolved_at").isNotNull()).select(
        *keys, F.lit("resolved").alias("state"), F.col("resolved_at").alias("at"))
    return pend.unionByName(fire).unionByName(res)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_transitions_equal_batch(spark, tmp_path, name):
    points = read_table(spark, dataset(name), "app_metrics")
    paths = [str(tmp_path / name) for name in ("in", "state", "checkpoint")]
    first, last = points.agg(F.min("event_ts"), F.max("event_ts")).first()
    # Rows land in four parts by time; every fifth comes up to four minutes late.
    late = F.when(F.xxhash64("metric_id") % 5 == 0, 240).otherwise(0)
    part = F.least(F.lit(3), F.floor((F.unix_seconds("event_ts") + late - int(first.timestamp())) * 4 / (last - first).total_seconds()))
    points = points.withColumn("part", part)
    for i in range(4):
        points.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(paths[0])
        got = run_stream_alerts(spark, *paths, points.drop("part").schema, ended=i == 3)
    want = episode_transitions(alerts.all_episodes(families.typed_app_metrics(points), series.tick_bounds(points)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_no_alerts(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "state", "checkpoint")]
    points = read_table(spark, dataset("sf0.01"), "app_metrics").where("name = 'queue_depth'")
    points.coalesce(1).write.parquet(paths[0])
    assert run_stream_alerts(spark, *paths, points.schema, ended=True).count() == 0
