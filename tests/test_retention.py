"""Retention cuts at the microsecond; the events are made up around the cutoff."""

import datetime as dt

from tidemark.plans import lifecycle
from tidemark.sources.tables import table_path


def test_cut_is_exact(spark, tmp_path):
    cutoffs = [dt.datetime(2026, 3, 5, 13), dt.datetime(2026, 3, 13, 13)]
    tick = dt.timedelta(microseconds=1)
    times = [c + d * tick for c in cutoffs for d in (-1, 0, 1)] + [dt.datetime(2026, 3, 1), dt.datetime(2027, 1, 1)]
    rows = [(str(i), t, '{"timestamp":"2026-03-04T12:00:00Z"}' if i == 7 else "no document") for i, t in enumerate(times)]
    spark.createDataFrame(rows * 2, "event_id string, received_at timestamp, raw_data string").write.parquet(
        table_path(str(tmp_path), "raw_events"))
    got = lifecycle.apply_retention(spark, str(tmp_path), str(tmp_path / "out"), "2026-03-20 13:00:00")
    assert sorted((r.event_id, r.in_snapshot_window) for r in got.collect()) == [
        (i, w) for i, w in [("1", False), ("2", False), ("3", False), ("4", True), ("5", True)] for _ in range(2)]
    expired = spark.read.parquet(str(tmp_path / "out" / "expired_partitions"))
    assert sorted((r.window, r.day.day, r.rows) for r in expired.collect()) == [
        ("events", 1, 2), ("events", 4, 2), ("snapshots", 1, 2), ("snapshots", 4, 2), ("snapshots", 5, 6)]
