"""Streams over made-up client events that land late, twice and out of order, compared with batch results."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cleaning, sequences
from tidemark.streaming import jobs
from tidemark.streaming.engine import IncrementalEvents, run_stream

RAW = ("event_id string, received_at timestamp, event_ts timestamp, platform string, event_type string, event_name string, "
       "session_id string, user_id string, properties string, context string, raw_data string, client_ip string, user_agent string")
START = dt.datetime(2026, 3, 1)


def event(n, minute, user=None, received=None, screen="home"):
    """A made-up client event at a minute after the start."""
    at = START + dt.timedelta(minutes=minute)
    doc = {"event_id": f"00000000-0000-4000-8000-{n:012d}", "timestamp": at.isoformat() + "Z", "platform": "web",
           "event_type": "interaction", "event_name": "view", "session_id": f"s{n % 7}", "user_id": user,
           "device_info": dict.fromkeys(("type", "os", "version", "manufacturer"), "x"),
           "properties": {"action": "tap", "screen_name": screen},
           "context": dict.fromkeys(("app_version", "network_type", "locale", "timezone"), "x")}
    received = START + dt.timedelta(minutes=minute if received is None else received)
    return (doc["event_id"], received, *[None] * 8, json.dumps(doc), None, None)


@pytest.fixture
def landings(spark):
    """Three landings of 120 events, two days each; one in ten comes again, or lands late, or is cut short."""
    draw = random.Random(4)
    rows = [[] for _ in range(3)]
    for n in range(360):
        minute = n // 60 * 1440 + draw.randrange(1200)
        row = event(n, minute, screen=draw.choice(["home", "cart"]))
        late = min(2, n // 120 + draw.choice([0] * 8 + [1]))
        rows[late].append(row)
        if n % 10 == 0:
            # An earlier copy that lands later and says another day wins.
            rows[min(2, late + 1)].append(event(n, minute + draw.choice([0, 1440]), received=minute - 5))
        if n % 10 == 1:
            rows[late] += [(*row[:10], row[10][:50], None, None)] * 2
    return [spark.createDataFrame(part, RAW).coalesce(1) for part in rows]


def land(part, source):
    part.write.mode("append").parquet(source)


def same(got, want):
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < want.count()


def test_clean_stream_equals_batch(spark, tmp_path, landings):
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    for i, part in enumerate(landings):
        land(part, source)
        got = jobs.run_clean_events_stream(spark, source, root, checkpoint, part.schema)
        if i != 1:
            want = cleaning.clean_events(spark.read.schema(RAW).parquet(source))
            columns = [c for c in want.columns if c not in ("copies", "event_month")]
            same(got.select(columns), want.select(columns))
    flow = IncrementalEvents(spark, root, part.schema)
    same(flow.quarantine(), cleaning.quarantine_events(spark.read.schema(RAW).parquet(source)))


def test_a_day_is_written_to_few_files(spark, tmp_path):
    """Later batches read whole days, so a file from every partition of the state would slow them all."""
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    land(spark.createDataFrame([event(n, n) for n in range(600)], RAW), source)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        got = jobs.run_clean_events_stream(spark, source, root, checkpoint, spark.read.parquet(source).schema)
        assert got.count() == 600
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert 1 <= len(list((tmp_path / "state/clean").rglob("*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_stop_between_write_and_commit(spark, tmp_path, landings, monkeypatch):
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    schema = landings[0].schema
    land(landings[0], source)
    jobs.run_live_view(spark, source, root, checkpoint, schema)
    shown = jobs.run_live_view(spark, source, root, checkpoint, schema).collect()
    land(landings[1], source)
    refresh = IncrementalEvents._refresh

    def stop(self, *args):
        refresh(self, *args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(IncrementalEvents, "_refresh", stop)
    with pytest.raises(Exception, match="stopped"):
        jobs.run_live_view(spark, source, root, checkpoint, schema)
    flow = IncrementalEvents(spark, root, schema)
    assert sorted(flow.view(jobs.screen_view()).collect()) == sorted(shown)
    monkeypatch.setattr(IncrementalEvents, "_refresh", refresh)
    clean = cleaning.clean_events(spark.read.schema(RAW).parquet(source))
    want = clean.groupBy(F.get_json_object("properties", "$.screen_name").alias("screen_name"), "event_name").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"), F.max("event_ts").alias("last_event_ts"))
    same(jobs.run_live_view(spark, source, root, checkpoint, schema), want)


def test_sessions_are_written_once_closed(spark, tmp_path, landings):
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    written = []
    for i, part in enumerate(landings):
        land(part, source)
        got = jobs.run_stream_sessions(spark, source, root, checkpoint, part.schema, dt.timedelta(days=3), ended=i == 2)
        rows = sorted(got.collect())
        assert [r for r in written if r not in rows] == [] and (i < 2 or written)
        written = rows
    clean = cleaning.clean_events(spark.read.schema(RAW).parquet(source))
    want = sequences.with_sessions(clean.withColumn("actor", F.coalesce("user_id", "session_id"))).groupBy(
        "actor", "session_no").agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
                                   F.count("*").alias("events")).drop("session_no")
    assert written == sorted(want.collect())


def test_rows_read_stay_level(spark, tmp_path, monkeypatch):
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    read, current = [], IncrementalEvents.current

    def counted(self, log):
        read.append(log.count())
        return current(self, log)

    monkeypatch.setattr(IncrementalEvents, "current", counted)
    for day in range(3):
        land(spark.createDataFrame([event(day * 10 + i, day * 1440 + i) for i in range(10)], RAW).coalesce(1), source)
    flow = IncrementalEvents(spark, root, spark.createDataFrame([], RAW).schema, [jobs.screen_view()])
    run_stream(spark, source, flow, checkpoint, max_files_per_trigger=1)
    assert read == [10] * 3


def test_landed_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "raw", "checkpoint"))
    texts = [None, "", "cut {", '{"a":1} more', '\n{"event_type":"performance","category":"memory","context":{"session_id":7},"user_id":""}',
             '{"timestamp":"2020-02-29T23:59:59.5-01:00","event_type":"video","session_id":"s","event_name":"start","properties":"x","context":null}']
    rows = [(str(i), START, *[None] * 8, text, None, None) for i, text in enumerate(texts)]
    land(spark.createDataFrame(rows, RAW), source)
    land(spark.createDataFrame(rows[:1], RAW), source)
    schema = spark.read.parquet(source).schema
    assert jobs.run_ingest_stream(spark, source, table, checkpoint, schema).count() == 7
    # A stop after the table was written, but before the stream noted it.
    for name in ("0", ".0.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    land(spark.createDataFrame(rows[5:], RAW), source)
    got = jobs.run_ingest_stream(spark, source, table, checkpoint, schema).orderBy("event_id").collect()
    assert [r.event_id for r in got] == list("00123455")
    assert all(r.platform is r.event_type is r.context is None and r.timestamp == START for r in got[:5])
    fields = "event_type", "event_name", "session_id", "user_id", "properties", "context", "_partition_key", "processing_status"
    assert [got[5][f] for f in fields] == ["performance", "memory", "7", "", None, '{"session_id":7}', "202603", "pending"]
    assert [got[7][f] for f in fields] == ["video", "start", None, None, "x", None, "202003", "pending"]
    assert got[7].timestamp == dt.datetime(2020, 3, 1, 0, 59, 59, 500_000)
