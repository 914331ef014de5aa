"""Sessions from a stream of events, each written once, after it has closed.

An event is expected within ``lateness`` after it happened, so the latest receipt
minus ``lateness`` is a time up to which all events are known.  Each batch moves
this mark.  It reads the events that the mark passes, joins them to the sessions
that were open at it, writes those that have ended and keeps the open ones.  So
each event is read once here, and only open sessions are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import sequences
from tidemark.streaming.engine import IncrementalEvents, read_log, write_batch

SESSION = T.StructType([T.StructField("actor", T.StringType()), T.StructField("start_ts", T.TimestampType()),
                        T.StructField("end_ts", T.TimestampType()), T.StructField("events", T.LongType())])
LATENESS = dt.timedelta(days=60)
GAP = "30 minutes"


def _joined(parts: DataFrame, gap: str) -> DataFrame:
    """Sessions from parts of them: parts of an actor belong together if no pause between them exceeds ``gap``."""
    w = Window.partitionBy("actor").orderBy("start_ts", "end_ts")
    until = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (until.isNull() | (F.col("start_ts") > until + F.expr(f"INTERVAL {gap}"))).cast("int")
    return (parts.withColumn("starts", starts)
            .withColumn("n", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("actor", "n").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                       F.sum("events").alias("events")).drop("n"))


def _parts(events: DataFrame, gap: str) -> DataFrame:
    """Sessions of clean events by user, else client session."""
    named = events.select("event_id", "event_ts", F.coalesce("user_id", "session_id").alias("actor")).where("actor is not null")
    return sequences.with_sessions(named, gap).groupBy("actor", "session_no").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events")).drop("session_no")


class Sessions:
    """The part of the event flow that follows sessions; pass ``advance`` as its ``then``."""

    def __init__(self, lateness: dt.timedelta = LATENESS, gap: str = GAP):
        self.lateness = lateness
        self.gap = gap

    def _mark(self, flow: IncrementalEvents, batch_id: int) -> dt.datetime | None:
        """The time up to which sessions had been followed after the batches before ``batch_id``."""
        seen = flow.progress().filter(F.col("batch_id") < batch_id).agg(F.max("seen")).first()[0]
        return seen - self.lateness if seen else None

    def _passed(self, flow: IncrementalEvents, batch_id: int, mark: dt.datetime | None) -> DataFrame:
        """Events between the mark before the batch and ``mark`` (null: no end), and new ones from before both."""
        log = flow.clean_log().filter(F.col("batch_id") <= batch_id)
        before, ts = self._mark(flow, batch_id), F.col("event_ts")
        if mark:
            log = log.filter(F.col("event_day") <= F.to_date(F.lit(mark)))
        rows = log if before is None else log.filter(F.col("event_day") >= F.to_date(F.lit(before)))
        rows = flow.current(rows)
        if before is not None:
            late = log.filter((F.col("batch_id") == batch_id) & F.col("is_new") & ~F.col("gone") & (ts <= F.lit(before)))
            rows = rows.filter(ts > F.lit(before)).unionByName(late.select(*rows.columns))
        return rows.filter(ts <= F.lit(mark)) if mark else rows

    def _open(self, flow: IncrementalEvents, batch_id: int) -> DataFrame:
        """Sessions that were open after the batch before ``batch_id``."""
        log = read_log(flow.spark, flow.path("sessions/open"), SESSION)
        return log.filter(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def advance(self, flow: IncrementalEvents, batch_id: int, seen: dt.datetime | None) -> None:
        if seen is None:
            return
        mark = seen - self.lateness
        parts = _parts(self._passed(flow, batch_id, mark), self.gap).unionByName(self._open(flow, batch_id))
        found = _joined(parts, self.gap).select(*SESSION.names).persist()
        ended = F.col("end_ts") + F.expr(f"INTERVAL {self.gap}") <= F.lit(mark)
        write_batch(found.filter(ended), flow.path("sessions/closed"), batch_id)
        write_batch(found.filter(~ended), flow.path("sessions/open"), batch_id)
        found.unpersist()

    def closed(self, flow: IncrementalEvents) -> DataFrame:
        """Sessions written so far."""
        log = read_log(flow.spark, flow.path("sessions/closed"), SESSION)
        return log.filter(F.col("batch_id") <= flow.committed()).drop("batch_id")

    def rest(self, flow: IncrementalEvents) -> DataFrame:
        """Sessions not written yet, closed by the end of the stream."""
        after = flow.committed() + 1
        parts = _parts(self._passed(flow, after, None), self.gap).unionByName(self._open(flow, after))
        return _joined(parts, self.gap).select(*SESSION.names)
