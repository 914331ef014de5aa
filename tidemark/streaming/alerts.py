"""Alert transitions from a stream of metric points.

Points may arrive up to ``LATE_SECONDS`` out of order, so ticks are settled up to
that long before the latest point.  Each batch evaluates the rules for the newly
settled ticks only.  It keeps the points that later ticks look back to, and the
alerts whose condition held at the last settled tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import alerts, families
from tidemark.streaming.engine import read_log, write_batch

LATE_SECONDS = 300
LOOKBACK_SECONDS = 300  # how far the rules look back from a tick
STEP = alerts.STEP_US
KEYS = ["alertname", "labels_key", "job", "instance"]


def _fields(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*f) for f in fields])


TRANSITION = _fields(*((k, T.StringType()) for k in ("alertname", "job", "instance")), ("active_at", T.TimestampType()),
                     ("state", T.StringType()), ("at", T.TimestampType()))
ACTIVE = _fields(*((k, T.StringType()) for k in KEYS), ("active", T.LongType()))
PROGRESS = _fields(("tick", T.LongType()), ("seen", T.LongType()))


def follow(points: DataFrame, active: DataFrame, since: int, until: int) -> DataFrame:
    """Alerts that hold at some tick after ``since`` up to ``until``, or held at ``since``.

    ``active`` has the alerts that held at ``since`` with their first tick.  The
    result has the first and last tick of each alert so far, and its ``transitions``.
    """
    spark = points.sparkSession
    bounds = spark.createDataFrame([((since + 1) * STEP, until * STEP)], "first_tick long, last_tick long")
    ticks = alerts.conditions(families.typed_app_metrics(points), bounds).filter("cond").select(
        *KEYS, (F.unix_micros("tick") / STEP).cast("long").alias("tick"))
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("tick"))
    runs = ticks.withColumn("run", F.col("tick") - place).groupBy(*KEYS, "run").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last")).drop("run")
    # An alert goes on if its condition also holds at the first new tick.
    both = runs.join(active.withColumn("first", F.lit(since + 1)), [*KEYS, "first"], "full_outer")
    both = both.withColumn("begin", F.coalesce("active", "first")).withColumn("last", F.coalesce("last", F.lit(since)))
    hold = F.create_map(*[F.lit(x) for name, rule in alerts.RULES.items() for x in (name, -(-rule["hold_seconds"] * 1_000_000 // STEP))])
    fires = F.col("begin") + hold[F.col("alertname")]

    def step(state: str, tick, when):
        return F.when(when, F.struct(F.lit(state).alias("state"), F.timestamp_micros(tick * STEP).alias("at")))

    found = F.array_compact(F.array(
        step("pending", F.col("begin"), F.col("active").isNull()),
        step("firing", fires, (fires > since) & (fires <= F.col("last"))),
        step("resolved", F.col("last") + 1, (fires <= F.col("last")) & (F.col("last") < until))))
    return both.select(*KEYS, F.col("begin").alias("active"), "last", found.alias("transitions"))


def _transitions(found: DataFrame) -> DataFrame:
    return found.select("alertname", "job", "instance", F.timestamp_micros(F.col("active") * STEP).alias("active_at"),
                        F.explode("transitions").alias("t")).select("alertname", "job", "instance", "active_at", "t.*")


class AlertFlow:
    """State folders and the per-batch function of the alert stream."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        return read_log(self.spark, f"{self.root}/{name}", schema)

    def _state(self, batch_id: int | None = None) -> tuple[int, int | None, int | None]:
        """The last finished batch (before ``batch_id``), its last settled tick and its latest point in microseconds."""
        log = self._log("progress", PROGRESS)
        last = (log if batch_id is None else log.filter(F.col("batch_id") < batch_id)).orderBy(F.desc("batch_id")).first()
        return (last["batch_id"], last["tick"], last["seen"]) if last else (-1, None, None)

    def _kept(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return self._log(name, schema).filter(F.col("batch_id") == batch_id).drop("batch_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before, since, seen = self._state(batch_id)
        points = batch.unionByName(self._kept("recent", self.schema, before)).persist()
        first, last = points.agg(F.min(F.unix_micros("event_ts")), F.max(F.unix_micros("event_ts"))).first()
        seen = max(filter(None, (seen, last)), default=None)
        if seen is not None:
            since = first // STEP - 1 if since is None else since
            until = max(since, (seen - LATE_SECONDS * 1_000_000) // STEP)
            found = follow(points, self._kept("active", ACTIVE, before), since, until).persist()
            write_batch(_transitions(found), f"{self.root}/transitions", batch_id)
            write_batch(found.filter(F.col("last") == until).select(*ACTIVE.names), f"{self.root}/active", batch_id)
            recent = F.unix_micros("event_ts") >= until * STEP - LOOKBACK_SECONDS * 1_000_000
            write_batch(points.filter(recent), f"{self.root}/recent", batch_id)
            found.unpersist()
            since = until
        progress = self.spark.createDataFrame([(since, seen)], PROGRESS).coalesce(1)
        write_batch(progress, f"{self.root}/progress", batch_id)
        points.unpersist()

    def transitions(self, ended: bool = False) -> DataFrame:
        """Transitions so far; with ``ended``, the stream is over and its last ticks are settled too."""
        batch_id, since, seen = self._state()
        found = self._log("transitions", TRANSITION).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        if not ended or seen is None:
            return found
        rest = follow(self._kept("recent", self.schema, batch_id), self._kept("active", ACTIVE, batch_id), since, seen // STEP)
        return found.unionByName(_transitions(rest))
