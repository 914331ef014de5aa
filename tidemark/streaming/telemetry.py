"""Backend telemetry as it lands: valid spans and logs are stored, and hourly service health stays current.

Streaming deduplication lets each record through once.  A batch adds counts of
its records per service, hour and duration.  Counts of all batches add up, so the
exact percentile of an hour can be taken again whenever a late record touches it,
without reading the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.families import LOG_LEVELS, normalize_level
from tidemark.streaming.engine import ROCKSDB, latest_by_key, read_log, write_batch

HOUR = ["service", "hour"]


@dataclass
class Records:
    """One kind of record: its identity, time, fault (null if valid) and the columns counted by service and hour."""

    name: str
    key: list[str]
    time: str
    fault: Column
    counted: dict[str, Column]
    health: dict[str, Column]


def span_records() -> Records:
    finite = ~F.isnan("duration_ms") & (F.abs("duration_ms") < float("inf"))
    fault = F.when(~F.coalesce(F.col("status").isin("success", "error"), F.lit(False)), "status").when(
        ~F.coalesce(finite, F.lit(False)), "duration_ms")
    n = F.col("n")
    return Records("spans", ["trace_id", "span_id"], "start_time", fault,
                   {"value": F.col("duration_ms"), "bad": F.col("status") == "error"},
                   {"spans": F.sum(n), "errors": F.sum(F.when(F.col("bad"), n).otherwise(0)),
                    "p95_ms": F.percentile("value", 0.95, n)})


def log_records() -> Records:
    level = normalize_level(F.col("level"))
    fault = F.when(~F.coalesce(level.isin(*LOG_LEVELS), F.lit(False)), "level")
    return Records("logs", ["log_id"], "event_ts", fault,
                   {"value": F.lit(None).cast("double"), "bad": level.isin("error", "fatal")},
                   {"logs": F.sum("n"), "error_logs": F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0))})


COUNTS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("service", T.StringType()), ("hour", T.TimestampType()), ("value", T.DoubleType()), ("bad", T.BooleanType()),
    ("n", T.LongType()), ("day", T.DateType()))])
DONE = T.StructType([T.StructField("records", T.LongType())])


class TelemetryFlow:
    """State folders below ``root`` and the per-batch function for one kind of record."""

    def __init__(self, spark: SparkSession, root: str, records: Records):
        self.spark, self.root, self.records = spark, f"{root.rstrip('/')}/{records.name}", records

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        r = self.records
        checked = batch.withColumn("fault", r.fault).withColumn("day", F.to_date(r.time)).persist()
        write_batch(checked.filter("fault is null").drop("fault"), f"{self.root}/stored", batch_id, "day")
        write_batch(checked.filter("fault is not null").drop("day"), f"{self.root}/quarantine", batch_id)
        counts = checked.filter("fault is null").select(
            "service", F.date_trunc("hour", r.time).alias("hour"), "day", *(c.alias(name) for name, c in r.counted.items()))
        write_batch(counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("n")).select(*COUNTS.names),
                    f"{self.root}/counts", batch_id, "day")
        log = read_log(self.spark, f"{self.root}/counts", COUNTS).filter(F.col("batch_id") <= batch_id)
        mine = log.filter(F.col("batch_id") == batch_id)
        days = [row[0] for row in mine.select("day").distinct().collect()]
        touched = log.filter(F.col("day").isin(days)).join(mine.select(*HOUR).distinct(), HOUR, "left_semi") if days else mine
        write_batch(self._health(touched), f"{self.root}/hours", batch_id)
        write_batch(self.spark.createDataFrame([(checked.count(),)], DONE).coalesce(1), f"{self.root}/progress", batch_id)
        checked.unpersist()

    def _health(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*HOUR).agg(*(c.alias(name) for name, c in self.records.health.items()))

    def hours(self) -> DataFrame:
        """Health per service and hour after the last finished batch."""
        done = read_log(self.spark, f"{self.root}/progress", DONE).agg(F.max("batch_id")).first()[0]
        schema = self._health(self.spark.createDataFrame([], COUNTS)).schema
        log = read_log(self.spark, f"{self.root}/hours", schema)
        return latest_by_key(log.filter(F.col("batch_id") <= F.lit(-1 if done is None else done)), HOUR).drop("batch_id")

    def run(self, source: str, schema: T.StructType, checkpoint: str) -> None:
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(source)
        q = (stream.dropDuplicates(self.records.key).writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", f"{checkpoint}/{self.records.name}").trigger(availableNow=True).start())
        q.awaitTermination()


def run_server_telemetry(spark: SparkSession, spans: str, logs: str, root: str, checkpoint: str,
                         spans_schema: T.StructType, logs_schema: T.StructType) -> DataFrame:
    """Take the spans and logs that have landed since the last run; return the health of every service and hour."""
    flows = [TelemetryFlow(spark, root, records) for records in (span_records(), log_records())]
    for flow, source, schema in zip(flows, (spans, logs), (spans_schema, logs_schema)):
        flow.run(source, schema, checkpoint)
    both = flows[0].hours().join(flows[1].hours(), HOUR, "full_outer")
    return both.select(*HOUR, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("spans", "errors")), "p95_ms",
                       *(F.coalesce(name, F.lit(0)).alias(name) for name in ("logs", "error_logs")))
