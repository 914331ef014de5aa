"""Incremental processing of landed client events, exact however late copies arrive.

A streaming aggregation keeps the earliest valid copy of every ``event_id`` in
Spark's state store, so a batch costs what it brings, not what came before.
Each micro-batch then writes, under its batch id:

1. new failed rows to ``quarantine``;
2. events that are new or have a new earliest copy to the ``clean`` log, which is
   partitioned by month and day of the event;
3. for each registered view, the rows whose keys those events touch.  They are
   computed again from the days concerned; no other day is read;
4. one row to ``progress``, last of all.  Readers only see batches listed there.

A batch that stops half-way runs again from the same input and state and
overwrites its own partitions.  After any number of batches the tables equal a
batch job over everything landed so far.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cleaning

RAW_COLUMNS = ["event_id", "received_at", "raw_data", "client_ip", "user_agent"]
CLEAN_LOG_COLUMNS = [c for c in cleaning.CLEAN_COLUMNS if c != "copies"] + ["raw_data"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class View:
    """A keyed result refreshed incrementally.

    ``with_keys`` adds the key columns to clean-log rows, which also have their
    ``event_day``.  All rows of a key lie in one day, or the only key is
    ``event_id``.  ``compute`` turns all rows of the touched keys into result rows
    with the same keys, and ``finish`` makes what readers get from them.
    """
    name: str
    keys: list[str]
    with_keys: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows


def with_batch(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the ``batch_id`` partition column appended."""
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def latest_by_key(log: DataFrame, keys: list[str], batch: str = "batch_id") -> DataFrame:
    """Rows of the greatest batch per key (the current version of each key)."""
    top = log.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max(batch).alias("_top"))
    same = F.col(batch) == F.col("_top")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return log.join(top, same).select(*log.columns)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition: str) -> None:
    """Write ``df`` as its batch's partitions of a table, in place of any from an earlier attempt."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").partitionBy(*partition, "batch_id").parquet(path))


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by ``write_batch``; empty before anything has been written."""
    try:
        return spark.read.schema(with_batch(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch(schema))


def earliest_copies(raw: DataFrame) -> DataFrame:
    """One row per event, and one per failed delivery (``failed`` is then not null).

    ``first`` and ``last`` are the times of the first and the latest batch that
    brought a copy, and ``chosen.batch_time`` is that of the chosen copy's batch.
    ``days`` holds every day on which a valid copy puts the event.
    """
    checked = cleaning.with_validation(raw.select(*RAW_COLUMNS)).withColumn("batch_time", F.current_timestamp())
    copy = F.struct("received_at", "raw_data", "client_ip", "user_agent", "batch_time")
    failed = F.when(~F.col("valid"), F.struct("received_at", "raw_data"))
    day = F.when(F.col("valid"), F.to_date(cleaning.event_time("doc")))
    return checked.groupBy("event_id", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(copy).alias("chosen"), F.max("received_at").alias("seen"),
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last"),
        F.collect_set(day).alias("days"), F.min("errors").alias("errors"))


class IncrementalEvents:
    """State folders and the per-batch function of the incremental event flow.

    ``then(flow, batch_id, seen)`` runs after the clean log and the views of a
    batch are written; ``seen`` is the latest receipt so far.
    """

    def __init__(self, spark: SparkSession, root: str, raw_schema, views: list[View] | None = None,
                 then: Callable | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_schema = raw_schema
        self.views = views or []
        self.then = then

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _clean_schema(self) -> T.StructType:
        probe = cleaning.clean_events_wide(self.spark.createDataFrame([], self.raw_schema)).select(*CLEAN_LOG_COLUMNS)
        return T.StructType(probe.schema.fields + [
            T.StructField("is_new", T.BooleanType()), T.StructField("gone", T.BooleanType()),
            T.StructField("event_day", T.DateType())])

    def clean_log(self) -> DataFrame:
        """Every version of every clean event; ``gone`` marks events that a later copy took to another day."""
        return read_log(self.spark, self.path("clean"), self._clean_schema())

    def current(self, log: DataFrame) -> DataFrame:
        """The current version of the events in a part of the clean log that holds whole days."""
        return latest_by_key(log, ["event_id"]).filter(~F.col("gone")).drop("batch_id", "gone", "is_new")

    def progress(self) -> DataFrame:
        return read_log(self.spark, self.path("progress"), T.StructType([T.StructField("seen", T.TimestampType())]))

    def committed(self) -> int:
        """The last batch whose tables are all written; -1 before the first."""
        return self.progress().agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]

    def clean_view(self) -> DataFrame:
        return self.current(self.clean_log().filter(F.col("batch_id") <= self.committed()))

    def quarantine(self) -> DataFrame:
        schema = "event_id string, received_at timestamp, raw_data string, errors array<string>"
        log = read_log(self.spark, self.path("quarantine"), self.spark.createDataFrame([], schema).schema)
        return log.filter(F.col("batch_id") <= self.committed()).drop("batch_id")

    def view(self, v: View) -> DataFrame:
        log = read_log(self.spark, self.path(f"views/{v.name}"), self._view_schema(v))
        cur = latest_by_key(log.filter(F.col("batch_id") <= self.committed()), v.keys)
        return v.finish(cur.filter(~F.col("_tombstone")).drop("_tombstone", "batch_id"))

    def _view_schema(self, v: View):
        probe = self.spark.createDataFrame([], self._clean_schema()).drop("is_new", "gone")
        return T.StructType(v.compute(probe).schema.fields + [T.StructField("_tombstone", T.BooleanType())])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        first_time = F.col("first") == F.col("last")
        write_batch(batch.filter(F.col("failed").isNotNull() & first_time)
                    .select("event_id", "failed.*", "errors"), self.path("quarantine"), batch_id)

        changed = batch.filter(F.col("failed").isNull() & (F.col("chosen.batch_time") == F.col("last")))
        fresh = (cleaning.clean_from_choice(changed, "days", first_time.alias("is_new"))
                 .withColumn("event_day", F.to_date("event_ts")))
        placed = fresh.withColumn("day", F.explode("days")).withColumn("gone", F.col("day") != F.col("event_day"))
        placed = placed.select(*CLEAN_LOG_COLUMNS, "is_new", "gone", F.col("day").alias("event_day")).withColumn(
            "event_month", F.date_format("event_day", "yyyyMM"))
        # Otherwise every task of the state store would write a small file for nearly every day.
        share = F.pmod(F.xxhash64("event_id"), F.lit(self.spark.sparkContext.defaultParallelism))
        write_batch(placed.repartition("event_day", share), self.path("clean"), batch_id, "event_month", "event_day")

        log = self.clean_log().filter(F.col("batch_id") <= batch_id)
        mine = log.filter(F.col("batch_id") == batch_id)
        if self.views:
            days = [r[0] for r in mine.select("event_day").distinct().collect()]
            touched = log.filter(F.col("event_day").isin(days)) if days else mine
            for v in self.views:
                self._refresh(v, mine, touched, batch_id)
        seen = batch.agg(F.max("seen")).first()[0]
        before = self.progress().filter(F.col("batch_id") < batch_id).agg(F.max("seen")).first()[0]
        seen = max(filter(None, (seen, before)), default=None)
        if self.then:
            self.then(self, batch_id, seen)
        write_batch(self.spark.createDataFrame([(seen,)], "seen timestamp").coalesce(1), self.path("progress"), batch_id)

    def _refresh(self, v: View, mine: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Compute the keys of this batch's events, now and in earlier versions, from the days they lie in."""
        path = self.path(f"views/{v.name}")
        if v.keys == ["event_id"]:
            rows = mine.filter(~F.col("gone")).drop("batch_id", "gone", "is_new")
            write_batch(v.compute(rows).withColumn("_tombstone", F.lit(False)), path, batch_id)
            return
        versions = touched.filter(~F.col("gone")).join(mine.select("event_id").distinct(), "event_id", "left_semi")
        keys = v.with_keys(versions).select(*v.keys).distinct()
        result = v.compute(_rows_with_keys(self.current(touched), v, keys)).withColumn("_tombstone", F.lit(False))
        gone = _null_safe(keys, result.select(*v.keys), v.keys, "left_anti")
        write_batch(result.unionByName(_tombstones(gone, result.schema, v.keys)), path, batch_id)


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias("_k_" + k) for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_k_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def _rows_with_keys(current: DataFrame, v: View, keys: DataFrame) -> DataFrame:
    """Clean rows whose view key is among ``keys`` (nulls match nulls)."""
    tagged = v.with_keys(current)
    hit = _null_safe(tagged, keys, v.keys, "left_semi")
    return hit.drop(*[k for k in v.keys if k not in current.columns])


def _tombstones(gone: DataFrame, schema, keys: list[str]) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name in keys:
            cols.append(F.col(f.name))
        elif f.name == "_tombstone":
            cols.append(F.lit(True).alias("_tombstone"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return gone.select(*cols)


def run_stream(spark: SparkSession, source: str, flow: IncrementalEvents, checkpoint: str,
               max_files_per_trigger: int = 1000) -> None:
    """Consume every file now in ``source`` and stop; progress lives in ``checkpoint``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = (spark.readStream.schema(flow.raw_schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    q = (earliest_copies(stream).writeStream.outputMode("update").foreachBatch(flow.process_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
