"""Streaming jobs: clean events, windowed counts, live views, enrichment, sessions,
log-span correlation and alert transitions.

Each ``run_*`` function consumes the files currently in a landing folder
(``trigger(availableNow=True)``), keeps progress in ``checkpoint`` and
returns a DataFrame over the committed state, so it can be called again
after new files land, or after a crash, and resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as J
from tidemark.operators import enrich, families, reports
from tidemark.session import stored
from tidemark.sources import ingest
from tidemark.streaming.alerts import AlertFlow
from tidemark.streaming.engine import IncrementalEvents, View, run_stream
from tidemark.streaming.sessions import LATENESS, Sessions

WINDOW_US = 5 * 60 * 1_000_000


def _doc(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc", J.parse(F.col("raw_data")))


def window_counts_view(size_seconds: int = 300, late_seconds: int = 300) -> View:
    us = size_seconds * 1_000_000

    def with_keys(rows):
        return rows.withColumn("window_start",
                               F.timestamp_micros(F.floor(F.unix_micros("event_ts") / us) * us))

    def compute(rows):
        r = families.typed_interactions(_doc(rows)).select("event_id", "revenue", "currency")
        j = with_keys(rows).join(r, "event_id", "left")
        end = F.unix_micros("window_start") + us
        usd = F.when(F.col("currency") == "USD", F.col("revenue"))
        return j.groupBy("window_start", "platform", "event_type").agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(18,6)").alias("revenue_usd"),
            F.count_if(F.unix_micros("received_at") > end + late_seconds * 1_000_000)
            .alias("late_events"))
    return View("window_counts", ["window_start", "platform", "event_type"], with_keys, compute)


def screen_view() -> View:
    """Counts by day, screen, event name and user, which readers sum up to screens and event names."""
    keys = ["event_day", "screen_name", "event_name", "user_id"]

    def with_keys(rows):
        inter = rows.filter(F.col("event_type") == "interaction")
        return inter.withColumn("screen_name",
                                J.string_at(J.parse(F.col("raw_data")), "properties.screen_name"))

    def compute(rows):
        return with_keys(rows).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_event_ts"))

    def finish(rows):
        return rows.groupBy("screen_name", "event_name").agg(
            F.sum("events").alias("events"), F.count_distinct("user_id").alias("users"),
            F.max("last_event_ts").alias("last_event_ts"))
    return View("screens", keys, with_keys, compute, finish)


def enrichment_view(ranges: DataFrame, rules: DataFrame) -> View:
    def compute(rows):
        geo = enrich.with_geo(rows.select("event_id", "client_ip", "user_agent"), ranges)
        ua = enrich.with_user_agent(geo, rules)
        return ua.select("event_id", "country", "region", "browser", "os", "is_bot")
    return View("enriched", ["event_id"], lambda rows: rows, compute)


def processed_view(ranges: DataFrame, rules: DataFrame, zones: DataFrame) -> View:
    def compute(rows):
        geo = enrich.with_geo(rows, ranges)
        ua = enrich.with_user_agent(geo, rules)
        local = enrich.with_local_time(enrich.with_zone_fields(_doc(ua)), zones)
        inter = F.col("event_type") == "interaction"
        return local.select("event_id", "event_ts", "platform", "event_type", "event_name",
                            "user_id", "country", "region", "browser", "os", "is_bot",
                            F.when(inter, F.col("local_date")).alias("local_date"),
                            F.when(inter, F.col("local_hour")).alias("local_hour"))
    return View("processed", ["event_id"], lambda rows: rows, compute)


def hourly_view() -> View:
    def with_keys(rows):
        return rows.withColumn("hour", F.date_trunc("hour", "event_ts"))
    return View("hourly", ["hour", "platform", "event_type"], with_keys,
                lambda rows: reports.aggregate_events(rows))


def run_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      raw_schema: T.StructType) -> DataFrame:
    """Append landed documents to the raw event ``table``, by month, as pending rows.

    There is no watermark, so no row is too late.  The table's own log lists the
    files of each finished batch: what a stopped batch left is not read, and a
    batch that runs again is not added twice.
    """
    rows = ingest.pending_rows(spark.readStream.schema(raw_schema).parquet(source))
    q = (rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
         .partitionBy("_partition_key").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(table).select(*rows.columns)


def _flow(spark, root, raw_schema, views):
    return IncrementalEvents(spark, root, raw_schema, views)


def run_clean_events_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                            raw_schema: T.StructType) -> DataFrame:
    """Clean events kept current as raw files land; failed rows go to ``root/quarantine``."""
    flow = _flow(spark, root, raw_schema, [])
    run_stream(spark, source, flow, checkpoint)
    return flow.clean_view()


def run_stream_aggregate(spark, source, root, checkpoint, raw_schema) -> DataFrame:
    """Counts, USD revenue and late arrivals per 5-minute event-time window."""
    v = window_counts_view()
    flow = _flow(spark, root, raw_schema, [v])
    run_stream(spark, source, flow, checkpoint)
    return flow.view(v)


def run_live_view(spark, source, root, checkpoint, raw_schema) -> DataFrame:
    """Per-screen, per-event-name counts; readers always see the last committed batch."""
    v = screen_view()
    flow = _flow(spark, root, raw_schema, [v])
    run_stream(spark, source, flow, checkpoint)
    return flow.view(v)


def run_stream_enrich(spark, source, root, checkpoint, raw_schema, ranges, rules) -> DataFrame:
    v = enrichment_view(ranges, rules)
    flow = _flow(spark, root, raw_schema, [v])
    run_stream(spark, source, flow, checkpoint)
    return flow.view(v)


def run_stream_sessions(spark, source, root, checkpoint, raw_schema, lateness=LATENESS, ended=False) -> DataFrame:
    """Actor sessions, written as they close; with ``ended``, the stream is over and the last ones close too."""
    sessions = Sessions(lateness)
    flow = IncrementalEvents(spark, root, raw_schema, then=sessions.advance)
    run_stream(spark, source, flow, checkpoint)
    return sessions.closed(flow).unionByName(sessions.rest(flow)) if ended else sessions.closed(flow)


def run_incremental(spark, source, root, checkpoint, raw_schema, ranges, rules,
                    zones) -> tuple[DataFrame, DataFrame]:
    """Validate, enrich and store processed events and refresh touched hourly aggregates."""
    pv, hv = processed_view(ranges, rules, zones), hourly_view()
    flow = _flow(spark, root, raw_schema, [pv, hv])
    run_stream(spark, source, flow, checkpoint)
    return flow.view(pv), flow.view(hv)


def run_stream_correlate(spark: SparkSession, logs_source: str, spans_source: str, out: str,
                         checkpoint: str, logs_schema, spans_schema,
                         within_seconds: int = 300) -> DataFrame:
    """Stream-stream interval join of logs and spans of one trace close in event time.

    There is no watermark, so rows that land late or out of order still meet
    their partners.  In return the join state keeps the narrow columns of all
    rows seen; start a new checkpoint to let go of them.
    """
    logs = (spark.readStream.schema(logs_schema).parquet(logs_source)
            .select("log_id", F.col("event_ts").alias("log_ts"),
                    F.col("context.trace_id").alias("trace_id"))
            .filter(F.col("trace_id").isNotNull()))
    spans = (spark.readStream.schema(spans_schema).parquet(spans_source)
             .select(F.col("trace_id").alias("s_trace_id"), "span_id", "service", "start_time"))
    bound = F.expr(f"INTERVAL {within_seconds} SECONDS")
    j = logs.join(spans, (F.col("trace_id") == F.col("s_trace_id"))
                  & (F.col("start_time") >= F.col("log_ts") - bound)
                  & (F.col("start_time") <= F.col("log_ts") + bound))
    gap = F.abs(F.unix_micros("log_ts") - F.unix_micros("start_time")) / F.lit(1000.0)
    pairs = j.select("log_id", "trace_id", "span_id", "service", gap.alias("gap_ms"))
    q = (pairs.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    # Whole repeats of a span pair with a log more than once; the reader keeps one.
    return spark.read.schema(pairs.schema).parquet(out).dropDuplicates(["log_id", "trace_id", "span_id"])


def run_stream_alerts(spark: SparkSession, source: str, root: str, checkpoint: str,
                      schema: T.StructType, ended: bool = False) -> DataFrame:
    """Alert transitions (pending, firing, resolved) from streamed metric points.

    With ``ended`` the stream is over, and the last minutes are evaluated too.
    """
    flow = AlertFlow(spark, root, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(source)
    q = (stream.writeStream.foreachBatch(flow.process_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return flow.transitions(ended)


def reconcile_late_events(clean: DataFrame, stored_root: str, delay_seconds: int = 300) -> DataFrame:
    """Recompute only the hourly aggregates that late events touch.

    The stored hourly aggregate (one partition per hour) is first written
    from events that arrived on time; the hours holding late events are then
    recomputed from all events and overwritten in place of their partitions.
    """
    spark = clean.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    hour = F.date_trunc("hour", "event_ts")
    hour_end = F.unix_micros(hour) + 3_600_000_000
    late_flag = F.unix_micros("received_at") > hour_end + delay_seconds * 1_000_000
    # Read four times below; cleaning the events again would take most of the time.
    ev = stored(clean.select("user_id", late_flag.alias("_late"), hour.alias("hour")), "hours")

    def hourly(df: DataFrame) -> DataFrame:
        # One row per hour: gathering each hour into one task writes one
        # small file per hour partition instead of one per task and hour.
        # Without a number, Spark would let one task write them all.
        return df.groupBy("hour").agg(F.count(F.lit(1)).alias("events"),
                                      F.count_distinct("user_id").alias("users")) \
                 .withColumn("hour_key", F.date_format("hour", "yyyyMMddHH")) \
                 .repartition(spark.sparkContext.defaultParallelism, "hour_key")

    hourly(ev.filter(~F.col("_late"))).write.mode("overwrite").partitionBy("hour_key") \
        .parquet(stored_root)
    late = ev.filter("_late").groupBy("hour").agg(F.count(F.lit(1)).alias("late_events"))
    touched = ev.join(late.select("hour"), "hour", "left_semi")
    hourly(touched).write.mode("overwrite").partitionBy("hour_key").parquet(stored_root)
    table = spark.read.schema("hour timestamp, events bigint, users bigint, hour_key string") \
        .parquet(stored_root)
    return late.join(table, "hour").select("hour", "late_events", "events", "users")
