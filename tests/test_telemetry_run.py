"""Service health after runs over split and repeated telemetry equals one batch over all of it."""

from pyspark.sql import functions as F

from conftest import dataset
from tidemark.operators.families import LOG_LEVELS, normalize_level, typed_spans
from tidemark.sources.tables import read_table
from tidemark.streaming import telemetry


def test_any_split_gives_the_batch_result(spark, tmp_path):
    spans, logs = (read_table(spark, dataset("odd"), t) for t in ("spans", "service_logs"))
    # A made-up span with a status that is not allowed.
    spans = spans.union(spans.orderBy("span_id").limit(1).withColumn("span_id", F.lit("made-up")).withColumn("status", F.lit("lost")))
    paths = [str(tmp_path / p) for p in ("spans", "logs", "state", "checkpoint")]
    for part in range(3):
        for table, path in ((spans, paths[0]), (logs, paths[1])):
            # Parts overlap, so records come again in later runs.
            table.where(F.pmod(F.xxhash64(table.columns[0]), F.lit(4)).isin(part, part + 1)).coalesce(2).write.mode("append").parquet(path)
        got = telemetry.run_server_telemetry(spark, *paths, spans.schema, logs.schema)
    good = typed_spans(spans).where("status in ('success', 'error') and duration_ms < double('inf') and duration_ms > double('-inf')")
    want = good.groupBy("service", F.date_trunc("hour", "start_time").alias("hour")).agg(
        F.count("*").alias("spans"), F.count_if(F.col("status") == "error").alias("errors"), F.percentile("duration_ms", 0.95).alias("p95_ms"))
    levels = logs.withColumn("level", normalize_level(F.col("level"))).where(F.col("level").isin(*LOG_LEVELS)).dropDuplicates(["log_id"])
    said = levels.groupBy("service", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count("*").alias("logs"), F.count_if(F.col("level").isin("error", "fatal")).alias("error_logs"))
    want = want.join(said, ["service", "hour"], "full_outer").fillna(0, ["spans", "errors", "logs", "error_logs"])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect())) != []
    broken = spark.read.parquet(f"{paths[2]}/spans/quarantine").collect()
    assert [(r.span_id, r.fault) for r in broken] == [("made-up", "status")]
    assert spark.read.parquet(f"{paths[2]}/spans/stored").count() == good.count()
