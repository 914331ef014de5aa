"""Logs and spans that land in several parts, made up for the test, still form all pairs."""

from tidemark.streaming.jobs import run_stream_correlate


def test_pairs_across_landings(spark, tmp_path):
    logs = spark.sql("""SELECT id AS log_id, timestamp(at) AS event_ts, struct(trace AS trace_id) AS context FROM VALUES
        ('a', '2026-03-01 10:00:00', 't'), ('b', '2026-03-05 10:00:00', 'u'), ('c', '2026-03-05 10:00:00', null)
        AS v(id, at, trace)""")
    spans = spark.sql("""SELECT trace AS trace_id, id AS span_id, 's' AS service, timestamp(at) AS start_time FROM VALUES
        ('u', '2', '2026-03-05 10:05:00'), ('u', '3', '2026-03-05 10:05:01'), ('t', '1', '2026-03-01 09:59:00')
        AS v(trace, id, at)""")
    source = [str(tmp_path / name) for name in ("logs", "spans", "out", "checkpoint")]
    for log, span in (("b", "3"), ("a", "2"), ("c", "1")):
        logs.where(f"log_id = '{log}'").write.mode("append").parquet(source[0])
        spans.where(f"span_id = '{span}'").write.mode("append").parquet(source[1])
        got = run_stream_correlate(spark, *source, logs.schema, spans.schema)
    assert {(r.log_id, r.span_id, r.gap_ms) for r in got.collect()} == {("b", "2", 300000.0), ("a", "1", 60000.0)}
