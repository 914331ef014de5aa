"""Parsers that turn raw telemetry formats into the typed tables.

All parsing is expressed with built-in string, regex, JSON and map
functions, so it runs inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Line protocol: measurement[,tag=value...] field=value[,field=value...] [timestamp_ns]
# A backslash keeps the next character from ending a name; texts in fields are quoted.
NAME = r"[^,\s\\]*(?:\\.[^,\s\\]*)*"
KEY = r"[^,=\s\\]*(?:\\.[^,=\s\\]*)*"
TEXT = r'"[^"\\]*(?:\\.[^"\\]*)*"'
TAG = f"({KEY})=({NAME})"
FIELD = f'({KEY})=({TEXT}|[^,\\s"]+)'
LINE = rf"^(?=[^,\s])({NAME})((?:,(?=[^=]){TAG})*)\s+((?=[^=]){FIELD}(?:,(?=[^=]){FIELD})*)(?:\s+(-?\d+))?\s*$"
NUMERIC_FIELD = r"^-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?i?$"


def _plain(text: Column) -> Column:
    """A name without the backslashes before commas, equals signs, spaces and backslashes."""
    return F.regexp_replace(text, r"\\([,= \\])", "$1")


def ingest_metric_lines(lines: DataFrame) -> DataFrame:
    """One row per numeric field of each line, plus one reject row per unusable line.

    ``lines`` has ``line_no`` and ``line``.  Good rows carry ``measurement``,
    ``tags``, ``field``, ``value`` and ``ts``; rejects carry ``error``.
    """
    def found(text: str, pattern: str, group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), _plain)

    parsed = lines.select(
        "line_no", "line", _plain(F.regexp_extract("line", LINE, 1)).alias("measurement"),
        F.regexp_extract("line", LINE, 2).alias("_tags"), F.regexp_extract("line", LINE, 5).alias("_fields"),
        F.regexp_extract("line", LINE, 10).alias("_ts"))
    parsed = parsed.withColumn("_names", found("_tags", "," + TAG, 1))
    parsed = parsed.withColumn("_ok", F.col("line").rlike(LINE) & (F.size(F.array_distinct("_names")) == F.size("_names"))
                               & ((F.col("_ts") == "") | F.col("_ts").try_cast("bigint").isNotNull()))
    tags = F.when(F.col("_ok"), F.map_from_arrays("_names", found("_tags", "," + TAG, 2)))
    ts = F.when(F.col("_ts") != "", F.timestamp_micros(F.floor(F.col("_ts").try_cast("bigint") / 1000)))
    fields = F.arrays_zip(found("_fields", FIELD, 1).alias("k"), F.regexp_extract_all("_fields", F.lit(FIELD), F.lit(2)).alias("v"))
    numeric = F.filter(fields, lambda f: f["v"].rlike(NUMERIC_FIELD))
    rows = parsed.withColumn("_num", F.when(F.col("_ok"), numeric))
    good = rows.filter(F.size("_num") > 0).select(
        "line_no", "measurement", tags.alias("tags"), F.explode("_num").alias("f"),
        ts.alias("ts"))
    good = good.select("line_no", "measurement", "tags", F.col("f.k").alias("field"),
                       F.regexp_replace("f.v", "i$", "").cast("double").alias("value"), "ts",
                       F.lit(None).cast("string").alias("error"))
    rejects = rows.filter(~F.col("_ok") | (F.size("_num") == 0)).select(
        "line_no", F.lit(None).cast("string").alias("measurement"),
        F.lit(None).cast("map<string,string>").alias("tags"),
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.when(~F.col("_ok"), "malformed").otherwise("no numeric field").alias("error"))
    return good.unionByName(rejects)


SAMPLE = r"^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})?\s+(\S+)(?:\s+(-?\d+))?\s*$"
LABEL = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'


def ingest_metric_scrapes(scrapes: DataFrame) -> DataFrame:
    """Samples from saved exposition-format scrapes plus one ``up`` sample per scrape.

    ``scrapes`` has ``job``, ``instance``, ``scraped_at`` and ``body`` (null
    when the scrape failed, which yields ``up`` = 0).  Target labels ``job``
    and ``instance`` are added to every sample.
    """
    lines = scrapes.select("job", "instance", "scraped_at",
                           F.explode_outer(F.split("body", "\n")).alias("line"))
    samples = lines.filter(F.col("line").rlike(SAMPLE) & ~F.col("line").startswith("#"))
    labels_text = F.regexp_extract("line", SAMPLE, 3)
    # A sample's own job and instance make way for those of its target.
    names = F.transform(F.regexp_extract_all(labels_text, F.lit(LABEL), 1), lambda n: F.when(
        n.isin("job", "instance"), F.concat(F.lit("exported_"), n)).otherwise(n))
    # Two backslashes stand for one; a character that text cannot hold marks them meanwhile.
    values = F.transform(F.regexp_extract_all(labels_text, F.lit(LABEL), 2), lambda v: F.translate(F.replace(F.replace(F.replace(
        v, F.lit("\\\\"), F.lit("\x00")), F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")), "\x00", "\\"))
    target = F.map_from_arrays(F.array(F.lit("job"), F.lit("instance")),
                               F.array(F.col("job"), F.col("instance")))
    labels = F.map_concat(F.map_from_arrays(names, values), target)
    ts_ms = F.regexp_extract("line", SAMPLE, 5)
    out = samples.select(
        F.regexp_extract("line", SAMPLE, 1).alias("name"),
        F.map_filter(labels, lambda k, v: F.lit(True)).alias("labels"),
        F.regexp_extract("line", SAMPLE, 4).try_cast("double").alias("value"),
        F.when(ts_ms != "", F.timestamp_millis(ts_ms.try_cast("bigint")))
        .otherwise(F.col("scraped_at")).alias("ts"))
    up = scrapes.select(F.lit("up").alias("name"), F.map_from_arrays(
        F.array(F.lit("job"), F.lit("instance")), F.array(F.col("job"), F.col("instance")))
        .alias("labels"), F.when(F.col("body").isNotNull(), 1.0).otherwise(0.0).alias("value"),
        F.col("scraped_at").alias("ts"))
    return out.unionByName(up)


_ANY_VALUE = T.StructType([T.StructField("stringValue", T.StringType()),
                           T.StructField("intValue", T.StringType()),
                           T.StructField("doubleValue", T.DoubleType()),
                           T.StructField("boolValue", T.BooleanType())])
_ATTRS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                   T.StructField("value", _ANY_VALUE)]))
OTLP_SCHEMA = T.StructType([T.StructField("resourceSpans", T.ArrayType(T.StructType([
    T.StructField("resource", T.StructType([T.StructField("attributes", _ATTRS)])),
    T.StructField("scopeSpans", T.ArrayType(T.StructType([
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("traceId", T.StringType()), T.StructField("spanId", T.StringType()),
            T.StructField("parentSpanId", T.StringType()), T.StructField("name", T.StringType()),
            T.StructField("startTimeUnixNano", T.StringType()),
            T.StructField("endTimeUnixNano", T.StringType()),
            T.StructField("status", T.StructType([T.StructField("code", T.StringType()),
                                                   T.StructField("message", T.StringType())])),
            T.StructField("attributes", _ATTRS)])))])))])))])


def _attr_map(attrs):
    return F.map_from_entries(F.transform(attrs, lambda a: F.struct(a["key"], F.coalesce(
        a["value"]["stringValue"], a["value"]["intValue"],
        a["value"]["doubleValue"].cast("string"), a["value"]["boolValue"].cast("string")))))


def ingest_otel_spans(exports: DataFrame) -> DataFrame:
    """Flatten OpenTelemetry JSON trace exports (column ``doc``) into the span schema."""
    d = exports.select(F.from_json("doc", OTLP_SCHEMA).alias("d"))
    rs = d.select(F.explode("d.resourceSpans").alias("rs"))
    ss = rs.select(_attr_map(F.col("rs.resource.attributes")).alias("res"),
                   F.explode("rs.scopeSpans").alias("ss"))
    sp = ss.select("res", F.explode("ss.spans").alias("s"))
    a = _attr_map(F.col("s.attributes"))
    start_ns = F.col("s.startTimeUnixNano").cast("decimal(20,0)")
    end_ns = F.col("s.endTimeUnixNano").cast("decimal(20,0)")
    code = F.col("s.status.code")
    parent = F.col("s.parentSpanId")
    return sp.select(
        F.col("s.spanId").alias("span_id"), F.col("s.traceId").alias("trace_id"),
        F.when(parent != "", parent).alias("parent_span_id"),
        F.col("res")["service.name"].alias("service"), F.col("s.name").alias("operation"),
        F.timestamp_micros((start_ns / 1000).cast("bigint")).alias("start_time"),
        F.timestamp_micros((end_ns / 1000).cast("bigint")).alias("end_time"),
        ((end_ns - start_ns) / F.lit(1_000_000)).cast("double").alias("duration_ms"),
        F.when(code.isin("STATUS_CODE_ERROR", "2"), "error").otherwise("success").alias("status"),
        F.struct(a["http.method"].alias("http_method"), a["http.url"].alias("http_url"),
                 a["http.status_code"].try_cast("int").alias("http_status_code"),
                 a["db.statement"].alias("db_statement"),
                 F.col("s.status.message").alias("error_message")).alias("attributes"),
        F.struct(F.col("res")["service.name"].alias("service_name"),
                 F.col("res")["service.version"].alias("service_version"),
                 F.col("res")["host.name"].alias("host_name")).alias("resource"))


# Measurement names and units from cloud, container and load-balancer sources,
# each mapped to an infrastructure measurement and a factor into its unit
# (percent for CPU and memory, megabytes for disk and network).
INFRA_METRIC_MAP = [
    ("CPUUtilization", "Percent", "cpu_usage", 1.0),
    ("MemoryUtilization", "Percent", "memory_usage", 1.0),
    ("DiskIOBytes", "Bytes", "disk_io", 1e-6),
    ("NetworkIOBytes", "Bytes", "network_io", 1e-6),
    ("container_cpu_usage_ratio", "ratio", "cpu_usage", 100.0),
    ("container_memory_usage_ratio", "ratio", "memory_usage", 100.0),
    ("container_fs_io_megabytes", "MB", "disk_io", 1.0),
    ("container_network_io_megabytes", "MB", "network_io", 1.0),
    ("lb_processed_kilobytes", "KB", "network_io", 1e-3),
]


def ingest_infra_metrics(points: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map named source metrics onto the infrastructure schema, one row per sample.

    ``points``: resource_id, resource_type, provider, region, ts, metric_name,
    unit, value.  ``mapping``: metric_name, unit, measure, factor.  Unknown
    names are dropped; measurements pivot on the four fixed measures.
    """
    m = points.join(F.broadcast(mapping), ["metric_name", "unit"])
    keyed = m.select("resource_id", "resource_type", "provider", "region", "ts", "measure",
                     (F.col("value") * F.col("factor")).alias("v"))
    wide = (keyed.groupBy("resource_id", "resource_type", "provider", "region", "ts")
            .pivot("measure", ["cpu_usage", "memory_usage", "disk_io", "network_io"])
            .agg(F.first("v")))
    return wide.select(
        F.md5(F.concat_ws("|", "resource_id", F.col("ts").cast("string"))).alias("metric_id"),
        F.col("ts").alias("event_ts"), "resource_type", "resource_id", "provider", "region",
        F.struct("cpu_usage", "memory_usage", "disk_io", "network_io").alias("measurements"),
        F.lit(None).cast("struct<cost_per_hour:decimal(18,6),currency:string>").alias("cost_data"))


def read_uploads(spark, path: str) -> DataFrame:
    """Lines of uploaded event files with their file name.

    Files hold JSON lines or one JSON array of events per line; ``.gz``
    files are decompressed by the reader.  Each file is split by the reader,
    so a large upload is spread over many tasks.
    """
    return (spark.read.text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")))


# The collector's id, read from text that may not parse as JSON.
EVENT_ID_IN_TEXT = r'"event_id"\s*:\s*"([^"]*)"'


def land_uploads(lines: DataFrame, received_at) -> DataFrame:
    """Land uploaded lines as ``pending`` raw event rows received at ``received_at``.

    A line that is a JSON array contributes one row per element; any other
    non-blank line is one document.  Text that is not JSON is kept as it is,
    so validation can quarantine it; its ``event_id`` is read from the text
    when present, else derived from the text's hash.  Envelope columns repeat
    what the document says.
    """
    from tidemark.functions import json as J
    from tidemark.operators.cleaning import event_time

    text = F.trim(F.col("line"))
    parsed = lines.select(text.alias("_text")).filter(F.col("_text") != "") \
        .withColumn("_v", J.parse(F.col("_text")))
    items = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    docs = parsed.select(F.explode(F.when(items.isNotNull(), F.transform(items, lambda e: F.to_json(e)))
                                   .otherwise(F.array(F.col("_text")))).alias("raw_data"))
    doc = J.parse(F.col("raw_data"))
    found = F.regexp_extract("raw_data", EVENT_ID_IN_TEXT, 1)
    event_id = F.coalesce(J.string_at(doc, "event_id"), F.when(found != "", found),
                          F.concat(F.lit("sha256:"), F.sha2("raw_data", 256)))
    d = docs.withColumn("_doc", doc)
    return d.select(
        event_id.alias("event_id"),
        F.lit(received_at).cast("timestamp").alias("received_at"),
        event_time(F.col("_doc")).alias("event_ts"),
        J.string_at(F.col("_doc"), "platform").alias("platform"),
        J.string_at(F.col("_doc"), "event_type").alias("event_type"),
        J.string_at(F.col("_doc"), "event_name").alias("event_name"),
        F.coalesce(J.string_at(F.col("_doc"), "session_id"),
                   J.string_at(F.col("_doc"), "context.session_id")).alias("session_id"),
        J.string_at(F.col("_doc"), "user_id").alias("user_id"),
        J.json_text_at(F.col("_doc"), "properties").alias("properties"),
        J.json_text_at(F.col("_doc"), "context").alias("context"),
        "raw_data",
        F.lit(None).cast("string").alias("client_ip"),
        F.lit(None).cast("string").alias("user_agent"),
        F.lit("pending").alias("status"))


def pending_rows(raw: DataFrame) -> DataFrame:
    """Landed documents (``event_id``, ``received_at``, ``raw_data``) as rows of the raw event table.

    Every row stays, repeats and malformed text included.  Fields are as the
    document has them: text unchanged, other values as JSON text.  The
    document's time, else the receipt, gives ``timestamp`` and its month.
    """
    from tidemark.functions import json as J
    from tidemark.operators.cleaning import event_time

    docs = raw.select("event_id", "received_at", "raw_data", J.object_of("raw_data").alias("doc"))

    def sent(path: str) -> Column:
        return F.coalesce(J.string_at("doc", path), J.json_text_at("doc", path))

    kind = sent("event_type")
    time = F.coalesce(event_time("doc"), "received_at")
    return docs.select(
        "event_id", "received_at", time.alias("timestamp"), sent("platform").alias("platform"), kind.alias("event_type"),
        F.when(kind == "performance", sent("category")).otherwise(sent("event_name")).alias("event_name"),
        F.when(kind == "performance", sent("context.session_id")).when(kind == "video", None)
        .otherwise(sent("session_id")).alias("session_id"),
        *(sent(name).alias(name) for name in ("user_id", "properties", "context")), "raw_data",
        F.lit(None).cast("timestamp").alias("processed_at"), F.lit("pending").alias("processing_status"),
        F.lit(None).cast("string").alias("error_message"), F.date_format(time, "yyyyMM").alias("_partition_key"))
