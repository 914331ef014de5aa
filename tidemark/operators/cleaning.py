"""Validation, deduplication and normalization of landed client events.

A landed raw row carries the original document in ``raw_data``; the document
is the truth and the envelope columns are only hints.  Rows are checked
against the declared schema of their family, invalid rows are listed with all
their error codes, and the earliest-received valid copy of each ``event_id``
becomes the clean event.

Scale notes: validation is a narrow, per-row projection.  Deduplication is a
single hash aggregation on ``event_id`` whose ``min(struct)`` and ``count``
combine map-side, so an event retried millions of times never reaches one
task as a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.ids import LOWER_UUID

# Timestamps must be ISO-8601: date, 'T', time, optional fraction, then Z or an offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Allowed performance categories and video event names.
PERFORMANCE_CATEGORIES = ["network", "rendering", "memory", "battery"]
VIDEO_EVENT_NAMES = ["start", "pause", "buffer", "quality_change", "error"]
FAMILIES = ["interaction", "performance", "video"]

# Required paths: (path, json kind) per family, plus the envelope every family needs.
COMMON_REQUIRED = [("event_id", "string"), ("timestamp", "string"),
                   ("platform", "string"), ("event_type", "string")]
REQUIRED = {
    "performance": [("category", "string"), ("properties.measurements", "array"),
                    ("context.session_id", "string")],
    "video": [("video_id", "string"), ("player_type", "string"), ("event_name", "string"),
              ("properties.quality_metrics.video_quality_score", "number"),
              ("properties.quality_metrics.buffering_ratio", "number"),
              ("properties.quality_metrics.startup_time_score", "number"),
              ("context.cdn_provider", "string"), ("context.player_version", "string")],
    "interaction": [("session_id", "string"), ("event_name", "string"),
                    ("device_info.type", "string"), ("device_info.os", "string"),
                    ("device_info.version", "string"), ("device_info.manufacturer", "string"),
                    ("properties.action", "string"), ("context.app_version", "string"),
                    ("context.network_type", "string"), ("context.locale", "string"),
                    ("context.timezone", "string")],
}
# Optional declared fields: checked for type only when present and not null.
OPTIONAL = {
    "performance": [("context.view_name", "string"), ("context.network_info.type", "string"),
                    ("context.network_info.strength", "number")],
    "video": [("context.drm_type", "string")],
    "interaction": [("user_id", "string"), ("properties.screen_name", "string"),
                    ("properties.element_id", "string"), ("properties.element_type", "string"),
                    ("context.carrier", "string")],
}
# Each measurement of a performance event needs these item fields.
MEASUREMENT_ITEM = [("name", "string"), ("value", "number"), ("unit", "string")]


def _family_sql(event_type: str) -> str:
    return (f"CASE WHEN {event_type} = 'performance' THEN 'performance' "
            f"WHEN {event_type} = 'video' THEN 'video' ELSE 'interaction' END")


def _checked_paths() -> list[str]:
    paths: list[str] = []
    for path, _ in COMMON_REQUIRED:
        paths.append(path)
    for fam in FAMILIES:
        for path, _ in REQUIRED[fam] + OPTIONAL[fam]:
            if path not in paths:
                paths.append(path)
    return paths


CHECKED_PATHS = _checked_paths()


def _fields_type(paths: list[str]) -> str:
    """A struct type with a VARIANT at each of the dotted paths."""
    below: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        below.setdefault(name, []).extend([rest] if rest else [])
    return "struct<" + ", ".join(
        f"`{name}`: {_fields_type(rests) if rests else 'variant'}" for name, rests in below.items()) + ">"


FIELDS_TYPE = _fields_type(CHECKED_PATHS)


def _kind_col(path: str) -> str:
    return "_k_" + path.replace(".", "_")


def _kind_test(kind: str, k: str) -> str:
    if kind == "string":
        return f"({k} = 'STRING')"
    if kind == "number":
        return J.is_number_sql(k)
    return f"startswith({k}, '{kind.upper()}')"


def _present(k: str) -> str:
    return f"({k} IS NOT NULL AND {k} <> 'VOID')"


def _q(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _error_codes_sql() -> str:
    """Error codes from the ``_k_*`` kind columns, ``_family`` and ``_items`` (SQL)."""
    out: list[str] = []

    def path_checks(path: str, kind: str, required: bool, fam: str | None) -> list[str]:
        k = _kind_col(path)
        guard = f"_family = '{fam}' AND " if fam else ""
        res = [f"CASE WHEN {guard}{_present(k)} AND NOT {_kind_test(kind, k)} "
               f"THEN {_q('type:' + path)} END"]
        if required:
            res.append(f"CASE WHEN {guard}NOT {_present(k)} THEN {_q('missing:' + path)} END")
        return res

    for path, kind in COMMON_REQUIRED:
        out += path_checks(path, kind, True, None)
    for fam in FAMILIES:
        for path, kind in REQUIRED[fam]:
            out += path_checks(path, kind, True, fam)
        for path, kind in OPTIONAL[fam]:
            out += path_checks(path, kind, False, fam)
    for key, kind in MEASUREMENT_ITEM:
        path = f"properties.measurements[].{key}"
        x = f"x.{key}"
        out.append(f"CASE WHEN _family = 'performance' AND exists(_items, x -> NOT {_present(x)}) "
                   f"THEN {_q('missing:' + path)} END")
        out.append(f"CASE WHEN _family = 'performance' AND exists(_items, x -> {_present(x)} "
                   f"AND NOT {_kind_test(kind, x)}) THEN {_q('type:' + path)} END")
    out.append(f"CASE WHEN _event_id IS NOT NULL AND NOT _event_id RLIKE {_q(LOWER_UUID)} "
               f"THEN 'uuid:event_id' END")
    out.append(f"CASE WHEN _user_id IS NOT NULL AND NOT _user_id RLIKE {_q(LOWER_UUID)} "
               f"THEN 'uuid:user_id' END")
    out.append(f"CASE WHEN _ts_text IS NOT NULL AND NOT (_ts_text RLIKE {_q(ISO_TIMESTAMP)} "
               f"AND try_cast(_ts_text AS timestamp) IS NOT NULL) THEN 'time:timestamp' END")
    cats = ", ".join(_q(c) for c in PERFORMANCE_CATEGORIES)
    names = ", ".join(_q(c) for c in VIDEO_EVENT_NAMES)
    out.append(f"CASE WHEN _family = 'performance' AND _category IS NOT NULL "
               f"AND _category NOT IN ({cats}) THEN 'enum:category' END")
    out.append(f"CASE WHEN _family = 'video' AND _event_name IS NOT NULL "
               f"AND _event_name NOT IN ({names}) THEN 'enum:event_name' END")
    # Joined text leaves out nulls.  A function with a lambda would make Spark interpret all checks, row by row.
    codes = f"sort_array(array_distinct(array_remove(split(concat_ws(' ', {', '.join(out)}), ' '), '')))"
    return f"CASE WHEN NOT _is_object THEN array('malformed') ELSE {codes} END"


ERROR_CODES_SQL = _error_codes_sql()


def event_time(doc: Column | str) -> Column:
    """The document's ``timestamp`` as a UTC instant, microsecond precision."""
    if isinstance(doc, str):
        t = J.string_at_sql(doc, "timestamp")
        return F.expr(f"CASE WHEN ({t}) RLIKE {_q(ISO_TIMESTAMP)} "
                      f"THEN try_cast(({t}) AS timestamp) END")
    ts_text = J.string_at(doc, "timestamp")
    return F.when(ts_text.rlike(ISO_TIMESTAMP), ts_text.try_cast("timestamp"))


def _string_field(path: str) -> str:
    """The string at a path of ``_fields``, null for anything else."""
    value = f"_fields.{path}"
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END"


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``doc`` (VARIANT), ``errors`` and ``valid``.

    All checked fields are taken out of the document in one pass.  The kind of
    each is looked up once (only for the families that declare it); the checks
    then compare short type names.
    The whole check list is one SQL expression built once per process.
    """
    parsed = raw.withColumn("doc", J.object_of("raw_data"))
    parsed = parsed.selectExpr("*", f"try_variant_get(doc, '$', '{FIELDS_TYPE}') AS _fields")
    parsed = parsed.selectExpr("*", f"{_string_field('event_type')} AS _event_type")
    parsed = parsed.selectExpr("*", f"{_family_sql('_event_type')} AS _family")
    owners: dict[str, list[str]] = {}
    for fam in FAMILIES:
        for path, _ in REQUIRED[fam] + OPTIONAL[fam]:
            owners.setdefault(path, []).append(fam)
    common = {p for p, _ in COMMON_REQUIRED}
    kinds = []
    for p in CHECKED_PATHS:
        k = f"schema_of_variant(_fields.{p})"
        if p not in common:
            fams = ", ".join(_q(f) for f in owners[p])
            k = f"CASE WHEN _family IN ({fams}) THEN {k} END"
        kinds.append(f"{k} AS {_kind_col(p)}")
    strings = [f"{_string_field(path)} AS {name}" for name, path in
               (("_event_id", "event_id"), ("_user_id", "user_id"), ("_ts_text", "timestamp"),
                ("_category", "category"), ("_event_name", "event_name"))]
    item_type = "array<struct<" + ", ".join(f"{key}: variant" for key, _ in MEASUREMENT_ITEM) + ">>"
    item_kinds = ", ".join(f"schema_of_variant(m.{key}) AS {key}" for key, _ in MEASUREMENT_ITEM)
    items = (f"CASE WHEN _family = 'performance' THEN transform(try_variant_get(_fields.properties.measurements, "
             f"'$', '{item_type}'), m -> struct({item_kinds})) END AS _items")
    checked = parsed.selectExpr("*", "doc IS NOT NULL AS _is_object", *kinds, *strings, items)
    helper = [c for c in checked.columns if c.startswith("_") and c not in raw.columns]
    checked = checked.selectExpr("*", f"{ERROR_CODES_SQL} AS errors").drop(*helper)
    return checked.selectExpr("*", "size(errors) = 0 AS valid")


def validated_deliveries(raw: DataFrame) -> DataFrame:
    """One row per distinct ``(event_id, received_at, raw_data)`` with its verdict.

    Whole repeats of a delivery collapse because they carry the same verdict.
    Validation runs before the aggregation so that later filters on the
    verdict apply to aggregated rows and are never re-pushed into the parse.
    """
    checked = with_validation(raw.select("event_id", "received_at", "raw_data"))
    return checked.groupBy("event_id", "received_at", "raw_data").agg(
        F.first("errors").alias("errors"), F.first("valid").alias("valid"))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Every failing raw delivery with all its error codes."""
    return (validated_deliveries(raw).filter(~F.col("valid"))
            .select("event_id", "received_at", "raw_data", "errors"))


def choose_copies(raw: DataFrame) -> DataFrame:
    """Per ``event_id``: the earliest-received valid copy and the copy count.

    ``copies`` counts every raw row of the id (valid or not, whole repeats
    included).  Ties on ``received_at`` go to the smaller ``raw_data``.  Ids
    without a valid copy get a null ``chosen``.
    """
    checked = with_validation(raw)
    chosen = F.min(F.when(F.col("valid"), F.struct(
        F.col("received_at"), F.col("raw_data"), F.col("client_ip"), F.col("user_agent"))))
    return checked.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"),
                                           chosen.alias("chosen"))


def normalized_fields(doc: Column | str) -> dict[str, Column]:
    """Clean-event columns derived from a valid document."""
    if not isinstance(doc, str):
        raise TypeError("normalized_fields expects the document column name")
    et = J.string_at_sql(doc, "event_type")
    fam = _family_sql(f"({et})")
    def s(path: str) -> str:
        return J.string_at_sql(doc, path)

    return {
        "event_ts": event_time(doc),
        "platform": F.expr(f"lower(trim({s('platform')}))"),
        "event_type": F.expr(fam),
        "event_name": F.expr(f"CASE WHEN ({fam}) = 'performance' THEN {s('category')} "
                             f"ELSE {s('event_name')} END"),
        "session_id": F.expr(f"CASE WHEN ({fam}) = 'performance' THEN {s('context.session_id')} "
                             f"WHEN ({fam}) = 'video' THEN CAST(NULL AS STRING) "
                             f"ELSE {s('session_id')} END"),
        "user_id": J.string_at(doc, "user_id"),
        "properties": J.json_text_at(doc, "properties"),
        "context": J.json_text_at(doc, "context"),
    }


CLEAN_COLUMNS = ["event_id", "event_ts", "received_at", "platform", "event_type", "event_name",
                 "session_id", "user_id", "properties", "context", "client_ip", "user_agent",
                 "copies", "event_month"]


def clean_events_wide(raw: DataFrame) -> DataFrame:
    """Clean events plus the chosen copy's ``raw_data`` and parsed ``doc``.

    Downstream typed tables read fields straight from ``doc`` instead of
    parsing ``properties``/``context`` text a second time.
    """
    return clean_from_choice(choose_copies(raw))


def clean_from_choice(choice: DataFrame, *keep: Column | str) -> DataFrame:
    """Normalize the chosen copies produced by ``choose_copies``; ``keep`` names more columns to pass on."""
    picked = choice.filter(F.col("chosen").isNotNull())
    doc = J.parse(F.col("chosen.raw_data"))
    out = picked.select(
        "event_id", "copies",
        F.col("chosen.received_at").alias("received_at"),
        F.col("chosen.raw_data").alias("raw_data"),
        F.col("chosen.client_ip").alias("client_ip"),
        F.col("chosen.user_agent").alias("user_agent"),
        doc.alias("doc"), *keep)
    fields = normalized_fields("doc")
    out = out.select("*", *[c.alias(n) for n, c in fields.items()])
    return out.withColumn("event_month", F.date_format("event_ts", "yyyyMM"))


def clean_events(raw: DataFrame) -> DataFrame:
    """One normalized row per valid ``event_id`` (the processed event table)."""
    return clean_events_wide(raw).select(*CLEAN_COLUMNS)


def event_receipts(raw: DataFrame) -> DataFrame:
    """Processing outcome of each distinct delivery.

    ``failed`` rows carry their error codes joined by ``', '``; ``duplicate``
    marks valid deliveries that lost to an earlier (or smaller) copy.
    """
    deliveries = validated_deliveries(raw)
    winners = (deliveries.filter("valid").groupBy("event_id")
               .agg(F.min(F.struct("received_at", "raw_data")).alias("w")))
    joined = deliveries.join(winners, "event_id", "left")
    is_winner = ((F.col("w.received_at") == F.col("received_at"))
                 & (F.col("w.raw_data") == F.col("raw_data")))
    return joined.select(
        "event_id", "received_at", "raw_data",
        F.when(F.col("valid"), "processed").otherwise("failed").alias("status"),
        F.when(~F.col("valid"), F.array_join("errors", ", ")).alias("error_message"),
        (F.col("valid") & ~F.coalesce(is_winner, F.lit(False))).alias("duplicate"))
