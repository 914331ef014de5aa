"""Enrichment of clean events from caller-supplied lookup tables.

Lookups are small dimension tables.  Joins are left without hints: the
planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
real size at runtime) and falls back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.ids import ipv4_number


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """``(prefix, low, high, place)``: IPv4 ranges cut so that no two overlap.

    Ranges are listed under every /16 prefix they span and cut at each other's
    ends.  A piece belongs to the narrowest range over it, ties to the smaller
    ``range_id``.  ``place`` holds its ``country`` and ``region``.
    """
    start = F.col("prefix") * 65536
    listed = ranges.select(
        F.explode(F.sequence(F.floor(F.col("ip_from") / 65536), F.floor(F.col("ip_to") / 65536))).alias("prefix"),
        "ip_from", "ip_to", F.struct((F.col("ip_to") - F.col("ip_from")).alias("width"), "range_id", "country",
                                     "region").alias("place"))
    ends = F.array(F.greatest("ip_from", start), F.least(F.col("ip_to") + 1, start + 65536))
    cuts = listed.select("prefix", F.explode(ends).alias("low")).distinct()
    following = F.lead("low").over(Window.partitionBy("prefix").orderBy("low"))
    pieces = cuts.withColumn("high", following - 1).where("high is not null")
    return (pieces.join(listed, "prefix").where(F.col("low").between(F.col("ip_from"), F.col("ip_to")))
            .groupBy("prefix", "low", "high").agg(F.min("place").alias("place")))


def with_geo(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``country`` and ``region`` of the narrowest IPv4 range holding ``client_ip``.

    The ranges are made disjoint first, so an event meets at most one of them
    and keeps exactly one row without being grouped again.
    """
    places = disjoint_ranges(ranges).select(*(F.col(c).alias(f"_{c}") for c in ("prefix", "low", "high", "place")))
    ip = F.col("_ip")
    held = (F.floor(ip / 65536) == F.col("_prefix")) & ip.between(F.col("_low"), F.col("_high"))
    return (events.withColumn("_ip", ipv4_number(F.col("client_ip"))).join(places, held, "left")
            .withColumn("country", F.col("_place.country")).withColumn("region", F.col("_place.region"))
            .drop("_ip", "_prefix", "_low", "_high", "_place"))


def enrich_geo(clean: DataFrame, ranges: DataFrame) -> DataFrame:
    return with_geo(clean.select("event_id", "client_ip"), ranges).select(
        "event_id", "client_ip", "country", "region")


def with_user_agent(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``browser``, ``os``, ``is_bot`` and ``rule_priority`` of the first matching rule.

    Each distinct user agent is matched to the rules once, and events look up
    the result.  Null, empty and unmatched agents give nulls.
    """
    agents = events.select(F.col("user_agent").alias("_agent")).where("_agent != ''").distinct()
    choices = rules.select("pattern", F.struct("priority", "browser", "os", "is_bot").alias("_rule"))
    found = (agents.join(choices, F.expr("_agent RLIKE pattern")).groupBy("_agent")
             .agg(F.min("_rule").alias("_rule")))
    return (events.join(found, F.col("user_agent") == F.col("_agent"), "left")
            .withColumn("browser", F.col("_rule.browser")).withColumn("os", F.col("_rule.os"))
            .withColumn("is_bot", F.col("_rule.is_bot"))
            .withColumn("rule_priority", F.col("_rule.priority").cast("int")).drop("_agent", "_rule"))


def enrich_user_agent(clean: DataFrame, rules: DataFrame) -> DataFrame:
    return with_user_agent(clean.select("event_id", "user_agent"), rules).select(
        "event_id", "user_agent", "browser", "os", "is_bot", "rule_priority")


OFFSET = r"([+-])(\d{2}):(\d{2})$"


def valid_zones(spark) -> DataFrame:
    """Time-zone names the session's JVM accepts (the IANA database it ships)."""
    names = sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def with_zone_fields(events: DataFrame) -> DataFrame:
    """Add what tells an event's local time: ``timezone`` and ``stamp``, the timestamp as text, from ``doc``."""
    return events.withColumn("timezone", J.string_at("doc", "context.timezone")).withColumn(
        "stamp", J.string_at("doc", "timestamp"))


def with_local_time(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_source``, ``local_date`` and ``local_hour`` to events that have ``timezone`` and ``stamp``.

    A numeric offset other than +00:00 in ``stamp`` wins; else a valid
    ``timezone``; else UTC, flagged as ``unknown``.  Zone names are validated
    by joining to the list of valid zones before conversion.
    """
    ts_text = F.col("stamp")
    sign = F.regexp_extract(ts_text, OFFSET, 1)
    hh = F.regexp_extract(ts_text, OFFSET, 2)
    mm = F.regexp_extract(ts_text, OFFSET, 3)
    offset_min = F.when(sign != "", (F.when(sign == "-", -1).otherwise(1))
                        * (hh.cast("int") * 60 + mm.cast("int")))
    ev = events.withColumn("_offset_min", offset_min)
    z = zones.select(F.col("zone").alias("_zone"))
    j = ev.join(z, ev["timezone"] == z["_zone"], "left")
    has_offset = F.col("_offset_min").isNotNull() & (F.col("_offset_min") != 0)
    known = F.col("_zone").isNotNull()
    local = (F.when(has_offset, F.col("event_ts") + F.make_interval(
                 mins=F.col("_offset_min")))
             .when(known, F.from_utc_timestamp("event_ts", F.coalesce("_zone", F.lit("UTC"))))
             .otherwise(F.col("event_ts")))
    source = F.when(has_offset, "offset").when(known, "context").otherwise("unknown")
    return (j.withColumn("zone_source", source).withColumn("_local", local)
            .withColumn("local_date", F.to_date("_local"))
            .withColumn("local_hour", F.hour("_local").cast("int"))
            .drop("_zone", "_offset_min", "_local"))


def normalize_timezone(clean_wide: DataFrame, zones: DataFrame) -> DataFrame:
    inter = clean_wide.filter(F.col("event_type") == "interaction")
    return with_local_time(with_zone_fields(inter), zones).select(
        "event_id", F.col("event_ts").alias("utc_ts"), "timezone", "zone_source",
        "local_date", "local_hour")


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def redacted(text: str) -> Column:
    """JSON text with ``[email]`` for every address.

    An escape such as ``\\n`` ends in a letter that an address could start with, so
    escapes are closed by a character that JSON text never holds while this runs.
    """
    closed = F.regexp_replace(text, r"\\(u[0-9a-fA-F]{4}|.)", "$0\x00")
    return F.replace(F.regexp_replace(closed, EMAIL, "[email]"), F.lit("\x00"), F.lit(""))


def apply_privacy(clean: DataFrame, opted_out: DataFrame | None = None,
                  salt: str = "tidemark") -> DataFrame:
    """Drop opted-out users, pseudonymize ids, truncate IPv4, redact e-mail, drop raw text.

    ``user_key`` is a salted SHA-256 of the user id: equal ids give equal keys.
    """
    df = clean
    if opted_out is not None:
        df = df.join(opted_out.select(F.col("user_id")).distinct(), "user_id", "left_anti")
    ip = F.trim(F.col("client_ip"))
    octets = F.split(ip, r"\.")
    truncated = F.when(ipv4_number(ip).isNotNull(),
                       F.concat_ws(".", octets[0], octets[1], octets[2], F.lit("0")))
    return df.select(
        "event_id",
        F.when(F.col("user_id").isNotNull(),
               F.sha2(F.concat(F.lit(salt), F.lit(":"), F.col("user_id")), 256)).alias("user_key"),
        truncated.alias("client_ip"),
        redacted("properties").alias("properties"), redacted("context").alias("context"))
