"""Service health, security posture, vulnerability exposure and device enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.text import EMAIL, version_parts


def system_health(probes: DataFrame, services: DataFrame, last_n: int = 5) -> DataFrame:
    """Service status from its last ``last_n`` probes, plus one system-wide row.

    ``probes`` has ``service``, ``probed_at`` and boolean ``ok``.  A service is
    down when all of its last probes failed.  The system is ``failed`` when a
    critical service is down, ``degraded`` when another one is, else ``ok``.
    """
    w = Window.partitionBy("service").orderBy(F.col("probed_at").desc())
    last = probes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= last_n)
    per = last.groupBy("service").agg(F.max("probed_at").alias("last_probe_at"),
                                      F.count(F.lit(1)).alias("probes"),
                                      F.bool_or("ok").alias("_any_ok"))
    per = per.join(services.select("service", "critical"), "service", "left")
    per = per.withColumn("status", F.when(F.col("_any_ok"), "up").otherwise("down"))
    down_crit = F.count_if((F.col("status") == "down") & F.coalesce("critical", F.lit(False)))
    down_any = F.count_if(F.col("status") == "down")
    system = per.agg(F.when(down_crit > 0, "failed").when(down_any > 0, "degraded")
                     .otherwise("ok").alias("status"), F.max("last_probe_at").alias("last_probe_at"),
                     F.sum("probes").alias("probes"))
    system = system.select(F.lit("(system)").alias("service"), F.lit(None).cast("boolean")
                           .alias("critical"), "last_probe_at", "probes", "status")
    return per.select("service", "critical", "last_probe_at", "probes", "status") \
              .unionByName(system)


def security_posture(checks: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted pass rate of the latest result of each control per service.

    ``checks``: service, control, checked_at, passed.  ``weights``: control, weight.
    """
    latest = checks.groupBy("service", "control").agg(
        F.max_by("passed", "checked_at").alias("passed"), F.max("checked_at").alias("checked_at"))
    j = latest.join(weights, "control", "left").withColumn(
        "weight", F.coalesce("weight", F.lit(1.0)))
    return j.groupBy("service").agg(
        F.count(F.lit(1)).alias("controls"),
        F.count_if("passed").alias("passed_controls"),
        (F.sum(F.when(F.col("passed"), F.col("weight")).otherwise(0.0)) / F.sum("weight"))
        .alias("weighted_pass_rate"),
        F.max("checked_at").alias("last_checked_at"))


def service_checks(spans: DataFrame, logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily control results derived from telemetry.

    ``https_only``: every span URL of the day uses https.  ``no_email_in_logs``:
    no log message of the day holds an e-mail address.  ``error_budget``: the
    day's share of failed spans stays within ``1 - availability_target``.
    """
    day_s = F.to_date("start_time")
    s = spans.withColumn("day", day_s)
    https = s.filter(F.col("http_url").isNotNull()).groupBy("service", "day").agg(
        F.bool_and(F.lower("http_url").startswith("https://")).alias("passed")) \
        .withColumn("control", F.lit("https_only"))
    mail = logs.groupBy("service", F.to_date("event_ts").alias("day")).agg(
        (~F.bool_or(F.col("message").rlike(EMAIL))).alias("passed")) \
        .withColumn("control", F.lit("no_email_in_logs"))
    budget = s.join(catalog.select("service", "availability_target"), "service").groupBy(
        "service", "day").agg(
        (F.count_if(F.col("status") == "error") / F.count(F.lit(1))
         <= 1 - F.first("availability_target")).alias("passed")) \
        .withColumn("control", F.lit("error_budget"))
    out = https.unionByName(mail).unionByName(budget)
    return out.select("service", "control", F.col("day").cast("timestamp").alias("checked_at"),
                      "passed")


def vulnerability_exposure(spans: DataFrame, advisories: DataFrame) -> DataFrame:
    """Hosts, calls and last sighting of service versions inside ``[introduced, fixed)``.

    ``advisories``: advisory_id, service, introduced, fixed (null when unfixed).
    """
    v = spans.groupBy("service", "service_version").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("host_name").alias("hosts"),
        F.max("start_time").alias("last_seen"))
    a = advisories.select("advisory_id", F.col("service").alias("_svc"),
                          version_parts(F.col("introduced")).alias("_lo"),
                          version_parts(F.col("fixed")).alias("_hi"), "introduced", "fixed")
    ver = version_parts(F.col("service_version"))
    cond = ((F.col("service") == F.col("_svc")) & (ver >= F.col("_lo"))
            & (F.col("_hi").isNull() | (ver < F.col("_hi"))))
    j = v.join(a, cond)
    return j.select("advisory_id", "service", "service_version", "introduced", "fixed", "hosts",
                    "calls", "last_seen")


# Canonical device classes and the words that identify them in declared types.
DEVICE_CLASSES = {"phone": ["phone", "mobile", "smartphone"], "tablet": ["tablet"],
                  "desktop": ["desktop", "laptop", "pc"], "tv": ["tv", "smarttv"],
                  "sensor": ["sensor", "iot"]}
# Operating systems named by user-agent rules and the device class they imply.
OS_CLASSES = {"Android": "phone", "iOS": "phone", "Windows": "desktop", "macOS": "desktop",
              "Linux": "desktop", "TizenishOS": "tv", "RTOS": "sensor"}


def enrich_device(events_with_ua: DataFrame) -> DataFrame:
    """Canonical maker and device class; declared device fields win over UA guesses."""
    d = "doc"
    declared_type = F.lower(F.trim(J.string_at(d, "device_info.type")))
    cls = None
    for name, words in DEVICE_CLASSES.items():
        cond = declared_type.isin(words)
        cls = F.when(cond, F.lit(name)) if cls is None else cls.when(cond, F.lit(name))
    guess = None
    for os_name, c in OS_CLASSES.items():
        cond = F.col("os") == os_name
        guess = F.when(cond, F.lit(c)) if guess is None else guess.when(cond, F.lit(c))
    maker = F.initcap(F.trim(J.string_at(d, "device_info.manufacturer")))
    return events_with_ua.select(
        "event_id", maker.alias("maker"),
        F.coalesce(cls, F.when(declared_type.isNotNull() & (declared_type != ""), "other"),
                   guess).alias("device_class"),
        F.when(cls.isNotNull() | (declared_type.isNotNull() & (declared_type != "")), "declared")
        .when(guess.isNotNull(), "user_agent").alias("class_source"),
        "browser", "os", "is_bot")
