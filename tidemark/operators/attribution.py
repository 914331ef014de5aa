"""Credit for purchases, shared among the campaigns that a user touched before them.

No purchase is paired with its touches.  A purchase needs sums over the touches
of each campaign in a window before it.  They are put together from the touches
before it in its own hour, the whole hours between, and the touches after the
window's start in the first hour.  So the work grows with events and campaigns,
and no task gets more than an hour of one user and campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODELS = ("first", "last", "linear", "position", "time_decay")
HOUR_US = 3_600_000_000
KEYS = ["user", "campaign", "hour"]
TOUCH = "struct<event_ts:timestamp,event_id:string>"


def _decay(hours: Column) -> Column:
    """Weight of a touch that many hours later than another one; it doubles in a day."""
    return F.pow(F.lit(2.0), hours / 24)


def _sums(window) -> list[Column]:
    """Number, weights, first and last of the touches in a window frame."""
    return [F.coalesce(F.sum("n").over(window), F.lit(0)).alias("n"), F.coalesce(F.sum("weight").over(window), F.lit(0.0)).alias("weight"),
            F.min("first").over(window).alias("first"), F.max("last").over(window).alias("last")]


def touched_campaigns(purchases: DataFrame, touches: DataFrame, hours: int = 168) -> DataFrame:
    """``(purchase_id, campaign, n, weight, first, last)``: a purchase's touches in the ``hours`` before it.

    ``purchases`` has ``user``, ``event_id`` and ``event_ts``, ``touches`` also
    ``campaign``.  ``weight`` sums the touches' weights, which halve with each day
    of age.  A purchase without touches has one row with a null campaign.
    """
    at = F.unix_micros("event_ts")
    names = touches.select("user", "campaign").distinct()
    asked = purchases.join(names, "user", "left").withColumnRenamed("event_id", "purchase_id")
    none = F.lit(None).cast(TOUCH)

    def marks(name: str, before: int) -> DataFrame:
        """Purchases as marks in the stream of touches, some hours before they happened."""
        return asked.filter("campaign is not null").select(
            "user", "campaign", (at - before * HOUR_US).alias("at"), "purchase_id", F.lit(name).alias("mark"),
            F.lit(0).alias("n"), F.lit(0.0).alias("weight"), none.alias("first"))

    own = F.struct("event_ts", "event_id").cast(TOUCH)
    rows = touches.select("user", "campaign", at.alias("at"), F.lit(None).cast("string").alias("purchase_id"),
                          F.lit("touch").alias("mark"), F.lit(1).alias("n"),
                          _decay(F.pmod(at, F.lit(HOUR_US)) / HOUR_US).alias("weight"), own.alias("first"))
    rows = rows.unionByName(marks("end", 0)).unionByName(marks("start", hours)).withColumn(
        "last", F.col("first")).withColumn("hour", F.floor(F.col("at") / HOUR_US))

    # Marks come before touches of the same instant: a window has its start, not its end.
    w = Window.partitionBy(*KEYS).orderBy("at", F.col("n"))
    edges = []
    for mark, frame in (("end", w.rowsBetween(Window.unboundedPreceding, 0)), ("start", w.rowsBetween(0, Window.unboundedFollowing))):
        edges.append(F.when(F.col("mark") == mark, F.struct(*_sums(frame))))
    edge = rows.select(*KEYS, "purchase_id", "at", F.coalesce(*edges).alias("part"), "mark").filter("purchase_id is not null")

    totals = rows.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.min("first").alias("first"),
                                     F.max("last").alias("last"), F.max(F.col("mark") == "end").alias("asked"))
    between = Window.partitionBy("user", "campaign").orderBy("hour").rangeBetween(1 - hours, -1)
    inside = F.aggregate(F.collect_list(F.struct("hour", "weight")).over(between), F.lit(0.0),
                         lambda total, x: total + x["weight"] * _decay(x["hour"] - F.col("hour")))
    whole = totals.select(*KEYS, "asked", F.struct(_sums(between)[0], inside.alias("weight"), *_sums(between)[2:]).alias("whole"))

    # All weights are taken at the start of the purchase's hour, then at the purchase.
    home = F.when(F.col("mark") == "end", F.col("hour")).otherwise(F.col("hour") + hours)
    shift = F.when(F.col("mark") == "end", 1.0).otherwise(_decay(F.lit(-hours)))
    parts = edge.select("user", "campaign", home.alias("hour"), "purchase_id", F.when(F.col("mark") == "end", F.col("at")).alias("at"),
                        "part.n", (F.col("part.weight") * shift).alias("weight"), "part.first", "part.last")
    sums = (parts.groupBy(*KEYS, "purchase_id").agg(F.max("at").alias("at"), *_merged())
            .join(whole.filter("asked").drop("asked"), KEYS))
    late = _decay(F.col("hour") - F.col("at") / HOUR_US)
    found = sums.select("purchase_id", "campaign", (F.col("n") + F.col("whole.n")).alias("n"),
                        ((F.col("weight") + F.col("whole.weight")) * late).alias("weight"),
                        F.least("first", "whole.first").alias("first"), F.greatest("last", "whole.last").alias("last"))
    found = found.filter("n > 0")
    untouched = purchases.select(F.col("event_id").alias("purchase_id")).join(found.select("purchase_id").distinct(), "purchase_id", "left_anti")
    return found.unionByName(untouched, allowMissingColumns=True)


def _merged() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.min("first").alias("first"), F.max("last").alias("last")]


def attribution(identified: DataFrame, hours: int = 168) -> DataFrame:
    """Purchases credited to each campaign under five models; those without touches are ``direct``.

    ``identified`` are clean events with ``resolved_user_id`` and ``campaign``.
    """
    events = identified.filter("resolved_user_id is not null").withColumnRenamed("resolved_user_id", "user")
    purchases = events.filter("event_name = 'purchase'").select("user", "event_id", "event_ts")
    touches = events.filter("campaign is not null").select("user", "campaign", "event_id", "event_ts")
    # A purchase has one row for each campaign its user touched.
    whole = touched_campaigns(purchases, touches, hours).groupBy("purchase_id").agg(
        F.collect_list(F.struct("campaign", "n", "weight", "first", "last")).alias("campaigns"), *_merged())
    each = whole.select(F.col("n").alias("all"), F.col("weight").alias("total"), F.col("first").alias("opening"),
                        F.col("last").alias("closing"), F.explode("campaigns").alias("c")).select("*", "c.*")
    first, last = ((F.col(a) == F.col(b)).cast("int") for a, b in (("first", "opening"), ("last", "closing")))
    credit = {
        "first": first, "last": last, "linear": F.col("n") / F.col("all"),
        "position": F.when(F.col("all") <= 2, F.col("n") / F.col("all")).otherwise(
            0.4 * (first + last) + 0.2 * (F.col("n") - first - last) / (F.col("all") - 2)),
        "time_decay": F.col("weight") / F.col("total")}
    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.when(F.col("campaign").isNull(), 1.0).otherwise(
        credit[m].cast("double")).alias("credit")) for m in MODELS]))
    return (each.select(F.coalesce("campaign", F.lit("direct")).alias("campaign"), models.alias("m"))
            .groupBy("m.model", "campaign").agg(F.sum("m.credit").alias("credited_purchases")))
