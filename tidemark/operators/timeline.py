"""One ordered timeline per user, from app events to the database statements behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

COLUMNS = ["user_id", "at", "kind", "item_id", "trace_id", "source", "name"]


def numbered(rows: DataFrame, group: str, time: str, order: list[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1, by ``time`` and then ``order``.

    Rows are sorted within one hour of a group.  A table with one row per hour
    tells how many rows came before, so a group with much of the data is spread
    over many tasks.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", time))
    earlier = Window.partitionBy(group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(group, "_hour").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_hour", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_hour").orderBy(time, *order))
    return (rows.withColumn("_place", place).join(hours, [group, "_hour"])
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_hour", "_place", "_before"))


def user_timeline(identified: DataFrame, logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Events, logs, requests and database statements of each user, numbered in order.

    A log without a user, and every span, belongs to the user whom the logs of its
    trace name (the smallest, if several).  Items without a user are left out.
    """
    trace = F.col("context.trace_id")
    named = logs.filter("context.user_id is not null").groupBy(trace.alias("trace_id")).agg(
        F.min("context.user_id").alias("trace_user"))
    users = named.join(spans.select("trace_id"), "trace_id", "left_semi")
    events = identified.select(F.col("resolved_user_id").alias("user_id"), F.col("event_ts").alias("at"), F.lit("event").alias("kind"),
                               F.col("event_id").alias("item_id"), F.lit(None).cast("string").alias("trace_id"),
                               F.col("platform").alias("source"), F.col("event_name").alias("name"))
    said = logs.select(F.col("context.user_id").alias("user_id"), F.col("event_ts").alias("at"), F.lit("log").alias("kind"),
                       F.col("log_id").alias("item_id"), trace.alias("trace_id"), F.col("service").alias("source"),
                       F.col("message").alias("name")).join(users, "trace_id", "left")
    kind = F.when(F.col("db_statement").isNotNull(), "database").otherwise("request")
    done = spans.join(users, "trace_id").select(
        F.col("trace_user").alias("user_id"), F.col("start_time").alias("at"), kind.alias("kind"), F.col("span_id").alias("item_id"),
        "trace_id", F.col("service").alias("source"), F.coalesce("db_statement", "operation").alias("name"))
    items = events.unionByName(said.withColumn("user_id", F.coalesce("user_id", "trace_user")).select(*COLUMNS)).unionByName(done)
    items = stored(items.filter("user_id is not null"), "timeline")
    return numbered(items, "user_id", "at", ["kind", "item_id", "trace_id"]).select("user_id", "position", *COLUMNS[1:])
