"""Infrastructure utilization and cost reports over typed resource samples.

Money stays decimal and is never added across currencies.  Hourly charges
come from holding each sampled rate until the next sample (or a maximum
hold) and splitting the held time at hour boundaries with
``explode(sequence(...))``; a sample expands to at most a few hour rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import percentiles, ratio

HOUR_US = 3_600_000_000
MEASURES = ["cpu_usage", "memory_usage", "disk_io", "network_io"]


def charged_segments(infra: DataFrame, max_hold_seconds: int = 3600) -> DataFrame:
    """Per priced sample and UTC hour: micros charged at the sample's rate."""
    w = Window.partitionBy("resource_id").orderBy("event_ts", "metric_id")
    t = F.unix_micros("event_ts")
    hold = max_hold_seconds * 1_000_000
    end = F.least(F.coalesce(F.lead(t).over(w), t + hold), t + hold)
    s = infra.select("resource_id", "cost_per_hour", "currency", t.alias("s"), end.alias("e"))
    s = s.filter(F.col("cost_per_hour").isNotNull() & (F.col("e") > F.col("s")))
    hours = F.sequence(F.floor(F.col("s") / HOUR_US), F.floor((F.col("e") - 1) / HOUR_US))
    parts = s.select("resource_id", "cost_per_hour", "currency", "s", "e",
                     F.explode(hours).alias("_h"))
    lo = F.greatest(F.col("s"), F.col("_h") * HOUR_US)
    hi = F.least(F.col("e"), (F.col("_h") + 1) * HOUR_US)
    return parts.select("resource_id", "currency", "cost_per_hour",
                        F.timestamp_micros(F.col("_h") * HOUR_US).alias("hour"),
                        (hi - lo).alias("micros"))


def cost_analysis_table(infra: DataFrame, max_hold_seconds: int = 3600) -> DataFrame:
    """Cost per resource, hour and currency."""
    seg = charged_segments(infra, max_hold_seconds)
    exact = F.col("cost_per_hour").cast("decimal(18,6)") * F.col("micros").cast("decimal(20,0)")
    agg = seg.groupBy("resource_id", "hour", "currency").agg(
        F.sum("micros").alias("_us"), F.sum(exact).alias("_rate_us"))
    cost = F.round(F.col("_rate_us") / F.lit(HOUR_US).cast("decimal(20,0)"), 6)
    return agg.select("resource_id", "hour", "currency",
                      (F.col("_us") / F.lit(1e6)).alias("charged_seconds"),
                      cost.cast("decimal(18,6)").alias("cost"))


def resource_dims(infra: DataFrame) -> DataFrame:
    return infra.groupBy("resource_id").agg(
        F.first("provider", ignorenulls=True).alias("provider"),
        F.first("region", ignorenulls=True).alias("region"),
        F.first("resource_type", ignorenulls=True).alias("resource_type"))


def resource_costs(infra: DataFrame, costs: DataFrame) -> DataFrame:
    """Spend by provider, region and resource type with subtotals inside each currency."""
    c = costs.join(resource_dims(infra), "resource_id", "left")
    agg = c.rollup("currency", "provider", "region", "resource_type").agg(
        F.sum("cost").cast("decimal(18,6)").alias("cost"), F.grouping_id().alias("_gid"))
    # grouping_id bits: currency(8) provider(4) region(2) resource_type(1).
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).when(F.col("_gid") == 7, 0))
    return agg.filter(F.col("_gid") < 8).select(
        "currency", level.cast("int").alias("level"), "provider", "region", "resource_type",
        "cost")


def resource_utilization(infra: DataFrame, approx: bool = False) -> DataFrame:
    """Mean, p95 and peak of each measurement per resource and day."""
    long = infra.select("resource_id", F.to_date("event_ts").alias("day"),
                        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                     F.col(m).cast("double").alias("v"))
                                            for m in MEASURES])).alias("x"))
    long = long.select("resource_id", "day", "x.measure", "x.v").filter(F.col("v").isNotNull())
    return long.groupBy("resource_id", "day", "measure").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("v").alias("mean"),
        percentiles("v", [0.95], approx)[0].alias("p95"), F.max("v").alias("peak"))


def capacity_forecast(utilization: DataFrame, limit: float = 90.0,
                      horizon_days: int = 30) -> DataFrame:
    """Linear trend of daily peak CPU per resource; projection and days to the limit."""
    peaks = utilization.filter(F.col("measure") == "cpu_usage").select(
        "resource_id", F.unix_date("day").cast("double").alias("x"), F.col("peak").alias("y"))
    agg = peaks.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_b"), F.max("x").alias("_last"))
    rising = (F.col("_slope") > 0) & (F.col("days") >= 2)
    at_last = F.col("_b") + F.col("_slope") * F.col("_last")
    projected = F.col("_b") + F.col("_slope") * (F.col("_last") + horizon_days)
    to_limit = F.when(at_last >= limit, 0.0).otherwise((F.lit(limit) - at_last) / F.col("_slope"))
    return agg.select("resource_id", "days", F.col("_slope").alias("slope"),
                      F.when(rising, projected).alias("projected"),
                      F.when(rising, to_limit).alias("days_to_limit"))


def usage_patterns(infra: DataFrame) -> DataFrame:
    """Mean CPU by weekday and hour relative to each resource type's overall mean."""
    s = infra.filter(F.col("cpu_usage").isNotNull())
    agg = s.groupBy("resource_type", (F.weekday("event_ts") + 1).cast("int").alias("weekday"),
                    F.hour("event_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("cpu_usage").alias("mean_cpu"),
        F.sum("cpu_usage").alias("_sum"))
    w = Window.partitionBy("resource_type")
    overall = F.sum("_sum").over(w) / F.sum("samples").over(w)
    return agg.select("resource_type", "weekday", "hour", "samples", "mean_cpu",
                      ratio(F.col("mean_cpu"), overall).alias("relative"))


def optimization_opportunities(infra: DataFrame, costs: DataFrame,
                               approx: bool = False) -> DataFrame:
    """Idle (p95 CPU < 5) and oversized (p95 CPU and memory < 40) resources and their spend."""
    p = infra.groupBy("resource_id").agg(
        percentiles("cpu_usage", [0.95], approx)[0].alias("cpu_p95"),
        percentiles("memory_usage", [0.95], approx)[0].alias("memory_p95"))
    finding = (F.when(F.col("cpu_p95") < 5, "idle")
               .when((F.col("cpu_p95") < 40) & (F.col("memory_p95") < 40), "oversized"))
    flagged = p.withColumn("finding", finding).filter(F.col("finding").isNotNull())
    spend = costs.groupBy("resource_id", "currency").agg(
        F.sum("cost").cast("decimal(18,6)").alias("spend"))
    j = flagged.join(spend, "resource_id", "left")
    return j.select("resource_id", "finding", "cpu_p95", "memory_p95", "currency", "spend")


def attribute_costs(costs: DataFrame, usage: DataFrame, capacity: float = 100.0) -> DataFrame:
    """Split each resource-hour's cost among consumers by their share of capacity.

    ``usage`` has ``resource_id``, ``hour``, ``consumer`` and ``units``.  A
    consumer's share is ``units / max(capacity, total units)``; what nobody
    used goes to ``unallocated``.  Amounts are rounded to 6 decimals and the
    rounding remainder goes to the largest share, so allocations sum exactly
    to the cost.
    """
    key = ["resource_id", "hour"]
    u = usage.join(costs.select(*key, "currency", "cost"), key)
    total = F.sum("units").over(Window.partitionBy(*key, "currency"))
    share = F.col("units") / F.greatest(total, F.lit(capacity))
    parts = u.select(*key, "currency", "cost", "consumer", share.alias("share"))
    used = parts.groupBy(*key, "currency", "cost").agg(F.sum("share").alias("_used"))
    unalloc = used.select(*key, "currency", "cost", F.lit("unallocated").alias("consumer"),
                          (1 - F.col("_used")).alias("share"))
    unused_cost = costs.join(usage.select(*key).distinct(), key, "left_anti").select(
        *key, "currency", "cost", F.lit("unallocated").alias("consumer"), F.lit(1.0).alias("share"))
    allp = parts.unionByName(unalloc).unionByName(unused_cost)
    amount = F.round(F.col("cost") * F.col("share").cast("decimal(18,12)"), 6).cast("decimal(18,6)")
    allp = allp.withColumn("amount", amount)
    w = Window.partitionBy(*key, "currency")
    remainder = F.col("cost") - F.sum("amount").over(w)
    top = F.row_number().over(w.orderBy(F.col("share").desc(), F.col("consumer")))
    return allp.select(*key, "currency", "consumer", "share",
                       (F.col("amount") + F.when(top == 1, remainder).otherwise(0))
                       .cast("decimal(18,6)").alias("amount"))


def service_cost_attribution(infra: DataFrame, costs: DataFrame, logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each region's daily cost, shared among the services that logged there by their number of records.

    Shares are rounded to 6 decimals; the service with most records takes the
    difference, so they add up to the cost.  A region without records keeps its
    cost as ``unallocated``.
    """
    place = ["day", "region"]
    regions = infra.groupBy("resource_id").agg(F.max(F.struct("event_ts", "metric_id", "region"))["region"].alias("region"))
    # Whole millionths keep the shares exact.
    spent = costs.join(regions, "resource_id").groupBy(F.to_date("hour").alias("day"), "region", "currency").agg(
        (F.sum("cost") * 1_000_000).cast("decimal(38,0)").alias("millionths"))
    said = logs.groupBy(F.to_date("event_ts").alias("day"), F.try_element_at("metadata", F.lit("region")).alias("region"),
                        "service").agg(F.count(F.lit(1)).alias("records"))
    group = Window.partitionBy(*place, "currency")
    shared = spent.join(said, place, "left").withColumn("all", F.sum("records").over(group))
    part = F.coalesce(F.expr("(2 * millionths * records + all) div (2 * all)"), F.col("millionths")).cast("decimal(38,0)")
    shared = shared.withColumn("part", part)
    first = F.row_number().over(group.orderBy(F.desc("records"), "service")) == 1
    rest = F.when(first, F.col("millionths") - F.sum("part").over(group)).otherwise(0)
    amount = ((F.col("part") + rest).cast("decimal(24,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(18,6)")
    shared = shared.withColumn("cost", amount)
    return shared.join(catalog.select("service", "owner_team"), "service", "left").select(
        *place, "currency", F.coalesce("service", F.lit("unallocated")).alias("service"), "owner_team",
        F.coalesce("records", F.lit(0)).alias("records"), "cost")


def budget_tracking(costs: DataFrame, budgets: DataFrame, as_of: str) -> DataFrame:
    """Month-to-date spend, straight-line month-end forecast and first day over budget.

    ``budgets`` has ``currency`` and monthly ``budget``.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of))
    daily = (costs.filter(F.col("hour") < as_of_ts)
             .groupBy("currency", F.trunc("hour", "month").alias("month"),
                      F.to_date("hour").alias("day"))
             .agg(F.sum("cost").alias("spend")))
    w = Window.partitionBy("currency", "month").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    cum = daily.withColumn("mtd", F.sum("spend").over(w)).join(budgets, "currency", "left")
    over = F.when(F.col("mtd") > F.col("budget"), F.col("day"))
    agg = cum.groupBy("currency", "month").agg(
        F.max("mtd").cast("decimal(18,6)").alias("month_to_date"),
        F.first("budget").alias("budget"),
        F.min(over).alias("first_day_over_budget"))
    # A closed month is complete; the current one has run up to ``as_of``.
    seconds = F.unix_timestamp(F.add_months("month", 1)) - F.unix_timestamp("month")
    elapsed = F.least(F.unix_timestamp(as_of_ts) - F.unix_timestamp("month"), seconds)
    forecast = (F.col("month_to_date") * seconds / elapsed).cast("decimal(18,6)")
    return agg.select("currency", "month", "month_to_date", forecast.alias("forecast"),
                      "budget", "first_day_over_budget")
