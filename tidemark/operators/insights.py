"""Marketing, product and security insights over identified client events.

Inputs are clean events with ``resolved_user_id``/``actor`` (see
``sequences.with_identity``) or typed interactions.  Per-user results are
aggregations keyed by user; interval joins always carry the user as an
equality key so none of them becomes a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import ratio

ORDER = ["event_ts", "event_id"]


def _users(identified: DataFrame) -> DataFrame:
    return identified.filter(F.col("resolved_user_id").isNotNull())


def acquisition_channels(identified: DataFrame) -> DataFrame:
    """New users per day by the marketing channel of their first event."""
    ch = F.lower(F.trim("channel"))
    ev = _users(identified).withColumn("_ch", F.when(ch != "", ch).otherwise(F.lit("direct")))
    first = ev.groupBy("resolved_user_id").agg(F.min(F.struct(*ORDER, "_ch")).alias("f"))
    return (first.groupBy(F.to_date("f.event_ts").alias("day"), F.col("f._ch").alias("channel"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def latest_spend(spend: DataFrame) -> DataFrame:
    """One spend row per campaign and day: the greatest ``spend_id`` wins."""
    best = spend.groupBy("campaign", "day").agg(
        F.max(F.struct("spend_id", "spend", "currency")).alias("s"))
    return best.select("campaign", "day", F.col("s.spend").alias("spend"),
                       F.upper(F.trim(F.col("s.currency"))).alias("currency"))


def campaign_performance(interactions: DataFrame, spend: DataFrame) -> DataFrame:
    """Views, clicks, purchases, USD revenue, click rate and cost per purchase by campaign."""
    name = F.col("event_name")
    ev = interactions.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count_if(name == "view").alias("views"), F.count_if(name == "click").alias("clicks"),
        F.count_if(name == "purchase").alias("purchases"),
        F.sum(F.when((name == "purchase") & (F.col("currency") == "USD"), F.col("revenue")))
        .alias("revenue_usd"))
    sp = latest_spend(spend).groupBy("campaign").agg(
        F.sum(F.when(F.col("currency") == "USD", F.col("spend"))).alias("spend_usd"))
    j = ev.join(sp, "campaign", "full_outer")
    zero = F.lit(0).cast("bigint")
    dec0 = F.lit(0).cast("decimal(18,6)")
    out = j.select("campaign", F.coalesce("views", zero).alias("views"),
                   F.coalesce("clicks", zero).alias("clicks"),
                   F.coalesce("purchases", zero).alias("purchases"),
                   F.coalesce("revenue_usd", dec0).cast("decimal(18,6)").alias("revenue_usd"),
                   F.coalesce("spend_usd", dec0).cast("decimal(18,6)").alias("spend_usd"))
    return out.withColumn("click_rate", ratio(F.col("clicks"), F.col("views"))).withColumn(
        "cost_per_purchase", ratio(F.col("spend_usd").cast("double"), F.col("purchases")))


def engagement_metrics(identified: DataFrame, events: DataFrame) -> DataFrame:
    """Daily, trailing 7-day and trailing 30-day active users and stickiness.

    Each distinct user-day is expanded into the 30 report days it counts
    toward, then users are counted per report day.  Every day from the first to
    the last one of ``events`` has a row, also without users.
    """
    ud = _users(identified).select("resolved_user_id", F.to_date("event_ts").alias("d")).distinct()
    exp = ud.select("resolved_user_id", "d", F.explode(F.sequence("d", F.date_add("d", 29))).alias("day"))
    lag = F.datediff("day", "d")
    active = exp.groupBy("day").agg(
        F.count_distinct(F.when(lag == 0, F.col("resolved_user_id"))).alias("dau"),
        F.count_distinct(F.when(lag <= 6, F.col("resolved_user_id"))).alias("wau"),
        F.count_distinct("resolved_user_id").alias("mau"))
    ends = events.agg(F.to_date(F.min("event_ts")).alias("lo"), F.to_date(F.max("event_ts")).alias("hi"))
    days = ends.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (days.join(active, "day", "left").na.fill(0, ["dau", "wau", "mau"])
            .withColumn("stickiness", ratio(F.col("dau"), F.col("mau"))))


def feature_usage(identified: DataFrame) -> DataFrame:
    """Uses, actors, share of active actors and rank per screen and element."""
    inter = identified.filter(F.col("event_type") == "interaction")
    total = inter.select(F.count_distinct("actor").alias("_all"))
    agg = (inter.filter(F.col("element_id").isNotNull()).groupBy("screen_name", "element_id")
           .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("actor").alias("actors")))
    # ``total`` is a single row, so broadcasting it is size-safe.
    j = agg.join(F.broadcast(total), how="inner")
    rank = F.dense_rank().over(Window.orderBy(F.col("uses").desc()))
    return j.select("screen_name", "element_id", "uses", "actors",
                    ratio(F.col("actors"), F.col("_all")).alias("actor_share"),
                    rank.cast("int").alias("rank"))


def ab_test_results(clean: DataFrame, assignments: DataFrame, control: str = "control") -> DataFrame:
    """Conversion per experiment variant with lift, pooled z and a 95% interval."""
    latest = assignments.groupBy("experiment", "user_id").agg(
        F.max(F.struct("assigned_at", "assignment_id", "variant")).alias("a"))
    assigned = latest.select("experiment", "user_id", F.col("a.assigned_at").alias("assigned_at"),
                             F.lower(F.trim(F.col("a.variant"))).alias("variant"))
    last_purchase = (clean.filter((F.col("event_name") == "purchase")
                                  & (F.col("event_type") == "interaction")
                                  & F.col("user_id").isNotNull())
                     .groupBy("user_id").agg(F.max("event_ts").alias("_last")))
    j = assigned.join(last_purchase, "user_id", "left")
    conv = F.coalesce(F.col("_last") >= F.col("assigned_at"), F.lit(False))
    per = j.groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(conv).alias("converters"))
    per = per.withColumn("rate", F.col("converters") / F.col("users"))
    ctl = per.filter(F.col("variant") == control).select(
        "experiment", F.col("users").alias("n0"), F.col("converters").alias("c0"),
        F.col("rate").alias("r0"))
    k = per.join(ctl, "experiment", "left")
    is_ctl = F.col("variant") == control
    pooled = (F.col("converters") + F.col("c0")) / (F.col("users") + F.col("n0"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("users") + 1 / F.col("n0")))
    diff = F.col("rate") - F.col("r0")
    se_ci = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("users")
                   + F.col("r0") * (1 - F.col("r0")) / F.col("n0"))
    return k.select(
        "experiment", "variant", "users", "converters", "rate",
        F.when(~is_ctl & (F.col("r0") != 0), F.col("rate") / F.col("r0") - 1).alias("lift"),
        F.when(~is_ctl & (se != 0), diff / se).alias("z"),
        F.when(~is_ctl & F.col("n0").isNotNull(), diff - 1.96 * se_ci).alias("ci_low"),
        F.when(~is_ctl & F.col("n0").isNotNull(), diff + 1.96 * se_ci).alias("ci_high"))


def retention_cohorts(identified: DataFrame) -> DataFrame:
    """Share of each Monday-week first-seen cohort active in each later week."""
    uw = _users(identified).select(
        "resolved_user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")).distinct()
    cohort = uw.groupBy("resolved_user_id").agg(F.min("week").alias("cohort_week"))
    j = uw.join(cohort, "resolved_user_id")
    period = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = j.groupBy("cohort_week", period.alias("period")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = active.join(sizes, "cohort_week")
    return k.select("cohort_week", "period", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention"))


def user_feedback(interactions: DataFrame) -> DataFrame:
    """Responses, mean 0-10 rating and promoters minus detractors per screen."""
    r = interactions.filter(F.col("rating").isNotNull())
    return r.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("mean_rating"),
        ((F.count_if(F.col("rating") >= 9) - F.count_if(F.col("rating") <= 6))
         / F.count(F.lit(1))).alias("nps"))


def roi_analysis(interactions: DataFrame, spend: DataFrame) -> DataFrame:
    """Return on spend per campaign and currency, and the day it paid back."""
    rev = (interactions.filter((F.col("event_name") == "purchase") & F.col("campaign").isNotNull()
                               & F.col("revenue").isNotNull())
           .groupBy("campaign", "currency", F.to_date("event_ts").alias("day"))
           .agg(F.sum("revenue").alias("rev")))
    cost = latest_spend(spend).groupBy("campaign", "currency", "day").agg(
        F.sum("spend").alias("cost"))
    daily = rev.join(cost, ["campaign", "currency", "day"], "full_outer")
    key = ["campaign", "currency"]
    w = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dec0 = F.lit(0).cast("decimal(18,6)")
    cum = daily.select(*key, "day", F.coalesce("rev", dec0).alias("rev"),
                       F.coalesce("cost", dec0).alias("cost"))
    cum = cum.withColumn("cr", F.sum("rev").over(w)).withColumn("cc", F.sum("cost").over(w))
    paid = F.when((F.col("cc") > 0) & (F.col("cr") >= F.col("cc")), F.col("day"))
    out = cum.groupBy(*key).agg(F.sum("rev").cast("decimal(18,6)").alias("revenue"),
                                F.sum("cost").cast("decimal(18,6)").alias("cost"),
                                F.min(paid).alias("payback_day"))
    roi = F.when(F.col("cost") != 0, (F.col("revenue") - F.col("cost")).cast("double")
                 / F.col("cost").cast("double"))
    return out.select(*key, "revenue", "cost", roi.alias("roi"), "payback_day")


def access_patterns(located: DataFrame) -> DataFrame:
    """Per user and day: distinct addresses, first-seen countries, off-hours share.

    ``located`` is identified interactions with ``country`` and ``local_hour``.
    """
    ev = _users(located).withColumn("day", F.to_date("event_ts"))
    firsts = (ev.filter(F.col("country").isNotNull()).groupBy("resolved_user_id", "country")
              .agg(F.min("day").alias("day")))
    new = firsts.groupBy("resolved_user_id", "day").agg(
        F.array_sort(F.collect_list("country")).alias("new_countries"))
    off = (F.col("local_hour") < 8) | (F.col("local_hour") >= 20)
    ip = F.trim(F.col("client_ip"))
    daily = ev.groupBy("resolved_user_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(ip).alias("distinct_ips"),
        (F.count_if(off) / F.count(F.lit(1))).alias("off_hours_share"))
    j = daily.join(new, ["resolved_user_id", "day"], "left")
    return j.select(F.col("resolved_user_id").alias("user_id"), "day", "events", "distinct_ips",
                    F.coalesce("new_countries", F.array().cast("array<string>"))
                    .alias("new_countries"), "off_hours_share")


def threat_indicators(located: DataFrame, n: int = 5, within_seconds: int = 600,
                      blocklist: list[str] | None = None) -> DataFrame:
    """Failed-login bursts, quick country changes and blocklisted addresses per event."""
    micros = F.unix_micros("event_ts")
    span = within_seconds * 1_000_000
    fails = located.filter(F.col("event_name") == "login_failed").withColumn("_t", micros)
    wf = Window.partitionBy("actor").orderBy("_t").rangeBetween(-span, 0)
    bursts = (fails.withColumn("_n", F.count(F.lit(1)).over(wf)).filter(F.col("_n") >= n)
              .select("event_id", F.lit("failure_burst").alias("indicator"), "actor", "event_ts"))
    w = Window.partitionBy("actor").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("country").isNotNull(), F.struct("event_ts", "country")),
                  ignorenulls=True).over(w)
    moved = located.withColumn("_p", prev).filter(
        F.col("country").isNotNull() & F.col("_p").isNotNull()
        & (F.col("_p.country") != F.col("country"))
        & (micros - F.unix_micros(F.col("_p.event_ts")) <= span))
    changes = moved.select("event_id", F.lit("country_change").alias("indicator"), "actor",
                           "event_ts")
    out = bursts.unionByName(changes)
    if blocklist:
        listed = located.filter(F.trim("client_ip").isin(list(blocklist))).select(
            "event_id", F.lit("blocklisted").alias("indicator"), "actor", "event_ts")
        out = out.unionByName(listed)
    return out
