"""Event aggregates, trend and comparison reports, and paging over clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import percentiles, ratio


def aggregate_events(clean: DataFrame, grain: str = "hour") -> DataFrame:
    """Events, distinct users and distinct sessions per time bucket, platform and type."""
    return (clean.groupBy(F.date_trunc(grain, "event_ts").alias(grain), "platform", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("session_id").alias("sessions")))


def generate_report(clean: DataFrame) -> DataFrame:
    """Daily events and users with platform and day subtotals and a grand total.

    ``level`` tells the rollup level (3 detail ... 0 grand total), so a null
    platform in the data stays apart from a rolled-up one.
    """
    day = F.to_date("event_ts").alias("day")
    agg = (clean.rollup(day, "platform", "event_type")
           .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "day", "platform", "event_type",
                      "events", "users")


def daily_counts(clean: DataFrame, key: str) -> DataFrame:
    return (clean.groupBy(F.to_date("event_ts").alias("day"), key)
            .agg(F.count(F.lit(1)).alias("events")))


def historical_compare(clean: DataFrame, offset_days: int = 7) -> DataFrame:
    """Each day's count per event type against the same day ``offset_days`` earlier."""
    cur = daily_counts(clean, "event_type").alias("c")
    prior = daily_counts(clean, "event_type").select(
        F.date_add("day", offset_days).alias("day"), "event_type",
        F.col("events").alias("prior_events")).alias("p")
    j = cur.join(prior, ["day", "event_type"], "left")
    return j.select("day", "event_type", "events", "prior_events",
                    (F.col("events") - F.col("prior_events")).alias("diff"),
                    ratio(F.col("events"), F.col("prior_events")).alias("ratio"))


def _dense_series(counts: DataFrame, key: str, unit: str) -> DataFrame:
    """Zero-fill ``counts`` (key, t, events) over the global range of ``t``.

    The range is one row, joined to the distinct keys on a constant so that
    each key expands its own sequence; nothing is collected to the driver.
    """
    step = "INTERVAL 1 DAY" if unit == "day" else "INTERVAL 1 HOUR"
    bounds = counts.groupBy(F.lit(1).alias("_one")).agg(F.min("t").alias("lo"),
                                                        F.max("t").alias("hi"))
    keys = counts.select(key).distinct().withColumn("_one", F.lit(1))
    grid = keys.join(F.broadcast(bounds), "_one").select(
        key, F.explode(F.sequence("lo", "hi", F.expr(step))).alias("t"))
    return (grid.join(counts, [key, "t"], "left")
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint")))


def compute_trends(clean: DataFrame, days: int = 7) -> DataFrame:
    """Zero-filled daily series per event name with a moving mean and slope."""
    counts = (clean.groupBy("event_name", F.to_date("event_ts").alias("t"))
              .agg(F.count(F.lit(1)).alias("events")))
    dense = _dense_series(counts, "event_name", "day").withColumnRenamed("t", "day")
    w = Window.partitionBy("event_name").orderBy("day").rowsBetween(-(days - 1), 0)
    # Least squares from exact integer window sums and one final division,
    # so a flat window gives exactly 0 rather than rounding noise.
    x = F.unix_date("day").cast("bigint")
    y = F.col("events")
    n = F.count(F.lit(1)).over(w)
    sx, sy = F.sum(x).over(w), F.sum(y).over(w)
    sxy, sxx = F.sum(x * y).over(w), F.sum(x * x).over(w)
    slope = (n * sxy - sx * sy).cast("double") / (n * sxx - sx * sx).cast("double")
    return dense.select("event_name", "day", "events",
                        F.avg(y.cast("double")).over(w).alias("moving_mean"),
                        F.when(n >= 2, slope).alias("slope"))


def detect_anomalies(clean: DataFrame, n: int = 24, min_n: int = 12, z: float = 3.0) -> DataFrame:
    """Flag hourly counts more than ``z`` sample deviations from the previous ``n`` hours."""
    counts = (clean.groupBy("event_type", F.date_trunc("hour", "event_ts").alias("t"))
              .agg(F.count(F.lit(1)).alias("events")))
    dense = _dense_series(counts, "event_type", "hour").withColumnRenamed("t", "hour")
    w = Window.partitionBy("event_type").orderBy("hour").rowsBetween(-n, -1)
    y = F.col("events").cast("double")
    out = dense.select("event_type", "hour", "events",
                       F.count(F.lit(1)).over(w).alias("_n"),
                       F.avg(y).over(w).alias("baseline_mean"),
                       F.stddev_samp(y).over(w).alias("baseline_stddev"))
    dev = F.abs(y - F.col("baseline_mean"))
    anomaly = (F.when(F.col("_n") < min_n, F.lit(None).cast("boolean"))
               .when(F.col("baseline_stddev") == 0, dev > 0)
               .otherwise(dev > z * F.col("baseline_stddev")))
    return out.withColumn("anomaly", anomaly).drop("_n")


def cross_platform_users(clean: DataFrame) -> DataFrame:
    """Shared users and Jaccard overlap for each pair of platforms.

    Pairs are formed per user over that user's distinct platforms, so the
    output per user is bounded by the number of platforms, not by events.
    """
    pu = clean.filter(F.col("user_id").isNotNull()).select("platform", "user_id").distinct()
    sizes = pu.groupBy("platform").agg(F.count(F.lit(1)).alias("users"))
    a, b = pu.alias("a"), pu.alias("b")
    pairs = (a.join(b, (F.col("a.user_id") == F.col("b.user_id"))
                    & (F.col("a.platform") < F.col("b.platform")))
             .groupBy(F.col("a.platform").alias("platform_a"), F.col("b.platform").alias("platform_b"))
             .agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("platform").alias("platform_a"), F.col("users").alias("users_a"))
    sb = sizes.select(F.col("platform").alias("platform_b"), F.col("users").alias("users_b"))
    j = pairs.join(sa, "platform_a").join(sb, "platform_b")
    return j.select("platform_a", "platform_b", "users_a", "users_b", "shared",
                    (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared")))
                    .alias("jaccard"))


def filter_events(clean: DataFrame, start: str = "2026-03-01", end: str = "2026-03-08",
                  where: dict | None = None) -> DataFrame:
    """Clean events in ``[start, end)`` meeting every condition (column or JSON path).

    A month predicate derived from the range is added so that a stored,
    month-partitioned table prunes partitions.
    """
    if where is None:
        where = {"event_type": "interaction", "properties.screen_name": "cart"}
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    cond = (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)
    cond = cond & F.col("event_month").between(F.date_format(lo, "yyyyMM"),
                                               F.date_format(hi, "yyyyMM"))
    for path, value in where.items():
        head, _, rest = path.partition(".")
        if rest and head in ("properties", "context"):
            col = F.get_json_object(F.col(head), "$." + rest)
        else:
            col = F.col(path)
        cond = cond & col.isNotNull() & (col == F.lit(value))
    return clean.filter(cond).select("event_id", "event_ts", "platform", "event_name",
                                     "session_id", "user_id")


def select_fields(clean: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Chosen columns of clean events, and values at dotted paths below ``properties`` and ``context``.

    A path's column is named with underscores for dots.  It holds text as it
    is and any other JSON value as JSON text; absent values, JSON nulls and
    paths through a value that is no object give null.  Names are compared
    exactly, and an unknown one raises a ``ValueError``.
    """
    if fields is None:
        fields = ["event_id", "event_ts", "platform", "event_name", "properties.screen_name",
                  "properties.value", "context.network_info.type"]
    cols = []
    for field in fields:
        head, *names = field.split(".")
        if field in clean.columns:
            cols.append(F.col(field))
        elif head in ("properties", "context") and names and all(names):
            path = "$" + "".join(f"['{name}']" for name in names)
            cols.append(F.get_json_object(head, path).alias(field.replace(".", "_")))
        else:
            raise ValueError(f"unknown field: {field}")
    return clean.select(*cols)


def paginate_events(clean: DataFrame, size: int = 100, after: tuple | None = None) -> DataFrame:
    """One page of events in ``(event_ts, event_type, event_id)`` order after a cursor.

    The order plus ``limit`` plans as a top-k per partition, so only
    ``size`` rows per partition move; a cursor replaces deep offsets.
    """
    df = clean
    if after is not None:
        ts, et, eid = after
        ts = F.lit(ts).cast("timestamp")
        df = df.filter((F.col("event_ts") > ts)
                       | ((F.col("event_ts") == ts) & (F.col("event_type") > et))
                       | ((F.col("event_ts") == ts) & (F.col("event_type") == et)
                          & (F.col("event_id") > eid)))
    order = ["event_ts", "event_type", "event_id"]
    page = df.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return page.select(F.row_number().over(w).cast("int").alias("position"), "event_id",
                       "event_ts", "event_type", "platform", "event_name")


def performance_table(perf: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean and p50/p95/p99 per day, platform, category, measurement and unit."""
    p = percentiles("value", [0.5, 0.95, 0.99], approx)
    agg = (perf.filter(F.col("value").isNotNull())
           .groupBy(F.to_date("event_ts").alias("day"), "platform", "category", "name", "unit")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), p.alias("_p")))
    return agg.select("day", "platform", "category", "name", "unit", "n", "mean",
                      F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                      F.col("_p")[2].alias("p99"))
