"""Metric series on an evaluation clock: alignment, rates, arithmetic, downsampling.

A series is a metric name plus its label set.  Alignment gives each series a
value at the global 15-second ticks: every point covers the ticks from its
own time until the next point of the series (or the lookback), so a point
expands to at most ``lookback / step`` rows and no tick grid is joined to
the raw points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import percentiles

STEP_SECONDS = 15


def label_key(labels: Column) -> Column:
    """Labels as sorted ``k=v`` text: equal label sets give equal keys."""
    entries = F.array_sort(F.map_entries(labels))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])),
                        ",")


def tick_bounds(app_metrics: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """One row: first and last tick (micros) inside the table's time range."""
    us = step * 1_000_000
    return app_metrics.agg(
        (F.ceil(F.unix_micros(F.min("event_ts")) / us) * us).alias("first_tick"),
        (F.floor(F.unix_micros(F.max("event_ts")) / us) * us).alias("last_tick"))


def _ticks_between(lo_us: Column, hi_us: Column, step: int) -> Column:
    """Array of tick micros t with lo <= t <= hi on the step grid (empty if none)."""
    us = step * 1_000_000
    first = F.ceil(lo_us / us) * us
    last = F.floor(hi_us / us) * us
    return F.when(first <= last, F.sequence(first, last, F.lit(us))).otherwise(
        F.array().cast("array<bigint>"))


def select_series(points: DataFrame, name: str, matchers: dict | None = None) -> DataFrame:
    df = points.filter(F.col("name") == name)
    for k, v in (matchers or {}).items():
        df = df.filter(F.try_element_at("labels", F.lit(k)) == v)
    return df


def align_series(points: DataFrame, bounds: DataFrame, name: str = "up",
                 matchers: dict | None = None, lookback_seconds: int = 300,
                 step: int = STEP_SECONDS) -> DataFrame:
    """Latest value of each selected series at each tick within the lookback.

    ``points`` are typed metric points (``series_key``, ``labels``,
    ``event_ts``, ``metric_id``, ``value``); ``bounds`` comes from
    ``tick_bounds`` (one row, broadcast).
    """
    s = select_series(points, name, matchers)
    w = Window.partitionBy("series_key").orderBy("event_ts", "metric_id")
    t = F.unix_micros("event_ts")
    nxt = F.lead(t).over(w)
    end = F.least(F.coalesce(nxt, t + lookback_seconds * 1_000_000),
                  t + lookback_seconds * 1_000_000) - 1
    covered = s.select("series_key", "labels", "value", t.alias("_t"), end.alias("_end"))
    # ``bounds`` is exactly one row, so broadcasting it is size-safe.
    j = covered.join(F.broadcast(bounds))
    lo = F.greatest(F.col("_t"), F.col("first_tick"))
    hi = F.least(F.col("_end"), F.col("last_tick"))
    out = j.select("series_key", "labels", "value",
                   F.explode(_ticks_between(lo, hi, step)).alias("_tick"))
    return out.select("series_key", F.timestamp_micros("_tick").alias("tick"), "labels", "value")


def instant_rates(points: DataFrame, bounds: DataFrame, name: str | None = None,
                  matchers: dict | None = None, window_seconds: int = 300,
                  step: int = STEP_SECONDS) -> DataFrame:
    """Per-second rate from the last two points in ``[tick - window, tick]``.

    After a counter reset (the value drops) the new value is the increase.
    Of points at the same instant the one with the greatest ``metric_id``
    counts.  Without a name every counter series gets its rates.
    """
    s = select_series(points, name, matchers) if name else points.filter("metric_type = 'counter'")
    w = Window.partitionBy("series_key").orderBy("event_ts", "metric_id")
    t = F.unix_micros("event_ts")
    s = s.withColumn("_later", F.lead("event_ts").over(w)).filter("_later is null or _later > event_ts")
    pairs = s.select("series_key", "labels", t.alias("t2"), F.col("value").alias("v2"),
                     F.lag(t).over(w).alias("t1"), F.lag("value").over(w).alias("v1"),
                     F.lead(t).over(w).alias("t_next"))
    pairs = pairs.filter(F.col("t1").isNotNull() & (F.col("t2") > F.col("t1")))
    dt = (F.col("t2") - F.col("t1")) / F.lit(1e6)
    # NaN sorts above every number, so it must not pass for a reset.
    rate = F.when((F.col("v2") < F.col("v1")) & ~F.isnan("v1"), F.col("v2") / dt).otherwise(
        (F.col("v2") - F.col("v1")) / dt)
    # The pair is current from t2 until the next point, and only while t1 stays in the window.
    hi = F.least(F.col("t1") + window_seconds * 1_000_000,
                 F.coalesce(F.col("t_next") - 1, F.col("t1") + window_seconds * 1_000_000))
    j = pairs.join(F.broadcast(bounds))
    lo = F.greatest(F.col("t2"), F.col("first_tick"))
    hi = F.least(hi, F.col("last_tick"))
    out = j.select("series_key", "labels", rate.alias("rate"),
                   F.explode(_ticks_between(lo, hi, step)).alias("_tick"))
    return out.select("series_key", F.timestamp_micros("_tick").alias("tick"), "labels", "rate")


def memory_usage_series(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Percent of memory in use per label set and tick: (total - available) / total * 100."""
    def side(metric: str, alias: str) -> DataFrame:
        a = align_series(points, bounds, metric)
        return a.select(label_key(F.col("labels")).alias("lk"), "tick", "labels",
                        F.col("value").alias(alias))
    total = side("node_memory_MemTotal_bytes", "total")
    avail = side("node_memory_MemAvailable_bytes", "avail").drop("labels")
    j = total.join(avail, ["lk", "tick"]).filter(F.col("total") != 0)
    return j.select(F.try_element_at("labels", F.lit("job")).alias("job"),
                    F.try_element_at("labels", F.lit("instance")).alias("instance"), "tick",
                    ((F.col("total") - F.col("avail")) / F.col("total") * 100).alias("used_pct"))


def cpu_busy_series(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Percent CPU busy per instance and tick from idle-seconds counter rates."""
    r = instant_rates(points, bounds, "node_cpu_seconds_total", {"mode": "idle"})
    inst = F.try_element_at("labels", F.lit("instance"))
    return (r.groupBy(inst.alias("instance"), "tick")
            .agg((100 - 100 * F.avg("rate")).alias("busy_pct")))


def _labelled(series: DataFrame) -> DataFrame:
    """Tick, labels and value with a key made of the labels alone: ``{k1=v1,k2=v2}``."""
    key = F.concat(F.lit("{"), label_key(F.col("labels")), F.lit("}"))
    return series.select(key.alias("series_key"), "tick", "labels", "value")


def series_arithmetic(left: DataFrame, right: DataFrame, op: str = "-") -> DataFrame:
    """Combine two aligned series with equal label sets at the same tick; a division by 0 has no row."""
    l, r = F.col("l.value"), F.col("r.value")
    value = {"+": l + r, "-": l - r, "*": l * r, "/": F.try_divide(l, r)}[op]
    keys = ["series_key", "tick"]
    return (_labelled(left).alias("l").join(_labelled(right).alias("r"), keys)
            .select(*keys, "l.labels", value.alias("value")).filter("value is not null"))


def series_aggregate(series: DataFrame, by: list[str], fn: str = "avg") -> DataFrame:
    """``avg``, ``sum``, ``min``, ``max`` or ``count`` of the series per tick and ``by`` labels; a missing label is empty."""
    names = sorted(by)
    values = [F.coalesce(F.try_element_at("labels", F.lit(k)), F.lit("")).alias(f"_{i}") for i, k in enumerate(names)]
    agg = series.groupBy("tick", *values).agg(getattr(F, fn)("value").cast("double").alias("value"))
    pairs = [x for i, k in enumerate(names) for x in (F.lit(k), F.col(f"_{i}"))]
    labels = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return _labelled(agg.withColumn("labels", labels))


def downsample_metrics(points: DataFrame, step_seconds: int = 300,
                       approx: bool = False) -> DataFrame:
    """Per series and step: counter increase, gauge summary, histogram percentiles."""
    w = Window.partitionBy("series_key").orderBy("event_ts", "metric_id")
    prev = F.lag("value").over(w)
    inc = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") < prev, F.col("value")) \
           .otherwise(F.col("value") - prev)
    us = step_seconds * 1_000_000
    step_start = F.timestamp_micros(F.floor(F.unix_micros("event_ts") / us) * us)
    p = points.select("series_key", "metric_type", "event_ts", "metric_id", "value",
                      F.when(F.col("metric_type") == "counter", inc).alias("_inc"),
                      step_start.alias("step_start"))
    ok = F.when(~F.isnan("value"), F.col("value"))
    kind = F.first("metric_type")
    pcts = percentiles(F.when(F.col("metric_type") == "histogram", F.col("value")),
                       [0.5, 0.95, 0.99], approx)
    agg = p.groupBy("series_key", "step_start").agg(
        kind.alias("metric_type"), F.count(F.lit(1)).alias("points"),
        F.sum("_inc").alias("increase"), F.min(ok).alias("_min"), F.avg(ok).alias("_mean"),
        F.max(ok).alias("_max"),
        F.max(F.when(~F.isnan("value"), F.struct("event_ts", "metric_id", "value"))).alias("_last"),
        pcts.alias("_p"))
    gauge = F.col("metric_type") == "gauge"
    hist = F.col("metric_type") == "histogram"
    return agg.select(
        "series_key", "step_start", "metric_type", "points",
        F.when(F.col("metric_type") == "counter", F.col("increase")).alias("increase"),
        F.when(gauge, F.col("_min")).alias("min"), F.when(gauge, F.col("_mean")).alias("mean"),
        F.when(gauge, F.col("_max")).alias("max"),
        F.when(gauge, F.col("_last.value")).alias("last"),
        F.when(hist, F.col("_p")[0]).alias("p50"), F.when(hist, F.col("_p")[1]).alias("p95"),
        F.when(hist, F.col("_p")[2]).alias("p99"))
