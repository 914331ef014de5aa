"""Exact percentiles of groups of any size, by rank.

A percentile lies between two ranks.  Where a group has more than ``LIMIT``
values, they are counted in equal bins; the bin that holds a rank is cut into bins
again, until few enough values are left to sort.  Counts combine before the
shuffle, so no task ever holds a large group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

LIMIT = 100_000  # values sorted in one task
BINS = 1024


def same(keys: list[str], left: str, right: str) -> Column:
    """Equal keys on both sides of a join; nulls are equal."""
    return reduce(Column.__and__, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def group_percentiles(rows: DataFrame, keys: list[str], wanted: dict[str, tuple[Column | str, list[float]]]) -> DataFrame:
    """One row per group: its keys and ``rows``, and for each name in ``wanted`` an array of percentiles.

    ``wanted`` gives a value column and shares from 0 to 1.  Percentiles are
    interpolated between the closest ranks; nulls are ignored, NaN is the greatest
    value, and a group without values gets null.
    """
    every = F.array(*[F.struct(F.lit(name).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("x"))
                      for name, (c, _) in wanted.items()])
    values = stored(rows.select(*keys, F.explode(every).alias("v")).select(*keys, "v.*")
                    .groupBy(*keys, "measure", "x").agg(F.count(F.lit(1)).alias("n")), "values")
    group = [*keys, "measure"]
    counted = values.groupBy(*group).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("x").isNotNull(), F.col("n"))).alias("n"),
                                         F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("distinct"))
    shares = F.create_map(*[F.lit(x) for name, (_, p) in wanted.items() for x in (name, F.array(*map(F.lit, p)))])
    groups = stored(counted.withColumn("places", F.transform(shares[F.col("measure")], lambda p: p * (F.col("n") - 1))), "groups")
    ranks = F.array_distinct(F.flatten(F.transform("places", lambda p: F.array(F.floor(p), F.ceil(p)))))
    open_ranks = groups.filter("n > 0").select(*group, F.explode(ranks).alias("rank"), "low", "high", "distinct").withColumn(
        "left", F.col("rank"))

    settled = []
    while True:
        few = (F.col("distinct") <= LIMIT)
        settled.append(_sorted_ranks(values, open_ranks.filter(few), group))
        open_ranks = open_ranks.filter(~few)
        if open_ranks.isEmpty():
            break
        open_ranks = stored(_narrowed(values, open_ranks, group), "ranks")
    found = reduce(DataFrame.union, settled).groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("rank", "x"))).alias("at"))

    def between(p: Column) -> Column:
        low, high = F.col("at")[F.floor(p)], F.col("at")[F.ceil(p)]
        return F.when(F.floor(p) == p, low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    solved = groups.alias("g").join(found.alias("f"), same(group, "g", "f"), "left").select(
        *(f"g.{k}" for k in group), "g.rows", F.when(F.col("at").isNotNull(), F.transform("places", between)).alias("p"))
    return solved.groupBy(*keys).agg(F.max("rows").alias("rows"), *(
        F.max(F.when(F.col("measure") == name, F.col("p"))).alias(name) for name in wanted))


def _in_range(values: DataFrame, ranges: DataFrame, group: list[str]) -> DataFrame:
    """The values that lie in each range, with ``low`` and ``high``."""
    ranges = ranges.select(*group, "low", "high").distinct()
    inside = same(group, "v", "r") & (F.col("x") >= F.col("low")) & (F.col("x") <= F.col("high"))
    return values.alias("v").join(ranges.alias("r"), inside).select("v.*", "low", "high")


def _placed(counts: DataFrame, ranks: DataFrame, group: list[str], order: str) -> DataFrame:
    """The row of ``counts`` in which each open rank falls; ``before`` values come first."""
    w = Window.partitionBy(*group, "low", "high").orderBy(order)
    counts = counts.withColumn("before", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    hit = (same([*group, "low", "high"], "c", "o") & (F.col("o.left") >= F.col("c.before"))
           & (F.col("o.left") < F.col("c.before") + F.col("c.n")))
    return counts.alias("c").join(ranks.alias("o"), hit)


def _sorted_ranks(values: DataFrame, ranks: DataFrame, group: list[str]) -> DataFrame:
    return _placed(_in_range(values, ranks, group), ranks, group, "x").select(*(f"c.{k}" for k in group), "o.rank", "c.x")


def _narrowed(values: DataFrame, ranks: DataFrame, group: list[str]) -> DataFrame:
    """Open ranks with the range of the bin that holds them; both ends of a range have bins of their own."""
    x, low, high = F.col("x"), F.col("low"), F.col("high")
    inner = F.least(F.lit(BINS - 1), F.greatest(F.lit(0), F.floor((x - low) / (high - low) * BINS)))
    bins = F.when(x <= low, -1).when(x >= high, BINS).otherwise(inner)
    counts = _in_range(values, ranks, group).groupBy(*group, "low", "high", bins.alias("bin")).agg(
        F.sum("n").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"), F.count("x").alias("distinct"))
    return _placed(counts, ranks, group, "bin").select(
        *(f"c.{k}" for k in group), "o.rank", F.col("c.least").alias("low"), F.col("c.most").alias("high"), "c.distinct",
        (F.col("o.left") - F.col("c.before")).alias("left"))
