"""Exact top-k search by inner product, through histograms of scores.

For a block of queries, every vector is scored and each task counts the scores
of each query in equal bins.  The summed counts show which bin holds the k-th
highest score; that bin is cut into bins again until it is one integer wide.
A last pass keeps what scores above the k-th value, and of the ties at that
value the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path, stored
from tidemark.sources.tables import read_table

BLOCK = 8192  # queries held by each task at a time; at 64 components about 4 MB
BINS = 1024
CELLS = 1 << 22  # scores computed at a time
MOST = 1 << 61  # scores beyond this count as this


@dataclass
class Queries:
    """A block of queries, and where their k-th scores are: ``need``-th from the top in ``low`` to ``low + span``."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    need: np.ndarray
    span: int

    def scores(self, batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores (queries by vectors) of a batch in chunks; a query's own row scores the least integer."""
        order = np.argsort(self.ids)
        step = max(1, CELLS // len(self.ids))
        for i in range(0, len(batch), step):
            ids = batch["vec_id"].to_numpy()[i:i + step]
            found = products(self.vectors, np.vstack(batch["v"].iloc[i:i + step]))
            at = np.minimum(np.searchsorted(self.ids, ids, sorter=order), len(order) - 1)
            own = np.flatnonzero(self.ids[order[at]] == ids)
            found[order[at[own]], own] = np.iinfo(np.int64).min
            yield ids, found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two arrays of whole doubles: exact, but held within ``MOST``."""
    bound = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
    if bound < 1 << 51:
        kind = np.float32 if bound < 1 << 22 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -MOST, MOST).astype(np.int64)


def scaled(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``(vec_id, v)`` and the columns ``keep``, with each component x as the double ``floor(scale * x)``.

    Rows without an id and vectors that are null, empty or hold null or
    non-finite components are left out.
    """
    def whole(x: Column) -> Column:
        # Doubles of 2^52 and more have no fraction.
        y = x.cast("double") * scale
        return F.when(F.abs(y) < 2.0 ** 52, F.floor(y).cast("double")).otherwise(y)

    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    return good.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("v"), *keep)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner products for each query.

    Both tables have ``vec_id`` and ``v`` with whole-number components.  A
    query is not compared with rows of its own id nor with vectors of another
    length; ties go to the smaller id.  Fewer than ``k`` rows come back only
    where there are fewer vectors.  Queries go through in blocks of bounded
    size; a repeated query id counts once.
    """
    spark = vectors.sparkSession
    out = scratch_path(spark, "nearest")
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    asked = queries.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("n", F.size("v"))
    sizes = asked.groupBy("n").agg(F.count("*").alias("rows")).collect()
    for n, rows in sizes:
        others = vectors.where(F.size("v") == n)
        longest = others.agg(F.max(_norm("v"))).first()[0]
        blocks = -(-rows // BLOCK)
        for block in range(blocks):
            part = asked.where((F.col("n") == n) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if len(part) and longest is not None:
                _search(part, others, longest, k).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _norm(v: str):
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))


def _search(part: pd.DataFrame, others: DataFrame, longest: float, k: int) -> DataFrame:
    q = np.vstack(part["v"])
    bound = min(int(np.sqrt((q * q).sum(1).max()) * longest * (1 + 1e-9)) + 1, MOST)
    n = len(part)
    state = Queries(part["vec_id"].to_numpy(), q, np.full(n, -bound), np.full(n, k), 2 * bound + 1)
    context = others.sparkSession.sparkContext
    while state.span > 1:
        counts = _histogram(others, context.broadcast(state))
        above = F.sum("n").over(Window.partitionBy("q").orderBy(F.desc("bin"))) - F.col("n")
        located = (counts.groupBy("q", "bin").agg(F.sum("n").alias("n"), F.first("need").alias("need"))
                   .withColumn("above", above).where("above < need and above + n >= need")
                   .select("q", "bin", "above").toPandas())
        # Queries without k candidates keep everything: their range starts at the lowest score.
        low, left = np.full(n, -bound), state.need.copy()
        at = located["q"].to_numpy(int)
        width = -(-state.span // BINS)
        low[at] = state.low[at] + located["bin"].to_numpy(int) * width
        left[at] -= located["above"].to_numpy(int)
        state = Queries(state.ids, state.vectors, low, left, width)
    return _matches(others, context.broadcast(state), k)


def _histogram(others: DataFrame, shared) -> DataFrame:
    """``(q, bin, n, need)``: scores per query and bin, from the top down to where a task alone has enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shared.value
        total = np.zeros((len(s.ids), BINS), np.int64)
        width = -(-s.span // BINS)
        base = np.arange(len(s.ids))[:, None] * BINS
        for batch in batches:
            for _, scores in s.scores(batch):
                past = scores - s.low[:, None]
                inside = (scores >= s.low[:, None]) & (past < s.span)
                total += np.bincount((past // width + base)[inside], minlength=total.size).reshape(total.shape)
        above = total[:, ::-1].cumsum(1)[:, ::-1] - total
        q, b = np.nonzero((total > 0) & (above < s.need[:, None]))
        yield pd.DataFrame({"q": q, "bin": b, "n": total[q, b], "need": s.need[q]})

    return others.mapInPandas(run, "q int, bin int, n long, need long")


def _matches(others: DataFrame, shared, k: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shared.value
        best = pd.DataFrame({"q": [], "vec_id": [], "score": []}, dtype=np.int64)
        for batch in batches:
            for ids, scores in s.scores(batch):
                q, at = np.nonzero((scores >= s.low[:, None]) & (scores > np.iinfo(np.int64).min))
                now = pd.DataFrame({"q": q, "vec_id": ids[at], "score": scores[q, at]})
                best = (pd.concat([best, now]).sort_values(["q", "score", "vec_id"], ascending=[True, False, True])
                        .groupby("q").head(k))
        yield pd.DataFrame({"query_id": s.ids[best["q"]], "vec_id": best["vec_id"], "score": best["score"]})

    found = others.mapInPandas(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector in ``folder``."""
    vectors = stored(scaled(read_table(spark, folder, "embeddings"), 256), "vectors")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
