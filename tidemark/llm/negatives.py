"""Hard negatives: rows of another label that score close below an anchor's nearest rows of its own label.

All vectors go into the leaves of a tree.  Each node has split points, and a
vector goes down to the nearest of them.  The node stores how near and how far
each split point is to the vectors below every other one.  A window of scores
around an anchor is an annulus of distances; where it misses a stored range, the
whole subtree is left out.  The leaves that remain are scored exactly.

The tree's shape comes from a bounded sample; its ranges cover all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.topk import products, scaled
from tidemark.session import scratch_path, stored

SAMPLE = 16_384  # vectors that shape the tree, those with the least hashes of their ids
WIDTH = 16  # split points of a node
LEAF = 256  # sampled vectors in a leaf at most, unless they are equal
BLOCK = 8192  # anchors searched at a time
CELLS = 1 << 22  # scores looked at together


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Split points of each node, and for each split point the node below it or ``-1 - leaf``."""

    points: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    paths: list[list[tuple[int, int]]] = field(default_factory=list)
    ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def grow(self, vectors: np.ndarray, path: list[tuple[int, int]]) -> int:
        """Add the subtree that holds ``vectors``; its number."""
        chosen = _far_apart(vectors) if len(vectors) > LEAF else []
        if len(chosen) < 2:
            self.paths.append(path)
            return -len(self.paths)
        node = len(self.points)
        self.points.append(vectors[chosen])
        self.below.append([])
        nearest = distances(vectors, self.points[node]).argmin(1)
        for i in range(len(chosen)):
            self.below[node].append(self.grow(vectors[nearest == i], [*path, (node, i)]))
        return node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64) if self.points else np.full(len(vectors), -1)
        while len(nodes := np.unique(at[at >= 0])):
            for node in nodes:
                here = np.flatnonzero(at == node)
                at[here] = np.array(self.below[node])[distances(vectors[here], self.points[node]).argmin(1)]
        return -1 - at


def _far_apart(vectors: np.ndarray) -> list[int]:
    """Up to ``WIDTH`` vectors, each the farthest from those before it."""
    chosen, gap = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < WIDTH and gap.max() > 1e-6 * (1 + np.abs(vectors).max()):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return chosen


@dataclass
class Windows:
    """Anchors and windows of scores; ``anchor`` is the place of each window's anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool  # look for the anchor's label, or for all others

    def open(self, tree: Tree, leaf: int, low: np.ndarray, known: dict[int, np.ndarray]) -> np.ndarray:
        """The windows that the vectors of a leaf may reach, where ``low`` is the least score still of use.

        ``known`` keeps the anchors' distances to split points between calls.
        """
        (short,), (long,) = tree.ranges[-1, leaf]
        square = (self.vectors * self.vectors).sum(1)[self.anchor]
        slack = 1e-9 * (square + long * long)
        far = np.sqrt(np.maximum(square + long * long - 2.0 * low + slack, 0))
        near = np.sqrt(np.maximum(square + short * short - 2.0 * self.high - slack, 0))
        fits = low <= self.high
        for node, child in tree.paths[leaf]:
            if node not in known:
                known[node] = distances(self.vectors, tree.points[node])
            gap = known[node][self.anchor]
            least, most = tree.ranges[node, child]
            edge = 1e-6 * (1 + gap + most)
            fits &= ((np.maximum(gap - far[:, None], near[:, None] - gap) <= most + edge)
                     & (gap + far[:, None] >= least - edge)).all(1)
        return np.flatnonzero(fits)


def index_vectors(vectors: DataFrame) -> tuple[DataFrame, Tree]:
    """``vectors`` (``vec_id``, ``v``, all of one length) with their ``leaf``, stored by leaf, and the tree."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()
    tree = Tree()
    tree.grow(np.vstack(sample["v"]), [])
    context = vectors.sparkSession.sparkContext
    shape = context.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shape.value.leaves(np.vstack(batch["v"]))) if len(batch) else batch.assign(leaf=0)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for leaf, rows in batch.groupby("leaf"):
                v = np.vstack(rows["v"])
                found = [(-1, leaf, 0, norms.min(), norms.max()) for norms in [np.sqrt((v * v).sum(1))]]
                for node, child in shape.value.paths[leaf]:
                    gap = distances(v, shape.value.points[node])
                    found += [(node, child, i, low, high) for i, (low, high) in enumerate(zip(gap.min(0), gap.max(0)))]
                yield pd.DataFrame(found, columns=["node", "child", "i", "low", "high"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    placed = vectors.mapInPandas(place, f"{schema}, leaf int")
    # The id splits a leaf with many equal vectors over several tasks.
    placed = stored(placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf"), "leaves")
    measured = (placed.select("leaf", "v").mapInPandas(measure, "node int, child int, i int, low double, high double")
                .groupBy("node", "child", "i").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
    for (node, child), rows in measured.sort_values("i").groupby(["node", "child"]):
        tree.ranges[node, child] = rows["low"].to_numpy(), rows["high"].to_numpy()
    return placed, tree


def best_in_windows(placed: DataFrame, tree: Tree, windows: Windows, k: int) -> DataFrame:
    """``(window, vec_id, score)``: the ``k`` best vectors in each window, found by each task in its leaves."""
    shared = placed.sparkSession.sparkContext.broadcast((tree, windows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, w = shared.value
        low, known, best = w.low.copy(), {}, np.empty((3, 0), np.int64)
        for batch in batches:
            for leaf, rows in batch.groupby("leaf"):
                v, ids, labels = np.vstack(rows["v"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                reach = w.open(tree, leaf, low, known)
                step = max(1, CELLS // max(1, len(reach)))
                anchors, place = np.unique(w.anchor[reach], return_inverse=True)
                for i in range(0, len(ids) if len(reach) else 0, step):
                    part = slice(i, i + step)
                    allowed = (((w.labels[anchors, None] == labels[part]) == w.same) & (w.ids[anchors, None] != ids[part]))
                    scores = products(w.vectors[anchors], v[part])[place]
                    at, x = np.nonzero((scores >= low[reach, None]) & (scores <= w.high[reach, None]) & allowed[place])
                    best = np.hstack([best, [reach[at], ids[part][x], scores[at, x]]])
                    best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                    first = np.searchsorted(best[0], best[0])
                    rank = np.arange(best.shape[1]) - first
                    best, rank = best[:, rank < k], rank[rank < k]
                    full = best[:, rank == k - 1]
                    low[full[0]] = full[2]
        yield pd.DataFrame(best.T, columns=["window", "vec_id", "score"])

    found = placed.select("leaf", "vec_id", "label", "v").mapInPandas(run, "window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole scores, rounded down, without overflow."""
    return score // 100 * percent + score % 100 * percent // 100


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best rows of other labels for each anchor and each of its nearest rows of the same label.

    Both tables have ``vec_id``, ``label`` and ``embedding``; ``anchors`` are
    compared with all of ``vectors`` but those of their own id and of another
    length.  The score is the inner product of ``floor(scale * x)``.  A negative
    scores between the two percentages in ``band`` of the positive.  Equal scores
    go to the smaller ``vec_id``.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Anchors without positives, and positives without
    negatives, have no rows.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part; a repeated anchor counts once, other
    repeated rows each count.
    """
    spark = vectors.sparkSession
    rows = stored(scaled(vectors.where("label is not null"), scale, "label"), "vectors")
    asked = (scaled(anchors.where("label is not null"), scale, "label").groupBy("vec_id")
             .agg(F.min(F.struct("v", "label")).alias("a")).select("vec_id", "a.*"))
    asked = stored(asked, "anchors")
    out = scratch_path(spark, "negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(out)
    lengths = asked.groupBy(F.size("v").alias("n")).count().join(rows.select(F.size("v").alias("n")).distinct(), "n")
    for n, count in lengths.collect():
        placed, tree = index_vectors(rows.where(F.size("v") == n))
        blocks = -(-count // BLOCK)
        for block in range(blocks):
            mine = (F.size("v") == n) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            part = asked.where(mine).toPandas()
            if len(part):
                _mine(part, placed, tree, positives, negatives, band).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _mine(part: pd.DataFrame, placed: DataFrame, tree: Tree, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    end = np.full(len(part), np.iinfo(np.int64).max)
    anchors = part["vec_id"].to_numpy(), part["label"].to_numpy(), np.vstack(part["v"])
    near = best_in_windows(placed, tree, Windows(*anchors, np.arange(len(part)), -end, end, True), positives).toPandas()
    place, score = near["window"].to_numpy(), near["score"].to_numpy()
    low, high = -_share(-score, band[0]), _share(score, band[1])
    found = best_in_windows(placed, tree, Windows(*anchors, place, low, high, False), negatives)
    pairs = near.assign(window=near.index, anchor_id=anchors[0][place]).rename(
        columns={"vec_id": "positive_id", "score": "positive_score"}).drop(columns="rank")
    pairs = placed.sparkSession.createDataFrame(pairs, "window long, positive_id long, positive_score long, anchor_id long")
    return found.join(pairs, "window").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score"))
