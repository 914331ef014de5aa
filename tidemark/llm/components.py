"""Distributed union-find: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per node that has a link to another node.

    ``links`` holds pairs of long ids in columns ``a`` and ``b``; repeated,
    reversed and self links change nothing, and rows with a null end are
    ignored.  ``root`` is the same for all nodes of a component and is itself
    one of its nodes.

    Every round replaces each node by the least node among itself and its
    neighbours, so the graph shrinks by a constant factor, chains included:
    nodes are compared by a one-to-one scramble of their ids, which makes long
    descending runs unlikely.  Neighbour minima combine before the shuffle, so
    a hub with most of the links is no large group.  Each round's tables go to
    shared storage, which survives the loss of an executor.  All joins are
    merge joins, so that no round's table is gathered and broadcast.
    """
    # xxhash64 of a single long maps different longs to different longs.
    pairs = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(F.col(a).cast("long").alias("_a"), F.col(b).cast("long").alias("_b")))
    pairs = stored(pairs, "links")
    names = (pairs.select(F.col("_a").alias("node")).union(pairs.select("_b")).distinct()
             .select("node", F.xxhash64("node").alias("h")))
    edges = stored(_undirected(pairs.select(F.xxhash64("_a").alias("u"), F.xxhash64("_b").alias("v"))), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("v", "u"))
        up = stored(both.groupBy("u").agg(F.min("v").alias("p")).select("u", F.least("u", "p").alias("p")), "parents")
        rounds.append(up)
        merged = (edges.join(up.withColumnRenamed("p", "pu").hint("merge"), "u")
                  .join(up.select(F.col("u").alias("v"), F.col("p").alias("pv")).hint("merge"), "v")
                  .where("pu != pv").select(F.col("pu").alias("u"), F.col("pv").alias("v")))
        edges = stored(_undirected(merged), "edges")
    if not rounds:
        return names.select("node", F.col("node").alias("root"))
    top = rounds.pop().withColumnRenamed("p", "r")
    while rounds:
        above = top.select(F.col("u").alias("p"), "r")
        top = rounds.pop().join(above.hint("merge"), "p", "left").select("u", F.coalesce("r", "p").alias("r"))
    roots = names.select(F.col("node").alias("root"), F.col("h").alias("r"))
    return (names.join(top.hint("merge"), names.h == top.u).select("node", "r")
            .join(roots.hint("merge"), "r").select("node", "root"))


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
