"""Hard negatives compared with scoring every pair."""

import math
import random

import numpy as np
import pytest

from tidemark.llm import negatives, topk

VECTORS = "vec_id long, label int, embedding array<double>, leaf string"


def by_brute_force(rows, asked, positives, most, band):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and v and None not in v and all(map(math.isfinite, v))}

    def scores(anchor, same):
        label, v = whole[anchor]
        found = [(sum(a * b for a, b in zip(v, w)), i) for i, (other, w) in whole.items()
                 if i != anchor and (other == label) == same and len(w) == len(v)]
        return sorted((-max(-topk.MOST, min(s, topk.MOST)), i) for s, i in found)

    want = set()
    for anchor in filter(whole.__contains__, asked):
        for p, positive in scores(anchor, True)[:positives]:
            good = [(s, i) for s, i in scores(anchor, False) if band[0] * -p <= 100 * -s <= band[1] * -p]
            want |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(good[:most], 1)}
    return want


@pytest.mark.parametrize("leaf", [8, 10_000])
def test_negatives_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(negatives, "LEAF", leaf)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, draw.randrange(4), [x + draw.gauss(0, .2) for x in draw.choice(centres)], "x") for i in range(400)]
    rows += [(400 + i, i % 4, centres[0], "x") for i in range(60)]
    rows += [(500 + i, i % 2, [draw.choice([1e30, -3.0, 2.0]) for _ in range(3)], "x") for i in range(20)]
    rows += [(600, None, centres[1], "x"), (601, 1, None, "x"), (602, 1, [], "x"), (603, 1, [None] * 6, "x"),
             (604, 2, [math.nan] * 6, "x"), (605, 2, [math.inf] * 6, "x"), (None, 1, centres[2], "x")]
    table = spark.createDataFrame(rows, VECTORS)
    got = negatives.hard_negatives(table.where("vec_id % 10 = 0 or vec_id is null"), table, 3, 4).collect()
    want = by_brute_force(rows, range(0, 610, 10), 3, 4, (30, 90))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert negatives.hard_negatives(table.limit(0), table).count() == negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_distant_leaves_are_left_out():
    draw = np.random.default_rng(1)
    v = np.repeat(draw.normal(0, 100, (40, 5)), 50, 0) + draw.normal(0, 1, (2000, 5))
    tree = negatives.Tree()
    tree.grow(v, [])
    leaves = tree.leaves(v)
    norms = np.sqrt((v * v).sum(1))
    for leaf in np.unique(leaves):
        here = leaves == leaf
        tree.ranges[-1, leaf] = norms[here].min(keepdims=True), norms[here].max(keepdims=True)
        for node, child in tree.paths[leaf]:
            gap = negatives.distances(v[here], tree.points[node])
            tree.ranges[node, child] = [f(x, gap.min(0) if f is np.minimum else gap.max(0)) for f, x in zip(
                (np.minimum, np.maximum), tree.ranges.get((node, child), (np.inf, -np.inf)))]
    scores = (v[:1] @ v.T)[0]
    low = np.array([int(np.sort(scores)[-40])])
    windows = negatives.Windows(np.zeros(1), np.zeros(1), v[:1], np.zeros(1, int), low, np.array([1 << 60]), True)
    kept = [leaf for leaf in np.unique(leaves) if len(windows.open(tree, leaf, low, {}))]
    assert set(leaves[scores >= low]) <= set(kept) and len(kept) < len(np.unique(leaves)) / 2
