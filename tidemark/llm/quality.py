"""Quality scores for documents, learned from labelled ones.

A document is described by statistics of its whole text.  Random Fourier
features of these approximate a Gaussian kernel, and a ridge regression on
them is fitted to the labels: each partition sums its part of the normal
equations.  Isotonic regression then turns the raw scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

FEATURES = 384  # random Fourier features
WIDTH = 4.0  # of the Gaussian kernel, in standard deviations
RIDGE = 1e-3  # penalty per labelled row
BINS = 4096  # of raw scores, for the calibration
THRESHOLD = 0.3
SEED = 11

SPACE = bytes(range(9, 14)) + b" "
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",;:", b"!?",
         b"\"'()[]{}<>", b"#*$%&@^~=+", b"|\\/_-", SPACE, b"\n", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _kind, _members in enumerate(KINDS):
    KIND_OF[list(_members)] = _kind
TRAILING = re.compile(rb"[^\w\x80-\xff]+$")


def statistics(text: bytes | None) -> list[float]:
    """Statistics of one whole text: character kinds, word shapes, repetition and line shapes."""
    text = text or b""
    kinds = np.bincount(KIND_OF[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1) / max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    top = counts.most_common(1)[0][1] / n if counts else 0.0
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    rows = max(1, len(lines))
    stuttered = sum(a == b for a, b in zip(words, words[1:])) / n
    upper = sum(map(bytes.isupper, words)) / n
    bare = sum(map(bytes.isalnum, counts)) / max(1, len(counts))
    marked = sum(len(m[0]) > 1 for w in counts if (m := TRAILING.search(w))) / max(1, len(counts))
    return [*np.sqrt(kinds), np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.std()),
            len(counts) / n, top, stuttered, upper, bare, marked, len(set(lines)) / rows, np.log1p(n / rows)]


@dataclass
class QualityModel:
    """Everything a task needs to score a text; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    low: float = 0.0
    high: float = 1.0
    steps: np.ndarray | None = None

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phase)) * np.cos(z @ self.waves + self.phase)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def bins(self, stats: np.ndarray) -> np.ndarray:
        raw = self.expand(stats) @ self.weights
        return np.clip((raw - self.low) / (self.high - self.low) * BINS, 0, BINS - 1).astype(int)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, seed: int = SEED) -> QualityModel:
    """Fit a model on ``labelled``, with columns ``text`` and ``quality`` (1 good, 0 bad; null rows are ignored).

    Every pass sums fixed-size arrays over partitions, in a tree, so the
    driver holds one array however large the table is.  Without labelled rows
    every text scores 0.5.
    """
    return fit_statistics(describe(labelled, "quality"), seed)


def fit_statistics(rows: DataFrame, seed: int = SEED) -> QualityModel:
    """Like ``fit``, from columns ``stats`` and ``quality``."""
    rows = rows.where("quality is not null").select("stats", F.col("quality").cast("double").alias("quality"))
    rows = rows.persist()
    try:
        width = len(statistics(b""))
        n, total, squares = _summed(rows, lambda x, y: (len(x), x.sum(0), (x * x).sum(0)))
        if not n:
            model = QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1))
            model.weights, model.steps = np.zeros(2), np.full(BINS, 0.5)
            return model
        mean = total / n
        scale = np.sqrt(np.maximum(squares / n - mean ** 2, 1e-6))
        rng = np.random.default_rng(seed)
        model = QualityModel(mean, scale, rng.normal(0, 1 / WIDTH, (width, FEATURES)),
                             rng.uniform(0, 2 * np.pi, FEATURES))

        def equations(x: np.ndarray, y: np.ndarray) -> tuple:
            z = model.expand(x)
            return z.T @ z, z.T @ y

        gram, right = _summed(rows, equations)
        model.weights = np.linalg.solve(gram + RIDGE * n * np.eye(len(gram)) / FEATURES, right)
        model.low, model.high = -0.5, 1.5

        def histogram(x: np.ndarray, y: np.ndarray) -> tuple:
            at = model.bins(x)
            return np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)

        seen, good = _summed(rows, histogram)
        full = np.flatnonzero(seen)
        fitted = rising(good[full] / seen[full], seen[full])
        model.steps = np.interp(np.arange(BINS), full, fitted)
        return model
    finally:
        rows.unpersist()


def describe(docs: DataFrame, key: str) -> DataFrame:
    """``(key, stats)``: the statistics of each text beside one other column."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "stats": [statistics(t) for t in batch["text"]]})

    return docs.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text")).mapInPandas(
        run, f"{key} long, stats array<double>")


def _summed(rows: DataFrame, part) -> tuple:
    """Add up the arrays that ``part(stats, quality)`` gives for each batch of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                now = part(np.vstack(batch["stats"]), batch["quality"].to_numpy())
                total = now if total is None else tuple(a + b for a, b in zip(total, now))
        if total is not None:
            yield pd.DataFrame({"sums": [np.concatenate([np.ravel(x) for x in total]).astype("<f8").tobytes()]})

    shapes = [np.shape(x) for x in part(np.zeros((1, len(statistics(b"")))), np.zeros(1))]
    size = sum(int(np.prod(s)) for s in shapes)
    flat = (rows.mapInPandas(run, "sums binary").rdd.map(lambda r: np.frombuffer(r[0], "<f8"))
            .treeAggregate(np.zeros(size), lambda a, b: a + b, lambda a, b: a + b, depth=3))
    ends = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return tuple(x.reshape(s) if s else x[0] for x, s in zip(np.split(flat, ends), shapes))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the probability, 0 to 1, that a text is good. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = shared.value.bins(np.array([statistics(t) for t in batch["text"]]))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.steps[at]})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number for each document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_on_training_fold(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside fold 0 of 5, which stays for testing."""
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Statistics are joined, not texts, so that no text is shuffled.
    described = describe(docs.where(fold(F.col("doc_id"), 5) != 0), "doc_id")
    return fit_statistics(described.join(known, "doc_id"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    bad = score(docs, fit_on_training_fold(docs, labels)).where(F.col("score") < threshold).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in ``folder``."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_training_fold(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
