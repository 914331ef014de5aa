"""Find passages that repeat, with small changes, across documents.

Shared k-mers of words are seeds.  Each seed ties the documents that hold it to
the one with the smallest id, so a passage shared by n documents gives n ties.
Seeds in the same order in both documents are chained; a Fenwick tree finds the
best predecessor under a cost for gaps.  Each chain is then aligned word by
word, extended at both ends, and cut where the texts differ too much.

There is a seed for nearly every word, which is several times the size of the
texts.  So seeds are shuffled in parts, by their hash, and made anew for each.
The texts around chains are compared in parts too, by the document with the
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import PLAIN
from tidemark.session import held, stored
from tidemark.sources.tables import read_table

K = 4  # words in a seed: 50 words with 10 of them replaced still share seven seeds
PARTS = 2  # of the seeds, and later of the chains, that are shuffled one after another
STEP = 64  # bytes between the seeds that stand for a run of equal text
GAP = 0.002  # cost of a skipped byte, in seeds
REACH = 400  # longest gap in a chain, in bytes
AROUND = 400  # bytes beside a chain in which its ends are sought
MIN_WORDS = 50
MIN_MATCH = 0.8
# A word's hash is a polynomial in BASE, modulo 2**64, with a coefficient for each of its bytes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
CODES[ord(" ")] = 0


@lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of a number, modulo 2**64."""
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


def seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and hashes of a text's k-mers; words are runs of letters and digits in lower case."""
    plain = np.frombuffer(text.translate(PLAIN), np.uint8)
    starts = np.flatnonzero(np.diff(plain != ord(" "), prepend=False, append=False))[::2]
    if len(starts) < K:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = max(len(plain).bit_length(), 16)
    words = np.add.reduceat(CODES[plain] * powers(BASE, bits)[:len(plain)], starts) * powers(INVERSE, bits)[starts]
    hashes = np.zeros(len(starts) - K + 1, np.uint64)
    for i in range(K):
        hashes ^= words[i:len(hashes) + i]
        hashes *= np.uint64(BASE)
        hashes ^= hashes >> np.uint64(32)
    return starts[:len(hashes)], hashes.view(np.int64)


def seed_table(docs: DataFrame, part: int) -> DataFrame:
    """``(doc_id, at, seed)`` for the seeds of one of ``PARTS`` parts; at most one row for each offset of a text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                at, seed = seeds(text)
                mine = seed % PARTS == part
                found.append((doc_id, at[mine], seed[mine]))
            if found:
                yield pd.DataFrame({"doc_id": np.repeat([i for i, _, _ in found], [len(a) for _, a, _ in found]),
                                    "at": np.concatenate([a for _, a, _ in found]),
                                    "seed": np.concatenate([s for _, _, s in found])})

    return docs.mapInPandas(run, "doc_id long, at int, seed long")


def ties(found: DataFrame) -> DataFrame:
    """``(doc_id, source, ties)`` from a table of seeds: where each document shares seeds with their first holder.

    A tie holds the offset here in its upper and the offset there in its lower 32 bits.
    """
    seed = Window.partitionBy("seed")
    shared = (found.withColumns({"source": F.min("doc_id").over(seed), "last": F.max("doc_id").over(seed)})
              .where("source != last").drop("last"))
    # The n-th occurrence in one text answers the n-th in the other, so repeated words still rise together.
    # What a text has more often than its source answers the last one there.
    shared = shared.withColumns({
        "turn": F.row_number().over(Window.partitionBy("seed", "doc_id").orderBy("at")),
        "turns": F.count(F.when(F.col("doc_id") == F.col("source"), 1)).over(seed)})
    shared = shared.withColumn("turn", F.least("turn", "turns")).withColumn(
        "source_at", F.first("at").over(Window.partitionBy("seed", "turn").orderBy("doc_id")))
    tie = F.shiftleft(F.col("at").cast("long"), 32) + F.col("source_at")
    # In order, the offsets take less space.
    return shared.where("doc_id != source").groupBy("doc_id", "source").agg(F.sort_array(F.collect_list(tie)).alias("ties"))


def thinned(here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds in order, without those inside a run at equal distances, except for one in ``STEP`` bytes."""
    order = np.argsort(here)
    here, there = here[order], there[order]
    apart, step = there - here, here // STEP
    along = apart[1:] == apart[:-1]
    inside = np.zeros(len(here), bool)
    inside[1:-1] = along[:-1] & along[1:] & (step[1:-1] == step[:-2])
    return here[~inside], there[~inside]


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """Chains of seeds that rise in both texts, as lists of indexes; chains of one seed are left out.

    The score of a chain is its number of seeds less the cost of its gaps.
    Moving that cost to the two ends makes the best predecessor a prefix
    maximum over the offsets in the other text.  Every seed is in one chain:
    what follows a better chain is a chain of its own, and so is what lies
    beyond a gap of more than ``REACH`` bytes.  ``here`` must rise.
    """
    if len(here) > 1 and (there - here == there[0] - here[0]).all() and 3 * GAP * (here[1:] - here[:-1]).max() < 1:
        # One run of equal text, as most pairs of documents have.
        return [list(range(len(here)))]
    order = np.lexsort((-there, here))
    rank = np.searchsorted(np.unique(there), there) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(rank.max()) + 1)
    score, before = {}, {}
    for i in order.tolist():
        at, best = int(rank[i]) - 1, (-np.inf, -1)
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        ahead = GAP * float(here[i] + there[i])
        joined = best[0] - ahead
        score[i] = 1 + max(joined, 0.0)
        before[i] = best[1] if joined > 0 else -1
        at, now = int(rank[i]), (score[i] + ahead, i)
        while at < len(tree):
            tree[at] = max(tree[at], now)
            at += at & -at
    found, used = [], set()
    for i in sorted(score, key=score.get, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            if chain and max(here[chain[-1]] - here[i], there[chain[-1]] - there[i]) > REACH:
                found.append(chain[::-1])
                chain = []
            used.add(i)
            chain.append(i)
            i = before[i]
        found.append(chain[::-1])
    return [chain for chain in found if len(chain) > 1]


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of two short lists of words."""
    if a == b:
        return len(a)
    row = np.zeros(len(b) + 1, int)
    other = np.array(b, object)
    for word in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (other == word))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def extended(a: list[bytes], b: list[bytes]) -> int:
    """How many words from the start of both lists still match, bridging a changed word or two."""
    best = score = length = 0
    for i, (x, y) in enumerate(zip(a, b), 1):
        score += 1 if x == y else -2
        if score > best:
            best, length = score, i
        elif score < best - 5:
            break
    return length


def align(mine: bytes, other: bytes, anchors: list[tuple[int, int]],
          min_words: int = MIN_WORDS, min_match: float = MIN_MATCH) -> list[tuple[int, int, int, int, int, int]]:
    """Align two slices through their anchors and cut out the parts that match.

    For each part: byte range in each slice, words covered here, and words equal in both.
    """
    a, b = mine.translate(PLAIN), other.translate(PLAIN)
    (a0, b0), (a1, b1) = anchors[0], anchors[-1]
    left, right = a[:a0].split()[::-1], b[:b0].split()[::-1]
    grown = extended(left, right)
    onward, across = a[a1:].split(), b[b1:].split()
    more = extended(onward, across)
    if grown + len(a[a0:a1].split()) + more < min_words:
        return []
    # Stretches of both texts: start here, start there, end here, end there, words, equal words.
    parts = [(_back(a, a0, grown), _back(b, b0, grown), a0, b0, grown, _equal(left, right, grown))]
    for (s, t), (e, f) in zip(anchors, anchors[1:]):
        here, there = a[s:e].split(), b[t:f].split()
        if here == there:
            parts.append((s, t, e, f, len(here), len(here)))
            continue
        # The words beside the anchors still belong to them; only what is between them may part two passages.
        head = extended(here, there)
        tail = extended(here[head:][::-1], there[head:][::-1])
        s1, t1 = _ahead(a[:e], s, head), _ahead(b[:f], t, head)
        e1, f1 = _back(a, e, tail), _back(b, f, tail)
        between, beside = here[head:len(here) - tail], there[head:len(there) - tail]
        parts += [(s, t, s1, t1, head, _equal(here, there, head)),
                  (s1, t1, e1, f1, len(between), common_words(between, beside)),
                  (e1, f1, e, f, tail, _equal(here[::-1], there[::-1], tail))]
    parts.append((a1, b1, _ahead(a, a1, more), _ahead(b, b1, more), more, _equal(onward, across, more)))
    found = []
    for i, j in matching([p[4] for p in parts], [p[5] for p in parts], min_words, min_match):
        (s, t, *_), (_, _, e, f, *_) = parts[i], parts[j - 1]
        found.append((s, len(a[:e].rstrip()), t, len(b[:f].rstrip()), sum(p[4] for p in parts[i:j]),
                      sum(p[5] for p in parts[i:j])))
    return found


def matching(words: list[int], same: list[int], min_words: int, min_match: float) -> list[tuple[int, int]]:
    """Ranges of stretches with at least ``min_words`` words and the share ``min_match`` equal, longest first.

    A stretch that costs more equal words than two passages just too short
    could make up for parts what lies on its sides.
    """
    gains = [s - min_match * w for w, s in zip(words, same)]
    length, total = [0, *accumulate(words)], [0.0, *accumulate(gains)]
    apart = [i for i, gain in enumerate(gains) if gain < -2 * (1 - min_match) * min_words - 1e-9]
    todo = list(zip([0, *(i + 1 for i in apart)], [*apart, len(gains)]))
    found = []
    while todo:
        low, high = todo.pop()
        if length[high] - length[low] < min_words:
            continue
        starts = [low]
        for i in range(low + 1, high):
            if total[i] < total[starts[-1]]:
                starts.append(i)
        best = (0, low, low)
        for end in range(high, low, -1):
            while starts and total[end] >= total[starts[-1]] - 1e-9:
                start = starts.pop()
                best = max(best, (length[end] - length[start], start, end))
        n, start, end = best
        if n < min_words:
            continue
        todo += [(low, start), (end, high)]
        while gains[start] < 0:
            start += 1
        while gains[end - 1] < 0:
            end -= 1
        found.append((start, end))
    return found


def _equal(a: list[bytes], b: list[bytes], words: int) -> int:
    return sum(x == y for x, y in zip(a[:words], b[:words]))


def _back(text: bytes, at: int, words: int) -> int:
    for _ in range(words):
        at = text.rfind(b" ", 0, len(text[:at].rstrip())) + 1
    return at


def _ahead(text: bytes, at: int, words: int) -> int:
    parts = text[at:].split(None, words)
    rest = len(parts[words]) if len(parts) > words else 0
    return len(text[:len(text) - rest].rstrip())


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_match: float = MIN_MATCH) -> DataFrame:
    """Passages of ``docs`` that a document with a smaller id has too.

    Columns: ``doc_id``, ``start``, ``end``, ``source_doc_id``,
    ``source_start``, ``source_end`` (byte offsets in the UTF-8 texts),
    ``n_words`` and ``n_equal``.  A passage has at least ``min_words`` words, of
    which the share ``min_match`` is equal in both texts.  Texts that are null
    or shorter than a seed have no passages.  Document ids must be unique.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, source, tied in zip(batch["doc_id"], batch["source"], batch["ties"]):
                here, there = thinned(tied >> 32, tied & 0xFFFFFFFF)
                rows += [(doc_id, source, here[c], there[c]) for c in chains(here, there)]
            yield pd.DataFrame(rows, columns=["doc_id", "source", "here", "there"])

    with ExitStack() as until_chained:
        parts = [until_chained.enter_context(held(ties(seed_table(docs, part)), "ties")) for part in range(PARTS)]
        paired = (reduce(DataFrame.union, parts).groupBy("doc_id", "source")
                  .agg(F.flatten(F.collect_list("ties")).alias("ties")).where(F.size("ties") > 1))
        found = stored(paired.mapInPandas(chain, "doc_id long, source long, here array<int>, there array<int>"), "chains")

    def cut(at: str):
        """The part of the text around a chain, and where it starts."""
        low = F.greatest(F.element_at(at, 1) - AROUND, F.lit(0))
        return low, F.substring("text", low + 1, F.element_at(at, -1) + AROUND - low)

    def surrounded(part: int) -> DataFrame:
        """One of ``PARTS`` parts of the chains, with the texts around them."""
        mine = F.pmod(F.xxhash64("source"), F.lit(PARTS)) == part
        low, near = cut("here")
        here = (found.where(mine).join(docs, "doc_id")
                .select("doc_id", "source", "here", "there", low.alias("low"), near.alias("part")))
        low, near = cut("there")
        return (here.join(docs.select(F.col("doc_id").alias("source"), "text").where(mine), "source")
                .select("doc_id", "source", "here", "there", "low", "part", low.alias("source_low"),
                        near.alias("source_part")))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                anchors = list(zip((r.here - r.low).tolist(), (r.there - r.source_low).tolist()))
                rows += [(r.doc_id, s + r.low, e + r.low, r.source, t + r.source_low, f + r.source_low, words, same)
                         for s, e, t, f, words, same in align(r.part, r.source_part, anchors, min_words, min_match)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "source_doc_id", "source_start", "source_end",
                                              "n_words", "n_equal"])

    enough = (F.col("n_words") >= min_words) & (F.col("n_equal") >= min_match * F.col("n_words"))
    return reduce(DataFrame.union, [stored(surrounded(part).mapInPandas(
        aligned, "doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, "
                 "n_words int, n_equal int").where(enough), "passages") for part in range(PARTS)])


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the documents in ``folder``."""
    return repeated_passages(read_table(spark, folder, "documents"))
