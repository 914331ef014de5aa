"""Near-duplicate documents by SimHash fingerprints.

Fingerprints a few bits apart are found through their bit counts.  A 64-bit
fingerprint is cut into 32 segments of two bits, and each segment is replaced
by its number of ones.  Flipping one bit changes one count by one, so the
Manhattan distance of two count vectors never exceeds the Hamming distance of
the fingerprints.  Two fingerprints within three bits have a half (16
segments) in which at most one bit differs.  So the join needs only cells of
equal counts in one half, and cells one step apart; the true distance is then
checked on the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import stored
from tidemark.sources.tables import read_table

SEED = 42  # of the shingle hash
STEP = 1 << 14  # shingles whose bits are counted at a time
MAX_BITS = 3  # the grid below is exact up to this distance


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    ``bytes.lower`` and ``bytes.split`` treat ASCII letters and ASCII white
    space only.  A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    last = ends[size - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(last), STEP):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[i:i + STEP], last[i:i + STEP])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": np.array([fingerprint(t, size) for t in batch["text"]], np.int64)})

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return picked.mapInPandas(run, "doc_id long, fp long")


def near_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct longs in column ``fp`` that differ in 1 to ``max_bits`` bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the grid finds distances up to {MAX_BITS} bits")
    bits = F.array(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32))
    halves = fps.select("fp", F.posexplode(bits).alias("half", "bits"))
    low = F.lit(0x55555555)
    # Sixteen two-bit counts side by side, and the number of the half above them.
    halves = halves.select("fp", (F.col("bits").bitwiseAND(low) + F.shiftrightunsigned("bits", 1).bitwiseAND(low)
                                  + F.shiftleft(F.col("half").cast("long"), 33)).alias("cell"))
    # A count of two (binary 10) has no step up.
    steps = F.array_compact(F.array(F.col("cell"), *(
        F.when(F.col("cell").bitwiseAND(F.lit(2 << 2 * i)) == 0, F.col("cell") + F.lit(1 << 2 * i)) for i in range(16))))
    posted = halves.select(F.col("fp").alias("b"), F.col("cell").alias("own"), F.explode(steps).alias("cell"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (
        (F.col("cell") != F.col("own")) | (F.col("a") < F.col("b")))
    left = halves.select(F.col("fp").alias("a"), F.col("cell").alias("at"))
    # Spark takes the cells for no larger than the fingerprints and would broadcast them, many times that size.
    return left.join(posted.hint("merge"), (F.col("at") == F.col("cell")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links reach.  Equal
    fingerprints are one node, so a large group of copies costs one row.  Null
    and empty texts have fingerprint 0.  A null id stays null and takes part
    in the links of its text; a group of null ids only has a null component.
    An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, size), "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_fingerprints(nodes.select("fp"), max_bits))
    placed = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(least, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_near_duplicates(docs: DataFrame, size: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of near-duplicates."""
    groups = near_duplicates(docs, size=size, max_bits=max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``folder``."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
