"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.session import stored
from tidemark.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3.0


def words_in(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``, the position of each source by code point, null last, from 0.

    Sources are range-partitioned and numbered inside each range, after the
    sizes of the ranges before it, so no task sees all of them.
    """
    ranged = stored(sources.repartitionByRange(F.col("source").asc_nulls_last())
                    .withColumn("part", F.spark_partition_id()), "sources")
    sizes = ranged.groupBy("part").agg(F.count("*").alias("rows"))
    ahead = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return ranged.join(ahead, "part").withColumn("place", F.col("ahead") + inside - 1).drop("part", "ahead")


def targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the share of all words for each source by its ``weight``.

    ``sources`` has ``source_size`` and ``weight``.  No target exceeds
    ``max_repeats`` times its source; what a full source cannot take is shared
    among the others by weight.  With ``level`` words per unit of weight, a
    source takes ``min(weight * level, cap)``.  Each pass raises the level to
    what the sources that are not yet full need, which ends after few passes.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not total or not open_weight:
            break
        raised = (total - (taken or 0.0)) / open_weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    Sources in code point order, null last, get ``weights`` in turn.  A
    document is taken ``floor(rate)`` times, plus once more with probability
    equal to the rest of the rate (target over source size).  The draw is a
    hash of the document's id and text, so reruns agree.  Texts that are null
    or blank have size 0; a source of size 0 has target 0 and no copies.  An
    empty table gives an empty result.
    """
    sized = docs.withColumn("mix_size", words_in(F.col("text")))
    sources = numbered(sized.groupBy("source").agg(F.sum("mix_size").alias("source_size")))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    aimed = targets(stored(sources.withColumn("weight", turn), "weights"), max_repeats).select(
        F.col("source").alias("_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    return (sized.join(aimed, sized["source"].eqNullSafe(aimed["_source"])).drop("_source")
            .withColumn("mix_copies", copies.cast("int")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` takes it, with the columns of ``docs``."""
    planned = plan_mix(docs, weights, max_repeats)
    return (planned.where("mix_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(*docs.columns))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the mix treats every document in ``folder``: sizes, target and words taken."""
    planned = plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"),
                          (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
