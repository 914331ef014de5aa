"""Find benchmark text inside training documents.

An item's windows are its runs of 13 words.  A document holds a window only if
it holds every word of it, so its rarest word is the one necessary prefix
token of the window: documents are joined on that word alone.  The word's
place in the window and in the document fixes where the window would start;
starts outside the document are dropped, and the rest are compared word by
word.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.session import stored
from tidemark.sources.tables import read_table

WINDOW = 13
# Letters A-Z are lower-cased; other ASCII characters besides letters and digits separate words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@F.pandas_udf(StringType())
def plain(text: pd.Series) -> pd.Series:
    """Texts, given as UTF-8 bytes, in lower case and with spaces between words only."""
    return pd.Series([None if t is None else t.translate(PLAIN).decode() for t in text], dtype=object)


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.coalesce(F.array_remove(F.split(plain(text.cast("binary")), " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item, window)`` for every run of ``size`` words; a shorter item is one window, an empty one none."""
    said = items.select(F.col("item_id").cast("string").alias("item"),
                        words(F.col("text")).alias("said")).where("size(said) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("said") - size + 1, F.lit(1)))
    return (said.select("item", "said", F.explode(starts).alias("start"))
            .select("item", F.slice("said", F.col("start"), size).alias("window")).distinct())


def prefixes(spoken: DataFrame, windows: DataFrame) -> DataFrame:
    """``(word, offset, window)``: the word of each window that the documents use least, and its place (from 0)."""
    parts = windows.select("window", F.posexplode("window").alias("offset", "word"))
    uses = spoken.join(parts.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("uses"))
    # A window with a word that no document has cannot occur.
    key = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "offset")).alias("key")
    return (parts.join(uses, "word", "left").groupBy("window").agg(key).where("key.uses > 0")
            .select("key.word", "key.offset", "window"))


def find_windows(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number of words of each document, and each place where it holds one of the distinct ``windows``.

    The tables are ``(doc_id, n_words)`` and ``(doc_id, start, window)``, with
    starts counted from 1.
    """
    spoken = docs.select("doc_id", F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("at", "word"))
    keys = stored(prefixes(spoken, windows), "prefixes")
    # The empty word after the last one carries the number of words.
    ends = keys.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).alias("offset"),
                                             F.lit(None).cast("array<string>").alias("window"))
    met = stored(spoken.join(keys.union(ends), "word")
                 .select("doc_id", (F.col("at") - F.col("offset") + 1).alias("start"), "window"), "met")
    counts = met.where("window is null").select("doc_id", (F.col("start") - 1).cast("long").alias("n_words"))
    tried = (met.where("window is not null and start >= 1")
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "window")).alias("tried")))
    held = F.filter("tried", lambda t: F.slice("said", t["start"], F.size(t["window"])) == t["window"])
    found = (docs.join(tried, "doc_id").select("doc_id", "tried", words(F.col("text")).alias("said"))
             .select("doc_id", F.inline(held)))
    return counts, found


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted item ids) and ``contaminated``.

    ``n_hit`` counts the words inside any found window.  A document is
    contaminated when at least one word in twenty is hit.  Null and empty
    texts have no words and no hits.  ``doc_id`` must be unique and filled;
    repeated items count once, and rows without an item id count no item.
    """
    windows = stored(item_windows(items, size), "windows")
    counts, found = find_windows(docs.select("doc_id", "text"), windows.select("window").distinct())
    hits = stored(found, "hits")
    covered = F.transform("runs", lambda r: F.sequence(r["start"], r["end"]))
    spans = hits.select("doc_id", "start", (F.col("start") + F.size("window") - 1).alias("end")).distinct()
    marked = (spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
              .select("doc_id", F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit")))
    named = (hits.select("doc_id", "window").distinct().join(windows, "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    hit = F.coalesce("n_hit", F.lit(0))
    return (counts.join(marked.join(named, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``items``."""
    marked = contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(marked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document in ``folder``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
