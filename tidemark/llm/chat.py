"""Training text for chat models, made from conversation rows with Spark expressions only.

A formatted conversation is a list of segments, each a piece of text and
whether the training loss counts it.  Joined together they read, for example:

    <|im_start|>user
    Hello.<|im_turn|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Adjacent turns of one role share a block, with ``<|im_turn|>`` between them.
Inside texts and roles, ``<|`` gets a backslash after its ``<`` (one more where
it already has some), so that only the template can write a control string and
every turn can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END, NEWLINE = "<|im_start|>", "<|im_turn|>", "<|im_end|>\n", "<|newline|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segments(turns: Column, trained: str) -> Column:
    """The segments of sorted ``turns``; a turn joins the block before it if that has its role."""
    def segment(text: Column | str, loss: Column) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), loss.alias("loss"))

    def turn(t: Column, i: Column) -> Column:
        before, role = F.get(turns, i - 1)["role"], t["role"]
        header = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START),
                          F.replace(escaped(role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        return F.array(segment(F.when(before == role, TURN).otherwise(header), F.lit(False)),
                       segment(escaped(t["text"]), role == trained))

    return F.concat(F.flatten(F.transform(turns, turn)), F.array(segment(END, F.lit(False))))


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """``(conv_id, segments)``: one formatted conversation per id, its ``trained`` role under the loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by number (null first), equal numbers by
    role and text, and repeated rows are kept.  A null role or text counts as
    empty, rows without ``conv_id`` form one conversation of their own, and an
    empty table gives no rows.  A conversation must fit in one value of 2 GB.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return talks.select("conv_id", _segments(F.col("turns"), trained).alias("segments"))


def joined(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns in the text of a formatted conversation, as ``array<struct<role, text>>``."""
    def turns(block: Column) -> Column:
        # The header ends at the first line break; a role has none of its own.
        role = unescaped(F.replace(F.substring_index(block, "\n", 1), F.lit(NEWLINE), F.lit("\n")))
        body = F.regexp_replace(block, r"\A[^\n]*\n|<\|im_end\|>\n\z", "")
        return F.transform(F.split(body, r"<\|im_turn\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its text and its loss mask.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss, joined.
    """
    texts = format_conversations(turns).select("conv_id", joined(F.col("segments")).alias("formatted"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss"))
    read = texts.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
