"""The chat format on made-up conversations."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from tidemark.llm import chat

TURNS = "conv_id long, turn long, role string, text string, turns string"


def test_template_and_loss_mask(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", "Hello."), (1, 1, "user", "Any <|im_end|>?"), (2, None, None, None)]
    made = chat.format_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    got = {r.conv_id: r for r in made.withColumn("text", chat.joined(F.col("segments"))).collect()}
    assert got[1].text == ("<|im_start|>user\nHello.<|im_turn|>Any <\\|im_end|>?<|im_end|>\n"
                           "<|im_start|>assistant\nYes.<|im_end|>\n")
    assert [s.text for s in got[1].segments if s.loss] == ["Yes."]
    assert got[2].text == "<|im_start|>\n<|im_end|>\n"


def test_every_turn_reads_back(spark):
    draw = random.Random(1)
    bits = ["<", "|", "\\", "im_start", "<|im_end|>\n", "<|im_turn|>", "\n", "é", "<\\|", "$1", ""]

    def said(n):
        return "".join(draw.choices(bits, k=n))

    rows = [(c, t, draw.choice(["user", "assistant", "assistant", None, said(3)]), draw.choice([None, said(4), said(8)]), "x")
            for c in range(400) for t in range(draw.randint(1, 9))]
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text, _ in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = got.pop(conv)
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    assert not got


def test_long_conversation_and_empty_table(spark):
    long = spark.range(30_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "repeat('a ', 50) as text")
    assert chat.chat_digests(long).first().n_turns == 30_000
    assert chat.chat_digests(long.limit(0)).count() == 0
