"""Score texts with a hidden Markov language model.

The model's hidden states emit word classes, and a class emits its words by
their counts in the training texts.  Frequent words are classes of their own;
the others share classes by their last letters.  So the trained tables have a
fixed size, while the word counts grow with the corpus and stay in Spark.
Baum-Welch passes over all training texts sum expected counts by partition.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

STATES = 8
PASSES = 5
OWN_CLASSES = 2000  # at most so many frequent words are a class each
ENDINGS = 1024  # classes of the other words
HEAD = 100_000  # at most so many frequent words' counts are sent to every task
RUN = 128  # training texts are cut into runs of so many tokens
END = b""  # the token after a text's last word


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then one end."""
    return [*(text.lower().split() if text else ()), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(token, c)`` over the binary column ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(tokens(text))
            yield pd.DataFrame({"token": list(counts), "c": list(counts.values())})

    return texts.mapInPandas(run, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


def most_frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Counts of the most frequent tokens, cut at a count so that there are at most ``most``."""
    level = F.floor(F.log2("c") * 16)
    tiers = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).toPandas().sort_values(
        "level", ascending=False)
    fits = tiers[tiers["n"].cumsum() <= most]
    if fits.empty:
        return {}
    rows = counts.where(level >= int(fits["level"].min())).toPandas()
    return dict(zip(map(bytes, rows["token"]), rows["c"].tolist()))


@dataclass
class Lexicon:
    """Counts of frequent tokens and the class of every token."""

    head: dict[bytes, int]
    own: dict[bytes, int]

    def classes(self, said: list[bytes]) -> np.ndarray:
        own, crc = self.own, zlib.crc32
        return np.fromiter((own[w] if w in own else crc(w[-3:]) % ENDINGS for w in said), np.uint16, len(said))


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities of the states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes by states

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes, by the scaled forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        steps, active = _by_time([texts[i] for i in order])
        out = np.zeros(len(texts))
        at, state = 0, np.tile(self.start, (len(texts), 1))
        for n in active:
            state = state[:n] * self.emit[steps[at:at + n]]
            scale = state.sum(1)
            out[:n] += np.log10(scale)
            state = (state / scale[:, None]) @ self.move
            at += n
        result = np.empty_like(out)
        result[order] = out
        return result

    def expected(self, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over sequences of classes (forward-backward)."""
        steps, active = _by_time(sorted(runs, key=len, reverse=True))
        ends = np.cumsum(active)
        forward, scales = np.empty((len(steps), len(self.start))), np.empty((len(steps), 1))
        state = np.tile(self.start, (len(runs), 1))
        seen = self.emit[steps]
        for n, end in zip(active, ends):
            now = state[:n] * seen[end - n:end]
            scales[end - n:end] = now.sum(1, keepdims=True)
            forward[end - n:end] = now = now / scales[end - n:end]
            state = now @ self.move
        moves = np.zeros_like(self.move)
        posterior = forward.copy()
        back = np.ones((active[-1], len(self.start)))
        for i in range(len(active) - 1, 0, -1):
            n, end, before = active[i], ends[i], ends[i - 1] - active[i - 1]
            ahead = back * seen[end - n:end] / scales[end - n:end]
            moves += forward[before:before + n].T @ ahead
            back = np.ones((active[i - 1], len(self.start)))
            back[:n] = ahead @ self.move.T
            posterior[before:before + active[i - 1]] *= back
        emitted = np.stack([np.bincount(steps, posterior[:, s], minlength=len(self.emit))
                            for s in range(len(self.start))], axis=1)
        return posterior[:active[0]].sum(0), moves * self.move, emitted


def _by_time(texts: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Sequences, longest first, laid out step by step: all first classes, all second ones, and how many at each step."""
    lengths = np.array([len(t) for t in texts])
    time = np.concatenate([np.arange(n) for n in lengths])
    active = np.bincount(time)
    return np.concatenate(texts)[np.argsort(time, kind="stable")], active.tolist()


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text as classes, with the log10 counts of its frequent tokens; the rarer ones are left in ``rare``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lex = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                said = tokens(text)
                found = [lex.head[w] for w in said if w in lex.head]
                rows.append((lex.classes(said).tobytes(), len(said), len(found),
                             float(np.log10(np.array(found, float) + 1).sum()), [w for w in said if w not in lex.head]))
            out = pd.DataFrame(rows, columns=["classes", "n_tokens", "n_head", "log_head", "rare"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    return docs.mapInPandas(run, "doc_id long, held_out boolean, classes binary, n_tokens long, n_head long, "
                                 "log_head double, rare array<binary>")


def train(coded: DataFrame, sizes: np.ndarray, states: int = STATES, passes: int = PASSES) -> HiddenMarkov:
    """Baum-Welch over every row of ``classes``; ``sizes`` has the tokens of each class."""
    rng = np.random.default_rng(5)
    emit = (sizes[:, None] + 0.1) * np.exp(rng.normal(0, 0.5, (len(sizes), states)))
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = HiddenMarkov(np.full(states, 1 / states), stay, emit / emit.sum(0))
    flat = states + states ** 2 + len(sizes) * states
    for _ in range(passes):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(flat)
            for batch in batches:
                for i in range(0, len(batch), 1000):
                    runs = [c[j:j + RUN] for b in batch["classes"].iloc[i:i + 1000]
                            for c in [np.frombuffer(b, np.uint16)] for j in range(0, len(c), RUN)]
                    total += np.concatenate([np.ravel(x) for x in shared.value.expected(runs)])
            yield pd.DataFrame({"sums": [total.tobytes()]})

        summed = (coded.select("classes").mapInPandas(run, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
                  .treeAggregate(np.zeros(flat), lambda a, b: a + b, lambda a, b: a + b, depth=3))
        start, moves, emitted = np.split(summed, [states, states + states ** 2])
        moves = moves.reshape(states, states) + 0.01
        # A little of the overall distribution keeps every class possible in every state.
        emitted = emitted.reshape(-1, states) + 5 * (sizes[:, None] + 0.1) / (sizes + 0.1).sum()
        model = HiddenMarkov((start + 0.01) / (start + 0.01).sum(), moves / moves.sum(1, keepdims=True),
                             emitted / emitted.sum(0))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from
    rows that are not held out.  Scores are log10 probabilities.
    ``base_score`` is that of independent tokens with one added to each count,
    one unknown token included; ``score`` is the hidden Markov model's.  Null
    and empty texts consist of the end token.  Document ids must be unique.
    """
    docs = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    counts = stored(count_tokens(docs.where("not held_out").select("text")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    head = most_frequent(counts, HEAD)
    common = sorted(head, key=lambda w: (-head[w], w))[:OWN_CLASSES]
    lexicon = Lexicon(head, {w: ENDINGS + i for i, w in enumerate(dict.fromkeys([END, *common]))})

    def classed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"k": lexicon.classes(list(map(bytes, batch["token"]))), "c": batch["c"]})

    per_class = (counts.mapInPandas(classed, "k int, c long").groupBy("k")
                 .agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas())
    sizes, kinds = np.zeros(ENDINGS + len(lexicon.own)), np.zeros(ENDINGS + len(lexicon.own))
    sizes[per_class["k"]], kinds[per_class["k"]] = per_class["c"], per_class["v"]
    coded = stored(encode(docs, lexicon), "coded")
    model = train(coded.where("not held_out"), sizes)
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(sizes + kinds + 1)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hidden, within = shared.value
        for batch in batches:
            if len(batch):
                texts = [np.frombuffer(b, np.uint16) for b in batch["classes"]]
                yield batch.drop(columns="classes").assign(
                    hidden=hidden.log10(texts) - [within[t].sum() for t in texts])

    scored = coded.drop("rare").select("classes", "doc_id", "held_out", "n_tokens", "n_head", "log_head").mapInPandas(
        run, "doc_id long, held_out boolean, n_tokens long, n_head long, log_head double, hidden double")
    rare = (coded.select("doc_id", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("c") + 1)).alias("log_rare")))
    logs = F.col("log_head") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs + F.col("hidden")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document in ``folder``; a seventh of them is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
