"""Structure repair of conversations: the cheapest edits that leave a proper order of roles.

A repaired conversation is empty, or it is pairs of a user and an assistant turn,
with at most one system turn before them.  Four states tell how far a conversation
has come: nothing, a system turn, a user turn or an assistant turn last.  Each
turn leads from state to state by its edit, at a cost.

The edits come from Hirschberg's divide and conquer: costs run forward to the
middle and backward to it, the best state to cross the middle in is chosen, and
both halves are solved alone, so memory stays linear.  Of equally cheap ways the
one whose letters (D, I, K, R) sort first wins.  Forward runs rank the ways to
each state by those letters, which settles ties without storing them.

A long conversation is cut into stretches of turn numbers.  Each stretch is
summed up by its costs between all states, the same method chooses the states at
the borders, and then every stretch is solved by itself, in any task.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import stored

STRETCH = 1024  # turn numbers in a stretch
SPACE = r"\x20\x09-\x0D"
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may follow
KEPT = {(EMPTY, "s"): SYSTEM} | {(state, "ua"[to - USER]): to for state, to in AFTER.items()}
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Ways over a turn or a stretch: for each state before, (state after, cost, place in the order of letters).
Ways = list[list[tuple]]


@lru_cache(None)
def turn_ways(role: str, fault: str) -> Ways:
    """Ways over one turn, by its role's initial and its fault (b, d, t or none)."""
    ways = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        for inserts in range(3):
            at, cost, letters = state, INSERT * inserts, "I" * inserts
            for _ in range(inserts):
                at = AFTER[at]
            found = [(at, cost + DELETE, letters + "D")]
            if fault not in ("b", "d"):
                cost += CUT * (fault == "t")
                found.append((AFTER[at], cost + REROLE, letters + "R"))
                if (at, role) in KEPT:
                    found.append((KEPT[at, role], cost, letters + "K"))
            for to, *way in found:
                best[to] = min(best.get(to, (1 << 60, "")), tuple(way))
        ways.append([(to, *way) for to, way in best.items()])
    return ways


def forward(steps: list[Ways], start: int) -> dict[int, tuple[int, int]]:
    """Least cost to each state after ``steps``, and the rank of its letters."""
    reached = {start: (0, 0)}
    for ways in steps:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for to, more, letters in ways[state]:
                way = (cost + more, rank, letters)
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(best, key=lambda to: best[to][1:])
        reached = {to: (best[to][0], rank) for rank, to in enumerate(order)}
    return reached


def backward(steps: list[Ways], end: int) -> list[float]:
    """Least cost from each state before ``steps`` to ``end``."""
    costs = [float("inf")] * 4
    costs[end] = 0
    for ways in reversed(steps):
        costs = [min((more + costs[to] for to, more, _ in way), default=float("inf")) for way in ways]
    return costs


def crossings(steps: list[Ways], start: int, end: int) -> list[int]:
    """The state after each step of the best way from ``start`` to ``end``."""
    if len(steps) < 2:
        return [end] * len(steps)
    half = len(steps) // 2
    rest = backward(steps[half:], end)
    reached = forward(steps[:half], start)
    middle = min(reached, key=lambda state: (reached[state][0] + rest[state], reached[state][1]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


def best_end(steps: list[Ways]) -> tuple[int, int]:
    """The cheapest last state, and the cost with the turns still to insert."""
    reached = forward(steps, EMPTY)
    total = {state: cost + INSERT * len(CLOSING[state]) for state, (cost, _) in reached.items()}
    end = min(total, key=lambda state: (total[state], reached[state][1]))
    return end, total[end]


def _steps(codes: str) -> list[Ways]:
    return [turn_ways(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]


@lru_cache(10_000)
def stretch_ways(codes: str) -> Ways:
    steps = _steps(codes)
    return [[(to, *way) for to, way in forward(steps, state).items()] for state in range(4)]


@lru_cache(10_000)
def stretch_edits(codes: str, start: int, end: int, last: bool) -> list[tuple[str, int, int]]:
    """Letter, resulting role (0: as it was) and place of the turn for every edit in a stretch."""
    steps, edits, at = _steps(codes), [], start
    for i, (ways, to) in enumerate(zip(steps, crossings(steps, start, end))):
        letters = next(letters for state, _, letters in ways[at] if state == to)
        for letter in letters:
            at = at if letter == "D" else to if letter == "K" else AFTER[at]
            edits.append((letter, at if letter in "IR" else 0, i))
    for letter in CLOSING[at] if last else "":
        at = AFTER[at]
        edits.append((letter, at, len(steps)))
    return edits


INTS = T.ArrayType(T.IntegerType())


@F.pandas_udf(T.ArrayType(T.ArrayType(INTS)))
def _stretch_ways(codes: pd.Series) -> pd.Series:
    return codes.map(stretch_ways)


@F.pandas_udf(T.StructType().add("states", INTS).add("cost", "long"))
def _borders(stretches: pd.Series) -> pd.DataFrame:
    """States at the borders of each conversation's stretches, the first included."""
    found = []
    for ways in stretches:
        steps = [[[tuple(way) for way in state] for state in step] for step in ways]
        end, cost = best_end(steps)
        found.append(([EMPTY, *crossings(steps, EMPTY, end)], cost))
    return pd.DataFrame(found, columns=["states", "cost"])


@F.pandas_udf(T.ArrayType(T.StructType().add("letter", "string").add("role", "integer").add("at", "integer")))
def _edits(codes: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([stretch_edits(*row) for row in zip(codes, start, end, last)])


def _coded(turns: DataFrame) -> DataFrame:
    """Stretches ``(conv_id, stretch, turns, codes)``; codes hold a role's initial and a fault for each turn."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    stretch = F.floor(F.col("turn") / STRETCH).alias("stretch")
    parts = turns.groupBy("conv_id", stretch).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    keys = F.transform("turns", lambda t: F.md5(F.concat(F.md5(t["role"]), t["text"])))
    parts = stored(parts.withColumn("keys", keys), "stretches")
    # What a stretch repeats from one before it; within a stretch each key counts once, so no group is long.
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("stretch")) > 1
    said = (parts.select("conv_id", "stretch", F.explode(F.array_distinct("keys")).alias("key")).withColumn("again", again)
            .where("again").groupBy("conv_id", "stretch").agg(F.collect_list("key").alias("said")))

    def code(t: Column, i: Column) -> Column:
        key = F.get("keys", i)
        repeated = (F.array_position("keys", key) <= i) | F.coalesce(F.array_contains("said", key), F.lit(False))
        fault = (F.when(~t["text"].rlike(f"[^{SPACE}]"), "b").when(repeated, "d")
                 .when(~t["text"].rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("."))
        initial = F.substring(t["role"], 1, 1)
        return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)

    return (_join(parts, said, "conv_id", "stretch")
            .select("conv_id", "stretch", "turns", F.array_join(F.transform("turns", code), "").alias("codes")))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on keys that may be null."""
    renamed = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(renamed, same, "left").drop(*(f"right_{k}" for k in keys))


def _repaired(turns: DataFrame) -> DataFrame:
    """Stretches with ``edits``: each edit's letter, and the turn it leaves or deletes."""
    parts = stored(_coded(turns), "coded")
    ways = parts.select("conv_id", "stretch", _stretch_ways("codes").alias("ways"))
    talks = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "ways"))).alias("parts"))
    routes = talks.select("conv_id", F.col("parts.stretch").alias("stretches"), _borders("parts.ways").alias("route"))
    borders = routes.select("conv_id", "route", F.posexplode("stretches").alias("i", "stretch")).select(
        "conv_id", "stretch", F.get("route.states", F.col("i")).alias("start"),
        F.get("route.states", F.col("i") + 1).alias("end"), (F.col("i") + 2 == F.size("route.states")).alias("last"),
        F.when(F.col("i") == 0, F.col("route.cost")).otherwise(0).alias("cost"))
    solved = _join(parts, borders, "conv_id", "stretch").withColumn("edits", _edits("codes", "start", "end", "last"))

    def edit(e: Column) -> Column:
        turn, new = F.get("turns", e["at"]), e["letter"] == "I"
        role = F.when(e["role"] == USER, "user").when(e["role"] == ASSISTANT, "assistant").otherwise(turn["role"])
        fault = F.when(~new, F.nullif(F.substring("codes", 2 * e["at"] + 2, F.lit(1)), F.lit(".")))
        return F.struct(e["letter"].alias("edit"), fault.alias("fault"), F.when(~new, turn["turn"]).alias("turn"),
                        role.alias("role"), F.when(new, "").otherwise(turn["text"]).alias("text"))

    return solved.select("conv_id", "stretch", "turns.turn", "codes", "cost", F.transform("edits", edit).alias("edits"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``(conv_id, stretch, step, edit, fault, turn, role, text)``, in order
    of ``stretch`` and ``step``.  ``edit`` is K (kept), R (role changed), D
    (deleted) or I (inserted, with empty text); without the deleted rows, this is
    the repaired conversation.  ``fault`` is b (blank), d (role and text said
    before), t (no end of a sentence) or null.

    Blank and repeated turns are always deleted.  Turns are ordered by number
    (null first), equal numbers by role and text.  A null role or text counts as
    empty, rows without ``conv_id`` form one conversation, other columns are
    ignored, and an empty table gives no rows.
    """
    return (_repaired(turns).select("conv_id", "stretch", F.posexplode("edits").alias("step", "e"))
            .select("conv_id", "stretch", "step", "e.*"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, costs, edits and digest of the repaired text of every conversation in ``turns``.

    ``conversations`` may name more ``conv_id``; those without turns get zeros
    and empty texts.  ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other, ``audit`` lists the edits'
    letters, and ``repaired_sha256`` covers the lines ``role:text``.
    """
    line = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    parts = _repaired(turns).select(
        "conv_id", "stretch", "codes", "cost", F.array_join("edits.edit", "").alias("audit"), line.alias("lines"),
        F.array_min("turn").alias("low"), F.array_max("turn").alias("high"),
        F.size(F.array_distinct(F.array_compact("turn"))).alias("numbers"))
    ordered = F.sort_array(F.collect_list(F.struct("stretch", "codes", "audit", "lines"))).alias("parts")
    talks = parts.groupBy("conv_id").agg(
        ordered, F.sum("cost").alias("cost"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    talks = talks.select("conv_id", "gaps", "cost", F.array_join("parts.codes", "").alias("codes"),
                         F.array_join("parts.audit", "").alias("audit"),
                         F.sha2(F.array_join(F.flatten("parts.lines"), "\n"), 256).alias("repaired_sha256"))
    roles = F.regexp_replace("codes", "(.).", "$1")
    pairs = F.greatest(F.length(roles) - 1, F.lit(0)) - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    counts = {name: F.length("codes") - F.length(F.replace("codes", F.lit(name[0]), F.lit("")))
              for name in ("blank", "duplicate", "truncated")} | {"illegal": pairs}
    if conversations is not None:
        talks = _join(conversations.select("conv_id").distinct(), talks, "conv_id")
    return talks.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in
                     ({"gaps": F.col("gaps")} | counts | {"cost": F.col("cost")}).items()),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
