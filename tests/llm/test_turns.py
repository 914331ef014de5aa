"""Repair of made-up, deliberately broken conversations, compared with trying every edit."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from tidemark.llm import turns as repair

TURNS = "conv_id long, turn long, role string, text string, codes string"


def edits_by_trial(rows):
    """The cheapest edits of ``(role, text, fault)`` rows, the first in order of letters: cost, letters and lines."""
    found = [(0, "", [])]
    for role, text, fault in rows:
        grown = []
        for cost, audit, lines in found:
            for new in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
                at = cost + 5 * len(new), audit + "I" * len(new), lines + [f"{r}:" for r in new]
                grown.append((at[0] + 2, at[1] + "D", at[2]))
                if fault not in ("b", "d"):
                    more = at[0] + 5 * (fault == "t")
                    grown.append((more, at[1] + "K", [*at[2], f"{role}:{text}"]))
                    grown += [(more + 1, at[1] + "R", [*at[2], f"{r}:{text}"]) for r in ("user", "assistant")]
        # A start that no ending can mend is of no use.
        found = [w for w in grown if re.fullmatch("s?(ua)*u?", "".join(line[:1] for line in w[2]))]
    ended = []
    for cost, audit, lines in found:
        for new in ([], ["user:"], ["assistant:"], ["user:", "assistant:"]):
            if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines + new)):
                ended.append((cost + 5 * len(new), audit + "I" * len(new), lines + new))
    return min(ended)


def faults(rows):
    said, found = set(), []
    for role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append((role, text, "b" if not last else "d" if (role, text) in said else "t" if last not in ".!?" else None))
        said.add((role, text))
    return found


@pytest.fixture(scope="module")
def broken():
    draw = random.Random(2)
    roles, texts = ["user", "user", "assistant", "assistant", "system", None, "Ada"], ["One.", "Two!\n", "Three", "", None, " ", "é?", "5."]
    return [(c, draw.choice([None, t, t, t, 3000 * t]), draw.choice(roles), draw.choice(texts), "x")
            for c in range(150) for t in range(draw.randint(1, 4))]


def test_repair_is_the_cheapest(spark, broken):
    ids = spark.createDataFrame([(i,) for i in range(151)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(broken, TURNS), ids).collect()}
    assert len(got) == 151
    for conv, rows in groupby(broken, key=lambda r: r[0]):
        rows = sorted((-1 if t is None else t, role or "", text or "") for _, t, role, text, _ in rows)
        coded = faults([r[1:] for r in rows])
        cost, audit, lines = edits_by_trial(coded)
        numbers = {t for t, *_ in rows if t >= 0}
        initials = [role[:1] for role, *_ in coded]
        kinds = [fault for *_, fault in coded]
        assert tuple(got[conv]) == (
            conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(kinds.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())
    assert tuple(got[150]) == (150, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Well?"), (1, 1, "user", "Well?"), (1, 5000, "assistant", "Yes."), (1, 5001, "user", "Hi.")]
    got = repair.repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    assert [(r.edit, r.fault, r.turn, r.role, r.text) for r in got.orderBy("stretch", "step").collect()] == [
        ("D", None, 0, "user", "Hi."), ("K", None, 1, "user", "Well?"), ("D", "d", 1, "user", "Well?"),
        ("K", None, 5000, "assistant", "Yes."), ("D", "d", 5001, "user", "Hi.")]
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_halves_equal_the_whole():
    draw = random.Random(3)
    for _ in range(300):
        codes = ["".join(draw.choices("suuuaaa-", k=1) + draw.choices("bdt....", k=1)) for _ in range(draw.randint(1, 40))]
        best = {repair.EMPTY: (0, "")}
        for code in codes:
            grown = {}
            for state, (cost, letters) in best.items():
                for to, more, way in repair.turn_ways(*code)[state]:
                    grown[to] = min(grown.get(to, (1 << 60, "")), (cost + more, letters + way))
            best = grown
        want = min((cost + 5 * len(repair.CLOSING[s]), letters + repair.CLOSING[s]) for s, (cost, letters) in best.items())
        end, cost = repair.best_end([repair.turn_ways(*code) for code in codes])
        edits = repair.stretch_edits("".join(codes), repair.EMPTY, end, True)
        assert (cost, "".join(letter for letter, *_ in edits)) == want
