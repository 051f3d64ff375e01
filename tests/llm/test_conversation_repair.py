"""Repaired conversations against a search over all edits. All turns are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from pagemetrics.llm import conversation_repair as c


def cheapest(turns):
    """The least (cost, audit, lines) of edits that leave (s?(ua)+)?, by trying all of them."""
    best = {"": (0, "", ())}  # by the initial of the last turn that is left
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def with_inserts(found):
        for _ in range(2):
            for last, (cost, audit, lines) in list(found.items()):
                to = follows[last][-1]
                new = (cost + 3, audit + "I", (*lines, names[to] + ":"))
                found[to] = min(found.get(to, new), new)
        return found

    for role, text, fault in turns:
        new = {}
        for last, (cost, audit, lines) in with_inserts(best).items():
            options = [(last, (cost + 4, audit + "D", lines))]
            if fault in (None, "truncated"):
                extra, to = 3 if fault else 0, follows[last][-1]
                options.append((to, (cost + 3 + extra, audit + "R", (*lines, f"{names[to]}:{text}"))))
                if role[:1] and role[:1] in follows[last]:
                    options.append((role[:1], (cost + extra, audit + "K", (*lines, f"{role}:{text}"))))
            for to, found in options:
                new[to] = min(new.get(to, found), found)
        best = new
    best = with_inserts(best)
    return min(best[last] for last in ("", "a") if last in best)


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        held = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not held else "duplicate" if (role, text) in seen else "truncated" if held[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    faults = [sum(t[2] == kind for t in turns) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up():
    pick = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No!", "  ", None, "cut off", "Ça va ?\n", "ok\x1c"]
    found = {}
    for i in range(60):
        size = pick.choice([1, 2, 5, 12]) if i else 400
        turn = lambda k: None if pick.random() < 0.05 else k + pick.choice([0, 0, 0, 1])
        found[i or None] = [(turn(2 * k), pick.choice(roles), pick.choice([*texts, f"{pick.random()}.", f"{pick.random()}."])) for k in range(size)]
        found[i or None] += found[i or None][:1]
    return found


@pytest.mark.parametrize("turns_each", [c.SEGMENT_TURNS, 3])
def test_repair_by_brute_force(spark, monkeypatch, turns_each):
    monkeypatch.setattr(c, "SEGMENT_TURNS", turns_each)
    conversations = made_up()
    rows = [(i, t, r, x, "extra", 7) for i, held in conversations.items() for t, r, x in held]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, id string, part int").repartition(3)
    whole, several = c.repair(df)
    got = {r[0]: tuple(r)[1:] for r in c.repair_report(whole, several).collect()}
    assert got == {i: expected(held) for i, held in conversations.items()}
    turns = c.repaired_turns(whole, several).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("t"))
    for r in turns.collect():
        assert hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in r["t"]).encode()).hexdigest() == got[r["id"]][-1]


def test_empty_table(spark):
    df = spark.createDataFrame([(1, 1, "user", "a")], "conv_id int, turn int, role string, text string").where(F.lit(False))
    assert c.repair_report(*c.repair(df)).count() == 0
