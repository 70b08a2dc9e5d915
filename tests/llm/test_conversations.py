"""Conversation repair against a search through all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from sellerlake.llm import conversations, jobs

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, at string, number int"


def searched(rows: list[tuple]) -> tuple:
    """Every way to edit the rows (turn, role, text), cheapest first, then by initials."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def rest(i: int, last: str, inserts: int) -> tuple:
        """Cost, initials and lines from row ``i`` on, if ``last`` spoke last."""
        due, ways = "assistant" if last == "u" else "user", []
        add = lambda cost, name, line, then: (cost + then[0], name + then[1], line + then[2])
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserts < 3:
            ways.append(add(2, "I", (f"{due}:",), rest(i, due[0], inserts + 1)))
        if i < len(rows):
            _, role, text = rows[i]
            ways.append(add(3, "D", (), rest(i + 1, last, 0)))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] != "")
                ways.append(add(2 + extra, "R", (f"{due}:{text}",), rest(i + 1, due[0], 0)))
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    ways.append(add(extra, "K", (f"{role}:{text}",), rest(i + 1, role[0], 0)))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = rest(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    starts = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
    counts = [faults.count(name) for name in conversations.FAULTS[1:]]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART", 3)  # so that conversations fall into parts
    pick, talks = random.Random(5), {}
    for conv in [None, *range(150)]:
        n = 60 if conv == 7 else pick.randint(1, 9)
        roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
        texts = ["Yes.", "No", "What? ", "", " \n", None, "é!"]
        # Rows of one turn differ in their role, or are equal.
        talks[conv] = [(None if i == 3 and n > 8 else i + (i > 5), pick.choice(roles), pick.choice([*texts, f"{i}.", f"{i}"])) for i in range(n)]
        talks[conv] += talks[conv][:1] * pick.randint(0, 2)
    rows = [(conv, *row, "x", 1) for conv, talk in talks.items() for row in talk]
    pick.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in jobs.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {conv: searched(talk) for conv, talk in talks.items()}


def test_repaired_turns_in_order(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (2, 5, "user", "")]
    report, repaired = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in repaired.orderBy("conv_id", "at").collect()] == [
        (1, 0, "system", "Be kind."), (1, 1, "user", ""), (1, 2, "assistant", "Hello."),
    ]
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in report.collect()} == {1: (5, "KIKD"), 2: (3, "D")}


def test_no_conversations(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0 and conversations.digests(repaired).count() == 0


@pytest.mark.parametrize("symbols", ["", "B", "ABCABC" * 5, "DDDDD", "IIIII", "BCBCBCBCB"])
def test_blocks_cost_what_their_edits_do(symbols):
    table = conversations.BlockTable()
    repair = table.repair(symbols.encode())
    cost = 3 * repair.audit.count("D") + 2 * (repair.audit.count("I") + repair.audit.count("R"))
    assert repair.cost == cost and len(repair.roles) == len(repair.sources) == len(repair.audit.replace("D", ""))
