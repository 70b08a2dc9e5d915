"""Repairing the structure of conversations at the least cost.

After repair an optional system turn is followed by turns of user and assistant in alternation, user first. A table
gives, for each state of a repaired conversation and each row to come, what the rest costs at least. Such cost vectors
differ in few ways once their least value is taken off, so the transitions of all of them over every block of ``BLOCK``
rows are computed beforehand. A conversation is read backward block by block through that table. Going forward, each
block is expanded backward again from the vector behind it, which tells the edits apart that cost the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import SPACES, numbered, stored

#: Rows of a block, and rows of a conversation that are gathered before its parts are joined.
BLOCK, PART = 4, 4096
#: States of a repaired conversation: at its start, after system, after user, after assistant. The role that must follow
#: leads to ``NEXT``.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: What is left to pay at the end: turns to insert until assistant has spoken last.
END = (0, 4, 2, 0)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: A row's symbol is ``"A"`` plus four times its fault plus its role's initial: s, u, a or any other.
FAULTS = ("none", "blank", "duplicate", "truncated")
#: What counts of a symbol for the edits: 0 is no row, 1 must be deleted, 2 to 5 are roles, 6 to 9 those of truncated rows.
KINDS = np.array([2, 3, 4, 5, 1, 1, 1, 1, 1, 1, 1, 1, 6, 7, 8, 9])


def choices(kind: int, state: int) -> list[tuple[str, int, int]]:
    """How a row can be edited in a state, by the edit's initial: the cost and the state after it."""
    found = [("D", DELETE, state)]
    if kind > 1:
        role, extra = (kind - 2) % 4, TRUNCATED * (kind > 5)
        if (role, state) == (0, START):
            found.append(("K", extra, SYSTEM))
        elif role + 1 == NEXT[state]:
            found.append(("K", extra, NEXT[state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


def costs_before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The least cost from each state on, if a row of ``kind`` comes next and ``after`` holds the costs behind it."""
    if kind == 0:
        return after
    direct = [min(cost + after[to] for _, cost, to in choices(kind, state)) for state in range(4)]
    once = [min(direct[state], INSERT + direct[NEXT[state]]) for state in range(4)]
    return tuple(min(direct[state], INSERT + once[NEXT[state]]) for state in range(4))


@dataclass
class Repair:
    faults: list[int]
    illegal: int
    cost: int
    audit: str
    sources: np.ndarray
    roles: list[str | None]


class BlockTable:
    """Transitions of all cost vectors over all blocks."""

    def __init__(self) -> None:
        self.vectors, number, steps = [END], {END: 0}, []
        for vector in self.vectors:  # grows until no row leads to a new one
            steps.append([])
            for kind in range(10):
                costs = costs_before(vector, kind)
                shape = tuple(c - min(costs) for c in costs)
                if shape not in number:
                    number[shape] = len(self.vectors)
                    self.vectors.append(shape)
                steps[-1].append((number[shape], min(costs)))
        to, least = np.moveaxis(np.array(steps), 2, 0)
        n = len(self.vectors)
        before, paid = np.arange(n)[:, None], np.zeros((n, 1), dtype=np.int64)
        for _ in range(BLOCK):  # one more row in front
            paid = (paid[:, :, None] + least[before]).swapaxes(1, 2).reshape(n, -1)
            before = to[before].swapaxes(1, 2).reshape(n, -1)
        self.before, self.paid, self.traced = before.tolist(), paid.tolist(), {}

    def trace(self, block: int, after: int, state: int) -> tuple[str, int]:
        """The initials of the edits of a block that is entered in ``state``, and the state behind it."""
        key = (block, after, state)
        if key not in self.traced:
            kinds, costs = [block // 10**i % 10 for i in range(BLOCK)], [self.vectors[after]]
            for kind in kinds:
                costs.append(costs_before(costs[-1], kind))
            edits = ""
            for i in range(BLOCK - 1, -1, -1):
                here, behind, done = costs[i + 1], costs[i], kinds[i] == 0
                while not done:  # of equally cheap edits the one whose initial comes first: D, I, K, R
                    fits = [(name, to, True) for name, cost, to in choices(kinds[i], state) if cost + behind[to] == here[state]]
                    if INSERT + here[NEXT[state]] == here[state]:
                        fits.append(("I", NEXT[state], False))
                    name, state, done = min(fits)
                    edits += name
            self.traced[key] = edits, state
        return self.traced[key]

    def repair(self, symbols: bytes) -> Repair:
        """Counts the faults of a conversation's rows, given by their symbols in order, and finds the cheapest edits."""
        found = np.frombuffer(symbols, dtype=np.uint8) - ord("A")
        role, kinds = found % 4, KINDS[found]
        follows = role[:-1] * 4 + role[1:]  # su, ua and au may follow each other
        padded = np.concatenate([np.zeros(-len(kinds) % BLOCK, dtype=np.int64), kinds]).reshape(-1, BLOCK)
        blocks, vector, cost, behind = (padded @ 10 ** np.arange(BLOCK)[::-1]).tolist(), 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.paid[vector][block]
            vector = self.before[vector][block]
        state, edits = START, []
        for block, after in zip(blocks, reversed(behind)):
            part, state = self.trace(block, after, state)
            edits.append(part)
        audit = "".join(edits) + "I" * (END[state] // INSERT)

        letters = np.frombuffer(audit.encode(), dtype="S1")
        sources = np.where(letters == b"I", -1, np.cumsum(letters != b"I") - 1)[letters != b"D"]
        kept = letters[letters != b"D"]
        first = int(len(kept) > 0 and kept[0] == b"K" and role[sources[0]] == 0)
        roles = [None if letter == b"K" else ("user", "assistant")[(i - first) % 2] for i, letter in enumerate(kept.tolist())]
        return Repair(
            np.bincount(found // 4, minlength=4).tolist(), int((~np.isin(follows, [1, 6, 9])).sum()),
            cost + self.vectors[vector][START], audit, sources, roles,
        )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = BlockTable()
    for batch in batches:
        found = [table.repair(symbols.encode()) for symbols in batch.column("symbols").to_pylist()]
        starts = batch.column("start").to_pylist()
        columns = {
            "conv_id": batch.column("conv_id"),
            **{name: pa.array([r.faults[i] for r in found], pa.int64()) for i, name in enumerate(FAULTS) if i},
            "illegal": pa.array([r.illegal for r in found], pa.int64()), "cost": pa.array([r.cost for r in found], pa.int64()),
            "audit": pa.array([r.audit for r in found], pa.string()),
            "numbers": pa.array([np.where(r.sources < 0, -1, r.sources + start) for r, start in zip(found, starts)], pa.list_(pa.int64())),
            "roles": pa.array([r.roles for r in found], pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by ``turn``, nulls first, those of one turn
    by role. A null role or text counts as one space, and rows without a ``conv_id`` are one conversation. A row's
    first fault counts: blank; duplicate, if role and text came before; truncated, if it doesn't end in ``.``, ``!`` or
    ``?``. Deleting a row costs 3, which blank and duplicate ones need, a new role 2, an inserted turn with empty
    text 2, and leaving a truncated row 1.

    The first table has ``conv_id``, ``gaps`` (turns missing between the first and the last), the counts ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose roles may not follow each other), ``cost``, and ``audit``,
    the initials of the cheapest edits in order: Delete, Insert, Keep, Rerole. Of equally cheap ones, the first in the
    alphabet is taken. The second has ``conv_id``, ``at`` (from 0), ``role`` and ``text``. An empty table gives empty ones.

    Texts are told apart by 96 bits of hashes. An audit takes a byte per row, so a conversation has two billion at most.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    keyed = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64("conv_id", role, text).alias("h1"), F.hash(text, role, "conv_id").alias("h2"),
    )
    trimmed, initial = F.rtrim("text", F.lit(SPACES)), F.left("role", F.lit(1))
    fault = F.when(trimmed == "", 1).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = keyed.select("conv_id", "turn", "role", "h1", "h2", fault.alias("fault"), number.alias("initial"))
    by_turn = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("h1"), F.col("h2")]
    rows = numbered(rows, by_turn, "number")

    # A conversation may hold any share of the rows: its symbols are gathered in parts, and only they meet.
    first = stored(rows.groupBy("h1", "h2").agg(F.min("number").alias("number")), "first-turns")
    marked = rows.join(first.select("number", F.lit(True).alias("new")), "number", "left")
    fault = F.when(F.col("new").isNull() & (F.col("fault") != 1), 2).otherwise(F.col("fault"))
    symbol = F.char(ord("A") + 4 * fault + F.col("initial"))
    joined = lambda at, what: F.array_join(F.array_sort(F.collect_list(F.struct(at, what.alias("s"))))["s"], "")
    whole = (
        marked.groupBy("conv_id", F.floor(F.col("number") / PART).alias("part"))
        .agg(joined("number", symbol).alias("symbols"), F.min("number").alias("start"))
        .groupBy("conv_id").agg(joined("part", F.col("symbols")).alias("symbols"), F.min("start").alias("start"))
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in (*FAULTS[1:], "illegal", "cost"))
    edits = whole.mapInArrow(_repaired, f"conv_id {kind}, {counts}, audit string, numbers array<long>, roles array<string>")
    edits = stored(edits, "conversation-edits")

    gaps = rows.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = edits.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    left = edits.select("conv_id", F.posexplode(F.arrays_zip("numbers", "roles")).alias("at", "edit")).select(
        "conv_id", "at", F.col("edit.numbers").alias("number"), F.col("edit.roles").alias("new_role")
    )
    # Every row left is the first of its kind, so the hashes find its text.
    texts = keyed.select("h1", "h2", "role", "text").dropDuplicates(["h1", "h2"])
    old = left.where("number >= 0").join(first, "number").join(texts, ["h1", "h2"])
    new = left.where("number < 0").select("conv_id", "at", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, old.select("conv_id", "at", F.coalesce("new_role", "role").alias("role"), "text").unionByName(new)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the conversations' lines ``role:text``, by ``at``, joined by newlines.

    Rows are hashed as they come, so memory doesn't depend on a conversation's length; each is read by one task.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            ids, found, kind = [], [], batch.schema.field("conv_id").type
            for name, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or name != now:
                    if digest is not None:
                        ids.append(now)
                        found.append(digest.hexdigest())
                    now, digest = name, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "at", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return lines.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
