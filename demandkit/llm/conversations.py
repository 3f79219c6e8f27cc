"""Cheapest repair of conversations whose turns don't alternate as a chat model expects.

A conversation should be empty, or a user turn and an assistant turn in exchange, after one system turn at most. The
turns are read by an LR parser of that grammar which follows every edit at once: keep a turn, give it another role,
delete it, or insert an empty one. The stacks form a graph: they share their lower parts, and of stacks with the same
top only the one with the least cost, then the least audit, goes on. Nothing else of the past matters for what can
follow, so the repair is exact, and memory doesn't grow with a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import WORD

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 1, 2, 5
#: What it costs to leave a turn in that breaks off before its sentence ends.
TRUNCATED_COST = 5

# The grammar: conversation = nothing | exchanges | "s" exchanges; exchanges = exchange | exchanges exchange;
# exchange = "u" "a". A stack is (state, stack below). States: 0 start, 1 after "s", 2 after "u", 3 after "u" "a",
# 4 exchanges, 5 a first exchange, 6 exchanges and one more.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (2, "a"): 3}
#: A state that completes a rule: the rule's length and name.
REDUCE = {3: (2, "exchange"), 5: (1, "exchanges"), 6: (2, "exchanges")}
GOTO = {(0, "exchange"): 5, (1, "exchange"): 5, (4, "exchange"): 6, (0, "exchanges"): 4, (1, "exchanges"): 4}
START = (0, None)
ACCEPTED = (0, 4)

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


@lru_cache(maxsize=None)
def read_role(stack: tuple, initial: str) -> tuple | None:
    """The stack after a turn with that role, complete rules reduced; None if the grammar has no such turn here."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        length, rule = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], rule], stack)
    return stack


class Branch(NamedTuple):
    """One way to repair the turns so far."""

    cost: int
    rank: int  # its audit's place among those of the branches beside it
    audit: tuple  # the audit's last letters, and those before in the same form
    text: object  # SHA-256 of the repaired turns


def extended(audit: tuple | None, letters: str) -> tuple:
    last, before = audit or ("", None)
    return (last + letters, before) if len(last) < 1000 else (letters, audit)


def audit_text(audit: tuple | None) -> str:
    parts = []
    while audit:
        parts.append(audit[0])
        audit = audit[1]
    return "".join(reversed(parts))


def hashed(text, stack: tuple, turns: list[tuple[str, str]]):
    text = text.copy()
    for i, (role, words) in enumerate(turns):
        text.update(f"{'' if stack == START and i == 0 else chr(10)}{role}:{words}".encode())
    return text


NAMES = {"u": "user", "a": "assistant"}


class Repair:
    """The parser's branches over one conversation, by stack, fed turn by turn."""

    def __init__(self) -> None:
        self.branches = {START: Branch(0, 0, ("", None), hashlib.sha256())}

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Try every edit on the next turn.

        At most one turn is inserted before it: two would lead back to where a turn with the same role can follow.
        """
        best: dict[int, tuple] = {}

        def offer(after, stack, old, cost, letters, turns=()):
            # Audits of branches are different strings with as many turns, so none begins with another, and their
            # order stays whatever follows.
            key = (old.cost + cost, old.rank, letters)
            if after[0] not in best or key < best[after[0]][0]:
                best[after[0]] = (key, after, stack, old, turns)

        stays = TRUNCATED_COST if truncated else 0
        for stack, old in self.branches.items():
            offer(stack, stack, old, DELETE_COST, DELETE)
            if must_go:
                continue
            starts = [(stack, 0, "", ())]
            starts += [(s, INSERT_COST, INSERT, ((NAMES[i], ""),)) for i in "ua" if (s := read_role(stack, i))]
            for at, cost, letters, turns in starts:
                if after := read_role(at, role[:1]):
                    offer(after, stack, old, cost + stays, letters + KEEP, (*turns, (role, text)))
                for i, name in NAMES.items():
                    if after := read_role(at, i):
                        offer(after, stack, old, cost + stays + REROLE_COST, letters + REROLE, (*turns, (name, text)))
        ranks = {audit: n for n, audit in enumerate(sorted({key[1:] for key, *_ in best.values()}))}
        self.branches = {
            after: Branch(key[0], ranks[key[1:]], extended(old.audit, key[2]), hashed(old.text, stack, turns) if turns else old.text)
            for key, after, stack, old, turns in best.values()
        }

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and SHA-256 of the cheapest complete repair, with a last answer inserted where that is it."""
        ends = []
        for stack, b in self.branches.items():
            if stack[0] in ACCEPTED:
                ends.append((b.cost, b.rank, "", b, stack, []))
            elif stack[0] == 2:
                ends.append((b.cost + INSERT_COST, b.rank, INSERT, b, stack, [("assistant", "")]))
        cost, _, letters, b, stack, turns = min(ends, key=lambda e: e[:3])
        return cost, audit_text(b.audit) + letters, hashed(b.text, stack, turns).hexdigest()


class Conversation:
    """Counts and repair of one conversation, from its turns in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        self.repair.read(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f, pa.string() if f in ("audit", "repaired_sha256") else pa.int64()) for f in (c.split()[0] for c in RESULT.split(", "))])
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or conv_id != current.conv_id:
                done += [current.row()] if current else []
                current = Conversation(conv_id)
            current.read(*turn)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [()] * len(schema), schema)], schema=schema)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), schema)], schema=schema)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it a proper exchange.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by number, NULL first, then
    by role and text. A NULL role or text counts as one space, and rows without a ``conv_id`` as one conversation. The
    first fault of a turn counts: ``blank`` (no word), ``duplicate`` (an earlier turn has its role and text) or
    ``truncated`` (it ends without ``.``, ``!`` or ``?``). Blank turns and duplicates are always deleted. ``gaps`` are
    missing turn numbers and ``illegal`` neighbours out of order, both before the repair. ``audit`` has a letter per
    edit in order (K, R, D, I), of equally cheap repairs the first in the alphabet, and ``repaired_sha256`` is of the
    repaired turns as ``role:text`` lines (see :func:`repaired_turns` for the turns). No rows give no rows.

    A conversation is read by one task, as its hash needs every turn in order, but in a stream: only its audit grows.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # All that follows keeps this one shuffle: windows and sorts by conversation need no other.
    dealt = turns.repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank").when(F.col("earlier"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    marked = dealt.withColumn("earlier", earlier).sortWithinPartitions("conv_id", "turn", "role", "text", "earlier")
    return marked.select("conv_id", "turn", "role", "text", fault.alias("fault")).mapInArrow(_repaired, RESULT)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``repairs`` is the result of :func:`repair` for the same rows. Rows without a ``conv_id`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    placed = turns.select("conv_id", F.row_number().over(order).alias("source"), "role", "text")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("n", "edit"))
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    edits = edits.select(
        "conv_id", "edit", F.count_if(F.col("edit") != INSERT).over(so_far).alias("source"),
        (F.count_if(F.col("edit") != DELETE).over(so_far) - 1).alias("position")).where(~F.col("edit").isin(DELETE, ""))
    joined = edits.join(placed, ["conv_id", "source"], "left")
    kept_first = F.max(F.when((F.col("position") == 0) & (F.col("edit") == KEEP), F.substring("role", 1, 1))).over(Window.partitionBy("conv_id"))
    odd = (F.col("position") + F.when(F.col("opening") == "s", 1).otherwise(0)) % 2 == 1
    return joined.withColumn("opening", kept_first).select(
        "conv_id", "position", F.when(F.col("edit") == KEEP, F.col("role")).when(odd, "assistant").otherwise("user").alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"))
