"""Conversation repair against every possible edit. All turns here are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from demandkit.llm.conversations import repair, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
PROPER = re.compile("(s?(ua)+)?")
INSERTS = [(), ("u",), ("a",), ("a", "u"), ("u", "a")]


def cheapest(turns):
    """Cost, audit and repaired text by trying all edits of each turn and all insertions of up to two turns between."""
    seen, options = set(), []
    for role, text in turns:
        blank, again = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        cut = 5 * (not blank and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?")
        edits = [("D", 2, None)]
        if not blank and not again:
            edits += [("K", cut, (role, text)), ("R", cut + 1, ("user", text)), ("R", cut + 1, ("assistant", text))]
        options.append(edits)
    best = None
    names = {"u": "user", "a": "assistant"}
    for edits in itertools.product(*options):
        for inserts in itertools.product(INSERTS, repeat=len(turns) + 1):
            rows, audit, cost = [], "", 0
            for i, added in enumerate(inserts):
                rows += [(names[x], "") for x in added]
                audit, cost = audit + "I" * len(added), cost + 5 * len(added)
                if i < len(edits):
                    letter, price, row = edits[i]
                    rows += [row] if row else []
                    audit, cost = audit + letter, cost + price
            if PROPER.fullmatch("".join(r[:1] for r, _ in rows)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in rows))
    return best


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Well", "cut off", " ", "", "Really? ", "line\nbreak."]
    found = []
    for conv in range(100):
        for turn in range(4 if conv < 5 else rng.randint(1, 3)):
            found.append((conv, turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts), "x"))
    return found


def test_repairs_are_the_cheapest_of_all(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = repair(turns).cache()
    found = {r["conv_id"]: r for r in repairs.collect()}
    listed = repaired_turns(turns, repairs).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("t"))
    listed = {r["conv_id"]: "\n".join(f"{t['role']}:{t['text']}" for t in r["t"]) for r in listed.collect()}
    for conv, group in itertools.groupby(rows, lambda r: r[0]):
        cost, audit, text = cheapest([r[2:4] for r in group])
        r = found[conv]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert listed.get(conv, "") == text


def test_faults_and_odd_rows(spark):
    rows = [
        (1, None, "user", "First.", None), (1, 3, "user", None, None), (1, 5, None, "No role.", None), (1, 5, None, "No role.", None),
        (1, 9, "assistant", "cut", None), (None, 1, "user", "No id.", None), (None, 2, "assistant", "Yes.", None), (2, None, None, None, None),
    ]
    found = {r["conv_id"]: tuple(r)[1:8] for r in repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Turns 3, 5 and 9 are there, 4, 6, 7 and 8 are not.
    assert found == {1: (4, 1, 1, 1, 4, 2 + 1 + 2 + 2, "KDRDD"), None: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation(spark):
    """Many turns of one conversation, more than one Arrow batch holds."""
    n = 30_000
    turns = spark.range(n).select(
        F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    (r,) = repair(turns).collect()
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(n))
    assert (r["cost"], r["audit"], r["repaired_sha256"]) == (0, "K" * n, hashlib.sha256(text.encode()).hexdigest())
