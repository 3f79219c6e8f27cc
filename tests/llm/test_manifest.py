"""Merkle proofs against trees built level by level. The rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from demandkit.llm.manifest import folded, prove_rows, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


#: Rows per group, around the sizes at which a tree gains a level or a stored one.
SIZES = {None: 9, "": 1, "a": 8, "b": 513, "é": 4100, "b2": 65, "c": 2, "d": 64, "e": 512, "f": 3}


def test_proofs_lead_to_the_root(spark):
    rows = [(group, i // 2, "x" * (i % 7)) for group, n in SIZES.items() for i in range(n)]
    df = spark.createDataFrame(rows, "kind string, id long, top string").repartition(7)
    found = prove_rows(df.withColumn("digest", row_digest(F.col("kind"), F.col("id"), F.col("top"))), "kind", ["id"])
    found = found.select("*", folded(F.col("digest"), F.col("proof")).alias("ok"), folded(F.lit("0"), F.col("proof")).alias("wrong")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {g: sorted((i, sha(field(g) + field(i) + field(t))) for k, i, t in rows if k == g) for g in SIZES}
    tops = {g: top([d for _, d in rows]) for g, rows in leaves.items()}
    root = top([tops[g] for g in sorted(SIZES, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted((r["id"], r["digest"]) for r in found) == sorted(x for rows in leaves.values() for x in rows)
    assert {(r["kind"], r["subroot"]) for r in found} == set(tops.items())
    assert {r["root"] for r in found} == {r["ok"] for r in found} == {root}
    assert root not in {r["wrong"] for r in found}


@pytest.mark.parametrize("n", [0, 1])
def test_smallest_tables(spark, n):
    df = spark.createDataFrame([(None, None)][:n], "kind string, id long")
    found = prove_rows(df.withColumn("digest", row_digest(F.col("id"))), "kind", ["id"]).collect()
    assert [(r["subroot"], r["root"], r["proof"]) for r in found] == [(sha("-"), sha("-"), [])][:n]
