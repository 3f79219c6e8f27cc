"""Merkle trees over a table's rows, to prove that a row belongs to a known state of the table.

Every row's digest is a leaf. Eight consecutive nodes have one parent, up to a single top per tree; a tree can be as
long as the table. Only every third level is stored. To prove rows, the 512 stored nodes below one stored node are
read together, the two levels between them are worked out again, and each node's siblings are handed to its proof.
The levels in between never leave the task.

All digests are lower-case hex SHA-256, of digests joined as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import staged

FAN_OUT_BITS = 3
#: Levels from one stored level to the next.
STEP = 3
SPAN = 1 << FAN_OUT_BITS * STEP


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text; NULL as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``index`` in their ``tree`` and the tree's ``size``, ascending by ``key``.

    Rows are dealt by ranges of tree and key, so a tree that holds most rows is spread like any other.
    """
    keys = ["tree", "key", "digest"]
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the row's place in it in the lower 33
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = staged(ranged.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row")), "manifest")
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_tree = Window.partitionBy("tree")  # one row per partition that the tree lies in
    before = F.sum("_n").over(by_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_start"), F.sum("_n").over(by_tree).alias("size"))
    return rows.join(starts, ["tree", "_part"]).select(*leaves.columns, (F.col("_start") + F.col("_row")).alias("index"), "size")


def _parents(digests: Column) -> Column:
    """One digest for every eight of an array."""
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(1 << FAN_OUT_BITS))
    return F.transform(starts, lambda i: F.sha2(F.concat_ws("", F.slice(digests, i, 1 << FAN_OUT_BITS)), 256))


def _subtrees(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """The nodes of one stored level below each node of the next (``rows``), with the levels between (``level_0`` on).

    ``up`` is the number of levels that the tree still has above them, three at most.
    """
    block = F.floor(F.col("index") / SPAN).alias("block")
    size = F.col("size")
    up = F.when(size <= 8, 1).when(size <= 64, 2).otherwise(STEP)
    found = nodes.where("size > 1").groupBy("tree", block).agg(
        F.sort_array(F.collect_list(F.struct("index", *columns))).alias("rows"), F.first("size").alias("size"))
    found = found.select("tree", "block", "rows", "size", up.alias("up"), F.col("rows.digest").alias("level_0"))
    for level in range(1, STEP):
        found = found.withColumn(f"level_{level}", _parents(F.col(f"level_{level - 1}")))
    return found


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every third level of the trees over numbered leaves, up to their tops (the nodes with ``size`` 1)."""
    levels = [leaves]
    longest = leaves.agg(F.max("size")).first()[0] or 0
    while longest > 1:
        below = _subtrees(levels[-1], ["digest"])
        tops = F.array(*[_parents(F.col(f"level_{level}"))[0] for level in range(STEP)])
        above = below.select("tree", F.col("block").alias("index"), F.ceil(F.col("size") / SPAN).alias("size"), F.element_at(tops, F.col("up")).alias("digest"))
        levels.append(staged(above, "manifest"))
        longest = -(-longest // SPAN)
    return levels


def proofs(levels: list[DataFrame]) -> DataFrame:
    """Every leaf with the ``top`` of its tree and its ``proof``: per level, the siblings to its left and right."""
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for nodes in reversed(levels):
        columns = [c for c in nodes.columns if c not in ("tree", "index", "size")]
        found = nodes.where("size = 1").select("tree", "index", *columns, F.col("digest").alias("top"), nothing.alias("proof"))
        if above is not None:
            higher = above.select("tree", F.col("index").alias("block"), "top", F.col("proof").alias("higher"))

            def siblings(i: Column, level: int) -> Column:
                digests, at = F.col(f"level_{level}"), F.shiftright(i, FAN_OUT_BITS * level)
                place = at.bitwiseAND((1 << FAN_OUT_BITS) - 1)
                left, right = F.slice(digests, at - place + 1, place), F.slice(digests, at + 2, (1 << FAN_OUT_BITS) - 1 - place)
                return F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))

            def proven(row: Column, i: Column) -> Column:
                own = F.slice(F.array(*[siblings(i, level) for level in range(STEP)]), F.lit(1), F.col("up"))
                return F.struct(row["index"].alias("index"), *[row[c].alias(c) for c in columns], F.col("top"), F.concat(own, F.col("higher")).alias("proof"))

            below = _subtrees(nodes, columns).join(higher, ["tree", "block"])
            found = found.union(below.select("tree", F.inline(F.transform("rows", proven))))
        above = found
    return above.drop("index")


def folded(digest: Column, proof: Column) -> Column:
    """The top that a leaf and its siblings lead to; it is the tree's own top if neither was changed."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def prove_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Every row with its group's ``subroot``, the table's ``root``, and its ``proof`` from leaf to root.

    ``rows`` has a ``digest`` (see :func:`row_digest`), the ``group`` whose rows form a tree and columns of its own;
    those named ``subroot``, ``root`` or ``proof`` are replaced.
    Leaves ascend by ``order``, then by digest, NULL first; the groups' tops form the last tree, in ascending order of
    the group, NULL first. Repeated rows are leaves of their own. An empty table has no root and no rows here.
    """
    # A group's tree is named by the group behind a sign, so NULL has a name of its own and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[c for c in rows.columns if c not in ("digest", "subroot", "root", "proof")])
    levels = stored_levels(numbered(rows.select(tree.alias("tree"), F.struct(*order).alias("key"), "digest", kept.alias("row"))))
    tops = reduce(DataFrame.union, [level.where("size = 1").select("tree", "digest") for level in levels])
    of_groups = proofs(stored_levels(numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))))
    of_groups = of_groups.select(F.col("key").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    found = proofs(levels).join(of_groups, "tree")
    return found.select("row.*", "digest", F.col("top").alias("subroot"), "root", F.concat("proof", "last").alias("proof"))
