"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint is the bitwise majority vote of its word-shingle hashes. To find
fingerprints close to each other without comparing all, each is mapped to the
bit counts of its 32 two-bit segments. The Manhattan distance between two such
count vectors is never above the number of differing bits, so two fingerprints
within ``max_bits`` agree on all counts in all but ``max_bits`` of the blocks
that the vector is split into. Those agreeing blocks are the cells of a grid
join; inside a cell the Manhattan bound and then the exact distance decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import segments, staged, text_of

#: The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str, shingle_words: int = 4, seed: int = 42) -> int:
    """Signed 64-bit majority vote over the XXH64 hashes of a text's word shingles; zero for a text without words.

    A-Z is lower-cased, words are split at ASCII white space; a text with
    fewer words than a shingle is one shingle.
    """
    votes, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for part in segments(text):
        words = tail + part.encode("utf-8", "surrogatepass").lower().split()
        tail = words[len(words) - shingle_words + 1 :] if shingle_words > 1 else []
        if len(words) < shingle_words:
            tail = words
            continue
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1].tolist()
        joined, digest = b" ".join(words), xxhash.xxh64_intdigest
        spans = zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        for at in range(0, len(hashes), 1 << 16):
            some = hashes[at : at + (1 << 16)]
            votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and tail:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tail), seed)], dtype="<u8").view("<i8").item()
    return np.packbits(2 * votes > total, bitorder="little").view("<i8").item()


def segment_counts(bits: Column) -> Column:
    """Bit counts of the two-bit segments, in unary: 0, 01 or 11.

    In this code the Manhattan distance of two count vectors is the number of
    bits in which the codes differ.
    """
    upper = F.shiftrightunsigned(bits, 1)
    low = F.lit(LOW_BITS)
    return bits.bitwiseOR(upper).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(low), 1))


def cell_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one for every choice of ``blocks - max_bits`` blocks of whole segments."""
    edges = [2 * round(32 * i / blocks) for i in range(blocks + 1)]
    block = [((1 << edges[i + 1]) - 1) & ~((1 << edges[i]) - 1) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def blocks_for(n: int, max_bits: int, mates: int = 4096) -> int:
    """The fewest blocks that leave at most ``mates`` of ``n`` unrelated fingerprints in a cell.

    Two unrelated two-bit segments have the same count in 3 of 8 cases. More
    blocks mean more cells for each fingerprint, but the comparisons in them
    stop growing with the table.
    """
    for blocks in range(2 * max_bits, 33):
        edges = [round(32 * i / blocks) for i in range(blocks + 1)]
        sizes = sorted(b - a for a, b in pairwise(edges))
        if n * 0.375 ** sum(sizes[: blocks - max_bits]) <= mates:
            break
    return blocks


def linked(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the values (of one cell) exactly as all pairs within ``max_bits`` would.

    Breadth first: each value found is compared with the values not found yet,
    so a dense group costs about its size, and no pair is listed twice.
    """
    out, rest = [], np.unique(values)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _near(at, rest, max_bits)
            found = rest[near]
            out.extend((at, f) for f in found)
            queue.extend(found)
            rest = rest[~near]
    return out


def _near(a, b, max_bits: int) -> np.ndarray:
    """Manhattan distance of the segment counts first, then the exact distance."""
    low = np.uint64(LOW_BITS)
    one = np.uint64(1)
    counts = [((x | x >> one) & low) | ((x & x >> one) & low) << one for x in (a, b)]
    return (np.bitwise_count(counts[0] ^ counts[1]) <= max_bits) & (np.bitwise_count(a ^ b) <= max_bits)


def near_links(prints: DataFrame, max_bits: int = 4, blocks: int = 8) -> DataFrame:
    """Links (a, b) that connect the distinct ``bits`` exactly as all pairs within ``max_bits`` would."""
    masks = F.array(*[F.lit(m) for m in cell_masks(max_bits, blocks)])
    cells = prints.select("bits", F.posexplode(masks).alias("choice", "mask")).select(
        F.xxhash64("choice", segment_counts(F.col("bits")).bitwiseAND(F.col("mask"))).alias("cell"), "bits"
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, bits = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)

        def links(cell: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            sizes = np.diff(np.append(starts, len(cell)))
            two = starts[sizes == 2]
            two = two[_near(bits[two], bits[two + 1], max_bits)]
            more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True) for x in linked(bits[s : s + n], max_bits)]
            pairs = np.array(more, dtype=np.uint64).reshape(-1, 2)
            out = np.concatenate((np.stack((bits[two], bits[two + 1]), axis=1), pairs)).view(np.int64)
            return pd.DataFrame({"a": out.min(axis=1), "b": out.max(axis=1)}).drop_duplicates()

        for batch in batches:
            cell = np.concatenate((cell, batch["cell"].to_numpy()))
            bits = np.concatenate((bits, batch["bits"].to_numpy().view(np.uint64)))
            last = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            if last:
                yield links(cell[:last], bits[:last])
                cell, bits = cell[last:], bits[last:]
        if len(cell):
            yield links(cell, bits)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(scan, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``: the smallest node reachable from it.

    Every node takes the smallest root among itself, its neighbours and its
    root's root until nothing changes.
    """
    both = staged(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    roots = staged(both.groupBy("node").agg(F.min("other").alias("o")).select("node", F.least("node", "o").alias("root")), "roots")
    while True:
        near = both.join(roots.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.toDF("root", "beyond")
        after = staged(step.join(jump, "root").select("node", "old", F.least("root", "beyond").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.filter("root != old").isEmpty():
            return roots


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing fingerprint bits. Texts without
    words have fingerprint zero and are linked like any other. Repeated rows
    share a component; documents without an id belong to the component but
    don't name it (null if no member has an id); an empty table gives no rows.
    """

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = staged(docs.select(F.col(id_col).alias("doc_id"), bits(text_of(text_col)).alias("bits")), "fingerprints")
    classes = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "fingerprint_classes")
    roots = components(near_links(classes.select("bits"), max_bits, blocks_for(classes.count(), max_bits)))
    rooted = classes.join(roots.withColumnRenamed("node", "bits"), "bits")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    component = F.coalesce("component_id", "first_id").alias("component_id")
    groups = staged(classes.join(named, "bits", "left").select("bits", "copies", component), "fingerprint_groups")
    return with_groups(prints, groups).select("doc_id", "bits", "component_id")


def with_groups(prints: DataFrame, groups: DataFrame, most: int = 1_000) -> DataFrame:
    """Join each row with the group of its fingerprint.

    Fingerprints with more than one in ``most`` of all rows, of which there
    are fewer than ``most``, are broadcast, so that no task gets all copies of
    a text. The others meet in a shuffle.
    """
    often = F.col("copies") > prints.count() / most
    frequent = F.broadcast(groups.filter(often))
    rare = prints.join(frequent.select("bits"), "bits", "left_anti").join(groups.filter(~often), "bits")
    return prints.join(frequent, "bits").unionByName(rare)
