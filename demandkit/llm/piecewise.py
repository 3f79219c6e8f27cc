"""Context-triggered piecewise fingerprints: texts that share passages have similar signatures.

A rolling hash of the last seven bytes decides where a piece ends, so an edit
changes the pieces around it and no others. Each piece gives one letter of the
signature. The piece size grows with the text; a fingerprint holds signatures
for its size and the double of it, so texts up to four times apart in length
can be compared: by edit distance between signatures of the same piece size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import staged, text_of

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
SPAN, SMALLEST, PIECES = 7, 8, 64


def fingerprint(data: bytes) -> str:
    """``size:signature:signature at double size`` of the bytes of a text."""
    size = SMALLEST
    while size * PIECES < len(data):
        size *= 2
    x = np.frombuffer(bytes(SPAN - 1) + data, dtype=np.uint8).astype(np.uint32)
    rolling = np.zeros(len(data), dtype=np.uint32)
    for k in range(SPAN):
        rolling *= np.uint32(0x01000193)
        rolling += x[k : k + len(data)]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    return f"{size}:{signature(rolling, size)}:{signature(rolling, 2 * size)}"


def signature(rolling: np.ndarray, size: int) -> str:
    """One letter per piece; a piece ends where the rolling hash is a multiple of ``size``."""
    if not len(rolling):
        return ""
    ends = np.flatnonzero((rolling & np.uint32(size - 1)) == 0) + 1
    starts = np.concatenate(([0], ends[ends < len(rolling)]))
    sums = np.add.reduceat(rolling >> np.uint32(7), starts, dtype=np.uint32)
    return LETTERS[(sums * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table at a time as bit vectors."""
    if not a or not b:
        return len(a) + len(b)
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for c in b:
        same = at.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(flat | up), up & flat
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(flat | right)) & every, right & flat & every
    return distance


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for incompatible piece sizes or nothing in common; symmetric."""
    if a == b:
        return 1.0
    (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
    own = {int(size_a) * (i + 1): s for i, s in enumerate(signs_a)}
    other = {int(size_b) * (i + 1): s for i, s in enumerate(signs_b)}
    best = 0.0
    for size in own.keys() & other.keys():
        longest = max(len(own[size]), len(other[size]))
        if longest:
            best = max(best, 1 - edit_distance(own[size], other[size]) / longest)
    return best


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


OUTPUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
COLUMNS = [column.split()[0] for column in OUTPUT.split(", ")]

#: What a task also returns: its first and last text, to be compared with those of the tasks around it.
EDGES = "task int, is_first boolean, text string"


def print_of(text: str) -> str:
    return fingerprint(text.encode("utf-8", "surrogatepass"))


def compare(doc_id, text: str, own: str, following: str, next_print: str) -> tuple:
    """One row of ``OUTPUT``: a text against its edited form and the text after it."""
    edited = splice(text, following)
    edited_print, digest = print_of(edited), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own, edited_print, likeness(own, edited_print), likeness(own, next_print)


def compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row of a task against the next one, and the two rows at the task's edges as they are."""
    task, last = TaskContext.get().partitionId(), None
    no_edge, no_result = (None,) * 3, (None,) * (len(COLUMNS) - 1)

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[*COLUMNS, "task", "is_first", "text"])
        return out.astype({"doc_id": "Int64", "n_chars": "Int64", "task": "Int32", "is_first": "boolean"})

    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
            own = print_of(text)
            if last is None:
                out.append((doc_id, *no_result, task, True, text))
            else:
                out.append((*compare(*last, text, own), *no_edge))
            last = doc_id, text, own
        yield table(out)
    if last is not None:
        yield table([(last[0], *no_result, task, False, last[1])])


def compare_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = zip(batch["doc_id"].astype("Int64"), batch["text"], batch["following"], strict=True)
        out = [compare(doc_id, text, print_of(text), following, print_of(following)) for doc_id, text, following in pairs]
        yield pd.DataFrame(out, columns=COLUMNS).astype({"doc_id": "Int64"})


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tasks: int | None = None) -> DataFrame:
    """Fingerprint every text, and the text spliced with the next document's; compare it with both.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next). The next document has the next higher id (rows
    of one id follow in order of a hash of their text, null ids come first);
    the first follows the last. Documents are sorted by range over ``tasks``
    (by default the session's shuffle partitions), each of which compares its
    own neighbours; the last text of a task then meets the first of the next.
    Null texts count as empty; an empty table gives no rows.
    """
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("turn"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("turn")]
    ranges = rows.repartitionByRange(tasks, *order) if tasks else rows.repartitionByRange(*order)
    neighbours = ranges.sortWithinPartitions(*order).select("doc_id", "text").mapInPandas(compare_sorted, f"{OUTPUT}, {EDGES}")
    compared = staged(neighbours, "neighbours")

    firsts = compared.filter("is_first").select(F.col("task").alias("next_task"), F.col("text").alias("following"))
    known = Window.orderBy("next_task")  # one number per task, no documents
    first_task = F.min("next_task").over(known.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    turns = firsts.select(F.col("next_task").alias("task"), F.coalesce(F.lead("next_task").over(known), first_task).alias("next_task"))
    edges = compared.filter("NOT is_first").select("task", "doc_id", "text").join(turns, "task").join(firsts, "next_task")
    return compared.filter("task IS NULL").select(*COLUMNS).union(
        edges.select("doc_id", "text", "following").mapInPandas(compare_pairs, OUTPUT)
    )
