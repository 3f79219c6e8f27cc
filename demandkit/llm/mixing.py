"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated as often
as a document may be used. A document leaves its queue at its virtual finish
time: the words that its source has sent by then, divided by the source's
weight. Documents are sorted by that time over all sources and taken until the
budget is spent. That gives every source its share, and what an exhausted
source leaves over goes to the others by weight. The order is cut on rows of a
few numbers, before any text moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import WORD, staged, text_of


def mixture_plan(totals: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: int) -> DataFrame:
    """(source, source_size, weight, target) from (source, source_size).

    Sources take the weights in turn, in order of their names, null last. The
    budget is a multiple of all sizes. The virtual end time is the largest of
    (budget - limits of the sources that end earlier) / (weights of the rest).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = totals.withColumn("weight", F.element_at(turn, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
    sources = sources.withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
    by_end = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    spent = F.coalesce(F.sum("limit").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    words = F.sum("source_size").over(everywhere) * F.lit(budget)
    ends = sources.withColumn("end", (words - spent) / rest).withColumn("end", F.max("end").over(everywhere))
    return ends.select("source", "source_size", "weight", F.least("limit", F.col("weight") * F.col("end")).alias("target"))


def queue_documents(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: int = 2,
    bucket_docs: int = 4_000,
    seed: int = 17,
) -> DataFrame:
    """Add each document's size in words, its source's size, weight and target, and its place in the queue.

    Added columns: ``size``, ``source_size``, ``weight``, ``target``, and
    ``before``, the words of its source ahead of it in one epoch. The order is
    by a hash of the row, so reruns agree. A source's queue is summed in
    buckets of about ``bucket_docs`` documents, so no task has to hold a whole
    source. Null sources form one source. Input columns of these names are
    replaced.
    """
    buckets = max(1, -(-docs.count() // bucket_docs))
    bits = (buckets - 1).bit_length()
    mixed = F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c in ("doc_id", text_col, source_col)])
    sized = docs.drop("size", "source_size", "weight", "target", "before", "_turn", "_bucket", "_source").select(
        "*", F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"), mixed.alias("_turn")
    )
    sized = sized.withColumn("_bucket", F.shiftright("_turn", 64 - bits) if bits else F.lit(0).cast("long"))
    parts = sized.groupBy(F.col(source_col).alias("source"), "_bucket").agg(F.sum("size").alias("words"))
    plan = mixture_plan(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, max_epochs)
    ahead = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).drop("words")
    offsets = parts.join(plan, parts["source"].eqNullSafe(plan["source"])).select(
        parts["source"].alias("_source"), F.col("_bucket").alias("_of"), "ahead", "source_size", "weight", "target"
    )
    within = Window.partitionBy(source_col, "_bucket").orderBy("_turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (
        placed.join(offsets, placed[source_col].eqNullSafe(offsets["_source"]) & (placed["_bucket"] == offsets["_of"]))
        .withColumn("before", F.col("before") + F.col("ahead"))
        .drop("_source", "_of", "_bucket", "_turn", "ahead")
    )


def finish_times(queued: DataFrame, max_epochs: int = 2) -> DataFrame:
    """Every document once per epoch, with the virtual times ``_start`` and ``_finish`` between which it is sent."""
    copies = queued.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    sent = F.col("before") + F.col("_epoch") * F.col("source_size")
    return copies.withColumn("_start", sent / F.col("weight")).withColumn("_finish", (sent + F.col("size")) / F.col("weight"))


def cut_time(queued: DataFrame, budget: float = 1.5, max_epochs: int = 2) -> float:
    """The virtual time at which documents, taken in order of finish time, have used up the budget.

    The sorted order is summed per range and then within the one range where the budget ends. At the finish time found
    there, other sources are amid a document; their words sent so far count too, so the time is moved back until all
    words sent are the budget. Each move is one pass over the sorted rows, and few are needed: the pace at which words
    are sent changes only when a source ends.
    """
    rows = finish_times(queued, max_epochs).filter("size > 0").select("_start", "_finish", "size", "weight")
    order = staged(rows.repartitionByRange("_finish").sortWithinPartitions("_finish").withColumn("_range", F.spark_partition_id()), "finish_times")
    ranges = order.groupBy("_range").agg(F.sum("size").alias("words"))
    words = (ranges.agg(F.sum("words")).first()[0] or 0) / max_epochs * budget
    behind = F.coalesce(F.sum("words").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = ranges.select("_range", behind.alias("behind")).filter(F.col("behind") < words).orderBy(F.desc("_range")).first()
    if last is None:
        return 0.0
    total = last["behind"] + F.sum("size").over(Window.orderBy("_finish").rowsBetween(Window.unboundedPreceding, 0))
    in_range = order.filter(F.col("_range") == last["_range"]).select("_finish", total.alias("total"))
    time = in_range.agg(F.coalesce(F.min(F.when(F.col("total") >= words, F.col("_finish"))), F.max("_finish"))).first()[0]
    while True:
        sent = F.least(F.col("size"), F.greatest(F.lit(0.0), (F.lit(time) - F.col("_start")) * F.col("weight")))
        pace = F.sum(F.when((F.col("_start") < time) & (F.col("_finish") >= time), F.col("weight")))
        now = order.agg(F.sum(sent).alias("sent"), pace.alias("pace")).first()
        if abs(now["sent"] - words) <= max(0.01, 1e-9 * words) or not now["pace"]:
            return time
        time += (words - now["sent"]) / now["pace"]


def words_taken(queued: DataFrame, budget: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Add ``finish``, a document's first virtual finish time, and ``taken``, how many of its words the mix takes.

    Repeats count. The document that a source is amid when the budget ends is taken in part.
    """
    end = cut_time(queued, budget, max_epochs)
    sent = F.lit(end) * F.col("weight") - F.col("before")
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), F.round(sent - epoch * F.col("source_size")).cast("long"))) for epoch in range(max_epochs)]
    finish = (F.col("before") + F.col("size")) / F.col("weight")
    return queued.withColumn("taken", sum(parts, F.lit(0)).cast("long")).withColumn("finish", finish)


def mixed_documents(queued: DataFrame, columns: list[str], budget: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """The mix itself: whole documents, repeated where the mix repeats them, in order of virtual finish time.

    A document that a source is amid when the budget ends belongs to the mix if half of it is sent by then. Texts
    without words follow the same rule and cost nothing.
    """
    copies = finish_times(queued, max_epochs)
    taken = copies.filter((F.col("_start") + F.col("_finish")) / 2 <= cut_time(queued, budget, max_epochs))
    return taken.repartitionByRange("_finish").sortWithinPartitions("_finish").select(*columns)
