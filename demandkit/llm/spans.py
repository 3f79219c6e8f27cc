"""Pattern matches with their positions, in SQL functions only.

A span is a struct (start, rank, end, kind, value); positions count code
points and ``end`` is exclusive. Arrays of spans sort by start, then by rank,
the order in which the kinds are listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


#: Code points of a text that are searched at a time for what lies at a place: finding a place means counting up to it.
CHUNK_BITS = 12
CHUNK = 1 << CHUNK_BITS


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often and in whichever loops it is used."""
    return F.transform(F.array(value), use)[0]


def chunks(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.length(text), F.lit(CHUNK)), lambda i: F.substr(text, i + 1, F.lit(CHUNK)))


def cut(parts: Column, begin: Column, length: Column) -> Column:
    """``length`` code points from ``begin`` on of the text whose :func:`chunks` are given."""
    first, last = F.shiftright(begin, CHUNK_BITS), F.shiftright(begin + length, CHUNK_BITS)
    return F.substr(F.array_join(F.slice(parts, first + 1, last - first + 1), ""), begin - first * CHUNK + 1, length)


def by_place(spans: Column) -> Column:
    """The spans that reach into each chunk of the text, chunk by chunk."""
    end = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), end, F.lit(CHUNK)), lambda at: F.filter(spans, lambda s: (s["start"] < at + CHUNK) & (s["end"] > at)))


def touches(placed: Column, span: Column) -> Column:
    """Whether a span overlaps any of those given :func:`by_place`."""
    first, last = F.shiftright(span["start"], CHUNK_BITS), F.shiftright(span["end"], CHUNK_BITS)
    near = F.flatten(F.slice(placed, first + 1, last - first + 1))
    return F.exists(near, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


#: Matches whose positions are added up at a time. Every step of a sum copies the spans before it.
BLOCK = 64


def find(text: Column, pattern: str, kind: str, rank: int, guard: Column) -> Column:
    """Leftmost non-overlapping matches of ``pattern``; the text is searched only where ``guard`` holds.

    The text between matches gives their positions: first within blocks of matches, then those of the blocks.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["hit"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("value")
        )
        return F.when(part["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))
        )

    def in_blocks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda i: F.aggregate(F.slice(parts, i, BLOCK), start, step))

    def placed(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + b["at"])))

        def moved(block: Column, by: Column) -> Column:
            return F.transform(block["out"], lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), moved))

    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.when(guard, given(given(parts, in_blocks), placed)).otherwise(F.array().cast(SPANS))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return given(by_place(others), lambda placed: F.filter(spans, lambda s: ~touches(placed, s)))


def furthest(ends: Column) -> Column:
    """For each of the ends, the largest up to it, found within blocks and then over the blocks."""

    def add(done: Column, end: Column) -> Column:
        return F.concat(done, F.array(F.greatest(F.element_at(done, -1), end)))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: add(done, F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, least: F.transform(F.slice(b, 2, BLOCK), lambda e: F.greatest(e, least))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(ends), F.lit(1)), F.lit(BLOCK))
    return given(F.transform(starts, lambda i: F.aggregate(F.slice(ends, i, BLOCK), F.array(F.lit(0)), add)), joined)


def merged(spans: Column) -> Column:
    """Sorted spans, overlapping ones as one that is named by the first."""

    def grouped(row: Column) -> Column:
        spans, reach = row["spans"], row["reach"]
        opens = F.filter(spans, lambda s, i: (i == 0) | (s["start"] >= F.get(reach, i - 1)))
        closes = F.filter(reach, lambda end, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["start"] >= end))
        return F.zip_with(opens, closes, lambda s, end: s.withField("end", end))

    return given(
        given(F.array_sort(spans), lambda s: F.struct(s.alias("spans"), furthest(F.transform(s, lambda x: x["end"])).alias("reach"))), grouped)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans count as one, named by the first."""

    def rebuilt(row: Column) -> Column:
        found, parts = row["found"], row["parts"]
        begins = F.concat(F.array(F.lit(0)), F.transform(found, lambda s: s["end"]))
        ends = F.concat(F.transform(found, lambda s: s["start"]), F.array(row["length"]))
        kept = F.zip_with(begins, ends, lambda b, e: cut(parts, b, e - b))
        marks = F.concat(F.transform(found, lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))), F.array(F.lit("")))
        return F.array_join(F.zip_with(kept, marks, lambda k, m: F.concat(k, m)), "")

    row = F.struct(merged(spans).alias("found"), chunks(text).alias("parts"), F.length(text).alias("length"))
    return F.when(F.size(spans) == 0, text).otherwise(given(row, rebuilt))
