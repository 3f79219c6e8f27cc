"""Secrets in texts: known forms, and other strings that pass for random in a battery of tests.

Long unbroken strings are read in the smallest encoding that fits the kinds of
characters they use. Four tests compare each with random symbols of that
encoding: chi-squared on the symbol frequencies, the number of runs in the
upper and lower half of the alphabet, the correlation of neighbours, and how
much likelier its letter pairs are in the documents' own words. Random strings
spread evenly over the joint p-value, written words crowd near zero. A cutoff
is therefore the share of random strings that it misses, and the strings above
one half tell how many of those above the cutoff are words. Each class of
lengths takes the lowest cutoff that keeps that share small, but never one so
high that a rare key among many words would be lost.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm import spans
from demandkit.llm.common import staged, text_of

KINDS = ("assign", "access", "hex")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Strings between slashes, between dashes and underscores, and between all of them; and UUIDs.
PARTS = (
    r"[A-Za-z0-9+_-]{20,}+", r"[A-Za-z0-9+/]{20,}+", r"[A-Za-z0-9+]{20,}+",
    r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}(?![A-Za-z0-9])",
)

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
UPPER = LOWER.upper()
#: Pattern and symbols of each encoding, the smallest first. Hexadecimal strings are read in lower case without dashes.
ENCODINGS = {
    r"^[0-9a-fA-F-]+$": DIGITS + "abcdef",
    r"^[a-z]+$": LOWER,
    r"^[A-Z]+$": UPPER,
    r"^[a-z2-7]+$": LOWER + "234567",
    r"^[A-Z2-7]+$": UPPER + "234567",
    r"^[a-z0-9]+$": LOWER + DIGITS,
    r"^[A-Z0-9]+$": UPPER + DIGITS,
    r"^[A-Za-z]+$": UPPER + LOWER,
    r"^[A-Za-z0-9]+$": UPPER + LOWER + DIGITS,
    r"": UPPER + LOWER + DIGITS + "+/",
}


def known_forms(text: Column) -> Column:
    lower = F.lower(text)
    named = F.lit(False)
    for word in ("passw", "secret", "token", "key"):
        named |= F.contains(lower, F.lit(word))
    assign = F.filter(
        spans.find(text, ASSIGN, "assign", 0, named), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12
    )
    access = spans.find(text, ACCESS, "access", 1, F.contains(text, F.lit("AKIA")))
    return F.concat(assign, access, spans.find(text, HEX, "hex", 2, text.rlike(HEX)))


def long_strings(text: Column) -> Column:
    """Unbroken strings and their long parts, which may overlap: a key can hold separators or stand between them."""

    def with_parts(s: Column) -> Column:
        parts = F.concat(*[spans.find(s["value"], pattern, "random", 3, F.rlike(s["value"], F.lit("[/_-]"))) for pattern in PARTS])
        moved = F.transform(parts, lambda p: p.withField("start", p["start"] + s["start"]).withField("end", p["end"] + s["start"]))
        return F.concat(F.array(s), moved)

    return F.array_distinct(F.flatten(F.transform(spans.find(text, LONG, "random", 3, text.rlike(LONG)), with_parts)))


def longest(found: Column) -> Column:
    """Of spans that overlap the longest, so that no piece of a key is left over."""
    by_length = F.array_sort(F.transform(found, lambda s: F.struct((s["start"] - s["end"]).alias("order"), s.alias("span"))))

    def add(done: Column, s: Column) -> Column:
        taken = F.exists(done, lambda o: (o["start"] < s["span"]["end"]) & (s["span"]["start"] < o["end"]))
        return F.when(taken, done).otherwise(F.concat(done, F.array(s["span"])))

    return F.aggregate(by_length, F.array().cast(spans.SPANS), add)


def written_pairs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """26 x 26 log-odds of letter pairs: in the different words of all documents, against random letters."""
    strings = docs.select(F.explode(F.split(text_of(text_col), "[^A-Za-z0-9+/_-]+")).alias("word"))
    words = strings.filter(F.length("word").between(3, 19) & F.rlike("word", F.lit("^[A-Za-z]+$"))).select(F.lower("word").alias("word")).distinct()
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    counts = np.ones((26, 26))
    for r in words.select(pair.alias("pair")).groupBy("pair").count().collect():
        counts[LOWER.index(r["pair"][0]), LOWER.index(r["pair"][1])] += r["count"]
    return np.log(counts / counts.mean())


def randomness(value: Column, written: np.ndarray) -> Column:
    """Joint p-value of the four tests against random symbols of the inferred encoding."""
    centred = written - written.mean()
    # Neighbouring pairs share a letter, so their odds are correlated.
    variance_of_odds = float((centred**2).mean() + 2 * (centred.mean(axis=0) * centred.mean(axis=1)).mean())
    odds = F.lit(centred.ravel().tolist())
    sixteen = next(iter(ENCODINGS.values()))

    def encoded(text: Column) -> Column:
        alphabet = F.coalesce(*[F.when(F.rlike(text, F.lit(pattern)), symbols) for pattern, symbols in ENCODINGS.items()])
        is_hex = alphabet == sixteen
        return F.struct(alphabet.alias("alphabet"), F.when(is_hex, F.lower(F.translate(text, "-", ""))).otherwise(F.translate(text, "-_", "+/")).alias("text"))

    def places(symbols: Column | str, text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.instr(symbols, F.substr(text, i, F.lit(1))) - 1)

    def numbered(e: Column) -> Column:
        return F.struct(
            F.length(e["alphabet"]).alias("k"), F.length(e["text"]).cast("double").alias("n"), places(e["alphabet"], e["text"]).alias("symbols"),
            F.when(e["alphabet"] != sixteen, places(F.lit(LOWER), F.lower(e["text"]))).otherwise(F.array().cast("array<int>")).alias("letters"),
        )

    def neighbours(x: Column) -> Column:
        return F.zip_with(F.slice(x, 1, F.greatest(F.size(x) - 1, F.lit(0))), F.slice(x, 2, F.size(x)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def paired(e: Column) -> Column:
        letters = F.filter(neighbours(e["letters"]), lambda p: (p["a"] >= 0) & (p["b"] >= 0))
        return F.struct(e["k"], e["n"], e["symbols"], neighbours(e["symbols"]).alias("pairs"), letters.alias("letters"))

    def battery(e: Column) -> Column:
        k, n, symbols, pairs = e["k"], e["n"], e["symbols"], e["pairs"]
        squares = F.aggregate(
            F.array_distinct(symbols), F.lit(0.0), lambda t, s: t + F.pow(n - F.size(F.array_remove(symbols, s)), F.lit(2))
        )
        spread = 2 / (9 * (k - 1))
        chi = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        runs = F.size(F.filter(pairs, lambda p: (p["a"] < k / 2) != (p["b"] < k / 2)))
        run_score = (runs - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, variance = (k - 1) / 2, (k * k - 1) / 12
        products = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - middle) * (p["b"] - middle))
        serial = products / (variance * F.sqrt(n - 1))
        likelier = F.aggregate(e["letters"], F.lit(0.0), lambda t, p: t + F.get(odds, p["a"] * 26 + p["b"]))
        word_score = likelier / F.sqrt(F.greatest(F.size(e["letters"]) * variance_of_odds, F.lit(1e-9)))
        one_sided = F.pow(F.greatest(chi, F.lit(0.0)), F.lit(2)) + F.pow(F.greatest(word_score, F.lit(0.0)), F.lit(2))
        joint = one_sided + F.pow(run_score, F.lit(2)) + F.pow(serial, F.lit(2))
        score = (F.pow(joint / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / math.sqrt(2 / 27)
        return F.when(n > 1, 1 / (1 + F.exp(1.702 * score))).otherwise(0.0)

    found = F.array(value)
    for step in (encoded, numbered, paired, battery):
        found = F.transform(found, step)
    return found[0]


def length_class(value: Column) -> Column:
    """Tens of characters, 80 and more as one."""
    return F.least(F.floor(F.length(value) / 10), F.lit(8)).cast("int")


def cutoffs(scored: DataFrame, missed: float, most_missed: float, false_share: float) -> dict[int, float]:
    """The p-value from which strings count as random, for each class of lengths among the ``scored`` strings.

    Random strings are as frequent on every part of the scale as above one half. What lies above a cutoff beyond that
    are words taken for keys. The cutoff is the lowest from ``missed`` on at which they are at most ``false_share`` of
    all taken, and ``most_missed`` if there is none. Each different string counts once.
    """
    strings = scored.select(F.explode("scored").alias("s")).select(F.col("s.span.value").alias("value"), "s.p").dropDuplicates(["value"])
    levels = strings.groupBy(length_class(F.col("value")).alias("class"), F.floor(F.col("p") * 100).cast("int").alias("level")).count()
    counts = np.zeros((9, 101))
    for r in levels.collect():
        counts[r["class"], r["level"]] = r["count"]
    found = {}
    for size, by_level in enumerate(counts):
        evenly = by_level[50:].sum() / 50
        for level in range(round(100 * missed), round(100 * most_missed) + 1):
            taken = by_level[level:].sum()
            if taken - evenly * (100 - level) <= false_share * taken:
                break
        found[size] = level / 100
    return found


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", missed: float = 0.05, most_missed: float = 0.1,
            false_share: float = 0.1) -> DataFrame:
    """(doc_id, found, spans): spans of known forms, and all spans with the random strings (kind ``random``) apart from them.

    About the share ``missed`` of random strings is not told from words, or up to ``most_missed`` where it takes that to
    keep words to ``false_share`` of what is taken (see :func:`cutoffs`). Null and empty texts have no secrets; repeated
    rows are searched each; an empty table gives no rows.
    """
    text = text_of(text_col)
    written = written_pairs(docs, text_col)
    scanned = docs.select(F.col(id_col).alias("doc_id"), known_forms(text).alias("found"), long_strings(text).alias("long"))
    tested = F.transform(spans.apart(F.col("long"), F.col("found")), lambda s: F.struct(s.alias("span"), randomness(s["value"], written).alias("p")))
    scored = staged(scanned.select("doc_id", "found", tested.alias("scored")), "secrets")
    limits = cutoffs(scored, missed, most_missed, false_share)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    taken = F.filter("scored", lambda s: s["p"] >= limit[length_class(s["span"]["value"])])
    return scored.select("doc_id", "found", F.concat("found", longest(F.transform(taken, lambda s: s["span"]))).alias("spans"))
