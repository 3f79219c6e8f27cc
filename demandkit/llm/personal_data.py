"""Personal data: exact formats, and near misses that boosted trees recognise by form and context.

Two generators with high recall propose spans that may overlap: anything like
a mail address and any long run of digits and separators. Those that an exact
rule confirms, also rewritten into forms that the rules don't match, teach
gradient-boosted trees what such data looks like and what stands around it; the
rule's own checks (checksum, value ranges) are not among the features. Their
opposite are proposals that evidently mean something else: parts of codes,
numbers named as such, and dates. All others count as neither. Proposals are
taken if their score passes a threshold per kind, above which nearly all proposals
of known meaning are personal data. The trees run as SQL expressions inside the
scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm import spans
from demandkit.llm.common import staged, text_of

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers only save steps: matches are those of the plain patterns
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card [0-9]([ -]?[0-9])+ of 14 digits or more                phone \+[0-9][ ().0-9-]+[0-9]
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])[0-9](?:[ -]?+[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

LIKE_EMAIL = r"(?<![^\s@])(?:(?!\(at\)|\[at\])[^\s@])++ ?(?:@|\(at\)|\[at\]) ?[^\s@]++"
LIKE_NUMBER = r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().-]{0,2}+[0-9]){7,}+"

#: Names of the data looked for, and what stands before a number that is named as something else; and dates.
OWN_NAME = r"(?i)mail|tel|phone|call|fax|mobil|cell|card|visa|karte|carte|tarjeta|host|addr"
OTHER_NAME = r"(?i)(?:\b(?:part|item|order|invoice|article|serial|version|build|isbn|issn|sku|ref|id|no|nr)\b[\s.:#=-]*|#)$"
DATE = r"^(?:(?:19|20)[0-9]{2}[ .-]?[01][0-9][ .-]?[0-3][0-9]|[0-3]?[0-9][ .-][0-3]?[0-9][ .-](?:19|20)[0-9]{2})(?![0-9])"
#: Per kind, other ways to write it: patterns and replacements, one after the other.
REWRITTEN = {
    "email": [[("@", "(at)")], [("@", "[at]")], [("@", " (at) ")]],
    "phone": [
        [(r"^\+", "")], [(r"^\+[0-9]{1,3}[ .-]+", "")], [(r"[ ().-]+|^\+", "-")], [(r"[ ().-]+", ".")],
        [(r"^\+[0-9]{1,3}[ .-]*\(?", "0"), (r"[ ().-]+", " ")],  # as dialled inside the country
    ],
    "card": [[(r"([0-9]{4})[ -]?(?=[0-9])", "$1-")], [(r"([0-9]{4})[ -]?(?=[0-9])", "$1 ")]],
}

FEATURES = ("length", "digits", "groups", "dots", "spaces", "dashes", "plus", "brackets", "at", "letter_before", "letter_after", "named", "other_name", "date")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    turned = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(turned, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def confirmed(text: Column) -> Column:
    """Spans of the exact rules."""
    digit = text.rlike("[0-9]")
    low = F.lit(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")
    email = spans.find(text, EMAIL, "email", 0, F.contains(text, F.lit("@")))
    ip = F.filter(spans.find(text, IP, "ip", 1, digit), lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.rlike(p, low)))
    card = F.filter(
        spans.find(text, CARD, "card", 2, digit), lambda s: F.length(digits(s["value"])).between(14, 19) & passes_luhn(digits(s["value"]))
    )
    phone = F.filter(
        spans.find(text, PHONE, "phone", 3, F.contains(text, F.lit("+"))), lambda s: F.length(digits(s["value"])).between(10, 15)
    )
    return F.concat(email, ip, card, phone)


def proposals(text: Column) -> Column:
    """Spans of the generators with the features of their form and context."""
    like_email = spans.find(text, LIKE_EMAIL, "email", 0, F.contains(text, F.lit("@")) | F.contains(text, F.lit("at)")) | F.contains(text, F.lit("at]")))
    numbers = spans.find(text, LIKE_NUMBER, "number", 1, text.rlike("[0-9]{2}"))

    def described(s: Column, parts: Column) -> Column:
        value, after = s["value"], spans.cut(parts, s["end"], F.lit(1))
        before = spans.cut(parts, F.greatest(s["start"] - 24, F.lit(0)), F.least(s["start"], F.lit(24)))

        def signs(pattern: str) -> Column:
            return F.regexp_count(value, F.lit(pattern)).cast("double")

        dots, n_digits = signs(r"\."), signs("[0-9]")
        number = F.when((dots == 3) & (n_digits <= 12), "ip").when(value.startswith("+") | value.startswith("(") | (n_digits < 13), "phone").otherwise("card")
        kind = F.when(s["kind"] == "email", "email").otherwise(number)
        in_code = F.rlike(before, F.lit(r"[\p{L}_=]$")) | F.rlike(after, F.lit(r"[\p{L}_=]"))
        # In "phone no" or "card id" the first word says what the number is.
        own, date = F.rlike(before, F.lit(OWN_NAME)), F.rlike(value, F.lit(DATE))
        other_name = F.rlike(before, F.lit(OTHER_NAME)) & ~own
        other = (s["kind"] == "number") & (in_code | other_name | date)
        columns = (
            F.length(value).cast("double"), n_digits, signs("[0-9]+"), dots, signs(" "), signs("-"), signs(r"\+"), signs(r"[()]"), signs("@"),
            F.rlike(before, F.lit(r"[\p{L}_=]$")).cast("double"),
            F.rlike(after, F.lit(r"[\p{L}_=]")).cast("double"),
            own.cast("double"), other_name.cast("double"), date.cast("double"),
        )
        return F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int").alias("rank"), s["end"].alias("end"),
            kind.alias("kind"), value.alias("value"), other.alias("other"), *[c.alias(n) for n, c in zip(FEATURES, columns, strict=True)],
        )

    return spans.given(spans.chunks(text), lambda parts: F.transform(F.concat(like_email, numbers), lambda s: described(s, parts)))


def rewritten(text: Column, found: Column) -> Column:
    """Proposals for the found spans in their context, each written in the other ways of its kind."""

    def forms(f: Column, parts: Column) -> Column:
        before = spans.cut(parts, F.greatest(f["start"] - 24, F.lit(0)), F.least(f["start"], F.lit(24)))
        after = spans.cut(parts, f["end"], F.lit(1))
        ways = [(kind, reduce(lambda v, step: F.regexp_replace(v, *step), steps, f["value"])) for kind, others in REWRITTEN.items() for steps in others]
        return F.array_compact(F.array(*[F.when(f["kind"] == kind, F.concat(before, value, after)) for kind, value in ways]))

    written = spans.given(spans.chunks(text), lambda parts: F.flatten(F.transform(found, lambda f: forms(f, parts))))
    described = F.flatten(F.transform(written, proposals))
    return F.filter(described, lambda p: ~p["other"])


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``found`` (confirmed spans), ``proposed`` (proposals, each with ``sure``: whether a rule confirmed it) and ``variants``."""
    text = text_of(text_col)
    scanned = docs.withColumn("found", confirmed(text)).withColumn("proposed", proposals(text))
    sure = spans.given(
        spans.by_place(F.col("found")), lambda placed: F.transform("proposed", lambda p: p.withField("sure", spans.touches(placed, p))))
    return scanned.withColumn("proposed", sure).withColumn("variants", rewritten(text, F.col("found")))


@dataclass
class Trees:
    """Boosted trees as nested (feature, threshold, left, right) tuples or leaf values, and a threshold per kind."""

    trees: list
    thresholds: dict[str, float]

    def score(self, p: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(p[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        return 1 / (1 + F.exp(-2 * sum(map(value, self.trees), F.lit(0.0))))


def read_tree(lines: Iterator[str], weight: float):
    """One tree of Spark's printed model."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return weight * float(line.split(":")[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = read_tree(lines, weight)
    next(lines)
    return int(feature), float(threshold), left, read_tree(lines, weight)


def train(scanned: DataFrame, max_rows: int = 20_000, rounds: int = 10, precision: float = 0.98) -> Trees | None:
    """Fit on at most ``max_rows`` proposals of known meaning, chosen by a hash; None without both personal data and others.

    The thresholds follow from the scores of all proposals. A kind without a threshold of the wanted precision gets none, and no spans.
    """
    known = F.filter("proposed", lambda p: p["sure"] | p["other"])
    # Numbers in codes also count without the letters beside them, so that their form is learned too.
    bare = F.transform(F.filter(known, lambda p: ~p["sure"]), lambda p: p.withField("letter_before", F.lit(0.0)).withField("letter_after", F.lit(0.0)))
    variants = F.transform("variants", lambda p: p.withField("sure", F.lit(True)))
    proposed = scanned.select(F.explode(F.concat(known, bare, variants)).alias("p")).select("p.*")
    rows = proposed.orderBy(F.xxhash64("value", "length", "start")).limit(max_rows)
    rows = staged(rows.select("kind", F.col("sure").cast("double").alias("label"), *FEATURES).coalesce(1), "personal_data_sample")
    if rows.select("label").distinct().count() < 2:
        return None
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features", "label").cache()
    model = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.3, seed=3).fit(data)
    data.unpersist()
    trees = [read_tree(iter(t.toDebugString.splitlines()[1:]), w) for t, w in zip(model.trees, model.treeWeights, strict=True)]
    found = Trees(trees, {})
    level = F.floor(found.score(F.struct(*FEATURES)) * 50) / 50
    above: dict[str, list[float]] = {}
    levels = proposed.groupBy("kind", level.alias("level")).agg(F.sum(F.col("sure").cast("double")).alias("sure"), F.count("*").alias("n"))
    for r in levels.orderBy(F.desc("level")).collect():
        total = above.setdefault(r["kind"], [0.0, 0.0])
        total[0] += r["sure"]
        total[1] += r["n"]
        if r["level"] >= 0.5 and total[0] >= precision * total[1]:
            found.thresholds[r["kind"]] = r["level"]
    return found


def selected(model: Trees | None) -> Column:
    """All spans to redact: the confirmed ones, and the proposals apart from them that the model takes."""
    found = F.col("found")
    if model is None or not model.thresholds:
        return found
    limit = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
    near = F.filter("proposed", lambda p: ~p["sure"] & (model.score(p) >= F.coalesce(limit[p["kind"]], F.lit(2.0))))
    plain = F.transform(near, lambda p: F.struct(p["start"], (p["rank"] - 1).alias("rank"), p["end"], p["kind"], p["value"]))
    return F.concat(found, plain.cast(spans.SPANS))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, found, spans): the confirmed spans and all selected spans of every document.

    Null and empty texts have none; repeated rows are searched each; an empty
    table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scanned = staged(scan(rows).drop("text"), "personal_data")
    return scanned.select("doc_id", "found", selected(train(scanned)).alias("spans"))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each selected span replaced by its kind, such as ``<EMAIL>``; null texts stay null."""
    model = train(staged(scan(docs.select(text_col), text_col).select("proposed", "variants"), "personal_data"))
    spotted = scan(docs, text_col)
    return spotted.withColumn(text_col, spans.replaced(F.col(text_col), selected(model))).select(*docs.columns)
