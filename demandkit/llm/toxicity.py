"""Toxic documents by a subsequence string kernel, whose SVM runs as one table lookup per gapped subsequence.

The kernel compares two strings by the four-letter subsequences that they
share, gaps allowed and each weighted by ``DECAY`` to the length it spans, so
an insult still matches with letters inserted. Texts are also read at every
second letter, so an insult matches with a sign after each letter. An SVM over Nyström features of
this kernel is a weighted sum of kernel values with the landmark strings,
which equals one weight per subsequence. The trained model is that table; a
document's score is its strongest stretch of ``WINDOW`` letters.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import staged, text_of

DECAY, REACH, WINDOW = 0.25, 5, 8
GAPS = [(a, b, c, DECAY ** (c - 3)) for a, b, c in combinations(range(1, REACH + 1), 3)]

#: Bytes to 5-bit letters: a-z in either case, digits and signs often used for a letter, six classes for bytes of
#: other letters, 0 for white space. Everything else is left out, so marks between letters don't separate them.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_CLASSES = bytearray(256)
for _byte in range(256):
    _char = _LOOKALIKES.get(chr(_byte), chr(_byte).lower() if _byte < 128 else "")
    _CLASSES[_byte] = ord(_char) - 96 if "a" <= _char <= "z" else 27 + _byte % 5 if 128 <= _byte < 192 else 0
_LEFT_OUT = bytes(
    b for b in range(256) if b >= 192 or (b < 128 and not chr(b).isalpha() and not chr(b).isspace() and chr(b) not in _LOOKALIKES)
)


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass").translate(bytes(_CLASSES), _LEFT_OUT), dtype=np.uint8)


def readings(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """All letters, and every second one from either start: there an insult with a space or letter after each letter is whole."""
    return x, x[::2], x[1::2]


def subsequences(x: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """For every allowed set of gaps: the subsequence (20 bits) that starts at each letter, and its weight."""
    x = np.concatenate((x, np.zeros(REACH, dtype=np.uint8))).astype(np.int32)
    n = len(x) - REACH
    first, second, third = x[:n] << 15, x << 10, x << 5
    return [(first | second[a : a + n] | third[b : b + n] | x[c : c + n], weight) for a, b, c, weight in GAPS]


def window_scores(x: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of the subsequence weights that start in each stretch of ``WINDOW`` letters."""
    at = np.zeros(len(x) + 1)
    for codes, weight in subsequences(x):
        at[1:] += weight * table[codes]
    total = np.cumsum(at)
    return total[min(WINDOW, len(x)) :] - total[: len(total) - min(WINDOW, len(x))]


def strongest(text: str, table: np.ndarray, size: int = 1 << 20) -> float:
    """The highest window score of a whole text; long texts are read in overlapping parts."""
    parts = [x[max(0, i - WINDOW - REACH) : i + size] for x in readings(letters(text)) for i in range(0, max(len(x), 1), size)]
    return float(max(window_scores(p, table).max() for p in parts))


@dataclass
class Model:
    """``table``: a weight per subsequence. The score is logistic(slope * strongest stretch + offset)."""

    table: np.ndarray
    slope: float
    offset: float


def kernel_features(strings: list, known: np.ndarray, projection: np.ndarray | None = None, block: int = 256) -> np.ndarray:
    """Weighted counts of the ``known`` subsequences in each string (text or letters), projected if asked for."""
    place = np.full(1 << 20, len(known), dtype=np.int64)
    place[known] = np.arange(len(known))
    gap, out = np.zeros(REACH, dtype=np.uint8), []
    for first in range(0, len(strings), block):
        parts = [np.concatenate((letters(s) if isinstance(s, str) else s, gap)) for s in strings[first : first + block]]
        rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts]) * (len(known) + 1)
        counts = np.zeros(len(parts) * (len(known) + 1))
        for codes, weight in subsequences(np.concatenate(parts)):
            counts += np.bincount(rows + place[codes], minlength=len(counts)) * weight
        features = counts.reshape(len(parts), -1)[:, :-1]
        out.append(features if projection is None else features @ projection)
    return np.concatenate(out)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 20) -> tuple[np.ndarray, float]:
    """Weights and offset of a squared-hinge SVM, by Newton steps over the rows inside the margin; classes weigh alike."""
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float64)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def train_table(toxic: list[str], clean: list[str], landmarks: list[str], rounds: int = 4, penalty: float = 1e-4) -> np.ndarray:
    """Subsequence weights from labelled strings.

    The clean strings start as their first stretch; every round adds the
    stretches that the last table took for toxic ones.
    """
    known = np.unique(np.concatenate([codes for mark in landmarks for codes, _ in subsequences(letters(mark))]))
    marks = kernel_features(landmarks, known)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    keep = values > 1e-6 * values[-1]
    nystroem = marks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    table, read = np.zeros(1 << 20, dtype=np.float32), [letters(c) for c in clean]
    positive = kernel_features(toxic, known, nystroem)
    negative = kernel_features([c[:WINDOW] for c in clean], known, nystroem)
    for _ in range(rounds):
        w, offset = linear_svm(np.concatenate((positive, negative)), np.repeat([1.0, -1.0], [len(positive), len(negative)]), penalty)
        table[known] = nystroem @ w
        hard = set()
        for x in read:
            scores = window_scores(x, table)
            at = int(scores.argmax())
            if scores[at] + offset > -0.9:
                hard.add(x[at : at + WINDOW].tobytes())
        if not hard:
            break
        negative = np.concatenate((negative, kernel_features([np.frombuffer(h, dtype=np.uint8) for h in sorted(hard)], known, nystroem)))
    return table


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset of P(y = 1) over one feature; a small ridge keeps separable classes finite."""
    a = np.column_stack((x, np.ones(len(x))))
    w, ridge = np.zeros(2), np.diag([1e-3, 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p) + 1e-6)[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
        w -= step / max(1, np.abs(step).max() / 2)  # separable classes would overshoot
    return float(w[0]), float(w[1])


def covering_words(documents: list[set[str]], times: int = 2, least: int = 3) -> list[str]:
    """Few words that each document has ``times`` of, most shared first.

    Every toxic document holds insults, while its other words, however telling
    by count, come from copies of one text and cover nothing new.
    """
    left, out = [[set(d), 0] for d in documents], []
    while True:
        counts = Counter(w for words, n in left if n < times for w in words)
        word, n = max(counts.items(), key=lambda c: (c[1], c[0]), default=("", 0))
        if n < least:
            return out
        out.append(word)
        for doc in left:
            if word in doc[0]:
                doc[0].discard(word)
                doc[1] += 1


def labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int = 3_000) -> DataFrame:
    """(text, toxic) of at most ``max_docs`` labelled documents of each class, chosen by a hash of their ids.

    Only ids and labels are sorted; the texts of those chosen are picked where
    the documents are read. Rows without an id or a label are ignored.
    """
    known = labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL").distinct()
    picked = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for c in (0, 1)]
    return docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic")


def fit(labelled: DataFrame, max_docs: int = 3_000, max_toxic: int = 2_000, max_clean: int = 6_000, clean_marks: int = 250) -> Model | None:
    """Train on (text, toxic 0/1): at most ``max_docs`` documents of each class, chosen by a hash of the text.

    Words over ten times as frequent in toxic documents as in clean ones are
    reduced to those that cover the toxic documents; they and the commonest
    clean words are the landmarks. Training strings are the marked words of
    toxic documents and the sentences of clean ones, at most ``max_toxic`` and
    ``max_clean``. Returns None if either class or such words are missing.
    """
    labelled = labelled.select(text_of("text").alias("text"), "toxic").filter("toxic IS NOT NULL")
    turn = F.xxhash64("text")
    picked = [labelled.filter(F.col("toxic") == c).orderBy(turn).limit(max_docs) for c in (0, 1)]
    sample = staged(picked[0].union(picked[1]), "toxicity_sample")
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]", ""), r"\s+"))
    found = sample.select(turn.alias("doc"), "toxic", F.explode(words).alias("word")).filter(F.length("word").between(3, 24))
    rates = staged(found.groupBy("word").agg(*[F.sum((F.col("toxic") == c).cast("long")).alias(f"n{c}") for c in (0, 1)]), "toxicity_words")
    telling = rates.filter((F.length("word") > 3) & (F.col("n1") >= 3) & (F.col("n1") / totals[1] > 10 * F.col("n0") / totals[0]))
    telling = telling.orderBy(F.desc("n1"), "word").limit(5_000).select("word")
    sets = found.filter("toxic = 1").join(F.broadcast(telling), "word").groupBy("doc").agg(F.collect_set("word").alias("words"))
    marks = covering_words([set(r["words"]) for r in sets.collect()])
    if not marks:
        return None
    common = [r["word"] for r in rates.orderBy(F.desc("n0"), "word").limit(clean_marks).collect()]
    parts = sample.select("toxic", F.posexplode(F.split("text", r"[.!?\n]+")).alias("at", "s")).filter("length(s) > 2")
    mixed = F.xxhash64("s", "at")
    # Long sentences serve in pieces.
    pieces = F.explode(F.regexp_extract_all("s", F.lit("(?s).{1,400}"), F.lit(0))).alias("s")
    clean = parts.filter("toxic = 0").select("at", pieces).orderBy(mixed).limit(max_clean).select("s")
    toxic = (
        parts.filter("toxic = 1")
        .select("at", F.explode(F.split("s", r"\s+")).alias("s"))
        .filter(F.regexp_replace(F.lower("s"), r"[^\p{L}]", "").isin(marks))
        .orderBy(mixed)
        .limit(max_toxic)
    )
    table = train_table([r["s"] for r in toxic.collect()], [r["s"] for r in clean.collect()], marks + [w for w in common if w not in marks])
    scored = strongest_of(sample, table).select("strongest", "toxic").collect()
    slope, offset = logistic_fit(np.array([r["strongest"] for r in scored]), np.array([r["toxic"] for r in scored]))
    return Model(table, slope, offset)


def strongest_of(docs: DataFrame, table: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([strongest(t, shared.value) for t in texts], dtype="float64")

    return docs.withColumn("strongest", score(text_of("text")))


def toxicity_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents with a ``text`` column; an input column of that name is replaced.

    Null and empty texts get the score of a text without any insult. Without a
    model every score is 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    logit = F.lit(model.slope) * F.col("strongest") + F.lit(model.offset)
    return strongest_of(docs.drop("strongest"), model.table).withColumn("toxicity", 1 / (1 + F.exp(-logit))).drop("strongest")
