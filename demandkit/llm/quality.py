"""Quality rules whose cutoffs follow from the documents themselves.

Every document is measured once. Mergeable quantile sketches of the measures,
one per language and source, give each group its own cutoffs: far above or
below the bulk of the group. Groups too small to know their bulk use the
merged sketch of their language, and small languages that of all documents.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import staged, text_of

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_marks long, n_upper long"
SYMBOLS = b"#*$%&|<>"
#: Signs of shouting and chat junk, counted beside the symbols.
MARKS = b"!?=~^_+@\\/{}[]"


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """How many words lie in a window of ``window`` words that occurs more than once in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (codes[k : k + n] ^ codes[k : k + n] >> np.uint64(29))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(again)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are separated by ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    word_bytes = sum(map(len, words))
    inner = len(data) - len(data.translate(None, b"".join(bytes([b]) for b in range(128, 192))))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(signs: bytes) -> int:
        return len(data) - len(data.translate(None, signs))

    upper = count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (
        len(words), word_bytes - inner, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), count(MARKS), upper,
    )


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the column ``m``, a struct of ``MEASURES``."""

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")], dtype="int64")

    return docs.withColumn("m", measures(text_of(text_col)))


def rates() -> dict[str, Column]:
    """The judged values: shares per word, and the mean word length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
        "marks": F.col("n_marks") / words,
        "upper": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


#: Least distance between the quartiles and a cutoff, for measures that are the same for most of a group.
SLACK = {"word_length": 2.0, "symbols": 0.25, "dup_lines": 0.02, "repeats": 0.2, "marks": 0.25, "upper": 0.2}


def cutoffs(measured_docs: DataFrame, keys: list[str], reach: float = 4.0, least: int = 200) -> DataFrame:
    """(keys, low_*, high_*): quartiles widened by ``reach`` times their distance, from the finest sketch with ``least`` documents."""
    names = list(rates())
    parts = measured_docs.groupBy(*keys).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(c) for c, r in rates().items()])
    parts = staged(parts, "quality_sketches")
    levels, out = [keys, keys[:1], []], parts
    for depth, level in enumerate(levels):
        merged = parts.groupBy(*level).agg(F.sum("n").alias(f"n{depth}"), *[F.kll_merge_agg_double(c).alias(f"{c}{depth}") for c in names])
        merged = merged.withColumnsRenamed({k: f"_{k}" for k in level})
        on = [out[k].eqNullSafe(merged[f"_{k}"]) for k in level]
        out = (out.join(merged, on) if on else out.crossJoin(merged)).drop(*[f"_{k}" for k in level])
    limits = []
    for c in names:
        best = F.when(F.col("n0") >= least, F.col(f"{c}0")).when(F.col("n1") >= least, F.col(f"{c}1")).otherwise(F.col(f"{c}2"))
        q1, q3 = (F.kll_sketch_get_quantile_double(best, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(F.lit(reach) * (q3 - q1), F.lit(SLACK[c]))
        limits += [(q1 - room).alias(f"low_{c}"), (q3 + room).alias(f"high_{c}")]
    return out.select(*keys, *limits)


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Measure every document and judge it: (doc_id, measures, base_failed, kept).

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated passages. The others are kept unless a measure lies beyond the
    cutoffs of their language and source (null is a value of its own). Null and
    empty texts have no words and fail; repeated rows count each; an empty
    table gives no rows.
    """
    language, source = keys
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(language).alias("_lang"), F.col(source).alias("_source"), F.col(text_col).alias("text"))
    rows = staged(measured(picked).select("doc_id", "_lang", "_source", "m.*"), "quality_measures")
    limits = cutoffs(rows, ["_lang", "_source"]).withColumnsRenamed({"_lang": "l", "_source": "s"})
    inside = F.lit(True)
    for name, rate in rates().items():
        inside &= rate.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    joined = rows.join(limits, rows["_lang"].eqNullSafe(limits["l"]) & rows["_source"].eqNullSafe(limits["s"]))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
    )
