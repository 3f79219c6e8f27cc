"""Language identification that treats a document as a mixture of languages.

Byte trigrams of known documents give each language a likelihood for any
stretch of text. Expectation-maximisation over a document's stretches estimates
the share of each language; a language stays in the set only if it raises the
likelihood by more than its penalty. The largest share names the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import text_of

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Trigrams in a stretch, the unit that is written in one language.
STRETCH = 48

_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, everything but letters read as a space."""
    b = np.frombuffer(f" {text} ".lower().encode("utf-8", "surrogatepass").translate(_SPACES), dtype=np.uint8).astype(np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.int32)


def mixture(stretches: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the columns (languages) and the log-likelihood of the rows under them."""
    top = stretches.max(axis=1)
    likely = np.exp(stretches - top[:, None])
    share = np.full(stretches.shape[1], 1 / stretches.shape[1])
    for _ in range(rounds):
        parts = likely * share
        new = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        if np.abs(new - share).max() < 1e-3:
            break
        share = new
    return share, float(np.log(likely @ share).sum() + top.sum())


def shares(stretches: np.ndarray) -> np.ndarray:
    """Language shares over the set that the penalised likelihood prefers, grown from the best single language."""
    totals = stretches.sum(axis=0)
    order = np.argsort(-totals, kind="stable")
    out = np.zeros(len(totals))
    if (stretches[:, order[0]] >= stretches.max(axis=1)).all():  # no other set can be likelier
        out[order[0]] = 1
        return out
    chosen, found, best = order[:1], np.ones(1), totals[order[0]]
    first, _ = mixture(stretches)
    order = np.concatenate((chosen, [i for i in np.argsort(-first, kind="stable") if i != chosen[0]]))
    for size in range(2, len(order) + 1):
        share, likelihood = mixture(stretches[:, order[:size]])
        if likelihood - 0.5 * np.log(len(stretches) + 1) - 2 <= best:
            break
        chosen, found, best = order[:size], share, likelihood
    out[chosen] = found
    return out


def classify(text: str, tables: np.ndarray) -> tuple[int, float]:
    """Index of the main language and its score: its share times its probability against the others; -1 without letters."""
    if not any(map(str.isalpha, text)):
        return -1, 0.0
    codes = trigrams(text)
    starts = np.arange(0, max(len(codes) - STRETCH // 2, 1), STRETCH)
    stretches = np.stack([np.add.reduceat(t[codes], starts) for t in tables], axis=1).astype(np.float64)
    share = shares(stretches)
    main = int(share.argmax())
    totals = stretches.sum(axis=0)
    odds = 1 / np.exp(np.clip(totals - totals[main], -700, 50)).sum()
    return main, float(share[main] * max(odds, 1 / len(tables)) if share[main] < 1 else odds)


def fit(labelled: DataFrame, max_docs: int = 4_000) -> tuple[list[str], np.ndarray]:
    """Log-likelihood tables from (text, lang): about ``max_docs`` different texts of each language, chosen by a hash.

    Copies of a text count once. Rows without text or language are ignored.
    """
    known = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter("text IS NOT NULL AND lang IS NOT NULL")
    different = known.select("lang", "hash").distinct()
    sizes = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((0, BUCKETS), dtype=np.float32)
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, max_docs / sizes[lang]))])
    chosen = known.filter(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    sample = chosen.dropDuplicates(["lang", "hash"]).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "code": at, "n": n[at]})

    counts = sample.mapInPandas(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(langs), BUCKETS), 0.05)
    np.add.at(table, (counts["lang"].map(langs.index).to_numpy(dtype=int), counts["code"].to_numpy(dtype=int)), counts["n"].to_numpy())
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``language`` (struct of ``lang_pred`` and ``score``) to documents with a ``text`` column.

    Texts that are null or have no letter get ``und`` with score 0, as do all
    texts if the model knows no language. Only the text is read.
    """
    langs, shared = model[0], docs.sparkSession.sparkContext.broadcast(model[1])

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [classify(t, shared.value) if langs else (-1, 0.0) for t in texts]
        return pd.DataFrame({"lang_pred": [langs[i] if i >= 0 else UNKNOWN for i, _ in found], "score": [s for _, s in found]})

    return docs.withColumn("language", identify(text_of("text")))
