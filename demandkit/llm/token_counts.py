"""Exact token counts by table lookup, without moving any piece of text between tasks.

A byte-level BPE tokenizer never merges across the start of a word, so the
token count of a text is the sum over its words of a value that depends on the
word alone. The values of frequent words are computed once and broadcast; each
Python worker encodes the other words when it first meets them and remembers
the result for its later tasks. Which words are frequent is known from one
bounded summary per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import load_tokenizer, segments, text_of

#: Tokenizers count Python's white space as such, except for the four separators.
SPACE, SIGN = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: Longer words, such as clauses written without spaces, are encoded each time and never kept.
LONGEST = 64
#: Summaries that one task merges.
FAN_IN = 32

_caches: dict[str, dict[str, int]] = {}
_tokenizers: dict[str, object] = {}


def chunks_of(tokenizer) -> re.Pattern:
    """A word with the space before it, or white space that belongs to no word.

    Text ends at a special string, so the white space before one stays whole.
    """
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    before = f"{SPACE}{{2,}}(?={special})|" if special else ""
    return re.compile(f"{before} ?{SIGN}+|{SPACE}+(?!{SIGN})|{SPACE}+")


def most_frequent(seen: Counter[str], size: int) -> Counter[str]:
    """The ``size`` most frequent words, each less the count of the next one.

    Sums of such summaries, cut again, still hold every word that makes up at
    least one in ``size`` of all words counted (Misra and Gries).
    """
    if len(seen) <= size:
        return seen
    counts = np.fromiter(seen.values(), "int64", len(seen))
    floor = int(np.partition(counts, -size - 1)[-size - 1])
    return Counter({word: n - floor for word, n in seen.items() if n > floor})


def frequent_words(docs: DataFrame, tokenizer_path: str, text_col: str, size: int) -> list[str]:
    """At most ``size`` words, among them all that are frequent in the whole table.

    Every task sums its words up in one row of bounded size, and rows are
    merged ``FAN_IN`` at a time until one is left. No word is sent by itself.
    """

    def summary(seen: Counter[str]) -> pd.DataFrame:
        top = most_frequent(seen, size)
        return pd.DataFrame({"words": [list(top)], "counts": [list(top.values())]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        chunks = chunks_of(load_tokenizer(tokenizer_path))
        for batch in batches:
            for text in batch["text"]:
                for part in segments(text):
                    seen.update(chunks.findall(part))
                    if len(seen) > 4 * size:
                        seen = most_frequent(without_long(seen), size)
        yield summary(without_long(seen))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"], strict=True):
                seen.update(dict(zip(words, counts.tolist(), strict=True)))
                seen = most_frequent(seen, size)
        yield summary(seen)

    schema = "words array<string>, counts array<long>"
    texts = docs.select(text_of(text_col).alias("text"))
    summaries, n = texts.mapInPandas(count, schema), texts.rdd.getNumPartitions()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        summaries = summaries.repartition(n).mapInPandas(merge, schema)
    last = summaries.repartition(1).mapInPandas(merge, schema).first()
    return last["words"] if last else []


def without_long(seen: Counter[str]) -> Counter[str]:
    return Counter({word: n for word, n in seen.items() if len(word) <= LONGEST})


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 1024,
    table_size: int = 50_000,
    cache_size: int = 1_000_000,
) -> DataFrame:
    """Count the tokens of every text: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library, on a path that executors can read. Special strings inside a text
    count as the library counts them. A worker's memory holds at most
    ``table_size + cache_size`` words of up to ``LONGEST`` characters; when the
    cache is full it starts anew.
    Null and empty texts have no tokens; repeated rows are counted each; an
    empty table gives an empty result.
    """
    frequent = frequent_words(docs, tokenizer_path, text_col, table_size)
    encoded = load_tokenizer(tokenizer_path).encode_batch_fast(frequent, add_special_tokens=False)
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent, map(len, encoded), strict=True)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizers.setdefault(tokenizer_path, None) or load_tokenizer(tokenizer_path)
        _tokenizers[tokenizer_path] = tokenizer
        known = _caches.setdefault(tokenizer_path, {})
        known.update(table.value)
        pattern = chunks_of(tokenizer)

        def tokens(text: str) -> int:
            chunks = pattern.findall(text)
            new = list(set(chunks).difference(known))
            if new:
                if len(known) > table_size + cache_size:
                    known.clear()
                    known.update(table.value)
                    new = list(set(chunks).difference(known))
                encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, map(len, encoded), strict=True))
            total = sum(map(known.__getitem__, chunks))
            for word in new:
                if len(word) > LONGEST:
                    del known[word]
            return total

        for texts in batches:
            yield pd.Series([sum(map(tokens, segments(text))) for text in texts], dtype="int64")

    text = text_of(text_col)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
