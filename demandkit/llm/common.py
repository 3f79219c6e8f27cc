"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.session import new_run_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents kept out of every model's training data."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the files.

    Cuts the lineage, so several readers share one computation and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_tokenizer(path: str):
    """The tokenizer in a ``tokenizers`` JSON file, single-threaded inside a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text before single spaces, so a task holds the words of one segment at a time."""
    start = 0
    while len(text) - start > size:
        cut = _WORD_START.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text
