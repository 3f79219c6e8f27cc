"""The corpus operators applied to the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import language, mixing, packing, personal_data, piecewise, quality, secrets, simhash, spans, toxicity
from demandkit.llm import token_counts as tokens
from demandkit.llm.common import documents, held_out, labels


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes and byte-level BPE tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.token_counts(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4,096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint and its group of documents linked by at most four differing bits."""
    groups = simhash.near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs the sources 3, 1, 2 in turn."""
    queued = mixing.queue_documents(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixing.words_taken(queued).select("doc_id", "size", "source_size", "target", "taken", "finish")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the documents with a known one."""
    docs = documents(spark, data_dir)
    model = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the fingerprints of a document, of its half-replaced text and of the next document are."""
    return piecewise.fingerprint_edits(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, toxicity_model(docs, labels(spark, data_dir)))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labelled: DataFrame) -> toxicity.Model | None:
    return toxicity.fit(toxicity.labelled_texts(docs, labelled.filter(~held_out(F.col("doc_id")))))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it lies within the bulk of its language and source."""
    return quality.judged(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds mail and network addresses, card and phone numbers."""
    return span_digest(personal_data.personal_data(documents(spark, data_dir)), personal_data.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other random strings."""
    return span_digest(secrets.secrets(documents(spark, data_dir)), secrets.KINDS)


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind and a checksum of the spans of exact forms, and the list of all spans."""
    return found.select(
        "doc_id", *[spans.count(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans.listed(F.col("found")).cast("binary"), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"),
    )
