"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides, and
returns documents again; the last returns the packed pieces. A stage reads the
columns of :data:`COLUMNS` and ignores others, judges each row for itself,
takes a null text as an empty one and gives no rows for an empty table.
``run`` applies the stages in order and writes each result to the cluster's shared folder, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import mixing, packing, personal_data, queries, simhash, toxicity
from demandkit.llm.common import documents, labels, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not call toxic."""
    model = queries.toxicity_model(docs.select("doc_id", "text"), labels(spark, sf_dir))
    return toxicity.toxicity_scores(docs.select(*COLUMNS), model).filter("toxicity < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with near-equal fingerprints: that with the smallest id.

    A document is told by its id and text together, so texts that share an id, or have none, are judged one by one. Of
    repeated rows one is kept.
    """
    keyed = docs.select(*COLUMNS).withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    groups = staged(simhash.near_duplicates(keyed, id_col="_key").select(F.col("doc_id").alias("_key"), "component_id"), "corpus_groups")
    dropped = groups.filter("_key != component_id").select("_key").distinct()
    repeated = groups.filter("_key = component_id").groupBy("_key").count().filter("count > 1").select("_key")
    kept = keyed.join(dropped, "_key", "left_anti")
    if repeated.isEmpty():
        return kept.select(*COLUMNS)
    once = kept.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.min(F.struct(*COLUMNS)).alias("d")).select("d.*")
    return kept.join(repeated, "_key", "left_anti").select(*COLUMNS).union(once)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; null texts stay null."""
    redacted = personal_data.redacted(docs.select(*COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order and number in which a mixture of the sources takes them."""
    return mixing.mixed_documents(mixing.queue_documents(docs.select(*COLUMNS)), COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids.

    The word cache is a third of its usual size: the Python workers still hold
    what earlier stages loaded.
    """
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), cache_size=500_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
