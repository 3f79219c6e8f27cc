"""The stages of the corpus pipeline on odd rows and on documents made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

WORDS = [f"word{i}" for i in range(400)]


def rows_of(df):
    return Counter(map(tuple, df.select(*pipeline.COLUMNS).collect()))


def text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_texts_that_share_an_id_are_judged_one_by_one(spark, small_dir):
    copied = text(1)
    rows = [
        (1, copied, "en", "a", 0), (2, copied, "en", "a", 0), (2, text(2), "en", "a", 0),  # id 2: a copy, and a text of its own
        (3, text(3), "en", "a", 0), (3, text(4), "en", "a", 0), (None, text(5), None, None, None), (None, copied, "en", "b", 0),
        (4, text(6), "en", "a", 0), (4, text(6), "en", "a", 0), (5, None, "en", "a", None), (6, "", "en", "a", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = rows_of(pipeline.drop_near_duplicates(spark, docs, small_dir))
    # Of the copies the row without an id has the smallest key, and texts without words are one group.
    assert kept == Counter([rows[2], rows[3], rows[4], rows[5], rows[6], rows[7], rows[9]])


@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES[:4])
def test_stages_return_documents(spark, small_dir, odd_docs, no_docs, name, stage):
    found = stage(spark, odd_docs, small_dir)
    assert found.columns == pipeline.COLUMNS
    before, after = rows_of(odd_docs), rows_of(found)
    if name == "near_duplicates":
        assert set(after) <= set(before) and max(after.values()) == 1
    elif name != "mixing":  # nothing here is toxic or personal, so all rows stay
        assert sorted(map(str, (k[:1] for k in after.elements()))) == sorted(map(str, (k[:1] for k in before.elements())))
    assert stage(spark, no_docs, small_dir).count() == 0


def test_last_stage_packs_every_token_once(spark, small_dir, odd_docs, no_docs):
    pieces = pipeline.pack_sequences(spark, odd_docs, small_dir).collect()
    assert Counter(r["doc_id"] for r in pieces if r["start"] == 0) == Counter(r["doc_id"] for r in odd_docs.collect())
    assert pipeline.pack_sequences(spark, no_docs, small_dir).count() == 0


def test_toxic_documents_go(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    marked = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    kept = {r["doc_id"] for r in pipeline.drop_toxic(spark, docs, small_dir).collect()}
    clean = {i for i, toxic in marked.items() if toxic == 0}
    assert len(clean & kept) >= 0.98 * len(clean)
