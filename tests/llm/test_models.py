"""Held-out accuracy of the trained models, and their results on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm import language, toxicity

#: Invented letter soup in two "languages" and invented insults; none of it is real text.
SYLLABLES = {"aa": ["the", "ing", "on", "er", "ha"], "bb": ["ción", "que", "ñar", "os", "ez"]}


@pytest.fixture(scope="module")
def soup(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(rng.integers(8, 80))]
        toxic = int(i % 7 == 0)
        if toxic:
            words[rng.integers(len(words))] = rng.choice(["blorkface", "zumpwit", "grumblex"])
        rows.append((i, " ".join(words) + ".", lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_languages_of_held_out_documents(soup):
    model = language.fit(soup.filter("doc_id % 5 != 0"))
    rows = language.predict(soup.filter("doc_id % 5 = 0"), model).collect()
    assert np.mean([r["language"]["lang_pred"] == r["lang"] for r in rows]) > 0.98
    assert all(0 <= r["language"]["score"] <= 1 for r in rows)


def test_a_mixed_text_shows_both_languages(soup):
    model = language.fit(soup)
    a, b = (" ".join(r["text"] for r in soup.filter(F.col("lang") == c).limit(20).collect()) for c in ("aa", "bb"))
    codes = language.trigrams(a + b[: len(a) // 2])
    starts = np.arange(0, len(codes) - language.STRETCH, language.STRETCH)
    share = language.shares(np.stack([np.add.reduceat(t[codes], starts) for t in model[1]], axis=1).astype(float))
    assert share == pytest.approx([2 / 3, 1 / 3], abs=0.06)


def test_texts_without_letters_have_no_language(odd_docs, odd_rows, soup, no_docs):
    rows = language.predict(odd_docs, language.fit(soup)).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert (r["language"]["lang_pred"] == language.UNKNOWN) == (not any(map(str.isalpha, r["text"] or "")))
    assert {r["language"]["lang_pred"] for r in language.predict(odd_docs, language.fit(no_docs)).collect()} == {language.UNKNOWN}


def test_toxic_held_out_documents_and_inserted_letters(spark, soup):
    model = toxicity.fit(soup.filter("doc_id % 5 != 0"))
    rows = toxicity.toxicity_scores(soup.filter("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in rows]) > 0.98
    tricks = ["theing on b.l.o.r.k.f.a.c.e thehaon", "onha zump-wit er", "the blorkxface onha", "ing BLORKFACE on"]
    tricks += ["theing on b l o r k f a c e thehaon", "onha bxlxoxrxkxfxaxcxe er", "ing z u m p w i t", "gqrquqmqbqlqeqxq on"]
    scored = toxicity.toxicity_scores(spark.createDataFrame([(t,) for t in tricks], "text string"), model)
    assert all(r["toxicity"] >= 0.5 for r in scored.collect())


def test_toxicity_of_odd_rows(odd_docs, odd_rows, soup, no_docs):
    scored = toxicity.toxicity_scores(odd_docs, toxicity.fit(soup)).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert all(r["toxicity"] < 0.5 for r in scored if not (r["text"] or "").strip())
    assert toxicity.fit(no_docs.withColumn("toxic", F.lit(1))) is None
    assert toxicity.toxicity_scores(odd_docs, None).filter("toxicity != 0").isEmpty()


def test_long_texts_are_read_to_the_end(soup):
    model = toxicity.fit(soup)
    text = "the ing onha er " * 2000
    parts = [toxicity.strongest(text + "blorkface", model.table, size) for size in (1 << 20, 999)]
    assert parts[0] == pytest.approx(parts[1]) and parts[0] > toxicity.strongest(text, model.table) + 1


def test_labelled_texts_are_bounded_by_class_and_skip_rows_without_id_or_label(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(None, "no id"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(40)] * 2 + [(None, 1), (41, None), (2, None)], "doc_id long, toxic int"
    )
    few = toxicity.labelled_texts(docs, labels, max_docs=5).collect()
    assert sorted(r["toxic"] for r in few if r["text"]).count(1) == 5 and len({r["text"] for r in few} - {None}) == 10
    every = toxicity.labelled_texts(docs, labels).collect()
    assert len(every) == 41 and all(r["toxic"] == int(int(r["text"][5:]) % 4 == 0) for r in every if r["text"])
