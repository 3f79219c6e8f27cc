"""Source mixtures and quality measures against plain loops."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from demandkit.llm import mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_targets(sizes: dict, weights=(3, 1, 2), budget=1.5, epochs=2) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = budget * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > epochs * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = epochs * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_sources_meet_their_targets(request, table):
    docs = request.getfixturevalue(table)
    sizes = defaultdict(int)
    for r in docs.select("source", "text").collect():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    plan = mixing.words_taken(mixing.queue_documents(docs, bucket_docs=6))
    rows = plan.select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    taken, want = defaultdict(int), slow_targets(sizes)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(taken[s] == pytest.approx(want[s], abs=1) for s in sizes)
    assert Counter(map(tuple, rows)) == Counter(tuple(r) for r in plan.select(*rows[0].asDict()).collect())


def test_the_budget_ends_the_order_of_finish_times(documents):
    queued = mixing.queue_documents(documents, bucket_docs=20)
    rows = sorted(mixing.finish_times(queued).collect(), key=lambda r: r["_finish"])
    end, budget, sent = mixing.cut_time(queued), 1.5 * sum(r["size"] for r in rows) / 2, 0
    for r in rows:
        if r["_finish"] <= end:
            sent += r["size"]
        elif r["_start"] < end:
            sent += (end - r["_start"]) * r["weight"]
    assert sent == pytest.approx(budget, abs=0.1)


def test_the_mix_repeats_whole_documents(documents):
    queued = mixing.queue_documents(documents, bucket_docs=20)
    longest = {r["source"]: (r["n"], r["t"]) for r in queued.groupBy("source").agg(F.max("size").alias("n"), F.first("target").alias("t")).collect()}
    mixed = mixing.mixed_documents(queued, documents.columns)
    assert mixed.subtract(documents).isEmpty() and mixed.columns == documents.columns
    assert mixed.groupBy("doc_id").count().filter("count > 2").isEmpty()
    words = F.regexp_count("text", F.lit(WORD.pattern))
    for r in mixed.groupBy("source").agg(F.sum(words).alias("n")).collect():
        assert abs(r["n"] - longest[r["source"]][1]) <= longest[r["source"]][0]


def slow_measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_measures_equal_plain_loops(request, table):
    docs = request.getfixturevalue(table)
    want = Counter()
    for r in docs.select("doc_id", "text").collect():
        m = slow_measures(r["text"] or "")
        want[r["doc_id"], *m, m[0] < 20 or 100 * m[4] > 30 * m[0]] += 1
    rows = quality.judged(docs).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == want
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_documents_far_from_their_group_are_dropped(spark):
    plain = [(i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(40)), "en", "a") for i in range(300)]
    odd = [(900, " ".join(["**#%$ &&"] * 3 + [f"word{k}" for k in range(30)]), "en", "a"), (901, "x" * 40 + " " + " ".join(f"long{'er' * 20}{k}" for k in range(30)), "en", "a")]
    kept = {r["doc_id"] for r in quality.judged(spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == set(range(300))


def test_empty_tables(no_docs):
    assert quality.judged(no_docs).count() == 0
    assert mixing.words_taken(mixing.queue_documents(no_docs)).count() == 0
