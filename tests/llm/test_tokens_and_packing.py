"""Token counts and packing against the tokenizer itself."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandkit.llm.common import segments
from demandkit.llm.packing import pack_documents
from demandkit.llm.token_counts import frequent_words, token_counts


def test_segments_join_to_the_text_and_cut_before_words():
    text = "aa  bb c\n d " * 50
    parts = list(segments(text, 40))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0] == " " and p[1] != " " for p in parts[1:])


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_token_counts_equal_the_library(request, table, tokenizer_dir):
    docs, path = request.getfixturevalue(table), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for r in docs.select("doc_id", "text").collect():
        text = r["text"] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        want[r["doc_id"], len(text.encode()), n, n > 1024] += 1
    assert Counter(map(tuple, token_counts(docs, path, table_size=50, cache_size=200).collect())) == want


def test_frequent_words_survive_the_merging_of_summaries(spark, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [(" ".join(["", "often", f"rare{i}", "x" * 100, *["usual"] * (i % 2), f"seldom{i // 2}"]),) for i in range(3000)]
    docs = spark.createDataFrame(rows, "text string").repartition(70)
    words = frequent_words(docs, path, "text", 20)
    assert {" often", " usual"} <= set(words) and len(words) <= 20 and max(map(len, words)) <= 64
    assert frequent_words(no_docs, path, "text", 20) == []


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_packing_loses_nothing_and_pads_nothing(request, table, tokenizer_dir):
    docs, path = request.getfixturevalue(table), os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, pool_tokens=10_000).collect()
    want = Counter()
    for r in docs.select("doc_id", "text").collect():
        want[r["doc_id"], tuple([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2])] += 1
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["window"]))
    for parts in sequences.values():
        at = 0
        for offset, length, window in sorted(parts):
            assert offset == at
            at += length
        assert at == window <= 4096 and at & (at - 1) == 0
    assert sum(len(ids) for parts in pieces.values() for _, _, ids in parts) == sum(n * len(ids) for (_, ids), n in want.items())
    for (doc_id, ids), n in want.items():
        own = [p for p in pieces[doc_id] if p[1] == len(ids) and tuple(p[2]) == ids[p[0] : p[0] + len(p[2])]]
        assert sum(len(p[2]) for p in own) >= n * len(ids)


def test_empty_tables(no_docs, tokenizer_dir):
    assert token_counts(no_docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
    assert pack_documents(no_docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
