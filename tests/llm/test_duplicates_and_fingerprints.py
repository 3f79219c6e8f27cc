"""Near-duplicate groups and piecewise fingerprints against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from demandkit.llm import piecewise, simhash


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_fingerprints_and_groups_of_odd_rows(odd_docs, odd_rows):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    by_text = {(r[0], slow_fingerprint(r[1] or "")) for r in odd_rows}
    assert {(r["doc_id"], r["bits"] % (1 << 64)) for r in rows} == by_text


def test_groups_equal_brute_force(spark):
    random.seed(4)
    prints = [random.getrandbits(64) for _ in range(150)]
    for _ in range(250):  # chains of near prints, so groups reach further than one link
        p = random.choice(prints[-80:])
        for b in random.sample(range(64), random.randint(1, 6)):
            p ^= 1 << b
        prints.append(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in set(signed)], "bits long"))
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    want = slow_components(dict(zip(signed, prints, strict=True)), 4)
    assert {p: roots.get(p, p) for p in set(signed)} == want


def test_larger_tables_get_finer_cells():
    sizes = [10**3, 10**10, 10**12, 10**14]
    blocks = [simhash.blocks_for(n, 4) for n in sizes]
    assert blocks[:2] == [8, 8] and blocks == sorted(blocks) and blocks[-1] > 8
    for n, b in zip(sizes, blocks, strict=True):
        shared = min(m.bit_count() if m >= 0 else (m + (1 << 64)).bit_count() for m in simhash.cell_masks(4, b)) // 2
        assert n * 0.375**shared <= 4096


def test_links_are_the_same_in_finer_cells(spark):
    random.seed(8)
    prints = [random.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in random.sample(range(63), random.randint(1, 5))) for p in prints]
    table = spark.createDataFrame([(p,) for p in prints], "bits long")
    want = {tuple(r) for r in simhash.near_links(table, blocks=8).collect()}
    assert len(want) > 30 and {tuple(r) for r in simhash.near_links(table, blocks=10).collect()} == want


def test_copied_texts_are_one_group(spark):
    """Made-up texts: one that most rows share, and others on their own."""
    rows = [(i, "the same words in many rows of this table" if i % 3 else f"row {i} has words of its own {i * 7919}") for i in range(3000)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == 3000 and {got[i] for i in got if i % 3} == {1}


def test_segment_counts_bound_the_distance():
    random.seed(1)
    a, b = (np.array([random.getrandbits(64) for _ in range(500)], dtype=np.uint64) for _ in range(2))
    near = a ^ (b & np.roll(b, 1) & np.roll(b, 2) & np.roll(b, 3))
    exact = np.bitwise_count(a ^ near) <= 9
    assert exact.any() and (simhash._near(a, near, 9) == exact).all()


def test_edit_distance_equals_the_table():
    random.seed(2)
    for _ in range(300):
        a, b = ("".join(random.choices("abcd", k=random.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert piecewise.edit_distance(a, b) == row[-1]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_every_text_is_compared_with_the_next(request, table):
    docs = request.getfixturevalue(table)
    rows = [(r["doc_id"], r["text"] or "") for r in docs.filter("doc_id IS NOT NULL").select("doc_id", "text").distinct().collect()]
    rows = sorted(r for r in rows if sum(r[0] == o[0] for o in rows) == 1)
    got = {r["doc_id"]: r for r in piecewise.fingerprint_edits(docs.join(docs.sparkSession.createDataFrame(rows, "doc_id long, t string").select("doc_id"), "doc_id"), tasks=9).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["fingerprint"] == piecewise.fingerprint(text.encode())
        assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1 or text != edited)


def test_half_replaced_texts_stay_nearer_than_other_texts(documents):
    rows = piecewise.fingerprint_edits(documents).filter("n_chars > 400").collect()
    edited, following = (np.median([r[c] for r in rows]) for c in ("near_edited", "near_next"))
    assert edited > 0.35 and following < 0.2


def test_all_rows_are_kept(odd_docs, odd_rows, no_docs):
    assert piecewise.fingerprint_edits(odd_docs, tasks=6).count() == len(odd_rows)
    assert piecewise.fingerprint_edits(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
