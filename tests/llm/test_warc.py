"""Web archives: round trips, shared payloads and the order of captures. The pages are made up for the test."""

import base64
import datetime as dt
import hashlib
import random

import pytest

from demandkit.llm import warc
from demandkit.llm.warc import LoserTree, archived, sort_key, url_key

SCHEMA = "page_id long, url string, html string, captured timestamp, size string, digest string, archive string"
TIME = dt.datetime(2026, 1, 1)
HTML = ["<p>a</p>", "", None, "\r\n\r\nWARC/1.1\r\n\r\n", "é中🙂\x00", "x" * 70_000, "<p>b</p>\r\n\r\n"]
URLS = ["http://www.example.org/b", "https://example.org/a?x=1", "http://example.com:8080/", None, "http://exa mple.org/\r\nX: y", "http://[bad", ""]


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    found = [(i, rng.choice(URLS), rng.choice(HTML), TIME - dt.timedelta(days=rng.randint(0, 3)), "s", "d", "a") for i in range(300)]
    return [*found, found[7], (None, None, None, None, None, None, None)]


@pytest.mark.parametrize("min_bytes", [0, 9])
def test_pages_come_back_in_order(spark, rows, min_bytes, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 200_000)
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 50)
    found = archived(spark.createDataFrame(rows, SCHEMA).repartition(4), min_bytes=min_bytes).collect()
    assert len({r["archive"] for r in found}) > 10
    last = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            last[html or ""] = max(page_id, last.get(html or "", 0))
    expected = []
    for page_id, _, html, *_ in rows:
        html = html or ""
        other = last[html] if len(html.encode()) >= min_bytes and last[html] != page_id else None
        expected.append((page_id, len(html.encode()), sha(html), "response" if other is None else "revisit", other))
    key = lambda r: str(r)
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found), key=key) == sorted(expected, key=key)
    assert [sort_key(tuple(r)) for r in found] == sorted(sort_key(tuple(r)) for r in found)


def test_no_pages(spark):
    assert archived(spark.createDataFrame([], SCHEMA)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for k in [*range(12), 100]:
        runs = [[(str(rng.randint(0, 9)), "t", rng.choice([None, 1, 2]), "a", i) for i in range(rng.randint(0, 8))] for _ in range(k)]
        runs = [sorted(run, key=sort_key) for run in runs]
        merged = list(LoserTree([iter(run) for run in runs]))
        assert [sort_key(r) for r in merged] == sorted(sort_key(r) for run in runs for r in run)


def test_url_keys():
    assert url_key("HTTP://www.Example.org:80/A?b=C") == "org,example)/a?b=c" and url_key("http://example.com") == "com,example)/"
