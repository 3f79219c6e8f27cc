"""Web archives (WARC) of captured pages, and the ordered history of captures that an index over them gives.

Spark writes the archives as packed text, with the empty line that ends a record as separator, and reads them back as
whole files. Each archive gives a run of captures, sorted by URL key and time. Runs are merged by ranges of that order: a
task takes its range's slice of every run and merges the slices with a loser tree. Its files in sequence hold all
captures in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import staged
from demandkit.session import new_run_dir

END = "\r\n\r\n"
#: About the size of an unpacked archive. One is read as a whole, so a task needs a few times this much memory.
ARCHIVE_BYTES = 16 << 20
#: Captures that one task merges.
CAPTURES_PER_RANGE = 100_000

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

CAPTURE = (
    "url_key string, captured string, page_id long, archive string, offset long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string"
)
ORDER = ["url_key", "captured", "page_id", "archive", "offset"]


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32, five hexadecimal digits at a time."""
    sha = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), SPARK_DIGITS, BASE32)


def page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record(refers_to: Column) -> Column:
    """A page's WARC record: an HTTP response, or a revisit without its body if another page holds the payload."""
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    length = F.octet_length(http) + F.when(refers_to.isNull(), size).otherwise(0)
    time = F.to_utc_timestamp(F.coalesce("captured", F.timestamp_seconds(F.lit(0))), F.current_timezone())
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.when(refers_to.isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), page_name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(refers_to.isNotNull(), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), page_name(refers_to))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    body = F.when(refers_to.isNull(), F.col("payload")).otherwise("")
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), http, body)  # concat_ws leaves out the lines that are NULL


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a WARC record per page into archives under ``path``, a folder that must not exist yet.

    Reads ``page_id``, ``url`` (white space is removed), ``html`` (NULL is empty) and the timestamp ``captured`` (NULL is
    the start of 1970); other columns are ignored. Of
    pages with equal payloads of at least ``min_bytes``, the one with the largest id keeps its body, and the others
    revisit it; repeated rows of that id all keep theirs. No pages give no records.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    groups = staged(rows.groupBy("digest", F.octet_length("payload").alias("size")).agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")), "payloads")
    total = groups.agg(F.sum(F.col("n") * (F.col("size") + 500)).alias("bytes"), F.sum("n").alias("n")).first()
    per_archive = max(1, ARCHIVE_BYTES * (total["n"] or 0) // (total["bytes"] or 1))
    # Only payloads that occur again are looked up: a page alone with its payload needs no partner.
    shared = groups.where((F.col("n") > 1) & (F.col("size") >= min_bytes)).select("digest", "original")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    records = rows.join(shared, "digest", "left").select(record(refers_to).alias("record"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", per_archive).text(path, compression="gzip")


def url_key(url: str) -> str:
    """The URL in sort order: host names from the right, then path and query, all in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def captures_in(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures in an unpacked archive, in the order of :data:`CAPTURE`. Bodies are checked against their digests."""
    at, end = 0, END.encode()
    while at < len(content):
        start, body = at, content.index(end, at) + len(end)
        warc = headers(content[at : body - len(end)])
        at = body + int(warc["Content-Length"]) + len(end)
        page = content.index(end, body) + len(end)
        size = int(headers(content[body : page - len(end)])["Content-Length"])
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if warc["WARC-Type"] == "response":
            payload = memoryview(content)[page : at - len(end)]
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{archive}: the record at {start} does not hold the payload it names")
        url = warc.get("WARC-Target-URI")
        yield (url_key(url or ""), warc["WARC-Date"], page_of(warc["WARC-Record-ID"]), archive, start, url, warc["WARC-Type"],
               page_of(warc.get("WARC-Refers-To")), size, digest)


def sort_key(capture: tuple) -> tuple:
    return (*capture[:2], capture[2] is not None, capture[2] or 0, *capture[3:5])


class LoserTree:
    """Merges sorted runs with one comparison per level for each row taken.

    Every inner node keeps the run that lost its match; the winner of all stands at the top. When the winner gives its
    next row, only the matches on its way up are played again.
    """

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [self.next_of(run) for run in range(len(runs))]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self.play(run)

    def next_of(self, run: int) -> tuple:
        row = next(self.runs[run], None)
        return (1, (), None) if row is None else (0, sort_key(row), row)  # a run at its end loses every match

    def play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # no match here yet: wait for the other side
                self.losers[node] = winner
                return
            if self.heads[other][:2] < self.heads[winner][:2]:
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]][0] == 0:
            winner = self.losers[0]
            yield self.heads[winner][2]
            self.heads[winner] = self.next_of(winner)
            self.play(winner)


SCHEMA = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in CAPTURE.split(", "))])


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column(0), batch.column(1)):
            name = archive.as_py().rsplit("/", 1)[-1]
            yield to_batch(sorted(captures_in(name, gzip.decompress(content.as_py())), key=sort_key))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of one range, that of each run in its order, as one sequence."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for archive, slice_ in groupby(zip(*[c.to_pylist() for c in batch.columns]), key=itemgetter(3)):
            runs.setdefault(archive, []).extend(slice_)
    rows = []
    for row in LoserTree([iter(run) for run in runs.values()]):
        rows.append(row)
        if len(rows) == 10_000:
            yield to_batch(rows)
            rows = []
    yield to_batch(rows)


def capture_history(archives: DataFrame) -> DataFrame:
    """All captures of the archives in order of URL key, time and page id, as :data:`CAPTURE` lists them.

    ``archives`` has the ``path`` and ``content`` of each archive, as Spark's ``binaryFile`` source gives them.
    """
    runs = staged(archives.select("path", "content").mapInArrow(_sorted_runs, CAPTURE), "capture_runs")
    ranges = max(1, -(-runs.count() // CAPTURES_PER_RANGE))
    # A URL that holds most captures is split by time and page. Each range gets the slices of its runs one by one.
    ranged = runs.repartitionByRange(ranges, *ORDER).sortWithinPartitions("archive", *ORDER[:3], "offset")
    return ranged.mapInArrow(_merged, CAPTURE)


def archived(pages: DataFrame, path: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write the pages into archives (see :func:`write_archives`) and return their history, read back from there."""
    spark = pages.sparkSession
    path = path or new_run_dir(spark, "web_archives")
    write_archives(pages, path, min_bytes)
    return capture_history(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path))
