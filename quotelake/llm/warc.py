"""Web archives: write captures as WARC files, read them back, and merge their indexes.

Spark's text writer makes the files: a record is one value, and the two line
breaks that end a record are the separator, so archives land in any storage
that Spark reaches, and a lost task leaves no half-written file.

Each archive's index is a run sorted by URL key and time.  For each range of
keys, one task merges the runs with a loser tree; the ranges in their order are
the capture histories of all URLs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = (
    "url_key string, captured_at string, page_id long, archive string, offset long, length long, "
    "payload_bytes long, payload_digest string, record_type string, refers_to long")
FIELDS = [part.split()[0] for part in ENTRY.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base32: each 5 hex digits make 4 characters."""
    def encoded(digits: Column) -> Column:
        def char(k: Column) -> Column:
            part = F.conv(F.substr(digits, F.floor(k / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
            value = F.floor(part / F.pow(F.lit(32), 3 - k % 4)).cast("int") % 32
            return F.substr(F.lit(ALPHABET), value + 1, F.lit(1))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), char), "")

    # As an element of an array, the digest is computed once and not for each character.
    return F.transform(F.array(F.sha1(payload)), encoded)[0]


def warc_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record): each page as a WARC record.

    ``pages`` has page_id long, url string, captured_at timestamp and html
    string.  Of pages with equal payloads of at least ``least_bytes``, the one
    with the smallest page_id is a response and the others revisit it, without
    a payload of their own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "captured_at", "html").withColumns({
        "_digest": base32_sha1(payload), "_bytes": F.octet_length(payload)})
    first = pages.groupBy("_digest").agg(F.min("page_id").alias("_first"))
    repeats = pages.select("page_id", "_digest", "_bytes").join(first, "_digest").filter(
        (F.col("page_id") != F.col("_first")) & (F.col("_bytes") >= least_bytes)
    ).select(F.col("page_id").alias("_repeat"), F.col("_digest").alias("_same"), "_first").distinct()
    pages = pages.join(
        repeats, (F.col("page_id") == F.col("_repeat")) & (F.col("_digest") == F.col("_same")), "left")

    again = F.col("_first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("_bytes"), F.lit(BREAK * 2))
    block = F.when(again, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest")),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("_first"), F.lit(">")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(F.encode(block, "UTF-8"))),
    ]
    return pages.select(F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block).alias("record"))


def write_archives(pages: DataFrame, location: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``pages`` as WARC files, each compressed as a whole, to the new folder ``location``."""
    warc_records(pages).write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", records_per_file).text(
        location, compression="gzip")


def url_key(url: str) -> str:
    """The URL with its host's parts reversed, so that a site's pages sort together."""
    host, _, path = re.sub(r"^\w+://", "", url.partition("#")[0]).partition("/")
    return ",".join(reversed(host.lower().partition(":")[0].split("."))) + ")/" + path


def read_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """(offset, length, headers, block) of each record of an archive; offsets are those in the plain archive."""
    data, at = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content, 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        headers = dict(
            line.split(": ", 1) for line in data[at:head].decode().split(BREAK)[1:])
        end = head + 4 + int(headers["Content-Length"])
        yield at, end - at, headers, memoryview(data)[head + 4: end]
        at = end + 4


def index_entry(archive: str, offset: int, length: int, headers: dict[str, str], block: memoryview) -> tuple:
    """What the index holds of a record, in the order of ``ENTRY``.

    The payload of a response is measured and hashed; an error is raised if its headers say otherwise.
    """
    page = re.compile(r"<urn:page:(-?\d+)>")
    head = bytes(block[:1024]).partition(b"\r\n\r\n")[0]
    size, digest = int(head.decode().rpartition("Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response":
        payload = block[len(head) + 4:]
        if (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
            raise ValueError(f"the payload of the record at {offset} in {archive} differs from its headers")
    own, other = (page.match(headers.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (
        url_key(headers.get("WARC-Target-URI", "")), headers.get("WARC-Date", ""), own and int(own[1]),
        archive, offset, length, size, digest, headers["WARC-Type"], other and int(other[1]))


def merge_runs(runs: list[list[tuple]], key=itemgetter(0, 1, 4, 3)) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there; the winner stands at the
    root.  After its head leaves, only the path from its leaf is played again.
    """
    heads = [iter(run) for run in runs]
    current: list[tuple | None] = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        """Whether run a's head comes before run b's; an ended run comes last."""
        if current[a] is None or current[b] is None:
            return current[b] is None
        return key(current[a]) <= key(current[b])

    n = len(runs)
    if not n:
        return
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while current[best] is not None:
        yield current[best]
        current[best] = next(heads[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _batches(entries: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (part.split() for part in ENTRY.split(", "))])
    rows = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index of each archive file, sorted by URL key and time."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            run = [index_entry(path, *record) for record in read_records(content.as_buffer().to_pybytes())]
            yield from _batches(iter(sorted(run, key=itemgetter(0, 1, 4, 3))))


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what one range of keys has got of each archive's run."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(batch.column(name).to_pylist() for name in FIELDS), strict=True):
            runs.setdefault(entry[3], []).append(entry)
    for run in runs.values():
        run.sort(key=itemgetter(0, 1, 4, 3))  # in order already, unless the shuffle mixed its blocks
    yield from _batches(merge_runs(list(runs.values())))


def capture_index(spark: SparkSession, location: str) -> DataFrame:
    """The captures in the WARC files under ``location``, in order of URL key and time.

    Columns: ``url_key``, ``captured_at``, ``page_id``; ``archive``, ``offset``
    and ``length`` of the record; ``payload_bytes`` and ``payload_digest`` of
    the full payload, for revisits that of the page they refer to;
    ``record_type``; ``refers_to``.
    """
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    runs = files.mapInArrow(_read_runs, ENTRY)
    return runs.repartitionByRange("url_key", "captured_at", "archive", "offset").mapInArrow(_merge_range, ENTRY)


def archive_pages(pages: DataFrame, location: str) -> DataFrame:
    """Write ``pages`` (page_id long, url, captured_at, html) to ``location`` and index the archives.

    A null html is an empty payload.  Null urls and times leave their header
    out and sort first.  Rows that repeat a page_id have a record each; one that
    repeats the payload's smallest page_id is a response too.  An empty table
    gives an empty index.
    """
    write_archives(pages, location)
    return capture_index(pages.sparkSession, location)
