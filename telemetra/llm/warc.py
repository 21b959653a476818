"""WARC archives of web pages with a two-level capture index.

Archives hold one record per page. Of pages with equal payloads of at least
``LEAST_REVISIT`` bytes, the one with the smallest page_id is a response and the
others are revisits that refer to it. Spark's text writer stores the records:
a WARC record ends with two line ends, which is the writer's line separator.

The index is built by reading the archives back. Its entries are sorted by
reversed host and path and stored in compressed blocks; a directory keeps each
block's first and last key. A look-up finds the block by the directory, the
entry by binary search in the block, and reads only the record's bytes.

Null and empty pages are responses without payload. A null URL has no target
line and an empty key. Rows that repeat a page_id are archived once each. Equal
payloads are joined by digest with Spark's handling of skewed keys; only their
smallest page_id is aggregated. Memory is bounded by an archive file, which
holds at most ``ARCHIVE_RECORDS`` records.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read, stored
from telemetra.session import new_run_dir

LEAST_REVISIT = 100
ARCHIVE_RECORDS = 5_000
BLOCK_ENTRIES = 2_000
END = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "file string, offset long, length long")


def url_key(url: Column) -> Column:
    """Sorting key of a URL: the host's parts reversed, ``)``, then the rest."""
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"^[^:/?#]+://([^/?#]*)", 1))
    rest = F.regexp_extract(text, r"(?s)^[^:/?#]+://[^/?#]*(.*)", 1)
    return F.when(text == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of pages (page_id, url, html) as WARC files in folder."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = (pages.select("page_id", F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("same"))
             .where(F.col("size") >= LEAST_REVISIT).groupBy("same")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    # Once stored, its size is known; where it is small, Spark joins without moving the payloads.
    first = stored(first, "copies")
    joined = rows.join(first, rows["digest"] == first["same"], "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes"), F.lit(END + END))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}{END}WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    record = F.concat(F.concat_ws(END, *lines), F.lit(END + END), body)
    (joined.select(record.alias("value")).write.option("lineSep", END + END)
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def records(content: memoryview) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """(offset, length, headers, block) of each record of an archive file."""
    at = 0
    while at < len(content):
        head = content[at:at + 65536].tobytes().find(b"\r\n\r\n")
        if head < 0:
            head = content[at:].tobytes().find(b"\r\n\r\n")
        lines = content[at:at + head].tobytes().decode("utf-8").split(END)
        if head < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = at + head + 4
        stop = start + int(headers["Content-Length"])
        if content[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the WARC record at byte {at} is cut off")
        yield at, stop + 4 - at, headers, content[start:stop]
        at = stop + 4


def _payload(block: memoryview) -> tuple[int, memoryview]:
    """The payload length that the HTTP headers state, and the payload present."""
    head = block[:1024].tobytes().partition(b"\r\n\r\n")[0]
    return int(re.search(rb"Content-Length: (\d+)", head)[1]), block[len(head) + 4:]


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:"):-1]) if urn else None

    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = []
            for offset, length, headers, block in records(memoryview(content.as_buffer())):
                size, payload = _payload(block)
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"{file}: the payload at byte {offset} is damaged")
                found.append({"page_id": number(headers["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                              "record_type": kind, "refers_to": number(headers.get("WARC-Refers-To")), "file": file,
                              "offset": offset, "length": length, "url": headers.get("WARC-Target-URI")})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                ("length", pa.int64()), ("url", pa.string())]))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted entries (key, entry as JSON) packed into compressed blocks."""
    def block(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        data = zlib.compress("\n".join(json.dumps(row) for row in rows).encode())
        return pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([rows[-1][0]]), pa.array([data])],
                                          ["first_key", "last_key", "data"])

    rows: list[tuple[str, str]] = []
    for batch in batches:
        rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        while len(rows) >= BLOCK_ENTRIES:
            yield block(rows[:BLOCK_ENTRIES])
            del rows[:BLOCK_ENTRIES]
    if rows:
        yield block(rows)


def _from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            rows = [json.loads(line) for line in zlib.decompress(data.as_py()).decode().split("\n")]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.string())], ["key", "entry"])


def index_archives(spark: SparkSession, archives: str, index: str) -> None:
    """Read every archive file, check its payloads, and store the sorted capture index."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    found = files.mapInArrow(_captures, ENTRY + ", url string")
    entry = F.to_json(F.struct(*[part.split()[0] for part in ENTRY.split(", ")]))
    entries = found.select(url_key(F.col("url")).alias("key"), entry.alias("entry"), "page_id")
    blocks = (entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
              .select("key", "entry").mapInArrow(_to_blocks, "first_key string, last_key string, data binary"))
    blocks.write.parquet(f"{index}/blocks")
    (spark.read.parquet(f"{index}/blocks").select("first_key", "last_key", F.xxhash64("data").alias("block"))
     .write.parquet(f"{index}/directory"))


def captures(spark: SparkSession, index: str) -> DataFrame:
    """All index entries, read from the blocks."""
    rows = spark.read.parquet(f"{index}/blocks").select("data").mapInArrow(_from_blocks, "key string, entry string")
    return rows.select("key", F.from_json("entry", ENTRY).alias("e")).select("key", "e.*")


def find(spark: SparkSession, index: str, url: str) -> list[dict]:
    """The captures of one URL: directory, then one or a few blocks, then binary search."""
    key = spark.range(1).select(url_key(F.lit(url)).alias("key")).first().key
    inside = (F.col("first_key") <= key) & (F.col("last_key") >= key)
    ids = [r.block for r in spark.read.parquet(f"{index}/directory").where(inside).collect()]
    found = []
    for r in spark.read.parquet(f"{index}/blocks").where(inside & F.xxhash64("data").isin(ids)).toLocalIterator():
        rows = [json.loads(line) for line in zlib.decompress(bytes(r.data)).decode().split("\n")]
        at = bisect_left(rows, key, key=lambda row: row[0])
        while at < len(rows) and rows[at][0] == key:
            found.append(json.loads(rows[at][1]))
            at += 1
    return found


def fetch(spark: SparkSession, capture: dict) -> bytes:
    """The payload bytes of a response capture, by a read of its range only."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["offset"])
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
    finally:
        stream.close()
    return bytes(_payload(next(records(memoryview(data)))[3])[1])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then read back what the archives hold of each."""
    folder = new_run_dir(spark, "warc")
    write_archives(read(spark, data_dir, "pages"), f"{folder}/archives")
    index_archives(spark, f"{folder}/archives", f"{folder}/index")
    return captures(spark, f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
